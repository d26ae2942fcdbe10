"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's reference text. Encoding a
phrase costs the logarithm of the reference length, which normalizes for references of different
sizes. The predicted language is the one that encodes the text in the fewest bits.
"""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from playweave.functions.numbers import safe_divide
from playweave.llm.columns import per_text, make_temp_column_names
from playweave.llm.kernels.automata import (
    CrossParser,
    TextLanes,
    normalize_to_utf8,
    suffix_automaton,
)
from playweave.llm.tables import broadcast_if_small
from playweave.operators.ranking import top_per_group
from playweave.sources import files
from playweave.sources.scratch import materialize
from playweave.sources.storable import Persistable

UNDETERMINED = "und"
LANGUAGES_PER_PASS = 128
RESIDENT_PARSERS = 8
PASSAGE_CHARS = 256
PASSAGES_PER_LANGUAGE = 256
MIN_SCORE = 0.5
BITS_PER_DOUBLING = 4.0
BYTES_PER_STEP = 2**20
LETTER = r"\p{L}"
GUESS = "struct<bits double, lang string, odds double, spelled double>"


@dataclass(frozen=True)
class LanguageModel(Persistable):
    """A language identification model with one reference text per language."""

    references: dict[str, str]

    @classmethod
    def fit(cls, labelled_df: DataFrame, passages: int = PASSAGES_PER_LANGUAGE) -> Self:
        """Sample at most ``passages`` passages of 256 characters per ``lang`` from ``text``.

        Texts and passages are sampled by hash, so the result is independent of row order and
        duplicates count once. Rows with a null language or no letters are ignored.
        """
        is_valid = isnotnull("lang") & col("text").rlike(LETTER)
        valid_df = labelled_df.filter(is_valid).select(
            "lang", "text", xxhash64("text").alias("draw")
        )
        # Materialized hashes occupy few partitions, so the per-partition top-N leaves few rows
        # for each language.
        hashes_df = materialize(valid_df.select("lang", "draw").distinct())
        sampled_hashes_df = broadcast_if_small(
            _sample_per_language(hashes_df, passages)
        )
        pattern = lit(f"(?s).{{1,{PASSAGE_CHARS}}}")
        passages_df = valid_df.join(
            sampled_hashes_df, ["lang", "draw"], "left_semi"
        ).select(
            "lang", explode(regexp_extract_all("text", pattern, 0)).alias("passage")
        )
        passages_df = passages_df.filter(col("passage").rlike(LETTER)).distinct()
        sampled_df = _sample_per_language(
            passages_df.withColumn("draw", xxhash64("passage")), passages
        )
        references: dict[str, str] = {}
        for lang, passage in sorted(sampled_df.select("lang", "passage").collect()):
            references[lang] = (
                references.get(lang, "") + normalize_to_utf8([passage])[0].decode()
            )
        return cls(references)

    def write(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/references.json", self.references)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(files.read_json(spark, f"{folder}/references.json"))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

        The score is the predicted language's share of the total odds, multiplied by the fraction
        of the text covered by its reference's alphabet. Ties go to the language that sorts first.
        Null texts and texts without letters get ``und`` with score 0, as does every text if the
        model has no languages. Duplicate rows get identical predictions, empty input gives empty
        output, and existing columns with these names are overwritten.

        Any number of languages is supported, with a bounded batch of them scored in each pass.
        """
        languages, (temp_col,) = sorted(self.references), make_temp_column_names(
            docs, "guesses"
        )
        scored_df = docs.withColumn(temp_col, array().cast(f"array<{GUESS}>"))
        for start in range(0, len(languages), LANGUAGES_PER_PASS):
            prediction = self._best_of(
                docs.sparkSession, languages[start : start + LANGUAGES_PER_PASS]
            )
            previous_df = materialize(scored_df) if start else scored_df
            scored_df = previous_df.withColumn(
                temp_col, array_compact(array_append(temp_col, prediction))
            )
        best = array_min(temp_col)

        def add_odds(acc: Column, candidate: Column) -> Column:
            return acc + candidate["odds"] * 2 ** (
                (best["bits"] - candidate["bits"]) / BITS_PER_DOUBLING
            )

        output_cols = {
            "lang_pred": coalesce(best["lang"], lit(UNDETERMINED)),
            "score": safe_divide(
                best["spelled"], aggregate(temp_col, lit(0.0), add_odds)
            ),
        }
        return scored_df.withColumns(output_cols).drop(temp_col)

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the documents, unchanged, whose language is identified with at least ``min_score``.

        A model with no languages has no basis for filtering, so it keeps all documents.
        """
        if not self.references:
            return docs
        scored_df = self.identify(docs.select("text", struct("*").alias("row")))
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return scored_df.filter(is_identified).select("row.*")

    def _best_of(self, spark: SparkSession, languages: list[str]) -> Column:
        """Build a column with each text's best prediction among ``languages``, or null.

        The prediction includes the total odds of all these languages relative to the best one.
        """
        references = [self.references[lang].encode() for lang in languages]
        phrase_bits = np.log2([len(reference) for reference in references])[:, None]
        automata = spark.sparkContext.broadcast([*map(suffix_automaton, references)])

        def build_predictor():
            # Each parser's table takes megabytes, so only the first few are cached across batches.
            cached_parsers = [*map(CrossParser, automata.value[:RESIDENT_PARSERS])]

            def predict_batch(texts: list[str]) -> list[tuple | None]:
                lanes = TextLanes(normalize_to_utf8(texts))
                parsers = chain(
                    cached_parsers, map(CrossParser, automata.value[RESIDENT_PARSERS:])
                )
                parses = [
                    (parser.phrases(lanes), lanes.count(parser.alphabet))
                    for parser in parsers
                ]
                phrase_counts, covered_counts = np.stack(parses, axis=1)
                bits = phrase_bits * phrase_counts
                odds = np.exp2((bits.min(axis=0) - bits) / BITS_PER_DOUBLING).sum(
                    axis=0
                )
                coverage = covered_counts / np.maximum(lanes.count(np.ones(256)), 1)
                return [
                    (
                        (
                            bits[best, row],
                            languages[best],
                            odds[row],
                            coverage[best, row],
                        )
                        if any(map(str.isalpha, texts[row]))
                        else None
                    )
                    for row, best in enumerate(bits.argmin(axis=0))
                ]

            return predict_batch

        return per_text(build_predictor, GUESS, BYTES_PER_STEP, once=True)


def _sample_per_language(df: DataFrame, n: int) -> DataFrame:
    return top_per_group(df, ["lang"], ["draw"], n).drop("rank")
