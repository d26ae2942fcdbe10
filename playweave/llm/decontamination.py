"""Detects exact and approximate matches of benchmark passages in a corpus.

Uses the q-gram filter of Rasmussen, Stoye and Myers (2006), which has no false negatives within the
edit budget.
"""

import math
import warnings
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import product

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    length,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playweave.llm.columns import per_text
from playweave.llm.kernels.phrases import PhraseIndex
from playweave.llm.kernels.qgrams import WINDOW_WORDS, PatternIndex, Q
from playweave.llm.kernels.text import batch_slices_by_size
from playweave.llm.tables import broadcast_if_small
from playweave.operators.joins import union_by_name
from playweave.session import Threshold
from playweave.sources.scratch import materialize

MAX_BENCHMARK_CHARS = Threshold("spark.playweave.corpus.benchmarkChars", 32_000_000)
CHARS_PER_INDEX = 1_000_000
MAX_WINDOW_CHARS = 4096
CHARS_PER_SEARCH = 2**19
BYTES_PER_BATCH = 2**23
WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
LEAKS_SCHEMA = "array<struct<item_id bigint, start bigint, end bigint, edits int, coverage double>>"


@dataclass(frozen=True)
class LeakRules:
    """An item has leaked if any of its windows matches within ``error_rate`` edits per character.

    The windows are all substrings of ``window_chars`` characters, plus every shorter sequence of
    ``window_words`` words that has at least ``min_chars`` characters. An item shorter than
    ``window_chars`` is itself a window. An item shorter than ``min_chars`` must match exactly, on
    word boundaries. Matching is case-insensitive and collapses whitespace and punctuation to a
    single space. The error rate must be below one edit per eight characters, since otherwise a
    match is not guaranteed to share a q-gram.
    """

    window_chars: int = 80
    min_chars: int = 24
    error_rate: float = 0.1
    window_words: int = WINDOW_WORDS

    def __post_init__(self):
        if (
            not Q <= self.window_chars <= MAX_WINDOW_CHARS
            or not 0 <= self.error_rate < 1 / Q
        ):
            raise ValueError(
                f"need {Q} to {MAX_WINDOW_CHARS} window_chars and error_rate < 1/{Q}"
            )
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has ``doc_id`` and ``item_id``. ``start`` and ``end`` span the best occurrence of each
    matched window, with ties broken by earliest position. ``edits`` is the edit distance of the
    closest window, and ``coverage`` is the fraction of the item's windows that matched. Null and
    empty texts never match, on either side. Benchmark items are deduplicated, but duplicate
    documents produce duplicate rows. Items with no letters or digits cannot be searched for, and a
    warning reports their count. If either input is empty, the result is empty.

    The benchmark is sized and then broadcast in blocks of 32 million characters, with one corpus
    scan per block. The corpus is never shuffled.
    """
    return union_by_name(
        _search(docs, items, rules) for items in _split_benchmark(benchmark, rules)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return, unchanged, the documents in which :func:`find_leaks` finds no match.

    Rows with duplicate or null ids are each checked against their own text. A single-block
    benchmark is applied as a filter during the scan, with no join or shuffle regardless of how many
    rows are contaminated; persist the result if it is read twice. Any additional blocks are
    searched eagerly beforehand.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, rules)
    if other_blocks:
        digest = xxhash64(docs["text"])
        keyed_docs = docs.select(
            struct("doc_id", digest.alias("digest")).alias("doc_id"), "text"
        )
        leaks = union_by_name(
            _search(keyed_docs, items, rules) for items in other_blocks
        )
        contaminated = broadcast_if_small(leaks.select("doc_id.*").distinct())
        join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
            digest == contaminated["digest"]
        )
        docs = docs.join(contaminated, join_condition, "left_anti")
    return docs.filter(
        size(_match_benchmark_block(_broadcast_items(first_block), rules)) == 0
    )


def _split_benchmark(benchmark: DataFrame, rules: LeakRules) -> list[DataFrame]:
    """Deduplicate the non-empty items and hash-partition them into one or more blocks."""
    items = materialize(
        benchmark.select("item_id", "text").filter("text != ''").distinct()
    )
    has_no_words = ~col("text").rlike(WORD_CHAR_PATTERN)
    total_chars, n_unsearchable, example_id = items.agg(
        zeroifnull(F.sum(length("text"))),
        count_if(has_no_words),
        F.min(when(has_no_words, col("item_id"))),
    ).first()
    if n_unsearchable:
        message = f"{n_unsearchable} benchmark items, such as {example_id}, have no word to search for"
        warnings.warn(message, stacklevel=3)
    n_blocks = max(
        1, math.ceil(total_chars / MAX_BENCHMARK_CHARS.of(benchmark.sparkSession))
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_items(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast([*map(tuple, items.collect())])


def _search(docs: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    block = _broadcast_items(items)
    leaks = materialize(
        docs.select("doc_id", inline(_match_benchmark_block(block, rules)))
    )
    block.destroy()
    return leaks


def _match_benchmark_block(block: Broadcast, rules: LeakRules) -> Column:
    """Return the matches between each row's ``text`` and one block of benchmark items.

    A task keeps the index for one shard of a million characters in memory at a time. With several
    shards, it rebuilds each index for every large batch of texts, which costs far less than
    searching the batch.
    """
    index_params = astuple(rules)
    min_chars = max(rules.min_chars, Q)

    def build_kernel():
        item_ids, item_texts = (
            [row[field] for row in block.value] for field in range(2)
        )
        shards = batch_slices_by_size([*map(len, item_texts)], CHARS_PER_INDEX)

        @lru_cache(maxsize=1)
        def build_indexes(shard: slice) -> tuple[PatternIndex, PhraseIndex]:
            return PatternIndex(item_texts[shard], *index_params), PhraseIndex(
                item_texts[shard], min_chars
            )

        def search(texts: list[str]) -> list[list[tuple]]:
            leaks = [[] for _ in texts]
            batches = batch_slices_by_size([*map(len, texts)], CHARS_PER_SEARCH)
            for shard in shards:
                for index, batch in product(build_indexes(shard), batches):
                    for doc_leaks, matches in zip(
                        leaks[batch], index.search(texts[batch])
                    ):
                        doc_leaks += [
                            (item_ids[shard.start + item_index], *match)
                            for item_index, *match in matches
                        ]
            return leaks

        return search

    return per_text(build_kernel, LEAKS_SCHEMA, BYTES_PER_BATCH)
