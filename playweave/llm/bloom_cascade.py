"""Bloom filter cascade for exact set membership over a known key universe (Larisch, 2017).

The first Bloom filter stores the member keys. The second stores the non-members that are false
positives of the first, the third the members that are false positives of the second, and so on
until a level has no false positives. A key is a member if it passes an odd number of consecutive
levels, starting from the first. The cascade needs only a few bits per key.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    flatten,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from playweave.llm.columns import let, make_temp_column_names
from playweave.operators.joins import union_by_name
from playweave.operators.ranking import collect_in_rank_order
from playweave.session import Threshold
from playweave.sources.scratch import kept_until, materialize

MAX_CASCADE_BYTES = Threshold("spark.playweave.corpus.cascadeBytes", 32 * 2**20)
FALSE_POSITIVE_RATE = 1 / 64
WORD_BITS = 64
WORDS_PER_PAGE = 4096


class CascadeTooLarge(ValueError):
    """Raised when the filters exceed the session's size limit for sending them to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """Parameters of a Bloom filter with ``size`` 64-bit words and ``hashes`` hash functions."""

    seed: int
    hashes: int
    size: int

    def pages(self, keys: DataFrame) -> DataFrame:
        """Build the bit array for ``keys`` as chunks of ``words``, with ``page`` as sort key."""
        bits = keys.select(explode(transform(self._probes(), self._bit_of(col("key")))))
        masks = bits.selectExpr(
            f"col DIV {WORD_BITS}", f"shiftleft(1L, int(col % {WORD_BITS}))"
        )
        zeros = keys.sparkSession.range(self.size).selectExpr(
            "id AS place", "0L AS word"
        )
        merged = zeros.union(masks).groupBy("place").agg(bit_or("word").alias("word"))
        page = array(lit(self.seed), expr(f"place DIV {WORDS_PER_PAGE}")).alias("page")
        return merged.groupBy(page).agg(
            collect_in_rank_order("word", rank="place").alias("words")
        )

    def passes(self, key: Column, words: Column, offset: int = 0) -> Column:
        def is_set(probe: Column) -> Column:
            bit = self._bit_of(key)(probe)
            word = words[offset + (bit / WORD_BITS).cast("int")]
            return bit_get(word, (bit % WORD_BITS).cast("int")) == 1

        return forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def _bit_of(self, key: Column) -> Callable[[Column], Column]:
        n_bits = lit(self.size * WORD_BITS)
        return lambda probe: pmod(xxhash64(lit(self.seed), probe, key), n_bits)


@dataclass(frozen=True)
class BloomCascade:
    """The filter levels and a single materialized row with their concatenated ``words``.

    Tasks read that row through a scalar subquery, which keeps the packed bits out of the plan.
    """

    levels: tuple[BloomFilter, ...]
    words: DataFrame

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        error_share: float = FALSE_POSITIVE_RATE,
    ) -> Self:
        """Build a cascade over ``members`` that is exact for every ``key`` in ``universe``.

        Each level is sized for about ``error_share`` false positives per stored key, regardless of
        the size of the universe. Keys are deduplicated, and null keys and keys outside the universe
        are ignored.
        """
        labeled = members.selectExpr("key", "true AS listed").union(
            universe.selectExpr("key", "false")
        )
        keys = labeled.dropna().groupBy("key").agg(F.max("listed"), ~F.min("listed"))
        remaining_bytes = MAX_CASCADE_BYTES.of(members.sparkSession)
        levels = []
        pages = [BloomFilter(0, 1, 0).pages(members.limit(0))]
        with ExitStack() as stack:
            with kept_until(stack):
                keys = materialize(
                    keys.toDF("key", "listed", "occurs").filter("occurs")
                )
                included, excluded = keys.filter("listed"), keys.filter("NOT listed")
                n_included, n_excluded = included.count(), excluded.count()
                while n_included:
                    n_hashes = math.ceil(
                        -math.log2(
                            error_share * n_included / max(n_included, n_excluded)
                        )
                    )
                    n_words = math.ceil(n_included * n_hashes / math.log(2) / WORD_BITS)
                    remaining_bytes -= n_words * WORD_BITS // 8
                    if remaining_bytes < 0:
                        raise CascadeTooLarge(
                            f"the filters exceed {MAX_CASCADE_BYTES.key}"
                        )
                    levels.append(BloomFilter(len(levels), n_hashes, n_words))
                    pages.append(materialize(levels[-1].pages(included)))
                    level = cls((levels[-1],), _merge_pages(pages[-1]))
                    false_positives = materialize(level.only_listed(excluded))
                    included, excluded, n_included, n_excluded = (
                        false_positives,
                        included,
                        false_positives.count(),
                        n_included,
                    )
            return cls(tuple(levels), materialize(_merge_pages(union_by_name(pages))))

    def with_listed(self, df: DataFrame, output_col: str, keys: Column) -> DataFrame:
        """Add ``output_col`` with the elements of ``keys`` that are members of the set.

        Keys outside the universe may be misclassified.
        """

        def is_member(key: Column, words: Column) -> Column:
            in_set = lit(False)
            offset = sum(level.size for level in self.levels)
            for level in reversed(self.levels):
                offset -= level.size
                in_set = when(level.passes(key, words, offset), ~in_set).otherwise(
                    False
                )
            return key.isNotNull() & in_set

        # The column is referenced once, so Spark inlines the subquery instead of copying it per row.
        (bits_col,) = make_temp_column_names(df, "bits")
        hits = let(
            col(bits_col),
            lambda words: F.filter(keys, lambda key: is_member(key, words)),
        )
        return (
            df.withColumn(bits_col, self.words.scalar())
            .withColumn(output_col, hits)
            .drop(bits_col)
        )

    def only_listed(self, keys: DataFrame) -> DataFrame:
        """Return the values of the ``key`` column that are members of the set."""
        with_hits = self.with_listed(keys.select("key"), "hits", array("key"))
        return with_hits.select(explode("hits").alias("key"))


def _merge_pages(pages: DataFrame) -> DataFrame:
    return pages.agg(
        flatten(collect_in_rank_order("words", rank="page")).alias("words")
    )
