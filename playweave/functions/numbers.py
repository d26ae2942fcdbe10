"""Numeric helpers that handle nulls, NaN, infinities and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    signum,
    try_divide,
    when,
    xxhash64,
)

from playweave.kernels.arrays import SCORE_SCALE

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above all numbers), null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def valid_duration(value: ColumnOrName) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return when(is_finite(value) & (as_column(value) >= 0), F.abs(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_score(score: Column) -> Column:
    """Round to nine decimals, as the scoring kernel does, so that float noise cannot break ties."""
    return signum(score) * floor(F.abs(score) * SCORE_SCALE + 0.5) / SCORE_SCALE + 0.0


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to [0, 1), independent of row order, partitioning and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
