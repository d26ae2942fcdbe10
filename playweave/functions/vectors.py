"""Arithmetic on array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, get, lit, when, zip_with

from playweave.functions.numbers import ColumnOrName, as_column


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def vector_to_columns(names: Sequence[str], vector_col: str = "vector") -> list[Column]:
    """Expand a vector into one named column per element."""
    return [col(vector_col)[i].alias(name) for i, name in enumerate(names)]


def count_at_most(
    sorted_array: ColumnOrName, value: ColumnOrName, num_bits: int
) -> Column:
    """Count elements <= ``value`` by binary search; the array size must be < ``2 ** num_bits``."""

    def search_step(count: Column, step: Column) -> Column:
        should_advance = get(sorted_array, count + step - 1) <= as_column(value)
        return when(should_advance, count + step).otherwise(count)

    return aggregate(
        lit([2**bit for bit in reversed(range(num_bits))]), lit(0), search_step
    )
