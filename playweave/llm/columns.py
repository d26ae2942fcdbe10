"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playweave.llm.kernels.text import BYTES_PER_BATCH, steps

TextKernel = Callable[[list[str]], Sequence]


def coalesce_to_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def make_temp_column_names(df: DataFrame, *prefixes: str) -> list[str]:
    """Return temporary column names, padded longer than any in ``df`` to avoid collisions."""
    padding = "_" * max(map(len, df.columns))
    return [prefix + padding for prefix in prefixes]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate an expression used in an array lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def positions(items: Column, width: int = 1) -> Column:
    """Return the zero-based start index of every sliding window of ``width`` items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def total(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + value_fn(item))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def per_text(
    kernel_factory: Callable[[], TextKernel],
    return_type: str,
    batch_bytes: int = BYTES_PER_BATCH,
    once: bool = False,
) -> Column:
    """Apply a kernel, created once per task, to the ``text`` column as an Arrow UDF.

    The kernel receives whole texts in batches of about ``batch_bytes``. Nulls become empty strings
    and invalid UTF-8 becomes replacement characters. No other column leaves the JVM. ``once`` marks
    the UDF as nondeterministic to block filter pushdown, which would run the kernel a second time
    for a filter on its result.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def text_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for batch_slice in steps(batch, batch_bytes):
                yield pa.array(kernel(batch[batch_slice].to_pylist()), arrow_type)

    udf = text_kernel.asNondeterministic() if once else text_kernel
    return udf(make_valid_utf8(coalesce_to_empty()))
