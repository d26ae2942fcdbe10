"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_dt_interval

from playweave.functions.numbers import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def moment(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Build an interval of the given number of seconds."""
    return make_dt_interval(secs=lit(num_seconds))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return exact microseconds since the Unix epoch. This is slow, so compute it once per row."""
    elapsed_seconds = (as_column(timestamp) - moment(EPOCH)).cast("decimal(18, 6)")
    return (elapsed_seconds * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return moment(EPOCH) + expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def epoch_minutes(timestamp: ColumnOrName) -> Column:
    """Return whole minutes since the Unix epoch."""
    return (as_column(timestamp) - moment(EPOCH)).cast("interval minute").cast("bigint")
