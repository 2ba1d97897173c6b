"""Sales-line amounts and UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def line_amount(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """Exact decimal amount of a line: price times quantity, null when the price is null."""
    return F.col(price) * F.col(qty)


def utc_day(df: DataFrame, column: str = "date") -> Column:
    """UTC calendar day of a timestamp column, whatever the session time zone."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.to_date(F.col(column))
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / micros_per_day).cast("int"))


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def utc_day_between(df: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "date") -> Column:
    """Predicate: the UTC day of ``column`` lies in [start, end], both ends included.

    Written as timestamp bounds [start 00:00 UTC, end + 1 day 00:00 UTC) so that the scan can
    push it down to Parquet row groups; the whole last day counts.
    """
    lo = _as_date(start)
    hi = _as_date(end) + dt.timedelta(days=1)
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        lo_lit = F.lit(dt.datetime(lo.year, lo.month, lo.day)).cast("timestamp_ntz")
        hi_lit = F.lit(dt.datetime(hi.year, hi.month, hi.day)).cast("timestamp_ntz")
    else:
        utc = dt.timezone.utc
        lo_lit = F.lit(dt.datetime(lo.year, lo.month, lo.day, tzinfo=utc))
        hi_lit = F.lit(dt.datetime(hi.year, hi.month, hi.day, tzinfo=utc))
    return (F.col(column) >= lo_lit) & (F.col(column) < hi_lit)
