"""Column expressions shared by the operators. All are Spark built-ins."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY


def ts_literal(value: datetime | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def period_start(as_of: datetime | str, days: int) -> datetime:
    """Start of the trailing period: ``as_of`` minus ``days`` x 24 hours."""
    if days is None or int(days) < 0:
        raise ValueError(f"days must be a non-negative integer, got {days!r}")
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return as_of - timedelta(days=int(days))


def line_margin(revenue: str | Column = "revenue", cost: str | Column = "cost") -> Column:
    """Line margin: revenue and cost are already line totals, so no quantity factor."""
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    c = F.col(cost) if isinstance(cost, str) else cost
    return F.round(r - c, 2).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL money values, 0.00 when there are none (decimal(28,2))."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)"))


def long_sum(c: str | Column) -> Column:
    """Sum of non-NULL integers, 0 when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def ratio_half_even(num: Column, den: Column, places: int = 4) -> Column:
    """num / den as a double rounded half to even in binary, 0.0 on a zero denominator.

    The quotient is a double; it is scaled, rounded to the nearest integer with
    ties to even (``rint``) and unscaled, as NumPy's ``round`` does.
    """
    scale = float(10**places)
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return F.when(den == 0, F.lit(0.0)).otherwise(F.rint(q * F.lit(scale)) / F.lit(scale))


def nonnull_flag(c: Column) -> Column:
    return F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def ntz_to_instant(c: Column) -> Column:
    """A zone-less UTC timestamp as an instant (TIMESTAMP), independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, c)
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column) -> Column:
    """An instant (TIMESTAMP) as a zone-less UTC timestamp, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
