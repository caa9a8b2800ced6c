"""Shifts in the level of a seller's daily margin, found by dynamic programming."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 7


def steady_runs(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Starts of the runs into which a series falls, with the fewest squared deviations from the runs' means.

    Each cut costs ``2 * ln(n)`` times the variance of the series. Among equal totals, the fewest runs win, then the earliest cuts.
    """
    n = len(values)
    x = (values - values.mean()) if n else values
    spread = float(x @ x)
    if n < 2 * shortest or spread <= 1e-12 * float(values @ values):
        return [0] if n else []
    cut, equal = 2 * np.log(n) * spread / n, 1e-10 * spread
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    # For each day: the least total from there to the end, its number of runs, and where its first run ends.
    total, runs, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n] = -cut
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        cost = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + cut + total[ends]
        best = ends[cost <= cost.min() + equal]
        end[start] = best[runs[best].argmin()]
        total[start], runs[start] = cost[end[start] - ends[0]], runs[end[start]] + 1
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def seller_margin_breaks(kept: DataFrame, items: DataFrame) -> DataFrame:
    """Periods of steady daily margin of each seller, with the average margin of their days.

    ``kept`` has one version of each order. Lines without revenue or cost, and orders without a seller or date,
    don't count; days without lines are no part of the series. Lines are summed by seller and day before a
    seller's series goes to one task, so a task holds as many rows as there are days.
    """
    orders = kept.where(F.col("seller_id").isNotNull() & F.col("date").isNotNull()).select("seller_id", F.col("date").cast("date").alias("day"), F.col("id").alias("order_id"))
    lines = items.where(F.col("revenue").isNotNull() & F.col("cost").isNotNull()).select("order_id", (F.col("revenue") - F.col("cost")).alias("margin"))
    daily = orders.join(lines, "order_id").groupBy("seller_id", "day").agg(F.sum("margin").cast("double").alias("margin"))

    def cut(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        margin, day = series.column("margin").to_numpy(), series.column("day")
        starts = steady_runs(margin)
        ends = [*starts[1:], len(margin)]
        return pa.table({
            "seller_id": series.column("seller_id").take(starts),
            "first_day": day.take(starts),
            "last_day": day.take([e - 1 for e in ends]),
            "days": [e - s for s, e in zip(starts, ends)],
            "avg_margin": [float(margin[s:e].mean()) for s, e in zip(starts, ends)],
        })

    return daily.groupBy("seller_id").applyInArrow(cut, "seller_id bigint, first_day date, last_day date, days bigint, avg_margin double")
