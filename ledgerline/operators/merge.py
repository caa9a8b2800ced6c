"""Merging loaded feed rows into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.export import keep_first
from ledgerline.schemas import ITEM_COLUMNS, ORDER_COLUMNS


def upsert_order_versions(stored: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per id: the candidate with the latest updated_at wins.

    Candidates are the distinct stored rows and the loaded feed rows. On a
    tie a feed row beats a stored row, and among feed rows the later
    received_at, then the greater file_name, then the greater line_no wins.
    The winner supplies the whole row. Top-1 per id is a partial and final
    WindowGroupLimit around one shuffle on id.
    """
    s = stored.distinct().select(
        *ORDER_COLUMNS,
        F.lit(0).alias("_from_feed"),
        F.lit(None).cast("timestamp_ntz").alias("_received_at"),
        F.lit(None).cast("string").alias("_file_name"),
        F.lit(None).cast("bigint").alias("_line_no"),
    )
    f = feed_rows.select(
        *ORDER_COLUMNS,
        F.lit(1).alias("_from_feed"),
        F.col("received_at").alias("_received_at"),
        F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"),
    )
    order = [
        F.col("updated_at").desc_nulls_last(),
        F.col("_from_feed").desc(),
        F.col("_received_at").desc_nulls_last(),
        F.col("_file_name").desc_nulls_last(),
        F.col("_line_no").desc_nulls_last(),
    ]
    return keep_first(s.unionByName(f), ["id"], order).select(*ORDER_COLUMNS)


def upsert_order_items(stored: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Replace the stored lines of every order restated by the items feed.

    For each order_id in the feed, only the lines of its latest file (latest
    received_at, then greatest file_name) are kept, repeats included; all
    other stored lines stay as they are.
    """
    latest = feed_rows.groupBy("order_id").agg(
        F.max(F.struct("received_at", "file_name")).alias("_latest")
    )
    replacement = (
        feed_rows.join(latest, "order_id")
        .where(
            (F.col("received_at") == F.col("_latest.received_at"))
            & (F.col("file_name") == F.col("_latest.file_name"))
        )
        .select(*ITEM_COLUMNS)
    )
    restated = latest.select("order_id")
    kept = stored.join(restated, "order_id", "left_anti").select(*ITEM_COLUMNS)
    return kept.unionByName(replacement)
