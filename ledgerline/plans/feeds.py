"""Loading landed CSV files: each file once, valid rows typed, bad lines quarantined.

The feed tables are partitioned by ``file_name`` and written with dynamic
partition overwrite, so (re)loading a file replaces exactly that file's
partition: loading the same file twice, or rerunning after a stop, never
doubles its rows, and files already in the target are skipped before
parsing. Each batch of new files is parsed once (persisted) and written to
the quarantine first and the target last, so a file counts as loaded only
when its rows are in the target.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.operators import conform, merge
from ledgerline.operators import sellers as sellers_ops
from ledgerline.sources import feed as feedparse
from ledgerline.sources import storage, tables

_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "money": T.DecimalType(18, 2),
    "timestamp": T.TimestampNTZType(),
}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def loaded_schema(kind: str) -> T.StructType:
    """Schema of a feed table: line keys and typed columns, partitioned by file_name."""
    fields = [T.StructField("received_at", T.TimestampNTZType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(n, _TYPES[t]) for n, t in feedparse.KINDS[kind]["columns"]]
    fields.append(T.StructField("file_name", T.StringType()))
    return T.StructType(fields)


def loaded_columns(kind: str) -> list[str]:
    return ["file_name", "received_at", "line_no"] + [n for n, _ in feedparse.KINDS[kind]["columns"]]


def feed_paths(spark: SparkSession, source_id: str) -> dict[str, str]:
    """Target and quarantine folders of each kind for one feed source."""
    base = storage.job_dir(spark, "feeds", source_id)
    out = {}
    for kind in feedparse.KINDS:
        out[kind] = f"{base}/{kind}"
        out[f"{kind}_quarantine"] = f"{base}/{kind}_quarantine"
    return out


def read_loaded(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Rows of a feed table (empty when nothing was loaded yet)."""
    schema = loaded_schema(kind)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema).select(*loaded_columns(kind))
    return spark.read.schema(schema).parquet(path).select(*loaded_columns(kind))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA).select("file_name", "line_no", "line", "reason")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("file_name", "line_no", "line", "reason")


def _write_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def load_feed(feed: DataFrame, kind: str, target: str, quarantine_path: str, skip_loaded: bool = True) -> int:
    """Load every landed file of ``kind`` not yet in ``target``; return how many files were new.

    ``skip_loaded`` filters out files already in the target before parsing.
    A streaming caller turns it off: its file source already hands each
    landed file over once, and a replayed batch overwrites its own files.
    """
    spark = feed.sparkSession
    prefix = feedparse.KINDS[kind]["prefix"]
    pending = feed.where(F.col("file_name").startswith(prefix))
    if skip_loaded:
        done = read_loaded(spark, target, kind).select("file_name").distinct()
        pending = pending.join(done, "file_name", "left_anti")
    parsed = feedparse.parse_feed(pending, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_files = parsed.select("file_name").distinct().count()
        if new_files == 0:
            return 0
        rejected = feedparse.rejected_lines(parsed)
        _write_partitions(rejected.select("line_no", "line", "reason", "file_name"), quarantine_path)
        valid = feedparse.valid_rows(parsed, kind)
        cols = [c for c in loaded_columns(kind) if c != "file_name"] + ["file_name"]
        _write_partitions(valid.select(*cols), target)
        return new_files
    finally:
        parsed.unpersist()


def load_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the landed files of one kind from a table folder's feed and return the feed table."""
    paths = feed_paths(spark, data_dir)
    load_feed(tables.feed_lines(spark, data_dir), kind, paths[kind], paths[f"{kind}_quarantine"])
    return read_loaded(spark, paths[kind], kind)


def load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, loaded-once rows of the landed orders files."""
    return load_kind(spark, data_dir, "orders")


def load_item_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, loaded-once rows of the landed order_items files."""
    return load_kind(spark, data_dir, "order_items")


def load_seller_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, loaded-once rows of the landed sellers files."""
    return load_kind(spark, data_dir, "sellers")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line of any kind that could not be loaded, with the reason."""
    paths = feed_paths(spark, data_dir)
    out = None
    for kind in feedparse.KINDS:
        load_kind(spark, data_dir, kind)
        q = read_quarantine(spark, paths[f"{kind}_quarantine"])
        out = q if out is None else out.unionByName(q)
    return out


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the landed orders files, columns bound by header name."""
    return feedparse.csv_scan(tables.feed_lines(spark, data_dir), "orders")


# --- merges of the loaded feed into the stored tables -------------------------


def _merged_root(spark: SparkSession, data_dir: str, table: str) -> str:
    return storage.job_dir(spark, "merged", data_dir) + f"/{table}"


def upsert_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions merged with the loaded orders feed by id; newest update wins."""
    merged = merge.upsert_order_versions(
        tables.order_versions(spark, data_dir), load_order_feed(spark, data_dir)
    )
    root = _merged_root(spark, data_dir, "order_versions")
    return storage.refresh(merged.to(schemas.ORDER_VERSIONS), root)


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines with every restated order's lines replaced by its latest items file."""
    merged = merge.upsert_order_items(tables.order_items(spark, data_dir), load_item_feed(spark, data_dir))
    root = _merged_root(spark, data_dir, "order_items")
    return storage.refresh(merged.to(schemas.ORDER_ITEMS), root)


def refresh_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension refreshed from the landed seller files."""
    refreshed = sellers_ops.refresh_sellers(tables.sellers(spark, data_dir), load_seller_feed(spark, data_dir))
    root = _merged_root(spark, data_dir, "sellers")
    return storage.refresh(refreshed.to(schemas.SELLERS), root)


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name periods of each seller from the landed seller files, written as a table."""
    history = sellers_ops.seller_history(load_seller_feed(spark, data_dir))
    root = _merged_root(spark, data_dir, "seller_history")
    return storage.refresh(history, root)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: kind, arrival, re-send flag, lines, loaded rows and rejections."""
    return feedparse.file_summary(tables.feed_lines(spark, data_dir))


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions in one spelling; those without a required value are written to a table beside it."""
    valid, rejected = conform.conform_orders(tables.order_versions(spark, data_dir))
    root = _merged_root(spark, data_dir, "conformed_orders")
    storage.refresh(rejected, f"{root}_quarantine")
    return storage.refresh(valid.to(schemas.ORDER_VERSIONS), root)


def refreshed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order versions, order items and sellers after all landed files; rejected lines go to the quarantine."""
    return upsert_order_versions(spark, data_dir), upsert_order_items(spark, data_dir), refresh_sellers(spark, data_dir)
