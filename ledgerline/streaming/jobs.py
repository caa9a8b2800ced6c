"""Streaming versions of the order jobs (Structured Streaming).

Each job reads a landing folder of Parquet files as a stream
(``maxBytesPerTrigger`` bytes of files per micro-batch), keeps its state in Spark's
checkpointed state store or in its own batch log, and writes results with
``foreachBatch`` into tables that a replayed batch overwrites instead of
doubling. Stopping and restarting with the same checkpoint folder resumes
where the last committed batch ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import DEFAULT_AS_OF, DEFAULT_DAYS, schemas
from ledgerline.functions.columns import (
    instant_to_ntz,
    line_margin,
    money_sum,
    ntz_to_instant,
    ts_literal,
)
from ledgerline.operators import export
from ledgerline.plans import feeds
from ledgerline.schemas import ORDER_COLUMNS, STAGES
from ledgerline.sources import storage
from ledgerline.streaming.sinks import latest_per_key, read_log, run_available, write_batch


# Bytes of landed files that one micro-batch reads, so that a backlog is worked through in wide batches.
BATCH_BYTES = 8 << 30


def read_landing(spark: SparkSession, source: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the Parquet files landing in ``source``, oldest first.

    A micro-batch takes files up to ``batch_bytes``, and one file at least.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


def _best_struct():
    """Orderable struct: delivered first, latest delivery/update, lowest id; the row last."""
    return F.struct(
        F.col("delivered_at").isNotNull().alias("_delivered"),
        F.coalesce(F.col("delivered_at"), F.col("updated_at")).alias("_at"),
        (-F.col("id")).alias("_neg_id"),
        F.struct(*ORDER_COLUMNS).alias("row"),
    )


def best_versions(stream: DataFrame) -> DataFrame:
    """Streaming best version per business order (state: one row per key)."""
    return (
        stream.groupBy("external_id")
        .agg(F.max(_best_struct()).alias("_best"))
        .select(*[F.col(f"_best.row.{c}").alias(c) for c in ORDER_COLUMNS])
    )


# --- latest version -------------------------------------------------------------


def latest_version_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Keep the best version of every business order as versions arrive; return the kept rows.

    Late versions that rank higher replace the kept row whenever they come;
    nothing is dropped for lateness, so the state keeps one row per key.
    """
    best = best_versions(read_landing(spark, source, schemas.ORDER_VERSIONS, batch_bytes))
    writer = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, target, batch_id))
    )
    run_available(writer)
    return latest_per_key(read_log(spark, target, schemas.ORDER_VERSIONS), ["external_id"])


# --- feed ingestion -------------------------------------------------------------


def feed_stream_ingest(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Load landed orders CSV files continuously, each file exactly once; return the loaded rows.

    Each micro-batch first adds its lines to a log, as the partition of its batch
    id. Then the files it touches are parsed from all their lines so far and
    written into their own partitions, so it doesn't matter how lines are spread
    over landed files and batches, and a replayed batch changes nothing. The lines of a file
    share ``received_at``, by which the log's Parquet statistics skip older batches.
    """
    log = f"{target.rstrip('/')}_lines"

    def load(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where(F.col("file_name").startswith(feeds.feedparse.KINDS["orders"]["prefix"])), log, batch_id)
        lines = read_log(spark, log, schemas.FEED_LINES, before=batch_id + 1)
        new = lines.where(F.col("batch_id") == batch_id)
        since = new.agg(F.min("received_at")).first()[0]
        if since is not None:
            lines = lines.where(F.col("received_at") >= F.lit(since)).join(new.select("file_name").distinct(), "file_name", "left_semi")
            feeds.load_feed(lines.drop("batch_id"), "orders", target, quarantine, skip_loaded=False)

    lines = read_landing(spark, source, schemas.FEED_LINES, batch_bytes)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    run_available(writer)
    return feeds.read_loaded(spark, target, "orders")


# --- stage counts -----------------------------------------------------------------

_STAGE_COUNT_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType()), T.StructField("orders", T.LongType())]
)


def reached_stages(status: F.Column) -> F.Column:
    """Funnel stages a version with this status proves, after the delivered back-fill.

    Every version with a status proves 'created'; a delivered version proves
    every stage; any other status proves only itself. An order is at a stage
    when any of its versions proves it, so each stage count is a distinct
    count of orders over (order, stage) pairs.
    """
    delivered = status == "delivered"
    proofs = [F.when(status.isNotNull(), F.lit("created"))]
    proofs += [F.when((status == s) | delivered, F.lit(s)) for s in STAGES[1:]]
    return F.filter(F.array(*proofs), lambda x: x.isNotNull())


def stream_stage_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Running funnel stage counts over distinct business orders; return the current row.

    Built from two built-in stateful steps: streaming deduplication of
    (order, stage) pairs, then a count per stage. State holds one entry per
    order and stage reached, so each batch costs what it adds, and a late
    version raises only the counts it proves. Each batch writes the stages
    whose counts changed.
    """
    stream = read_landing(spark, source, schemas.ORDER_VERSIONS, batch_bytes)
    pairs = stream.select("external_id", F.explode(reached_stages(F.col("status"))).alias("stage"))
    counts = (
        pairs.dropDuplicates(["external_id", "stage"])
        .groupBy("stage")
        .agg(F.count("*").cast("bigint").alias("orders"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, target, batch_id))
    )
    run_available(writer)
    current = latest_per_key(read_log(spark, target, _STAGE_COUNT_SCHEMA), ["stage"])
    return current.agg(
        *[
            F.coalesce(F.max(F.when(F.col("stage") == s, F.col("orders"))), F.lit(0)).cast("bigint").alias(s)
            for s in STAGES
        ]
    )


# --- sales summary --------------------------------------------------------------

_SUMMARY_KEYS = ["channel", "seller"]
_MEASURES = ["revenue_sum", "cost_sum", "margin_sum", "items_count", "orders_count"]
_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("revenue_sum", T.DecimalType(28, 2)),
        T.StructField("cost_sum", T.DecimalType(28, 2)),
        T.StructField("margin_sum", T.DecimalType(28, 2)),
        T.StructField("items_count", T.LongType()),
        T.StructField("orders_count", T.LongType()),
    ]
)
_BEST_LOG = T.StructType(
    [schemas.ORDER_VERSIONS[c] for c in ("external_id", "id", "channel", "seller_id", "updated_at", "delivered_at")]
)


def best_changes(versions: DataFrame) -> DataFrame:
    """Orders whose best version changes in a micro-batch: ``new`` and ``old`` versions, ``old`` NULL for a new order.

    The state keeps the versions given for each order with the time of the micro-batch that
    read them, so the best one before this micro-batch is known without looking up earlier results.
    """
    version = F.struct(
        F.col("delivered_at").isNotNull().alias("delivered"),
        F.coalesce("delivered_at", "updated_at").alias("at"),
        (-F.col("id")).alias("neg_id"),
        "id",
        "channel",
        "seller_id",
    )
    # Within a streaming query, the current time is that of the micro-batch, also when it is replayed.
    reads = versions.select("external_id", version.alias("version"), F.current_timestamp().alias("read_at"))
    orders = reads.groupBy("external_id").agg(F.collect_list(F.struct("version", "read_at")).alias("reads"))
    orders = orders.withColumn("now", F.current_timestamp())
    before = F.filter("reads", lambda r: r["read_at"] != F.col("now"))
    changes = orders.select(F.array_max("reads.version").alias("new"), F.array_max(before["version"]).alias("old"))
    return changes.where(~F.col("new").eqNullSafe(F.col("old")))


def _contribution(changes: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """What changes of best versions add to the summary: lines of new versions count, those of old ones are taken off."""
    new = changes.select("new.*").withColumn("sign", F.lit(1))
    old = changes.where(F.col("old").isNotNull()).select("old.*").withColumn("sign", F.lit(-1))
    versions = new.unionByName(old).select("sign", "id", "channel", "seller_id")
    named = export.join_sellers(versions, sellers).where(F.col("channel").isNotNull() & F.col("seller").isNotNull())
    rows = export.join_items(named, items).withColumn("margin", line_margin())
    orders = rows.groupBy(*_SUMMARY_KEYS, "id", "sign").agg(
        money_sum("revenue").alias("revenue_sum"),
        money_sum("cost").alias("cost_sum"),
        money_sum("margin").alias("margin_sum"),
        F.count("sku").alias("items_count"),
        F.lit(1).cast("bigint").alias("orders_count"),
    )
    return orders.select(*_SUMMARY_KEYS, *[F.when(F.col("sign") > 0, F.col(m)).otherwise(-F.col(m)).alias(m) for m in _MEASURES])


def _latest_batch_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    done = []
    for name in storage.child_names(spark, path):
        if name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            if n < batch_id:
                done.append(n)
    return max(done) if done else None


def stream_sales_summary(
    spark: SparkSession,
    source: str,
    items: DataFrame,
    sellers: DataFrame,
    target: str,
    checkpoint: str,
    days: int = DEFAULT_DAYS,
    as_of: datetime | str = DEFAULT_AS_OF,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sales summary kept current as versions stream in; return the current summary.

    A first stream logs the best in-period version of each order per micro-batch, so that an order with very many
    versions is small in all that follows. A second one reads this log and keeps these
    versions in its state (``best_changes``). Each of its batches adds the lines of new best versions
    and retracts those of superseded ones: every measure is additive per best
    version (each contributes one distinct order id to its group). A batch
    reads only the previous batch's summary, so its cost follows its changes
    and the number of groups, not the history.
    """
    log = f"{target.rstrip('/')}_best"
    landed = export.within_days(read_landing(spark, source, schemas.ORDER_VERSIONS, batch_bytes), days, as_of)
    writer = landed.select(*_BEST_LOG.names).writeStream.option("checkpointLocation", f"{checkpoint}/versions")
    run_available(writer.foreachBatch(lambda df, batch_id: write_batch(export.dedup_orders(df), log, batch_id)))
    if not storage.exists(spark, log):
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    changes = best_changes(read_landing(spark, log, _BEST_LOG, batch_bytes))

    def update(changes_df: DataFrame, batch_id: int) -> None:
        # The batch feeds several branches; materialise it once so the stateful
        # step runs once per batch instead of once per branch.
        batch = changes_df.persist(StorageLevel.MEMORY_AND_DISK)
        batch.count()
        try:
            _apply_changes(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply_changes(batch: DataFrame, batch_id: int) -> None:
        delta = _contribution(batch, items, sellers)
        previous = _latest_batch_before(spark, target, batch_id)
        if previous is not None:
            prev = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{target}/batch_id={previous}")
            delta = delta.unionByName(prev)
        summary = (
            delta.groupBy(*_SUMMARY_KEYS)
            .agg(*[F.sum(m).alias(m) for m in _MEASURES])
            .where(F.col("orders_count") > 0)
        )
        typed = summary.select(*[F.col(f.name).cast(f.dataType) for f in _SUMMARY_SCHEMA.fields])
        write_batch(typed, target, batch_id)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/orders")
    run_available(writer.foreachBatch(update))
    latest = _latest_batch_before(spark, target, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{target}/batch_id={latest}")


# --- item checks ----------------------------------------------------------------


def stream_item_checks(
    spark: SparkSession, source: str, target: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Running counts of lines with qty <= 0 and with a negative margin; return the two rows."""
    items = read_landing(spark, source, schemas.ORDER_ITEMS, batch_bytes)
    counts = items.agg(
        F.count_if(F.col("qty") <= 0).alias("qty_le_0"),
        F.count_if((F.col("revenue") - F.col("cost")) < 0).alias("margin_lt_0"),
    )
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("qty_le_0").alias("check"), F.col("qty_le_0").cast("bigint").alias("issues")),
                F.struct(F.lit("margin_lt_0").alias("check"), F.col("margin_lt_0").cast("bigint").alias("issues")),
            )
        )
    )
    writer = (
        rows.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, target, batch_id))
    )
    run_available(writer)
    schema = T.StructType([T.StructField("check", T.StringType()), T.StructField("issues", T.LongType())])
    return latest_per_key(read_log(spark, target, schema), ["check"])


# --- enrichment join ------------------------------------------------------------

_ENRICH_VERSION = T.StructType([schemas.ORDER_VERSIONS[c] for c in ("id", "external_id", "channel", "seller_id", "status")])
_ENRICHED = T.StructType(
    [schemas.ORDER_ITEMS["order_id"], *_ENRICH_VERSION.fields[1:], *schemas.ORDER_ITEMS.fields[1:]]
)


def stream_items_enrich(
    spark: SparkSession,
    items_source: str,
    versions_source: str,
    target: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Inner join of streaming lines to streaming versions on order_id = id; return the joined rows.

    Either side may arrive first, so both are kept in logs, not in the memory of executors. Each
    micro-batch adds its rows to the logs, then joins its lines to all versions so far and its versions
    to the lines of earlier batches, so each pair is joined once. Only order ids within the range of the new rows
    are read from earlier batches: ids increase with arrival, so Parquet statistics skip most of them.
    """
    lines_log, versions_log = f"{target.rstrip('/')}_lines", f"{target.rstrip('/')}_versions"
    lines = read_landing(spark, items_source, schemas.ORDER_ITEMS, batch_bytes).withColumn("_is_line", F.lit(True))
    versions = read_landing(spark, versions_source, schemas.ORDER_VERSIONS, batch_bytes)
    versions = versions.select(*_ENRICH_VERSION.names).withColumn("_is_line", F.lit(False))

    def within(log: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
        ends = other.agg(F.min(other_key).alias("lo"), F.max(other_key).alias("hi")).first()
        return log.where(F.col(key).between(F.lit(ends["lo"]), F.lit(ends["hi"])))

    def joined(lines: DataFrame, versions: DataFrame) -> DataFrame:
        # A version has several lines, so the versions make the smaller hash table; lines are not sorted.
        return lines.join(versions.hint("shuffle_hash"), F.col("order_id") == F.col("id")).select(*_ENRICHED.names)

    def update(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where("_is_line").select(*schemas.ORDER_ITEMS.names), lines_log, batch_id)
        write_batch(df.where("not _is_line").select(*_ENRICH_VERSION.names), versions_log, batch_id)
        all_lines = read_log(spark, lines_log, schemas.ORDER_ITEMS, before=batch_id + 1)
        all_versions = read_log(spark, versions_log, _ENRICH_VERSION, before=batch_id + 1).drop("batch_id")
        new_lines = all_lines.where(F.col("batch_id") == batch_id)
        new_versions = read_log(spark, versions_log, _ENRICH_VERSION).where(F.col("batch_id") == batch_id)
        rows = joined(new_lines, within(all_versions, "id", new_lines, "order_id"))
        if batch_id > 0:
            earlier = all_lines.where(F.col("batch_id") < batch_id)
            rows = rows.unionByName(joined(within(earlier, "order_id", new_versions, "id"), new_versions))
        write_batch(rows, target, batch_id)

    both = lines.unionByName(versions, allowMissingColumns=True)
    run_available(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update))
    return read_log(spark, target, _ENRICHED).drop("batch_id")


# --- hourly updates -------------------------------------------------------------


def stream_hourly_updates(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "24 hours",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Order-version updates per hour of updated_at, dropping versions later than the watermark.

    A version whose updated_at is more than ``lateness`` behind the latest
    updated_at seen is dropped; each hour is emitted once, when the watermark
    passes its end (append mode into an exactly-once Parquet file sink).
    """
    versions = read_landing(spark, source, schemas.ORDER_VERSIONS, batch_bytes)
    hourly = (
        versions.withColumn("_ts", ntz_to_instant(F.col("updated_at")))
        .withWatermark("_ts", lateness)
        .groupBy(F.window("_ts", "1 hour"))
        .agg(F.count("*").alias("updates"))
        .select(
            instant_to_ntz(F.col("window.start")).alias("hour_start"),
            instant_to_ntz(F.col("window.end")).alias("hour_end"),
            "updates",
        )
    )
    writer = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.parquet(target)


# --- bursts of updates --------------------------------------------------------------

_SLOTS = T.StructType(
    [
        T.StructField("seller_id", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("versions", T.LongType()),
    ]
)


def joined_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Bursts from slots of time: a slot that begins at most ``gap_minutes`` after the one before it goes on with its burst."""
    order = Window.partitionBy("seller_id").orderBy("slot")
    before = F.lag("ended_at").over(order)
    opens = before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("started_at")) > gap_minutes * 60_000_000)
    numbered = slots.withColumn("_opens", opens.cast("int")).withColumn("_burst", F.sum("_opens").over(order))
    burst = numbered.groupBy("seller_id", "_burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("versions").alias("versions")
    )
    return burst.drop("_burst")


def stream_seller_bursts(
    spark: SparkSession, source: str, target: str, checkpoint: str, gap_minutes: int = 10, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Bursts of order versions per seller, each version at most ``gap_minutes`` after the one before; return the table of bursts.

    Time is cut into slots as long as the gap, so the versions of a seller within one slot always
    belong together. The stream keeps the first and last time and the number of versions of each
    slot, whatever order they arrive in, and logs the slots that a micro-batch changes. At the end of a
    run, slots are joined to bursts, and these replace the table at ``target``. A seller has as many slots as
    there is time, not as many as versions, so one with very many versions is no burden to a task.
    A version that arrives again counts once; those without a seller are left out.
    """
    log = f"{target.rstrip('/')}_slots"
    versions = read_landing(spark, source, schemas.ORDER_VERSIONS, batch_bytes).where(F.col("seller_id").isNotNull()).dropDuplicates(["id"])
    since = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01"), F.col("updated_at"))
    slots = versions.groupBy("seller_id", F.floor(since / (gap_minutes * 60_000_000)).alias("slot")).agg(
        F.min("updated_at").alias("started_at"), F.max("updated_at").alias("ended_at"), F.count("*").alias("versions")
    )
    writer = slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(lambda df, batch_id: write_batch(df, log, batch_id)))
    return storage.refresh(joined_bursts(latest_per_key(read_log(spark, log, _SLOTS), ["seller_id", "slot"]), gap_minutes), target)
