"""Exactly-once result tables for streaming jobs.

A micro-batch's output is written to the partition ``batch_id=<n>`` of a
log table with dynamic partition overwrite. When Spark replays a batch after
a failure, the same partition is overwritten, so nothing is doubled; the
query's checkpoint records which batches are done. Readers take, per key,
the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerline.operators.export import keep_first
from ledgerline.sources import storage


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition of that batch, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All logged rows (with batch_id), optionally only of batches before ``before``."""
    with_batch = StructType(list(schema.fields)).add("batch_id", LongType())
    if not storage.exists(spark, path):
        return spark.createDataFrame([], with_batch)
    df = spark.read.schema(with_batch).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(int(before)))
    return df


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest batch (without batch_id)."""
    return keep_first(log, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def run_available(writer, name: str | None = None) -> None:
    """Run a streaming query over everything available now, then stop."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
