"""Writing results: CSV text built with Spark expressions, and named report datasets.

CSV datasets may have any number of part files, each with the header, in the order of the
rows written, so every reader that skips headers gets all rows. No row passes
through the driver or a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import storage


def csv_value(c: Column, dtype: T.DataType) -> Column:
    """One CSV field: NULL and '' empty, ISO timestamps, quoted only when needed."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text), F.lit(""))


# Empty fields stand for NULL and for the empty string; quotes inside quotes are doubled.
_CSV = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, root: str, tag: str | None = None) -> str:
    """Publish ``df`` as CSV text in its own order; return the path."""
    return storage.publish(df, root, tag=tag, fmt="csv", **_CSV)


def read_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of a CSV dataset, line breaks inside fields included."""
    return spark.read.schema(schema).options(**_CSV, multiLine="true").csv(root)


def csv_lines(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """CSV text of ``df``, a row for each record: the header first, then the records by ``order_by``."""
    fields = [csv_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    keys = [F.col(k).alias(f"_s{i}") for i, k in enumerate(order_by)]
    data = df.select(F.lit(1).alias("_part"), *keys, F.concat_ws(",", *fields).alias("line"))
    header = df.sparkSession.range(1).select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(df.schema[k].dataType).alias(f"_s{i}") for i, k in enumerate(order_by)],
        F.lit(",".join(df.columns)).alias("line"),
    )
    return header.unionByName(data).orderBy("_part", *[f"_s{i}" for i in range(len(keys))]).select("line")


def publish_report(
    spark: SparkSession,
    datasets: Mapping[tuple[str, str], DataFrame],
    out: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write each (section, dataset) table under ``<out>/<section>/<dataset>``; return the manifest.

    The manifest has section, dataset, path ('<section>/<dataset>') and
    row_count, the rows read back from what was written.
    """
    rows = []
    for (section, name), df in datasets.items():
        root = f"{out}/{section}/{name}"
        if fmt == "csv":
            n = read_csv(spark, write_csv(df, root), df.schema).count()
        else:
            n = storage.read_published(spark, storage.publish(df, root)).count()
        rows.append((section, name, f"{section}/{name}", n))
    return spark.createDataFrame(rows, "section string, dataset string, path string, row_count bigint")
