"""Where jobs keep the tables they write, and how they publish them.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. There are two kinds of written tables.

Stored tables that are refreshed while others read them (:func:`refresh`, :func:`latest`) keep each copy in a
numbered folder of its own, which is never moved or changed. Readers take the newest finished copy, and a reader that opened an
older one goes on reading that. A copy counts from the moment Spark marks it finished, so a stopped run changes nothing.

Report datasets (:func:`publish`) are plain folders that any tool can read by their path. A new copy is written whole beside the
dataset and then takes its name. The copy it replaces moves to the hidden folder ``_replaced``, so a dataset should
not be replaced while someone reads it.

Removing old copies is left to whoever runs the storage, as the library removes nothing that an earlier run has written.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder when the context has no folder yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{work_root(spark)}/ledgerline/checkpoints"
    sc.setCheckpointDir(path)
    return path


def fingerprint(*parts) -> str:
    """Short stable hash of job parameters, used to name and tag outputs."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *params) -> str:
    """Folder of one job for one set of parameters, under the shared folder."""
    return f"{work_root(spark)}/ledgerline/{job}/{fingerprint(*params)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def input_identity(*tables: DataFrame) -> str:
    """Hash of the files behind ``tables``: their paths, sizes and times of change.

    Spark gathers these facts in tasks, from the scan's own columns about its files, so neither the list of
    files nor a call for each reaches the driver. A table that isn't read from files has a new identity each time.
    """
    parts = []
    for df in tables:
        try:
            files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        except AnalysisException:
            parts.append(uuid.uuid4().hex)
            continue
        parts.append(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())
    return fingerprint(*parts)


def published(spark: SparkSession, root: str, tag: str | None = None) -> bool:
    """Whether ``root`` holds a complete table (written with the given tag, if any)."""
    return exists(spark, f"{root}/_SUCCESS") and (tag is None or exists(spark, f"{root}/_tag-{tag}"))


def publish(df: DataFrame, root: str, tag: str | None = None, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the whole content of the table at ``root`` and return ``root``."""
    spark = df.sparkSession
    parent, _, name = root.rstrip("/").rpartition("/")
    staged = f"{parent}/_staged/{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).save(staged)
    fs, new = _fs(spark, staged)
    if tag:
        fs.create(_fs(spark, f"{staged}/_tag-{tag}")[1]).close()
    target = _fs(spark, root)[1]
    if fs.exists(target):
        _, replaced = _fs(spark, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
        fs.mkdirs(replaced.getParent())
        if not fs.rename(target, replaced):
            raise OSError(f"{root} could not be replaced")
    if not fs.rename(new, target):
        raise OSError(f"{staged} could not be moved to {root}")
    return root


def publish_counted(df: DataFrame, root: str, tag: str | None = None) -> tuple[str, int]:
    """Publish ``df`` as Parquet and return its path and the rows written.

    The row count is an observed metric of the write job itself, so no
    second job reads the data back to count it.
    """
    obs = Observation()
    path = publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, tag=tag)
    return path, int(obs.get["rows"])


def read_published(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a published table."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(root)


def _copies(spark: SparkSession, root: str) -> list[str]:
    """Finished copies of the table at ``root``, oldest first."""
    return [name for name in sorted(child_names(spark, root)) if exists(spark, f"{root}/{name}/_SUCCESS")]


def latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The newest finished copy of the table at ``root``; later refreshes don't disturb it."""
    copies = _copies(spark, root)
    if not copies:
        raise FileNotFoundError(f"no finished table at {root}")
    return read_published(spark, f"{root}/{copies[-1]}", schema)


def refresh(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new whole content of the table at ``root`` and return it as written.

    ``df`` may itself read the table. Of two refreshes at the same time, all readers see the same one win.
    """
    spark = df.sparkSession
    number = max((int(name.split("-")[0]) for name in _copies(spark, root)), default=0) + 1
    copy = f"{root}/{number:012d}-{uuid.uuid4().hex}"
    df.write.parquet(copy)
    return read_published(spark, copy, df.schema)
