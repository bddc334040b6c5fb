"""Versioned core and derived tables in the cluster's shared folder.

A replaced table is a new version directory; readers take the newest complete
version. Nothing is deleted, so a reader never sees a half-replaced table and
a task retry or a restarted run cannot remove data another job is reading.
Old versions are left for the operator's retention policy.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger("parcelworks")
# Microsecond timestamps with offset, so JSON versions keep full precision.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, a bare path being one of the cluster's default store."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return f"file://{uri.getPath()}" if uri.getScheme() == "file" else uri.toString()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it (tests,
    a laptop) gets a new scratch folder; a cluster session must set it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    scratch = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Core and derived tables of one warehouse root, replaced by versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_folder(spark)}/parcelworks/warehouse").rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(
        self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it read back.

        JSON versions are written with explicit nulls and read back with the
        frame's own schema, so no type is re-inferred.
        """
        path = f"{self.location(name)}/version={new_run_id()}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        reader = self.spark.read.format(fmt)
        if fmt in ("json", "text"):
            reader = reader.schema(df.schema).option("timestampFormat", JSON_TIMESTAMP)
        return reader.load(path)

    def versions(self, name: str) -> list[str]:
        fs, p = _fs(self.spark, self.location(name))
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if child.getName().startswith("version=") and fs.exists(child.suffix("/_SUCCESS")):
                done.append(child.toString())
        return sorted(done)

    def latest_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def write_report(self, name: str, counts: dict) -> dict:
        """Record a job's counters next to its table (one row per counter) and log them."""
        log.info("%s: %s", name, json.dumps(counts, default=str))
        row = {k: (int(v) if v is not None else None) for k, v in counts.items()}
        schema = T.StructType([T.StructField("measure", T.StringType()), T.StructField("count", T.LongType())])
        self.replace(f"{name}__report", self.spark.createDataFrame(list(row.items()), schema), fmt="json")
        return row


def run_store(spark: SparkSession, run_id: str | None = None) -> TableStore:
    """A table store of its own for one run of a job."""
    root = f"{shared_folder(spark)}/parcelworks/runs/{run_id or new_run_id()}"
    return TableStore(spark, root)
