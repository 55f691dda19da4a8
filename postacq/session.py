"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library is written for: adaptive execution
# (runtime join choice, partition coalescing, skew-join splitting), no
# time-zone surprises for dates, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # The monthly panel is ~155 columns wide; above this many fields Spark
    # turns off the vectorised Parquet reader and whole-stage code generation.
    "spark.sql.codegen.maxFields": "512",
}


def build_session(master: str | None = None, app_name: str = "postacq",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the analysis jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the folder every
    executor can reach.  It is read from the session; only when the session
    has none (a local run or a test) is a private temporary folder set as
    the checkpoint directory first.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="postacq-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it
    back: later steps neither repeat its work nor depend on one executor."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a Python package importable in executor Python workers.

    The package is zipped in memory once per session, written into the
    shared folder (through Hadoop's file system API, so any scheme the
    cluster uses works) and added with ``addPyFile``, so tasks that run
    library code (the workbook decoders) find it on every executor.
    """
    import importlib
    import io
    import zipfile

    mod = importlib.import_module(module) if isinstance(module, str) else module
    name = mod.__name__.split(".")[0]
    key = (spark.sparkContext.applicationId, name)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(importlib.import_module(name).__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    path = f"{shared_dir(spark, 'pyfiles')}/{name}.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
