"""Sets of CSV exports that change all at once.

An export folder holds up to two sets, in ``a`` and ``b``, and a small file,
``current.json``, that names the one to read.  A run writes each of its exports
once, into the other set, and then replaces that file in one step.  Until then
readers find the previous set whole, wherever a run may stop; the run after it
writes over what was left.  One run at a time may write to a folder.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postacq.sources.csv import write_csv

CURRENT = "current.json"


def _hadoop(spark: SparkSession, path: str):
    """A path, its file system's context and the JVM's Hadoop classes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    return target, hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def manifest(spark: SparkSession, folder: str) -> dict | None:
    """``set`` and ``rows`` (by export) of the published set, if there is one."""
    path, files, _ = _hadoop(spark, f"{folder}/{CURRENT}")
    # Not every path is absolute until its file system has seen it.
    if not files.util().exists(path):
        return None
    return json.loads("\n".join(r["value"] for r in spark.read.text(path.toString()).collect()))


def export_path(spark: SparkSession, folder: str, name: str) -> str:
    """The folder of one published export's CSV parts."""
    published = manifest(spark, folder)
    if not published or name not in published["rows"]:
        raise FileNotFoundError(f"{folder} has no published export {name}")
    return f"{folder}/{published['set']}/{name}"


def publish(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write every frame as headered CSV, then make them the set to read.

    Parts are numbered in the frame's order.  Returns the rows written to each
    export.  If one fails, what this run wrote is removed and the previous set
    stays published.
    """
    published = manifest(spark, folder)
    target = "b" if published and published["set"] == "a" else "a"
    rows: dict[str, int] = {}
    begun = []
    try:
        for name, frame in frames.items():
            begun.append(f"{folder}/{target}/{name}")
            counted = Observation()
            write_csv(frame.observe(counted, F.count(F.lit(1)).alias("rows")), begun[-1])
            rows[name] = counted.get.get("rows", 0)
        _replace(spark, f"{folder}/{CURRENT}", json.dumps({"set": target, "rows": rows}))
    except (Exception, KeyboardInterrupt):
        for path in begun:
            _remove_own(spark, path)
        raise
    return rows


def _replace(spark: SparkSession, path: str, text: str) -> None:
    """Put a file in place of another in one step."""
    target, files, hadoop = _hadoop(spark, path)
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(draft, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    kind = hadoop.Options.Rename
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    files.rename(draft, target, how)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    target, files, _ = _hadoop(spark, path)
    try:
        files.delete(target, True)
    except Py4JJavaError:
        pass  # it was not begun
