"""Exports change all at once: a run that stops anywhere leaves the previous
set published, and a rerun publishes all exports anew, in order."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from postacq.plans import exporting, jobs
from postacq.plans import run as R
from postacq.sources import exports as E
from support import data_dir, first_difference, same_rows, spark_rows


def published(spark, folder, name):
    """Header and rows of an export, part by part in the order of their names."""
    header, rows = None, []
    for path in sorted(glob.glob(os.path.join(E.export_path(spark, folder, name), "part-*"))):
        with open(path, newline="", encoding="utf-8") as file:
            header, *more = csv.reader(file, escapechar="\\")
            rows += more
    return header, rows


def test_run_is_restartable(spark, tmp_path, monkeypatch):
    folder, out = data_dir("sf0.001"), str(tmp_path / "exports")
    first = {r["export"]: r["rows"] for r in R.run_analysis(spark, folder, out).collect()}
    assert list(first) == R.EXPORTS
    before = {name: published(spark, out, name) for name in R.EXPORTS}
    assert {name: len(rows) for name, (_, rows) in before.items()} == first
    assert first["importance_ebitda_diff"] == first["importance_ebitda_cagr"] == 7

    again = {r["export"]: r["rows"] for r in R.run_analysis(spark, folder, out).collect()}
    assert again == first and {f for f in os.listdir(out) if f[0] != "."} == {"a", "b", "current.json"}
    assert {n: sorted(r) for n, (_, r) in before.items()} == {n: sorted(published(spark, out, n)[1]) for n in R.EXPORTS}


@pytest.mark.parametrize("stop", ["write_csv", "_replace"])
def test_a_stop_leaves_the_previous_set(spark, tmp_path, monkeypatch, stop):
    out = str(tmp_path / "exports")
    old, new = ({name: spark.range(n).select(F.col("id").alias(name)) for name in "xyz"} for n in (3, 5))
    assert E.publish(spark, old, out) == {"x": 3, "y": 3, "z": 3}
    real, calls = getattr(E, stop), []

    def stopping(*args):
        calls.append(args)
        if len(calls) == (2 if stop == "write_csv" else 1):
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(E, stop, stopping)
    with pytest.raises(KeyboardInterrupt):
        E.publish(spark, new, out)
    assert [len(published(spark, out, name)[1]) for name in "xyz"] == [3, 3, 3]
    assert not glob.glob(f"{out}/b/*/part-*")
    monkeypatch.setattr(E, stop, real)
    E.publish(spark, new, out)
    assert [len(published(spark, out, name)[1]) for name in "xyz"] == [5, 5, 5]


def test_parts_keep_the_order_and_empty_exports_have_no_rows(spark, tmp_path):
    out = str(tmp_path / "exports")
    rows = spark.range(5000).withColumn("k", F.xxhash64("id")).repartitionByRange(6, "k").sortWithinPartitions("k")
    assert E.publish(spark, {"rows": rows, "none": spark.range(0)}, out) == {"rows": 5000, "none": 0}
    keys = [int(r[1]) for r in published(spark, out, "rows")[1]]
    assert len(glob.glob(E.export_path(spark, out, "rows") + "/part-*")) == 6 and keys == sorted(keys)
    with pytest.raises(FileNotFoundError):
        E.export_path(spark, out, "other")


EXPORTED = {"acquisition_date_audit": ["acquisition_dates"], "scorecards": list(R.SCORECARD_EXPORTS),
            "ebitda_variance": ["ebitda_variance"], "growth_features": ["growth_features"],
            "correlation_inputs": ["correlation_inputs"], "driver_importance": list(R.IMPORTANCE_EXPORTS)}


@pytest.mark.parametrize("job", EXPORTED)
def test_jobs_export_what_they_return(spark, job):
    folder = data_dir("odd")
    result = getattr(exporting, job)(spark, folder)
    got, want = spark_rows(result), spark_rows(getattr(jobs, job)(spark, folder))
    assert same_rows(got, want), first_difference(got, want)
    files = [published(spark, exporting.export_folder(spark, folder, job), name) for name in EXPORTED[job]]
    if job == "scorecards":
        assert [5 * len(rows) for _, rows in files] == [len(want)] * 3
        actual = sorted(float(v) for _, rows in files[:1] for r in rows for v in r[3:] if v)
        assert actual == sorted(r["actual_ebitda"] for r in result.collect() if r["actual_ebitda"] is not None)
    elif job == "driver_importance":
        assert [(h, len(rows)) for h, rows in files] == [(["term", "coefficient"], 7)] * 2
    else:
        (header, rows), = files
        assert header == result.columns and len(rows) == len(want)
        if job == "ebitda_variance":
            order = [(int(r[1]), int(r[2])) for r in rows]
            assert order == sorted(order)
