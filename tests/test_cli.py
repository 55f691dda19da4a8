"""The command line lists the jobs and writes one job's result."""

from postacq.__main__ import job_names, main
from postacq.plans import jobs
from support import data_dir


def test_list_names_every_job(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == job_names() and "ebitda_variance" in printed


def test_job_writes_its_result(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "master")
    main(["job", "deal_master", folder, out, "--format", "csv"])
    written = spark.read.option("header", True).csv(out)
    assert written.count() == jobs.deal_master(spark, folder).count()
    assert written.columns == jobs.deal_master(spark, folder).columns
