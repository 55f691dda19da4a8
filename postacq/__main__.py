"""Command line: run the whole analysis or one named job.

    python -m postacq run  TABLES_FOLDER EXPORT_FOLDER
    python -m postacq job  NAME TABLES_FOLDER OUTPUT_FOLDER [--format csv|parquet]
    python -m postacq list

``run`` writes the nine CSV exports; ``job`` writes one job's result.  The
master and other Spark settings come from ``spark-submit`` or the
environment as usual; ``--master`` overrides them for a local run.
"""

from __future__ import annotations

import argparse
import inspect

from postacq.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postacq", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="the nine exports of the whole analysis")
    run.add_argument("tables")
    run.add_argument("exports")
    job = sub.add_parser("job", help="one named job")
    job.add_argument("name", choices=job_names())
    job.add_argument("tables")
    job.add_argument("output")
    job.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    sub.add_parser("list", help="names of the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return

    from postacq.session import build_session

    spark = build_session(args.master)
    if args.command == "run":
        from postacq.plans.run import run_analysis

        run_analysis(spark, args.tables, args.exports).show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)


if __name__ == "__main__":
    main()
