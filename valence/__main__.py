"""Command line: run one job over a folder of tables.

    python -m valence english_polarity_windows /data/polarity --out /data/out/windows
    python -m valence --list

Without ``--out`` the first rows are printed. Jobs are the ``(spark,
tables_dir)`` functions of ``valence.plans``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from valence.plans import corpus_jobs, model_jobs, sketch_jobs, status_jobs, stream_jobs, tone_jobs, tuning_jobs, vector_jobs

_MODULES = (status_jobs, corpus_jobs, vector_jobs, sketch_jobs, stream_jobs, model_jobs, tuning_jobs, tone_jobs)


def available_jobs() -> dict:
    """Public functions of the plan modules taking (spark, tables_dir) and returning a DataFrame."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            if params[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m valence", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("job and tables_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    from valence.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
