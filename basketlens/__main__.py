"""Command line: ``python -m basketlens {list,run,refresh}``."""

from __future__ import annotations

import argparse
import inspect

from basketlens import jobs
from basketlens.session import build_session


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        signature = inspect.signature(fn)
        params = list(signature.parameters)
        free = all(signature.parameters[p].default is not inspect.Parameter.empty for p in params[2:])
        runs_alone = params[:2] == ["spark", "raw_dir"] and free and signature.return_annotation == "DataFrame"
        if fn.__module__ == jobs.__name__ and runs_alone and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("job", choices=_job_names())
    refresh = sub.add_parser("refresh", help="build stage and result tables")
    for p in (run, refresh):
        p.add_argument("--raw", required=True, help="folder with <table>.parquet datasets")
        p.add_argument("--warehouse", help="folder for written tables (shared storage on a cluster)")
        p.add_argument("--master", help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_job_names()))
        return
    extra = {"spark.basketlens.warehouse": args.warehouse} if args.warehouse else {}
    spark = build_session(master=args.master, extra_conf=extra)
    if args.command == "refresh":
        jobs.refresh_all_results(spark, args.raw).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.raw).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
