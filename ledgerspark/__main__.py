"""Command line: run a ledger job over a tables folder.

    python -m ledgerspark list
    python -m ledgerspark run JOB --tables DIR [--out DIR] [--show N]
                             [--tenant T] [--stamp 'YYYY-MM-DD HH:MM:SS[.ffffff]']
                             [--master URL]

With ``--out`` the result is written as the next committed version of the
Parquet table at that folder (see ``ledgerspark.sources.versioned``): readers
always see exactly one complete run, and a rerun replaces the previous run's
output without anything being deleted.  Without ``--out`` the first rows are
printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

JOB_MODULES = ["ledgerspark.jobs.bank", "ledgerspark.jobs.settlements",
               "ledgerspark.jobs.thin_cap"]
STREAMING = {"bank_postings_stream": "ledgerspark.streaming.postings",
             "settlement_records_stream": "ledgerspark.streaming.settlements"}


def jobs() -> dict:
    out = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            # jobs that need more than a folder, such as an earlier import, are called from Python
            if fn.__module__ == name and not fname.startswith("_") and [p.name for p in params[:2]] == ["spark", "folder"] \
                    and all(p.default is not p.empty for p in params[2:]):
                out[fname] = fn
    for fname, modname in STREAMING.items():
        out[fname] = getattr(importlib.import_module(modname), fname)
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerspark")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--tenant", type=int)
    run.add_argument("--stamp")
    run.add_argument("--master", help="by default the one given to spark-submit, else local[*]")
    args = parser.parse_args(argv)

    catalogue = jobs()
    if args.cmd == "list":
        for name, fn in sorted(catalogue.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from ledgerspark.session import build_session
    from ledgerspark.sources.versioned import VersionedTable
    spark = build_session(args.master, f"ledgerspark {args.job}")
    fn = catalogue[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.tenant is not None and "tenant_id" in params:
        kwargs["tenant_id"] = args.tenant
    if args.stamp:
        stamp = dt.datetime.fromisoformat(args.stamp)
        for key in ("create_date", "at"):
            if key in params:
                kwargs[key] = stamp
    df = fn(spark, args.tables, **kwargs)
    if args.out:
        version = VersionedTable(spark, args.out).commit(df)
        print(f"wrote {args.out} version {version}")
    else:
        df.show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
