"""Run one job from the command line.

    python -m tracelake list
    python -m tracelake run master.merge_master_all_stages /data/traceability --show 20
    python -m tracelake run loads.load_defect_central /data/traceability --out /data/out/defect

A job is ``<module>.<function>`` of ``tracelake.jobs``; it reads the tables of
the given folder.  ``--out`` writes the result as Parquet, ``--show`` prints
rows; with neither, the row count is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tracelake.session import build_session

MODULES = ("master", "loads", "pcc", "streams", "audits", "identifiers", "lookups", "history")


def jobs() -> dict[str, object]:
    """Every public ``(spark, folder)`` job, by ``module.function``."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"tracelake.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) in ("DataFrame", "<class 'pyspark.sql.dataframe.DataFrame'>")
            if (
                fn.__module__ == module.__name__
                and not fname.startswith("_")
                and list(sig.parameters)[:2] == ["spark", "folder"]
                and returns_frame
            ):
                found[f"{name}.{fname}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracelake", description="Run a traceability job on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.function, for example loads.load_defect_central")
    run.add_argument("folder", help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result to this Parquet folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master URL (default: the session's)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(args.master) if args.master else build_session()
    df = jobs()[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
