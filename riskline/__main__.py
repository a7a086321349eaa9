"""Run one job from the command line.

    python -m riskline layers.raw_to_gold_features /data/credit --out /data/out/gold
    python -m riskline monitoring.drift_verdict /data/credit --show 20

The job is named as ``<module>.<function>`` under ``riskline.plans`` or
``riskline.streaming``. With ``--out`` the result is written as Parquet (an existing path
is an error); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from riskline.session import build_session


def _resolve(name: str):
    module, _, func = name.rpartition(".")
    for package in ("riskline.plans", "riskline.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), func)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function>, e.g. layers.raw_to_gold_features")
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    job = _resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
