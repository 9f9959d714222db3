"""Command line for scheduled jobs: ``python -m assaylake <job> ...``, or
``spark-submit assaylake/__main__.py <job> ...`` on a cluster.

Each job prints its small report (one row per written table or per check) and exits
non-zero when it fails. Session settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from assaylake.plans import marts, quality, runs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="assaylake", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("full-refresh", help="register a run, stage raw inputs, build marts, record completion")
    r.add_argument("--inputs", required=True, help="folder with binding_lines, protein_documents, in_vivo_measurements, assay_runs")
    r.add_argument("--lake", required=True)
    r.add_argument("--version", default="3.2.0")
    r.add_argument("--commit", default="0000000")

    b = sub.add_parser("build-marts", help="build the three marts of one run from staged tables")
    b.add_argument("--staged", required=True)
    b.add_argument("--lake", required=True)
    b.add_argument("--run-id", type=int, required=True)

    c = sub.add_parser("data-checks", help="run every type, value and key check and append the counts")
    c.add_argument("--staged", required=True)
    c.add_argument("--lake", required=True)

    o = sub.add_parser("record-run-outputs", help="append completion entries for one run")
    o.add_argument("--staged", required=True)
    o.add_argument("--lake", required=True)
    o.add_argument("--run-id", type=int, required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"assaylake-{args.job}").getOrCreate()
    if args.job == "full-refresh":
        report = runs.full_refresh(spark, args.inputs, version=args.version, commit=args.commit, lake=args.lake)
    elif args.job == "build-marts":
        report = marts.build_marts(spark, args.staged, run_id=args.run_id, lake=args.lake)
    elif args.job == "data-checks":
        report = quality.run_data_checks(spark, args.staged, lake=args.lake)
    else:
        report = runs.record_run_outputs(spark, args.staged, run_id=args.run_id, lake=args.lake)
    for row in report.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
