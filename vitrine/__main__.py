"""Command line for the refresh jobs.

    python -m vitrine normalized --records <parquet records> --target <folder>
    python -m vitrine star       --records <parquet records> --target <folder> [--wide]
    python -m vitrine items      --records <parquet records> --target <folder>
    python -m vitrine delivery   --lines <parquet delivery lines> --target <folder>
    python -m vitrine land       --source <root> --target <root> --prefix <key prefix> --parent <folder>

Each job prints its report. Settings such as the master and ``spark.checkpoint.dir``
come from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse

from vitrine.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("normalized", "star", "items"):
        p = sub.add_parser(name)
        p.add_argument("--records", required=True)
        p.add_argument("--target", required=True)
        if name == "star":
            p.add_argument("--wide", action="store_true")
        if name == "normalized":
            p.add_argument("--on-violation", choices=["quarantine", "fail"], default="quarantine")
    p = sub.add_parser("delivery")
    p.add_argument("--lines", required=True)
    p.add_argument("--target", required=True)
    p = sub.add_parser("land")
    for opt in ("--source", "--target", "--prefix", "--parent"):
        p.add_argument(opt, required=True)
    p.add_argument("--exclude", default="index.txt")
    p.add_argument("--target-prefix", default="metadata")
    args = parser.parse_args(argv)

    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"vitrine-{args.job}", conf=conf)
    if args.job in ("normalized", "star", "items"):
        from vitrine.models.indexed import read_snapshot
        records = read_snapshot(spark, args.records)
        if args.job == "normalized":
            from vitrine.plans.normalized import refresh_normalized
            report = refresh_normalized(spark, records, args.target, args.on_violation)
        elif args.job == "star":
            from vitrine.plans.star import refresh_star, refresh_star_wide
            report = (refresh_star_wide if args.wide else refresh_star)(spark, records, args.target)
        else:
            from vitrine.plans.items import refresh_items
            report = refresh_items(spark, records, args.target)
    elif args.job == "delivery":
        from vitrine.plans.delivery import refresh_from_delivery
        report = refresh_from_delivery(spark, spark.read.parquet(args.lines), args.target)
    else:
        from vitrine.plans.landing import run_landing
        report = run_landing(spark, args.source, args.target, args.prefix, args.parent,
                             args.exclude, args.target_prefix)
    report.show(100, truncate=False)


if __name__ == "__main__":
    main()
