"""Command line: run a job or report over a folder of landed tables.

    python -m fareclock report  DATA_DIR [--out PATH]
    python -m fareclock collect DATA_DIR --topic PATH --quarantine PATH
    python -m fareclock ingest  TOPIC_PATH --table PATH --quarantine PATH [--seed STORE_PATH]
    python -m fareclock stream  TOPIC_FOLDER --table PATH --quarantine PATH --checkpoint PATH [--seed STORE_PATH]
    python -m fareclock query NAME DATA_DIR --out PATH

``report`` prints the recommendation (or writes it with ``--out``); the
others write their outputs where they are told. ``query`` runs any named
query of ``fareclock.plans`` and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from fareclock import schemas
from fareclock.session import build_session

PLAN_MODULES = [
    "fareclock.plans.report", "fareclock.plans.collect", "fareclock.plans.ingest",
    "fareclock.plans.insights", "fareclock.plans.monitoring", "fareclock.plans.sketches",
    "fareclock.plans.learning", "fareclock.plans.network", "fareclock.streaming.jobs",
]


def find_query(name: str):
    """The ``(spark, data_dir)`` function called ``name`` in the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no query named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareclock")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("report")
    p.add_argument("data_dir")
    p.add_argument("--out")
    p = sub.add_parser("collect")
    p.add_argument("data_dir")
    p.add_argument("--topic", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("topic")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--seed")
    p = sub.add_parser("stream")
    p.add_argument("topic")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--seed")
    p.add_argument("--trigger", default="30 seconds")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("fareclock")
    if args.command == "report":
        from fareclock.plans.report import booking_report

        result = booking_report(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            print(result.first().message)
    elif args.command == "collect":
        from fareclock.plans.collect import collect_fares
        from fareclock.sources import tables

        collect_fares(tables.read_fare_responses(spark, args.data_dir), args.topic, args.quarantine)
    elif args.command == "ingest":
        from fareclock.plans.ingest import ingest_topic
        from fareclock.sources import folders

        seed = spark.read.schema(schemas.QUOTE_STORE).parquet(args.seed) if args.seed else None
        version = ingest_topic(spark, folders.read_topic(spark, args.topic), args.table, args.quarantine, seed)
        print(folders.version_path(args.table, version))
    elif args.command == "stream":
        from fareclock.streaming.sources import topic_stream
        from fareclock.streaming.upsert import start_upsert

        seed = spark.read.schema(schemas.QUOTE_STORE).parquet(args.seed) if args.seed else None
        query = start_upsert(spark, topic_stream(spark, args.topic), args.table, args.quarantine,
                             args.checkpoint, seed=seed, trigger=args.trigger)
        query.awaitTermination()
    elif args.command == "query":
        find_query(args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
