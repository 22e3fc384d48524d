"""Command line: run a job with spark-submit or ``python -m ridegrid``.

    ridegrid jobs
    ridegrid run <job> --tables DIR [--out PATH] [--param name=value ...]
    ridegrid stream <kind> --root PATH (--store PATH | --kafka-servers HOSTS) [--once]

``run`` executes one job from ``ridegrid.plans`` over the tables in DIR and
writes its result as Parquet to PATH (or prints the first rows). ``stream``
starts a live job that keeps running, checkpointed under PATH; ``--once``
processes what is available and stops.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from ridegrid import session
from ridegrid.plans import (billing, demand, fares, high_volume, ingest, live, messages, publishing, quality, summaries, trip_reports,
                            zone_reports)

JOB_MODULES = (trip_reports, zone_reports, high_volume, quality, fares, demand, billing, publishing, summaries, ingest, messages, live)
STREAMS = ("merge", "counts", "leaders", "feed-leaders", "json-rides", "archive")


def jobs() -> dict:
    """Every public job: a function of (spark, folder, ...) defined in a plans module."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = _value(value)
    return out


def run_stream(spark, args) -> None:
    from ridegrid import schemas
    from ridegrid.sources import topics
    from ridegrid.streaming import feeds
    kafka = None
    if args.kafka_servers:
        kafka = {"kafka.bootstrap.servers": args.kafka_servers, **_params(args.kafka_option)}
    # A file store is archived whole; Kafka needs the topics named.
    ride_topics = (*schemas.FEED_TOPICS, schemas.JSON_TOPIC)
    wanted = {"json-rides": (schemas.JSON_TOPIC,),
              "archive": ride_topics if kafka else None}.get(args.kind, schemas.FEED_TOPICS)
    source = topics.stream_messages(spark, args.store, wanted, kafka=kafka)
    root, once = args.root.rstrip("/"), args.once
    ck = f"{root}/checkpoint"
    if args.kind == "merge":
        query = feeds.merge_feeds(source, None if kafka else f"{root}/rides_all", ck, once, kafka=kafka)
    elif args.kind == "counts":
        query = feeds.live_counts(source, f"{root}/counts", ck, once)
    elif args.kind == "leaders":
        query = feeds.live_leaders(source, f"{root}/leaders", ck, f"{root}/history", args.drop_unknown, once)
    elif args.kind == "feed-leaders":
        query = feeds.live_leaders_per_feed(source, f"{root}/leaders", ck, once)
    elif args.kind == "json-rides":
        query = feeds.json_rides_to_table(source, f"{root}/rides", f"{root}/quarantine", ck, once)
    else:
        query = feeds.archive_topics(source, f"{root}/archive", ck, once)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridegrid", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value (JSON values)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    stream = sub.add_parser("stream", help="start a live job over ride topics")
    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument("--root", required=True, help="folder for the checkpoint and outputs")
    stream.add_argument("--store", help="file-backed topic store (Parquet in the broker record shape)")
    stream.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    stream.add_argument("--kafka-option", action="append", default=[], help="extra Kafka option name=value")
    stream.add_argument("--drop-unknown", action="store_true", help="skip messages keyed None")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    for p in (run, stream):
        p.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(jobs().items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    spark = session.build_session(cluster=args.cluster)
    if args.command == "stream":
        if not (args.store or args.kafka_servers):
            parser.error("give --store or --kafka-servers")
        run_stream(spark, args)
        return 0
    job = jobs().get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see 'ridegrid jobs'")
    result = job(spark, args.tables, **_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
