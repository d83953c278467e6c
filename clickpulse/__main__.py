"""Run a named job from the command line.

    python -m clickpulse list
    python -m clickpulse run item_window_counts --tables /data/store --out /out/counts
    python -m clickpulse run late_message_report --tables /data/store --show 20
    python -m clickpulse stream --kafka broker:9092 --search http://search:9200 \
        --checkpoint hdfs:///chk/item-activity --quarantine hdfs:///quarantine/user_behavior

``--out`` writes the result as Parquet (to a folder that doesn't exist yet); ``--show``
prints rows instead.  Jobs that publish (indices, landing tables) write under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from clickpulse.plans import backfill, customers, index, streams, topic
from clickpulse.session import build_session


def jobs() -> dict:
    found = {}
    for module in (backfill, topic, customers, index, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="new folder for the result as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    live = sub.add_parser("stream", help="run the live counting job until stopped")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic")
    source.add_argument("--replay", help="folder or glob of stored topic records (Parquet)")
    live.add_argument("--topic", default="user_behavior")
    target = live.add_mutually_exclusive_group(required=True)
    target.add_argument("--search", help="search service URL for the bulk API")
    target.add_argument("--index-store", help="folder for a file index store")
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--quarantine", help="folder for undecodable records")
    live.add_argument("--trigger", default="10 seconds")
    live.add_argument("--once", action="store_true", help="process what is available, then stop")
    live.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "stream":
        run_stream(args)
        return
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    spark = build_session(f"clickpulse-{args.job}", args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


def run_stream(args) -> None:
    from clickpulse.sinks.elastic import BulkIndexWriter
    from clickpulse.sinks.index_store import FileIndexStore
    from clickpulse.sources.topic import kafka_stream, replay_stream
    from clickpulse.streaming.jobs import start_item_activity_stream

    spark = build_session("clickpulse-item-activity", args.master)
    if args.kafka:
        messages = kafka_stream(spark, args.kafka, args.topic)
    else:
        messages = replay_stream(spark, args.replay)
    writer = BulkIndexWriter(args.search) if args.search else FileIndexStore(args.index_store)
    job = start_item_activity_stream(
        messages,
        writer,
        args.checkpoint,
        args.quarantine,
        available_now=args.once,
        trigger_interval=args.trigger,
    )
    job.await_termination()


if __name__ == "__main__":
    main()
