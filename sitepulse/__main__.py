"""Command line: run one job over a table folder.

    python -m sitepulse list
    python -m sitepulse run daily_site_report /data/tables --show 20
    python -m sitepulse run top_articles /data/tables --param n=5 --out /data/reports/top
    python -m sitepulse site-stream --kafka broker:9092 --topics web-events,app-events \\
        --out /data/site-metrics
    python -m sitepulse text-stream --folder /data/incoming --out /data/words
    python -m sitepulse publish /data/tables --kafka broker:9092 --topic web-events

``run`` prints the result (``--show``) or writes it as Parquet to a new
folder (``--out``; existing data there is never replaced).
``site-stream`` runs the live site metrics stream from Kafka with a 5-second
trigger until stopped; its checkpoint lives in ``<out>/_checkpoint``.
``text-stream`` counts the words of lines from a folder, a socket or Kafka in the
same way.  ``publish`` sends the valid site events to a topic as JSON.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.plans import profiles, site, store, streams, text
from sitepulse.session import get_session
from sitepulse.sinks import jdbc
from sitepulse.sinks.bus import write_messages
from sitepulse.sources import streams as streams_in
from sitepulse.streaming.runner import AVAILABLE_NOW, EVERY_5_SECONDS, run_available
from sitepulse.streaming.site_metrics import SiteStreamConfig, start_site_metrics
from sitepulse.streaming.text_streams import word_table_stream

MODULES = (site, store, profiles, text, streams)


def jobs() -> dict:
    """Every job function: public plan functions taking ``(spark, base, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "base"]):
                found[name] = fn
    return found


def _parse_params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        for cast in (int, float):
            try:
                out[key] = cast(raw)
                break
            except ValueError:
                continue
        else:
            out[key] = raw
    return out


def _add_kafka_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topics", help="comma-separated topics")
    parser.add_argument("--group", help="prefix of the consumer group's name")
    parser.add_argument("--max-records", type=int, help="most records of a micro-batch")
    parser.add_argument("--min-partitions", type=int, help="read with at least this many tasks")


def kafka_arguments(args: argparse.Namespace) -> dict:
    """Arguments of ``read_kafka`` from the command line's."""
    return {"bootstrap_servers": args.kafka, "topics": args.topics, "group_prefix": args.group,
            "min_partitions": args.min_partitions, "max_offsets_per_trigger": args.max_records}


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base", help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--out", help="write the result as Parquet here")
    publish = sub.add_parser("publish", help="publish the valid site events to a Kafka topic")
    publish.add_argument("base", help="folder holding <table>.parquet")
    publish.add_argument("--kafka", required=True)
    publish.add_argument("--topic", required=True)
    site_stream = sub.add_parser("site-stream", help="run the live site metrics stream from Kafka")
    site_stream.add_argument("--kafka", required=True)
    _add_kafka_options(site_stream)
    site_stream.add_argument("--out", required=True)
    text_stream = sub.add_parser("text-stream", help="count the words of a live text stream")
    source = text_stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="read the text files that appear here")
    source.add_argument("--socket", help="read lines from host:port")
    source.add_argument("--kafka", help="read the records of --topics from these servers")
    _add_kafka_options(text_stream)
    text_stream.add_argument("--counts", choices=["batch", "running"], default="running",
                             help="counts of each 5-second batch, or running totals")
    text_stream.add_argument("--jdbc", help="also write the counts to a table of this database")
    text_stream.add_argument("--table", default="wordcount")
    text_stream.add_argument("--once", action="store_true", help="stop when all present input is read")
    text_stream.add_argument("--out", required=True)
    return parser


def text_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The live lines ``arrived_at, value`` that the command line names."""
    if args.folder:
        return streams_in.read_text_stream(spark, args.folder)
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return streams_in.read_socket(spark, host, int(port))
    messages = streams_in.read_kafka(spark, **kafka_arguments(args))
    return messages.select(F.col("kafka_ts").alias("arrived_at"), "value")


def start_text_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    mode, store = ("append", jdbc.append_rows) if args.counts == "batch" else ("upsert", jdbc.upsert_rows)
    write = (lambda rows, batch_id: store(rows, args.jdbc, args.table)) if args.jdbc else None
    return word_table_stream(text_lines(spark, args), f"{args.out}/counts", f"{args.out}/_checkpoint",
                             AVAILABLE_NOW if args.once else EVERY_5_SECONDS, mode, write)


def main(argv: list[str] | None = None) -> int:
    parser = make_parser()
    args = parser.parse_args(argv)
    if args.command in ("site-stream", "text-stream") and args.kafka and not args.topics:
        parser.error("--kafka needs --topics")

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0

    spark = get_session()
    if args.command == "run":
        df = jobs()[args.job](spark, args.base, **_parse_params(args.param))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
    elif args.command == "publish":
        site.message_publish(spark, args.base, lambda rows: write_messages(rows, args.kafka, args.topic))
    elif args.command == "text-stream":
        run_available(start_text_stream(spark, args))
    else:
        messages = streams_in.read_kafka(spark, **kafka_arguments(args))
        cfg = SiteStreamConfig(out_dir=args.out, checkpoint=f"{args.out}/_checkpoint")
        run_available(start_site_metrics(spark, messages, cfg, EVERY_5_SECONDS))
    return 0


if __name__ == "__main__":
    sys.exit(main())
