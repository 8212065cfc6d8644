"""Command line for the batch and streaming jobs.

    spark-submit --py-files rankscope.zip -m rankscope backfill \\
        --log s3://bucket/request_log/ --replies s3://bucket/search_replies/ --out s3://bucket/rankings/

Sub-commands: ``ingest``, ``top-searches``, ``backfill`` (``--literal`` or
``--strict`` for the other modes), ``stream``, and ``correct``, which writes
the reports that late searches change to ``--out`` and applies them to
``--records``.  ``--log-format kafka``
with ``--topics`` and ``--servers`` reads the topic instead of files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rankscope.config import DEFAULT
from rankscope.plans import jobs
from rankscope.plans.corrections import run_ranking_corrections
from rankscope.sources.tables import read_log_stream, read_search_replies
from rankscope.streaming.jobs import start_provider_rankings


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rankscope", description=__doc__.splitlines()[0])
    p.add_argument("command", choices=["ingest", "top-searches", "backfill", "stream", "correct"])
    p.add_argument("--log", help="folder or file of raw search-log records")
    p.add_argument("--log-format", default="parquet")
    p.add_argument("--topics", default="", help="comma-separated topics of the log")
    p.add_argument("--servers", default="", help="bootstrap servers of the topics")
    p.add_argument("--replies", help="folder of recorded search-service replies")
    p.add_argument("--out", required=True, help="output folder (or servers for a topic sink)")
    p.add_argument("--records", help="folder of published records to correct")
    p.add_argument("--checkpoint", help="checkpoint folder of the streaming job")
    p.add_argument("--sink-format", default="parquet")
    p.add_argument("--sink-topic")
    p.add_argument("--literal", action="store_true", help="the earlier publisher's literal choices")
    p.add_argument("--strict", action="store_true", help="a failed service call stops its window")
    p.add_argument("--trigger", default="10 seconds", help="micro-batch interval of the stream")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--dedupe", choices=["window", "watermark", "offsets"],
                   help="streamed records: once per window (exact), within the watermark (less state), or "
                        "trusting the offsets of a topic (least state); default offsets for kafka, else window")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rankscope-{args.command}").getOrCreate()
    config = DEFAULT.literal() if args.literal else DEFAULT
    if args.strict:
        config = config.strict()
    topics = [t for t in args.topics.split(",") if t] or None
    options = {"kafka.bootstrap.servers": args.servers} if args.servers else {}
    streaming = args.command == "stream"
    messages = read_log_stream(
        spark, args.log, fmt=args.log_format, topics=topics, streaming=streaming, options=options
    )
    if args.command == "ingest":
        jobs.run_search_log_ingest(spark, messages, f"{args.out}/searches", f"{args.out}/rejected", config)
    elif args.command == "top-searches":
        jobs.run_top_searches_report(spark, messages, f"{args.out}/top", f"{args.out}/rejected", config)
    elif args.command == "backfill":
        jobs.run_provider_rankings(spark, messages, read_search_replies(spark, args.replies), args.out, config)
    elif args.command == "correct":
        replies = read_search_replies(spark, args.replies)
        run_ranking_corrections(spark, messages, replies, args.out, config, args.records)
    else:
        if not args.checkpoint:
            raise SystemExit("stream needs --checkpoint")
        query = start_provider_rankings(
            messages,
            read_search_replies(spark, args.replies),
            args.out,
            args.checkpoint,
            config,
            available_now=args.once,
            interval=args.trigger,
            sink_format=args.sink_format,
            topic=args.sink_topic,
            dedupe=args.dedupe or ("offsets" if args.log_format == "kafka" else "window"),
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
