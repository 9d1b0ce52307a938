"""Command line: run a batch job over a folder of tables, or start one of the
streaming stages.

    python -m gearwatch list
    python -m gearwatch run alert_summary_per_hour /data/tables --out /data/out/summary
    python -m gearwatch stream enrich --raw-folder /topics/raw --tables /data/tables \\
        --out-folder /topics/enriched --checkpoint /ckpt/enrich
    python -m gearwatch stream detect --bootstrap broker:9092 --in-topic samples-enriched \\
        --out-topic alert-data --checkpoint /ckpt/detect

A batch job's result is shown (``--show``) or written as Parquet (``--out``).
Stream stages read and write Kafka topics (``--bootstrap`` with topic names,
which needs the Spark Kafka package) or folder topics, and run until stopped
unless ``--once`` asks for a bounded catch-up run.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from gearwatch.plans.catalog import BATCH_JOBS
from gearwatch.plans.inputs import Inputs
from gearwatch.session import apply_defaults, local_session
from gearwatch.sources.topics import Topic
from gearwatch.streaming import jobs
from gearwatch.streaming.sinks import VersionedFolder


def _topic(args, folder_attr: str, name_attr: str) -> Topic:
    folder = getattr(args, folder_attr)
    if folder:
        return Topic.in_folder(folder)
    if not args.bootstrap:
        raise SystemExit(f"give --{folder_attr.replace('_', '-')} or --bootstrap with --{name_attr.replace('_', '-')}")
    return Topic(name=getattr(args, name_attr), bootstrap=args.bootstrap)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gearwatch")
    parser.add_argument("--master", default=None, help="Spark master; default: local[*] session")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job over a folder of tables")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    st = sub.add_parser("stream", help="start a streaming stage")
    st.add_argument("stage", choices=["enrich", "detect", "summarize", "fused"])
    st.add_argument("--tables", help="folder with cars, car_models and car_colors (enrich, fused)")
    st.add_argument("--bootstrap", help="Kafka bootstrap servers")
    st.add_argument("--raw-topic", default="sensors-sample")
    st.add_argument("--in-topic", default="samples-enriched")
    st.add_argument("--out-topic", default="alert-data")
    st.add_argument("--raw-folder")
    st.add_argument("--in-folder")
    st.add_argument("--out-folder")
    st.add_argument("--summary-folder", help="where summaries are written (summarize, fused)")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--window", default="1 minute")
    st.add_argument("--time", choices=["event", "processing"], default="event")
    st.add_argument("--watermark")
    st.add_argument("--trigger", help="processing-time trigger such as '1 minute'")
    st.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(BATCH_JOBS):
            doc = (BATCH_JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0

    # spark-submit has chosen the master already and says where its JVM listens.
    if args.master or "PYSPARK_GATEWAY_PORT" in os.environ:
        builder = SparkSession.builder.appName("gearwatch")
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
        apply_defaults(spark)
    else:
        spark = local_session()

    if args.command == "run":
        df = BATCH_JOBS[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    trigger = {"availableNow": True} if args.once else ({"processingTime": args.trigger} if args.trigger else None)
    if args.stage in ("enrich", "fused"):
        if not args.tables:
            raise SystemExit("--tables is required for this stage")
        inp = Inputs(spark, args.tables)
        dims = (inp.cars, inp.models, inp.colors)
    if args.stage == "enrich":
        q = jobs.start_enrichment(spark, _topic(args, "raw_folder", "raw_topic"), *dims,
                                  _topic(args, "out_folder", "in_topic"), args.checkpoint, trigger)
    elif args.stage == "detect":
        q = jobs.start_detection(spark, _topic(args, "in_folder", "in_topic"),
                                 _topic(args, "out_folder", "out_topic"), args.checkpoint, trigger)
    elif args.stage == "summarize":
        q = jobs.start_summary(spark, _topic(args, "in_folder", "out_topic"), VersionedFolder(args.summary_folder),
                               args.checkpoint, args.window, args.time, args.watermark, trigger)
    else:
        q = jobs.start_fused(spark, _topic(args, "raw_folder", "raw_topic"), *dims,
                             VersionedFolder(args.summary_folder), args.checkpoint, args.window, trigger)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
