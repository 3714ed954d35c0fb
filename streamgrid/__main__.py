"""Command line: ``python -m streamgrid <job> [options]``.

Without a job name it runs ``running-totals``, the package's default job.
Every job reads its inputs by path and writes its outputs by path; stream
jobs (``*-stream``) also take a checkpoint folder and either run to the end
of the available input or, with ``--trigger``, keep running.
"""

from __future__ import annotations

import argparse
import sys

from streamgrid.plans import jobs
from streamgrid.session import build_session
from streamgrid.sinks.keyed import KeyedTable
from streamgrid.streaming import messages as sm
from streamgrid.streaming import patterns as sp
from streamgrid.streaming import queries as sq
from streamgrid.streaming import rides as sr
from streamgrid.streaming import runner
from streamgrid.streaming import travel_time as stt


def _batch_jobs(sub) -> None:
    p = sub.add_parser("running-totals", help="running total of each key after every record")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.set_defaults(run=lambda s, a: jobs.running_totals_job(s, a.input, a.output))

    p = sub.add_parser("ride-cleansing", help="keep rides inside the city box; the rest to quarantine")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(run=lambda s, a: jobs.ride_cleansing_job(s, a.input, a.output, a.quarantine))

    p = sub.add_parser("popular-places", help="busy grid cells per sliding window")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--window", default="15 minutes")
    p.add_argument("--slide", default="5 minutes")
    p.add_argument("--threshold", type=int, default=20)
    p.set_defaults(run=lambda s, a: jobs.popular_places_job(s, a.input, a.output, a.window, a.slide,
                                                            a.threshold))

    p = sub.add_parser("nearest-taxi", help="record-low drop-off distances per standing query")
    p.add_argument("--rides", required=True)
    p.add_argument("--queries", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(run=lambda s, a: jobs.nearest_taxi_job(s, a.rides, a.queries, a.output, a.quarantine))

    p = sub.add_parser("travel-time", help="online travel-time predictions (and the final models)")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--models")
    p.set_defaults(run=lambda s, a: jobs.travel_time_job(s, a.input, a.output, a.models))

    p = sub.add_parser("word-count", help="word counts per tumbling window")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--window", default="5 seconds")
    p.set_defaults(run=lambda s, a: jobs.word_count_job(s, a.input, a.output, a.window))

    p = sub.add_parser("control-tagging", help="tag data values listed by the control stream")
    p.add_argument("--control", required=True)
    p.add_argument("--data", required=True)
    p.add_argument("--output", required=True)
    p.set_defaults(run=lambda s, a: jobs.control_tagging_job(s, a.control, a.data, a.output))

    p = sub.add_parser("archive-rides", help="load ride events into a table partitioned by event date")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.set_defaults(run=lambda s, a: jobs.ride_archive_job(s, a.input, a.output))

    p = sub.add_parser("scan-ride-files", help="decode CSV ride files; bad lines to quarantine")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(run=lambda s, a: jobs.scan_ride_files_job(s, a.input, a.output, a.quarantine))

    p = sub.add_parser("publish-cleansed", help="scan CSV ride files, cleanse, publish to a topic")
    p.add_argument("--input", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--topic", default=jobs.CLEANSED_TOPIC)
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-export")
    p.set_defaults(run=lambda s, a: jobs.file_cleansing_publish_job(
        s, a.input, a.quarantine, export_path=a.topic_export, bootstrap_servers=a.bootstrap_servers,
        topic=a.topic))

    p = sub.add_parser("decode-topic", help="decode a ride topic from its earliest offset")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--topic", default=jobs.RIDES_TOPIC)
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-export")
    p.set_defaults(run=lambda s, a: jobs.decode_topic_job(
        s, a.output, a.quarantine, export_path=a.topic_export, bootstrap_servers=a.bootstrap_servers,
        topic=a.topic))

    p = sub.add_parser("export-index", help="write popular-place bulk-index files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.set_defaults(run=lambda s, a: jobs.export_index_job(s, a.input, a.output))


def _stream_common(p) -> None:
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--trigger", help="processing-time interval, e.g. '10 seconds'; omit to stop at the end")


def _stream_jobs(sub) -> None:
    p = sub.add_parser("ride-cleansing-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sr.ride_cleansing_stream(
        s, a.input, a.output, a.quarantine, a.checkpoint, a.max_files_per_trigger, a.trigger))

    p = sub.add_parser("decode-topic-stream")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--topic", default=jobs.RIDES_TOPIC)
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-export")
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sm.decode_topic_stream(
        s, a.output, a.quarantine, a.checkpoint, topic=a.topic, bootstrap_servers=a.bootstrap_servers,
        export_path=a.topic_export, max_files_per_trigger=a.max_files_per_trigger, trigger=a.trigger))

    p = sub.add_parser("publish-cleansed-stream", help="publish rides in the city as they arrive")
    p.add_argument("--input", required=True)
    p.add_argument("--unpublishable", required=True, help="table for rides that can't be encoded")
    p.add_argument("--topic", default=jobs.CLEANSED_TOPIC)
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-export")
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sm.publish_cleansed_stream(
        s, a.input, a.unpublishable, a.checkpoint, topic=a.topic, bootstrap_servers=a.bootstrap_servers,
        export_path=a.topic_export, max_files_per_trigger=a.max_files_per_trigger, trigger=a.trigger))

    p = sub.add_parser("popular-places-topic-stream", help="popular places from a topic of cleansed rides")
    p.add_argument("--output", required=True)
    p.add_argument("--topic", default=jobs.CLEANSED_TOPIC)
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-export")
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sm.popular_places_topic_stream(
        s, a.output, a.checkpoint, topic=a.topic, bootstrap_servers=a.bootstrap_servers,
        export_path=a.topic_export, trigger=a.trigger))

    p = sub.add_parser("popular-places-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--index-url", help="search cluster URL; documents are sent one per bulk request")
    p.add_argument("--index-folder", help="also write bulk files per micro-batch")
    _stream_common(p)

    def popular(s, a):
        from streamgrid.sinks.search_index import http_transport
        factory = (lambda url=a.index_url: http_transport(url)) if a.index_url else None
        query = sr.popular_places_stream(s, a.input, a.output, a.checkpoint, a.index_folder, factory,
                                         a.max_files_per_trigger, a.trigger)
        if not a.trigger:
            sr.complete_popular_places(s, a.input, a.output, a.checkpoint, a.index_folder, factory)
        return query

    p.set_defaults(run=popular)

    p = sub.add_parser("nearest-taxi-stream")
    p.add_argument("--rides", required=True)
    p.add_argument("--queries", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--table", help="keyed table holding the current best per query")
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sq.nearest_taxi_stream(
        s, a.rides, a.queries, a.output, a.checkpoint,
        KeyedTable(a.table, ["query_id"], sq.BEST_TABLE) if a.table else None,
        max_files_per_trigger=a.max_files_per_trigger, trigger=a.trigger))

    p = sub.add_parser("travel-time-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--restarts", type=int, default=20)
    p.add_argument("--restart-delay", type=float, default=10.0)
    _stream_common(p)
    p.set_defaults(run=lambda s, a: runner.run_with_restarts(
        lambda: stt.travel_time_stream(s, a.input, a.output, a.checkpoint, a.max_files_per_trigger,
                                       a.trigger or "1 second"),
        a.restarts, a.restart_delay))

    p = sub.add_parser("running-totals-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sp.running_totals_stream(
        s, a.input, a.output, a.checkpoint, a.max_files_per_trigger, a.trigger))

    p = sub.add_parser("word-count-stream")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--by-clock", action="store_true", help="count by the time at which lines are read")
    _stream_common(p)
    p.set_defaults(run=lambda s, a: (sp.word_count_processing_time if a.by_clock else sp.word_count_stream)(
        s, a.input, a.output, a.checkpoint, max_files_per_trigger=a.max_files_per_trigger, trigger=a.trigger))

    p = sub.add_parser("control-tagging-stream")
    p.add_argument("--control", required=True)
    p.add_argument("--data", required=True)
    p.add_argument("--output", required=True)
    _stream_common(p)
    p.set_defaults(run=lambda s, a: sp.control_tagging_stream(
        s, a.control, a.data, a.output, a.checkpoint, a.max_files_per_trigger, a.trigger))


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    parser = argparse.ArgumentParser(prog="python -m streamgrid")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    sub = parser.add_subparsers(dest="job")
    _batch_jobs(sub)
    _stream_jobs(sub)
    if not any(a in sub.choices for a in argv):
        argv.insert(2 if argv[:1] == ["--master"] else 0, "running-totals")
    args = parser.parse_args(argv)
    if args.job is None:
        parser.error("name a job, or give running-totals options")
    spark = build_session(f"streamgrid-{args.job}", args.master)
    result = args.run(spark, args)
    if hasattr(result, "awaitTermination") and getattr(args, "trigger", None):
        result.awaitTermination()


if __name__ == "__main__":
    main()
