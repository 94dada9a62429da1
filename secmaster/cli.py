"""Command-line entry points, for ``spark-submit`` or ``python -m secmaster.cli``.

    build     one folder-day from landing folders to a published snapshot and announcement
    backfill  one snapshot partition per complete delivery of a folder's listing and text tables
    watch     record new files of landing folders and list the deliveries that are ready
    publish   keep a catalog table on the newest announced snapshot (a long-running stream)
    report    run a report job over a folder of tables and write its result as Parquet
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from secmaster.session import build_session


def _reports() -> dict:
    from secmaster.plans import daily, events, extracts, landing, quality
    return {
        "delivery_completeness": landing.delivery_completeness_of,
        "delivery_latency": landing.delivery_latency_of,
        "late_files": landing.late_files_of,
        "landing_volume": landing.landing_volume_of,
        "latest_ready_delivery": landing.latest_ready_delivery_of,
        "extract_schema_drift": extracts.extract_schema_drift_of,
        "extract_record_counts": extracts.extract_record_counts_of,
        "malformed_records": extracts.malformed_records_of,
        "delivery_lineage": daily.delivery_lineage_of,
        "quarantine_report": daily.quarantine_report_of,
        "orphan_quotes": quality.orphan_quotes_of,
        "orphan_instruments": quality.orphan_instruments_of,
        "unmatched_mics": quality.unmatched_mics_at,
        "mic_name_conflicts": quality.mic_name_conflicts_at,
        "ticker_fanout": quality.ticker_fanout_at,
        "duplicate_extract_rows": quality.duplicate_extract_rows_of,
        "tickers_per_market": quality.tickers_per_market_at,
        "ticker_symbol_collisions": quality.ticker_symbol_collisions_at,
        "main_quote_check": quality.main_quote_check_of,
        "top_issuers_by_listings": quality.top_issuers_by_listings_at,
        "organization_preferred_resolution": quality.organization_resolution_of,
        "instrument_preferred_resolution": quality.instrument_resolution_of,
        "bad_event_records": events.bad_event_records_of,
        "topic_redeliveries": events.topic_redeliveries_of,
        "late_event_records": events.late_event_records_of,
        "latest_ready_snapshot": events.latest_ready_snapshot_of,
    }


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="secmaster", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="build, write and announce one folder-day's ticker snapshot")
    b.add_argument("--landing", nargs="+", required=True, help="landing folders to list")
    b.add_argument("--folder", required=True, help="the folder whose delivery is built")
    b.add_argument("--run-date", required=True)
    b.add_argument("--work-dir", required=True, help="shared folder for staged files and snapshots")
    b.add_argument("--topic-format", default="parquet")
    b.add_argument("--topic-path", default=None)
    b.add_argument("--topic-option", action="append", default=[], metavar="KEY=VALUE")
    b.add_argument("--source-uuid", default="")

    f = sub.add_parser("backfill", help="write a snapshot partition for every complete delivery")
    f.add_argument("--tables", required=True, help="folder holding landing_files and extract_lines")
    f.add_argument("--out", required=True)

    w = sub.add_parser("watch", help="record new landing files and print the deliveries that are ready")
    w.add_argument("--landing", nargs="+", required=True, help="landing folders to list")
    w.add_argument("--work-dir", required=True, help="shared folder that keeps what was seen between runs")
    w.add_argument("--run-date", help="print only this day's deliveries")

    u = sub.add_parser("publish", help="keep a catalog table on the newest announced snapshot")
    u.add_argument("--topic-format", default="kafka")
    u.add_argument("--topic-path", default=None)
    u.add_argument("--topic-option", action="append", default=[], metavar="KEY=VALUE")
    u.add_argument("--db", required=True)
    u.add_argument("--table", required=True)
    u.add_argument("--checkpoint", required=True)
    u.add_argument("--audit-dir", required=True)
    u.add_argument("--once", action="store_true", help="drain the available records and stop")

    r = sub.add_parser("report", help="run a report over a folder of tables and write it as Parquet")
    r.add_argument("name", choices=sorted(_reports()))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    return p


def _options(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"secmaster-{args.command}")
    if args.command == "build":
        from secmaster.plans import daily
        result = daily.refresh_from_landing(
            spark, args.landing, args.folder, args.run_date, args.work_dir, topic_format=args.topic_format,
            topic_path=args.topic_path, topic_options=_options(args.topic_option), source_uuid=args.source_uuid)
        print(json.dumps({"snapshot": result.snapshot, "missing": result.missing,
                          "quarantine": result.quarantine}))
        return 0 if result.snapshot else 2
    if args.command == "backfill":
        from secmaster.plans import daily
        from secmaster.sources.tables import read_table
        daily.run_backfill(spark, read_table(spark, args.tables, "landing_files"),
                           read_table(spark, args.tables, "extract_lines"), args.out)
        return 0
    if args.command == "watch":
        from secmaster.streaming.landing import watch_landing
        ready = watch_landing(spark, args.landing, args.work_dir)
        if args.run_date:
            ready = ready.where(ready.run_date == args.run_date)
        for row in ready.orderBy("run_date", "folder", "table_name").toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
        return 0
    if args.command == "publish":
        from secmaster.sources import topics
        from secmaster.streaming.publisher import publish_on_ready
        stream = topics.read_topic(spark, ["refdata.control"], args.topic_format, args.topic_path,
                                   _options(args.topic_option), streaming=True)
        publish_on_ready(stream, args.db, args.table, args.checkpoint, args.audit_dir,
                         available_now=args.once).awaitTermination()
        return 0
    _reports()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
