"""Command line: run the ingestion and reporting jobs over a folder of tables.

    python -m lakeferry ingest --tables /data/tables --lake /data/lake --feed ad_archive
    python -m lakeferry ingest-all --tables ... --lake ... --run 2026-03-09T00:00:00Z
    python -m lakeferry ingest --tables ... --lake ... --feed ad_archive --offsets /data/starts.txt
    python -m lakeferry snapshot --tables ... --lake ... --topic ad_impressions --time latest
    python -m lakeferry report log_bounds --tables ... --out /data/reports/log_bounds

On a cluster, ship the package with ``--py-files`` and submit this file.

Each command prints a short JSON summary; reports are written as Parquet.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from lakeferry.functions.paths import to_epoch_ms
from lakeferry.plans import consumer_jobs, ingest, ledger_jobs, log_jobs, offset_jobs
from lakeferry.plans.lake import Lake
from lakeferry.session import build_session
from lakeferry.sources import tables as T
from lakeferry.sources.checkpoints import read_checkpoint_files, start_offset_lines

# Reports that need nothing but the tables.
REPORTS = {
    "log_bounds": offset_jobs.log_bounds_job,
    "offset_gap_report": offset_jobs.offset_gap_report_job,
    "audit_ranges": offset_jobs.audit_ranges_job,
    "uncovered_partitions": offset_jobs.uncovered_partitions_job,
    "commit_with_history": ledger_jobs.commit_history_job,
    "checkpoint_line_audit": ledger_jobs.checkpoint_line_audit_job,
    "feed_config_validation": ledger_jobs.feed_config_validation_job,
    "group_offsets": consumer_jobs.group_offsets_job,
    "consumer_lag_summary": consumer_jobs.consumer_lag_summary_job,
    "commit_regressions": consumer_jobs.commit_regressions_job,
    "throughput_per_minute": log_jobs.throughput_per_minute_job,
    "partition_skew": log_jobs.partition_skew_job,
    "payload_format_census": log_jobs.payload_format_census_job,
    "hot_keys_top_k": log_jobs.hot_keys_top_k_job,
    "snapshot_staleness": log_jobs.snapshot_staleness_job,
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="lakeferry")
    sub = ap.add_subparsers(dest="cmd", required=True)
    for name in ("ingest", "ingest-all"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of the log and control tables")
        p.add_argument("--lake", required=True, help="root under which feeds' output folders live")
        p.add_argument("--run", default=None, help="run clock (ISO-8601, default now)")
        if name == "ingest":
            p.add_argument("--feed", required=True)
            p.add_argument("--offsets", default=None, help="text file of start offsets, used instead of the feed's checkpoints")
            p.add_argument("--columns", type=int, choices=(2, 3), default=2, help="columns of that file; the first of three is ignored")
    p = sub.add_parser("snapshot")
    p.add_argument("--tables", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--time", default="latest", help="earliest, latest or a time (ISO-8601)")
    p.add_argument("--partitions", type=int, nargs="*", default=None)
    p.add_argument("--depth", type=int, default=1, help="offsets to keep for each partition")
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    a = ap.parse_args(argv)

    spark = build_session()
    if a.cmd == "report":
        df = REPORTS[a.name](spark, a.tables)
        df.write.mode("errorifexists").parquet(a.out)
        print(json.dumps({"report": a.name, "out": a.out}))
        return
    if a.cmd == "snapshot":
        rows = log_jobs.snapshot_offsets_job(spark, a.tables, a.topic, a.time, a.partitions, a.depth, Lake(spark, a.lake)).collect()
        print(json.dumps({"topic": a.topic, "partitions": len(rows)}))
        return
    run_ms = to_epoch_ms(a.run) if a.run else int(datetime.now(timezone.utc).timestamp() * 1000)
    lake = Lake(spark, a.lake)
    log, lines, feeds = T.read_log(spark, a.tables), T.read_checkpoint_lines(spark, a.tables), T.read_feeds(spark, a.tables)
    if a.cmd == "ingest":
        if a.offsets:
            lines = read_checkpoint_files(spark, a.offsets, a.feed)
            lines = start_offset_lines(lines) if a.columns == 3 else lines
        rows = ingest.ingest_incremental(spark, log, lines, feeds, a.feed, run_ms, lake).collect()
        print(json.dumps({"feed": a.feed, "run_ms": run_ms, "records": sum(x.n_records for x in rows)}))
    else:
        df, rejected, failures = ingest.ingest_all_feeds(spark, log, lines, feeds, run_ms, lake)
        rows = df.collect()
        print(json.dumps({"run_ms": run_ms, "rejected": rejected, "failures": failures,
                          "records": sum(x.n_records for x in rows)}))


if __name__ == "__main__":
    main()
