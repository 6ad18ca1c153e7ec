"""Queries without a fixed answer, checked by their laws or against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.plans import log_jobs as P
from lakeferry.plans import archive_jobs as AJ
from lakeferry.streaming import queries as SQ

FOLDERS = ["sf0.01", "odd"]


def _records(spark, folder, topic=None):
    df = spark.read.parquet(data_dir(folder) + "/log_records.parquet")
    if topic:
        df = df.where(F.col("topic") == topic)
    return {(r.topic, r.partition, r.offset): r for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_keys_guarantees(spark, folder):
    got = {(r.topic, bytes(r.key)): r.est_records for r in P.approx_heavy_keys_job(spark, data_dir(folder)).collect()}
    recs = _records(spark, folder)
    n_topic = Counter(t for t, _, _ in recs)
    counts = Counter((t, bytes(r.key)) for (t, _, _), r in recs.items() if r.key is not None)
    phi, eps = P.HEAVY_PHI, 0.001
    for (t, k), c in counts.items():
        if c >= phi * n_topic[t]:
            assert (t, k) in got
        if c < (phi - eps) * n_topic[t]:
            assert (t, k) not in got
    for (t, k), est in got.items():
        assert counts[(t, k)] - eps * n_topic[t] <= est <= counts[(t, k)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_within_five_percent(spark, folder):
    recs = _records(spark, folder)
    keys = defaultdict(set)
    n = Counter()
    for (t, p, _), r in recs.items():
        n[(t, p)] += 1
        if r.key is not None:
            keys[(t, p)].add(bytes(r.key))
    for r in P.approx_distinct_keys_job(spark, data_dir(folder)).collect():
        exact = len(keys[(r.topic, r.partition)])
        assert r.exact_records == n[(r.topic, r.partition)]
        if exact == 0:
            assert r.approx_keys == 0
        else:
            assert abs(r.approx_keys - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantiles_rank_error(spark, folder):
    recs = _records(spark, folder)
    sizes = defaultdict(list)
    for (t, _, _), r in recs.items():
        if r.value is not None:
            sizes[t].append(len(r.value))
    for r in P.payload_size_quantiles_job(spark, data_dir(folder)).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.n_values == n and r.max_bytes == s[-1] and r.size_bytes in s
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r.size_bytes]
        assert min(abs(x - target) for x in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sink_text_round_trip(spark, folder):
    lines = Counter(r.line for r in AJ.sink_text_job(spark, data_dir(folder)).collect())
    recs = _records(spark, folder, AJ.BEACON_TOPIC)
    want = Counter()
    for r in recs.values():
        if r.value is None:
            continue
        t = bytes(r.value).decode("utf-8", "replace")
        if "\n" in t or "\r" in t:
            continue
        want[t] += 1
    assert lines == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_for_group_matches_python(spark, folder):
    got = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in SQ.stream_for_group_job(spark, data_dir(folder)).collect()}
    commits = spark.read.parquet(data_dir(folder) + "/consumer_commits.parquet").where(
        F.col("group_id") == SQ.DASH_GROUP).collect()
    cur = {}
    for c in commits:
        k = (c.topic, c.partition)
        key = (c.commit_ts, c.offset, c.metadata is not None, c.metadata or "")
        if k not in cur or key > cur[k][0]:
            cur[k] = (key, c.offset)
    recs = {k: r for k, r in _records(spark, folder).items() if k[0] in (SQ.AD_TOPIC, SQ.BEACON_TOPIC)}
    lo, end = {}, {}
    for (t, p, o) in recs:
        lo[(t, p)] = min(lo.get((t, p), o), o)
        end[(t, p)] = max(end.get((t, p), o + 1), o + 1)

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    want = {}
    for (t, p, o), r in recs.items():
        c = cur.get((t, p))
        start = lo[(t, p)] if c is None else min(max(c[1], lo[(t, p)]), end[(t, p)])
        if o >= start:
            want[(t, p, o)] = (dec(r.key), dec(r.value))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_beacon_lines_on_tables(spark, folder):
    from test_payloads import _beacon_python
    from lakeferry.plans import convert_jobs as CJ
    got = {(r.partition, r.offset): (r.event_time, r.device, r.level, r.message, r.extra_lines)
           for r in CJ.parse_beacon_lines_job(spark, data_dir(folder)).collect()}
    recs = _records(spark, folder, CJ.BEACON_TOPIC)
    want = {(p, o): _beacon_python(bytes(r.value)) for (t, p, o), r in recs.items() if r.value}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_protobuf_archive_matches_python(spark, folder):
    from lakeferry.functions.protobuf import decode_app_event
    from lakeferry.plans import convert_jobs as CJ
    got = Counter((r.user_id, r.session_id, r.event_type, tuple(r.tags), r.amount_cents, r.date, r.hour)
                  for r in CJ.protobuf_archive_to_parquet_job(spark, data_dir(folder)).collect())
    raw = spark.read.parquet(data_dir(folder) + "/log_records.parquet").where(F.col("topic") == CJ.APP_TOPIC)
    want = Counter()
    for r in raw.collect():
        d = decode_app_event(None if r.value is None else bytes(r.value))
        if d is not None:
            want[(d.get("user_id"), d.get("session_id"), d["event_type"], tuple(d["tags"]), d.get("amount_cents"),
                  "2026-03-09", 0)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_protobuf_feed_counts(spark, folder):
    from lakeferry.functions.protobuf import decode_app_event
    from lakeferry.plans import convert_jobs as CJ
    rows = CJ.ingest_protobuf_feed_job(spark, data_dir(folder)).collect()
    recs = _records(spark, folder, CJ.APP_TOPIC)
    for r in rows:
        inside = [x for (t, p, o), x in recs.items() if p == r.partition and r.from_offset <= o < r.until_offset]
        ok = sum(1 for x in inside if decode_app_event(None if x.value is None else bytes(x.value)) is not None)
        assert (r.n_records, r.n_converted, r.n_dropped) == (len(inside), ok, len(inside) - ok)
        assert r.from_offset <= r.until_offset


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_protobuf_feed_ranges_match_sql(spark, folder):
    from helpers import duck, rows_of_duck
    from lakeferry.plans import convert_jobs as CJ
    from lakeferry.plans.ingest import ingest_ranges_cte
    sql = f"""
WITH {ingest_ranges_cte('app_archive', skip_rule=False)}
SELECT (SELECT topic FROM f) AS topic, r."partition", from_offset, until_offset, count(x."offset") AS n_records
FROM r LEFT JOIN recs x ON x.topic = (SELECT topic FROM f) AND x."partition" = r."partition"
 AND x."offset" >= from_offset AND x."offset" < until_offset
GROUP BY ALL"""
    want = sorted(rows_of_duck(duck(data_dir(folder)), sql))
    got = sorted((r.topic, r.partition, r.from_offset, r.until_offset, r.n_records)
                 for r in CJ.ingest_protobuf_feed_job(spark, data_dir(folder)).collect())
    assert got == want
