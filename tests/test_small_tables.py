"""Jobs over small hand-made tables, with results worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from driftwood.plans import drift, snapshot
from driftwood.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 10, 12)
FLAT, STEP = "event_count_1min", "avg_price_1hr"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def vector(event, minutes, **values):
    meta = {"entity_id": "u", "event_id": event, "timestamp": at(minutes).isoformat(), "event_type": "view", "feature_version": "v1"}
    return json.dumps(meta | values)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    # Forty vectors in the last hour: one feature as in the snapshot, one far above it, and one older vector.
    log = [(i, f"u{i % 2}", f"e{i}", "view" if i % 4 else "click", "v1", at(-i), vector(f"e{i}", -i, **{FLAT: i % 10, STEP: 90.0 + i % 3}), at(1)) for i in range(40)]
    log.append((99, "u2", "old", "click", "v1", at(-600), vector("old", -600, **{FLAT: None, "emb_0": 0.5}), at(2)))
    edges = [i / 2 for i in range(21)]
    counts = [10 if i % 2 == 0 else 0 for i in range(20)]
    tables = {
        "feature_log": log,
        "online_entries": [
            ("features:u0", vector("e0", 0, x=1, emb_1=2.0), at(0), at(60)), ("features:u1", vector("e1", -1, x=2), at(0), None),
            ("features:gone", vector("e9", -90), at(-90), at(-30)), ("other", "{}", at(0), None),
        ],
        "lookup_requests": [(1, 0, "u0", at(5)), (1, 1, "u0", at(5)), (1, 2, "gone", at(5)), (2, 0, None, at(5))],
        "model_runs": [("r1", "v1", 0.9, 8, 2, 1000, "FINISHED", {"version": "v1"}, {}), ("r2", None, None, None, None, 2000, "FAILED", {}, {})],
        "model_promotions": [("v0", "r0", 0.99, at(-50), "m/v0"), ("v1", "r1", 0.9, at(-40), "m/v1"), ("v0", "r0", 0.99, at(-60), "m/v0")],
        "retraining_logs": [(1, at(-40), "drift", 10, None, 0.9, "v1", "success")],
        "snapshot_features": [
            (v, f, 4.5, 2.9, 0.0, 10.0, 2.0, 4.5, 7.0, counts, edges, 100, at(-40)) for v in ("v0", "v1") for f in (FLAT, STEP, "max_price_1hr")
        ],
        "drift_reports": [
            (i, at(m), 60, 40, 2, 1, 0.4, 0.2, True, True, json.dumps({"drifted_features": [STEP], "feature_results": [
                {"feature": FLAT, "skipped": False, "psi": 0.1 * i}, {"feature": STEP, "skipped": True, "reason": "few"}, {"feature": "x", "psi": 0.3}]}))
            for i, m in ((1, 0), (2, 5), (3, 5))
        ],
        "event_messages": [
            (i, 0, "t", b"u", value, at(i)) for i, value in enumerate([
                json.dumps({"event_id": "a", "event_type": "view", "user_id": "u", "item_id": "i", "category": "c", "session_id": "s", "platform": "web",
                            "region": "us-east", "timestamp": at(0).isoformat()}).encode(),
                b'{"event_id": "b", "user_id": "u"}', b"ping", b"\xff",
            ])
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_drift_against_the_active_snapshot(spark, base):
    pairs = drift.drift_feature_pairs_query(spark, base, as_of=at(0))
    assert rows(pairs, "feature", "n_reference", "n_current", "skipped") == [(STEP, 100, 40, False), (FLAT, 100, 40, False), ("max_price_1hr", 100, 0, True)]
    report = {r.feature: r for r in drift.drift_report_query(spark, base, as_of=at(0)).collect()}
    assert report[STEP].drift_detected and report[STEP].ks_statistic == 1.0 and report[STEP].psi > 0.2
    assert not report[FLAT].drift_detected and report["max_price_1hr"].skipped
    check = drift.drift_check_query(spark, base, as_of=at(0)).first()
    assert (check.n_samples, check.n_features_checked, check.n_features_drifted, check.drifted_features) == (40, 3, 1, [STEP])
    assert check.trigger_retraining and check.max_psi == pytest.approx(report[STEP].psi)
    few = drift.drift_check_query(spark, base, as_of=at(-30), window_minutes=5).first()
    assert (few.n_samples, few.drift_detected, few.max_psi) == (6, False, None) and few.note


def test_snapshots(spark, base, tmp_path):
    info = {r.version: r for r in snapshot.snapshot_info_query(spark, base).collect()}
    assert info["v1"].feature_names == [FLAT, STEP, "max_price_1hr"] and info["v1"].active and not info["v0"].active and info["v0"].accuracy == 0.99
    assert rows(snapshot.snapshot_store_query(spark, base), "version", "feature") == [("v1", STEP), ("v1", FLAT), ("v1", "max_price_1hr")]

    table, root = spark.read.parquet(f"{base}/snapshot_features.parquet"), str(tmp_path / "store")
    assert snapshot.load_snapshot(spark, root).isEmpty()
    snapshot.save_snapshot(table, root)
    reader = snapshot.load_snapshot(spark, root)
    # The new version has fewer rows; a reader from before still sees all the old ones.
    snapshot.save_snapshot(table.where((F.col("version") == "v1") & (F.col("feature") == FLAT)).withColumn("mean", F.lit(7.0)), root)
    assert reader.count() == 6
    assert rows(snapshot.load_snapshot(spark, root), "version", "feature", "mean") == [
        ("v0", STEP, 4.5), ("v0", FLAT, 4.5), ("v0", "max_price_1hr", 4.5), ("v1", FLAT, 7.0)]


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_exact_quantiles(spark, buckets):
    values = spark.range(1001).selectExpr("stack(3, 'even', double(id % 97), 'steep', exp(id / 40), 'same', 2.0d) AS (feature, value)")
    values = values.unionByName(spark.createDataFrame([("one", -3.0), ("two", 1.0), ("two", 2.0)], "feature string, value double"))
    expected = {r.feature: r.q for r in values.groupBy("feature").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).collect()}
    got = {r.feature: r._q for r in snapshot.exact_quantiles(values, buckets=buckets).collect()}
    assert set(got) == set(expected)
    assert all(got[f] == pytest.approx(expected[f]) for f in got)


def test_approximate_quartiles(spark, base):
    near = {r.feature: r for r in snapshot.snapshot_stats_approx_query(spark, base).collect()}
    exact = {r.feature: r for r in snapshot.snapshot_stats_query(spark, base).collect()}
    assert set(near) == {FLAT, STEP} and near[FLAT].n_samples == 41
    assert all(abs(near[f].p50 - exact[f].p50) <= 1 and near[f].mean == exact[f].mean for f in near)
