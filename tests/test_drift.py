import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.operators import drift as ops
from driftwood.plans import drift as plans
from driftwood.plans.drift import daily_reports, run_drift_check
from driftwood.plans.snapshot import active_snapshot, reference_values, snapshot_histogram, snapshot_stats
from driftwood.sources.tables import read_table

SCHEMA = "feature string, value double, weight bigint, is_ref boolean"


def samples(spark, ref, cur, feature="x"):
    rows = [(feature, float(v), 1, True) for v in ref] + [(feature, float(v), 1, False) for v in cur]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shift,psi,ks,p", [
    (0, 0.0, 0.0, 1.0), (5, 0.060614, 0.05, 0.999633), (8, 0.207885, 0.08, 0.906206), (50, 10.767026, 0.5, 0.0), (1000, 27.630993, 1.0, 0.0),
])
def test_golden_psi_ks(spark, shift, psi, ks, p):
    s = samples(spark, range(100), range(shift, shift + 100))
    got_psi = ops.psi(s).first()
    got_ks = ops.ks_test(s).first()
    assert got_psi.psi == pytest.approx(psi, abs=1e-6)
    assert got_ks.ks_statistic == pytest.approx(ks, abs=1e-9)
    assert got_ks.p_value == pytest.approx(p, abs=1e-6)


def numpy_psi(ref, cur, k=10, eps=1e-6):
    lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
    edges = np.linspace(lo, hi, k + 1)
    r = np.histogram(ref, edges)[0] / (len(ref) + eps)
    c = np.histogram(cur, edges)[0] / (len(cur) + eps)
    r, c = np.where(r == 0, eps, r), np.where(c == 0, eps, c)
    return float(np.sum((c - r) * np.log(c / r)))


def numpy_ks(ref, cur):
    xs = np.unique(np.concatenate([ref, cur]))
    fr = np.searchsorted(np.sort(ref), xs, side="right") / len(ref)
    fc = np.searchsorted(np.sort(cur), xs, side="right") / len(cur)
    return float(np.max(np.abs(fr - fc)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    ref = np.round(rng.normal(0, 1, 700), 2)
    cur = np.round(rng.normal(0.3, 1.2, 400), 2)
    s = samples(spark, ref, cur)
    assert ops.psi(s).first().psi == pytest.approx(numpy_psi(ref, cur), rel=1e-9)
    assert ops.ks_statistic(s, buckets=7).first().ks_statistic == pytest.approx(numpy_ks(ref, cur), abs=1e-12)
    mo = ops.moments(s).first()
    assert mo.ref_mean == pytest.approx(ref.mean()) and mo.cur_std == pytest.approx(cur.std())


def test_reference_cases(spark):
    rng = np.random.default_rng(42)
    same = samples(spark, rng.normal(0, 1, 1000), rng.normal(0, 1, 1000))
    assert ops.psi(same).first().psi < 0.1
    assert ops.ks_test(same).first().p_value > 0.05
    far = samples(spark, rng.normal(0, 1, 1000), rng.normal(10, 1, 1000))
    assert ops.psi(far).first().psi >= 0.2
    const = ops.psi(samples(spark, [1.0] * 500, [1.0] * 500)).first()
    assert const.psi == 0.0 and const.note == ops.ALL_EQUAL_NOTE


def test_feature_drift_skips_small_current(spark):
    s = samples(spark, range(100), range(10))
    row = ops.feature_drift(s).first()
    assert row.skipped and row.reason == "Too few samples: 10 (need >= 30)" and row.psi is None
    rng = np.random.default_rng(0)
    row = ops.feature_drift(samples(spark, rng.normal(0, 1, 1000), rng.normal(10, 1, 500))).first()
    assert row.drift_detected and row.psi >= 0.2 and row.psi_label == "severe_drift"


def test_snapshot_of_0_to_99(spark):
    vals = spark.createDataFrame([("x", float(v)) for v in range(100)], "feature string, value double")
    st = snapshot_stats(vals).first()
    assert st.mean == 49.5 and st.std == pytest.approx(28.866070, abs=1e-6)
    assert (st.p25, st.p50, st.p75) == (24.75, 49.5, 74.25)
    hist = snapshot_histogram(vals).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [5] * 20


def test_zero_column_snapshot_midpoint(spark):
    vals = spark.createDataFrame([("z", 0.0)] * 500, "feature string, value double")
    hist = snapshot_histogram(vals).collect()
    assert sum(r["count"] for r in hist) == 500
    assert [r.bin for r in hist if r["count"]] == [10]
    snap = spark.createDataFrame([("v", "z", 0.0, [r["count"] for r in sorted(hist, key=lambda r: r.bin)],
                                   [sorted(hist, key=lambda r: r.bin)[0].lo_edge] + [r.hi_edge for r in sorted(hist, key=lambda r: r.bin)])],
                                 "version string, feature string, mean double, histogram array<bigint>, bin_edges array<double>")
    ref = reference_values(snap).first()
    assert ref.value == pytest.approx(0.025) and ref.weight == 500


def test_all_zero_histogram_gives_mean(spark):
    snap = spark.createDataFrame([("v", "f", 3.5, [0, 0], [0.0, 1.0, 2.0])], "version string, feature string, mean double, histogram array<bigint>, bin_edges array<double>")
    r = reference_values(snap).collect()
    assert [(x.bin, x.value, x.weight) for x in r] == [(-1, 3.5, 1)]


def test_feature_values_drop_text_and_nan(spark):
    log = spark.createDataFrame(
        [(1, "u", "e1", "click", "v1", None, '{"event_count_1min": 3, "avg_price_1min": "5", "max_price_1min": NaN, "total_spend_1min": true}', None),
         (2, "u", "e2", "click", "v1", None, "not json", None)],
        "id bigint, entity_id string, event_id string, event_type string, feature_version string, timestamp timestamp, features_json string, created_at timestamp",
    )
    rows = plans.feature_values(log).collect()
    assert [(r.id, r.feature, r.value) for r in rows] == [(1, "event_count_1min", 3.0)]


def test_queries_on_tables(spark, sf0001):
    assert plans.psi_query(spark, sf0001).filter("psi < 0").count() == 0
    ks = plans.ks_statistic_query(spark, sf0001).collect()
    assert all(0 <= r.ks_statistic <= 1 for r in ks)
    daily = plans.drift_daily_backfill_query(spark, sf0001)
    assert daily.count() > 0


def test_daily_reports_agree_with_single_checks(spark, sf0001, tmp_path):
    tables = [read_table(spark, sf0001, name) for name in ("feature_log", "snapshot_features", "model_promotions")]
    # A vector at midnight lies in the windows of two days.
    midnight = dt.datetime(2025, 6, 20)
    log = tables[0].withColumn("timestamp", F.when(F.col("id") % 3 == 0, F.lit(midnight)).otherwise(F.col("timestamp")))
    snapshot = active_snapshot(*tables[1:])
    daily = {r.checked_at: r for r in daily_reports(log, snapshot, str(tmp_path / "reports")).collect()}
    for checked_at in (midnight, midnight + dt.timedelta(days=1)):
        single = run_drift_check(spark, log, *tables[1:], checked_at, 1440).first()
        assert single.n_samples >= 30 and daily[checked_at] == single
    stored = spark.read.parquet(str(tmp_path / "reports"))
    assert stored.count() == sum(r.note is None for r in daily.values()) < len(daily)
    without = daily_reports(log, snapshot.limit(0), str(tmp_path / "none")).collect()
    assert len(without) == len(daily) and {r.error for r in without} == {"No snapshot available."}
