import datetime as dt

from driftwood.plans import registry, reports
from driftwood.sources.tables import SCHEMAS

T = dt.datetime(2025, 6, 1)


def test_registry_upsert_rules(spark):
    reg = spark.createDataFrame([(1, "a_count", "int", "v1", "old", T, None)], SCHEMAS["feature_definitions"])
    calls = spark.createDataFrame([
        (1, "a_count", "float", None, "v2", T + dt.timedelta(hours=1)),
        (2, "new_price", "float", "first", "v1", T + dt.timedelta(hours=2)),
        (3, "new_price", "str", "second", "v3", T + dt.timedelta(hours=3)),
        (4, "A_count", "str", "x", "v1", T + dt.timedelta(hours=1)),
    ], SCHEMAS["registration_calls"])
    got = {r.feature_name: r for r in registry.apply_registrations(reg, calls).collect()}
    assert got["a_count"].feature_type == "int" and got["a_count"].version == "v2" and got["a_count"].description == ""
    assert got["a_count"].created_at == T and got["a_count"].updated_at == T + dt.timedelta(hours=1)
    assert got["new_price"].feature_type == "float" and got["new_price"].version == "v3" and got["new_price"].description == "second"
    assert got["new_price"].created_at == T + dt.timedelta(hours=2) and got["new_price"].updated_at == T + dt.timedelta(hours=3)
    assert "A_count" in got


def test_inferred_types(spark):
    names = spark.createDataFrame([("emb_12",), ("click_count_1min",), ("unique_items_1hr",), ("avg_price_5min",), ("total_spend_1hr",), ("other",)], "feature_name string")
    got = {r.feature_name: (r.feature_type, r.description) for r in registry.infer_definitions(names).collect()}
    assert got["emb_12"] == ("float", "Embedding dimension 12")
    assert got["click_count_1min"] == ("int", "Windowed count feature: click_count_1min")
    assert got["unique_items_1hr"][0] == "int" and got["avg_price_5min"][0] == "float" and got["total_spend_1hr"][0] == "float"
    assert got["other"] == ("str", "other")


def test_registry_sync_has_411_names(spark, sf0001):
    out = registry.registry_sync_query(spark, sf0001)
    names = {r.feature_name for r in out.collect()}
    assert len(registry.pipeline_feature_names(spark).collect()) == 411
    assert {"emb_0", "emb_383", "event_count_1min"} <= names


def test_registry_list_limit(spark, sf0001):
    out = registry.registry_list_query(spark, sf0001, limit=5).collect()
    assert len(out) <= 5 and all(not r.feature_name.startswith("emb_") for r in out)
    assert [r.rank for r in out] == list(range(1, len(out) + 1))


def test_report_views(spark, sf0001):
    h = reports.drift_history_query(spark, sf0001, n=7).collect()
    assert [r.rank for r in h] == list(range(1, 8))
    assert all((a.checked_at, a.id) >= (b.checked_at, b.id) for a, b in zip(h, h[1:]))
    tl = reports.drift_timeline_query(spark, sf0001).collect()
    assert len(tl) <= 30 and all((a.checked_at, a.id) <= (b.checked_at, b.id) for a, b in zip(sorted(tl, key=lambda r: r.position), sorted(tl, key=lambda r: r.position)[1:]))
    assert reports.drift_latest_query(spark, sf0001).count() == 1
    s = reports.store_stats_query(spark, sf0001).first()
    assert s.registered_features == 413 and s.retraining_runs == 22
    hs = reports.health_summary_query(spark, sf0001).first()
    assert hs.offline_rows == s.offline_rows and hs.active_version is not None
