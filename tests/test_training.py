import datetime as dt
from driftwood.plans.reports import promotion_gate, retrain_decision
from driftwood.sources.tables import SCHEMAS


def test_retrain_decision_rules(spark):
    reports = spark.createDataFrame(
        [(1, False, 5000, 0.05), (2, True, 5, 0.35), (3, True, 5000, 0.35123)],
        "id bigint, trigger_retraining boolean, n_samples int, max_psi double",
    )
    got = {r.id: (r.retrain, r.reason) for r in retrain_decision(reports).collect()}
    assert got[1] == (False, "Drift below threshold — no retraining needed.")
    assert got[2] == (False, "Insufficient samples: 5 < 1000. Collect more data before retraining.")
    assert got[3] == (True, "Drift threshold exceeded: max_psi=0.3512 >= 0.2. Samples available: 5000.")
    busy = retrain_decision(reports, busy=True).collect()
    assert all(not r.retrain and r.reason.startswith("Retraining already in progress") for r in busy)


def test_promotion_gate(spark):
    t = dt.datetime(2025, 6, 1)
    runs = spark.createDataFrame([("r1", 0.01, 1000), ("r2", 0.80, 1_800_000_000_000), ("r3", 0.90, 1_800_000_000_000), ("r4", None, 1000)],
                                 "run_id string, accuracy double, start_time_ms bigint")
    promos = spark.createDataFrame([("v1", "x", 0.85, t, "m")], SCHEMAS["model_promotions"])
    got = {r.run_id: (r.active_accuracy, r.approved) for r in promotion_gate(runs, promos).collect()}
    assert got["r1"] == (None, False) and got["r2"] == (0.85, False) and got["r3"] == (0.85, True) and got["r4"] == (None, False)
