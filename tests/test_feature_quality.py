import datetime as dt

from driftwood.plans.reports import feature_quality


def test_each_gap_has_its_reason(spark):
    """The vectors are made up for the test."""
    day = dt.datetime(2025, 6, 1, 12)
    vectors = ['{"event_count_1hr": 0, "avg_price_1hr": NaN}', '{"event_count_1hr": 3.5, "avg_price_1hr": null}', '{"event_count_1hr": "4"}', '[1]', "no json"]
    log = spark.createDataFrame([(day, v) for v in vectors], "timestamp timestamp, features_json string")
    found = {r.feature: tuple(r)[2:] for r in feature_quality(log).collect()}
    assert len(found) == 27
    assert found["event_count_1hr"] == (5, 2, 0, 1, 2, 1.75, 0.5)
    assert found["avg_price_1hr"] == (5, 3, 1, 1, 0, None, None)
    assert found["max_price_1hr"] == (5, 5, 0, 0, 0, None, None)
