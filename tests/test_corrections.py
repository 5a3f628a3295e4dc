"""Values and settings that once slipped through: infinity, NaN, number suffixes, unknown classes, time zones.

All rows are made up for the tests.
"""

import datetime as dt
import os
import time

import pytest

from driftwood.plans.drift import feature_values
from driftwood.plans.registry import logged_feature_names

T0 = dt.datetime(2025, 6, 1, 12)


def test_infinite_values_give_no_row(spark):
    rows = [(1, "u", T0, '{"avg_price_1hr": "Infinity", "event_count_1hr": 2}')]
    log = spark.createDataFrame(rows, "id long, entity_id string, timestamp timestamp, features_json string")
    assert [(r.feature, r.value) for r in feature_values(log).collect()] == [("event_count_1hr", 2.0)]


def test_vectors_with_nan_show_their_names(spark):
    log = spark.createDataFrame([('{"a": NaN, "b": 1}',), ('{"c": -Infinity}',)], "features_json string")
    assert {r.feature_name for r in logged_feature_names(log).collect()} == {"a", "b", "c"}


@pytest.fixture
def other_time_zone():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()
