"""Erasing users from small made-up stores."""

import datetime as dt
from collections import Counter

import pytest

from driftwood.plans.erasure import COUNTS, erase_users
from driftwood.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, 12)


def test_only_listed_users_go(spark, tmp_path):
    event = lambda user: ("e", "view", user, "i", "c", None, None, "s", T0, "web", "us-east", T0)
    message = lambda offset, key, value: (offset, 0, "t", key, value, T0)
    rows = {
        "user_events": [event("a"), event("a"), event("A"), event(" a"), event(None), event("d"), event("d")],
        "event_messages": [
            message(0, b"a", b'{"user_id": "b"}'), message(1, b"a", b'{"user_id": "a"}'), message(2, b"d", b'{"user_id": "b"}'), message(3, b"a", b"ping"),
            message(4, None, b"\xff"), message(5, b"d", b'{"user_id": "d"}'), message(6, b"", None), message(6, b"", None),
        ],
        "feature_log": [(1, "a", "e1", "view", "v1", T0, "{}", T0), (2, "d", "e2", "view", "v1", T0, "{}", T0)],
        "online_entries": [("features:a", "{}", T0, None), ("a", "{}", T0, None), ("features:d", "{}", T0, None)],
    }
    stores = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in COUNTS}
    users = spark.createDataFrame([("a",), ("a",), ("b",), ("nobody",), ("",), (None,)], "entity_id string")
    report = erase_users(users, stores, str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {("a", 2, 3, 1, 1), ("b", 0, 2, 0, 0), ("nobody", 0, 0, 0, 0)}
    gone = {"user_events": [0, 1], "event_messages": [0, 1, 2, 3], "feature_log": [0], "online_entries": [0]}
    for name in COUNTS:
        left = spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        assert left.columns == stores[name].columns
        kept = spark.createDataFrame([r for i, r in enumerate(rows[name]) if i not in gone[name]], SCHEMAS[name])
        assert Counter(map(str, left.collect())) == Counter(map(str, kept.collect()))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        erase_users(users, stores, str(tmp_path / "out"))
