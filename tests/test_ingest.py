import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from driftwood.functions.embedding import HashingSentenceEncoder
from driftwood.functions.text import python_float_text
from driftwood.operators.events import dedupe_summary, validate_events
from driftwood.sources.tables import SCHEMAS


def test_float_text_like_python(spark):
    vals = [29.99, 100.0, -5.5, 1e-05, 1.5e-4, 1e16, 1.2345e8, 1e7, 0.001, 123456789012.5, 2.5e-300, 1e22, 0.1, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(python_float_text(F.col("p"))).collect()]
    assert got == [repr(v) for v in vals]


def test_event_text(spark):
    rows = [("e", "purchase", "u", "i", "books", 29.99, 2, "s", None, "mobile", "eu-west", None),
            ("f", None, "u", "i", None, 0.0, None, "s", None, "web", "us-east", None),
            ("g", "view", "u", "i", "x", -5.0, None, "s", None, "web", "us-east", None)]
    df = spark.createDataFrame(rows, SCHEMAS["user_events"])
    from driftwood.functions.text import event_text
    got = [r[0] for r in df.select(event_text()).collect()]
    assert got == [
        "event type is purchase category is books platform is mobile region is eu-west price is 29.99",
        "event type is unknown category is unknown platform is web region is us-east",
        "event type is view category is x platform is web region is us-east price is -5.0",
    ]


def test_validate_reasons(spark):
    rows = [("a", "Click", None, "i", "", 1.0, 1, "s", dt.datetime(2025, 6, 1), " web", "us-east", dt.datetime(2025, 6, 1)),
            (None, "click", "u", "i", "c", float("nan"), 1, "s", dt.datetime(2025, 6, 1), "web", "us-east", dt.datetime(2025, 6, 1))]
    out = validate_events(spark.createDataFrame(rows, SCHEMAS["user_events"])).collect()
    assert out[0].errors == ["event_type:invalid", "user_id:missing", "platform:invalid"] and not out[0].valid
    assert out[1].errors == [] and out[1].valid and out[1].price is None


def test_dedupe_counts(spark, sf0001):
    d = dedupe_summary(spark.read.schema(SCHEMAS["user_events"]).parquet(f"{sf0001}/user_events.parquet"))
    assert d.filter("n_rows < 1 OR first_received_at > last_received_at").count() == 0


def test_hashing_encoder_laws():
    enc = HashingSentenceEncoder(384)
    texts = ["event type is view", "event type is click price is 1.0", "event type is view"]
    a = enc.encode(texts)
    assert a.shape == (3, 384) and np.allclose(np.linalg.norm(a, axis=1), 1, atol=1e-5)
    assert np.array_equal(a[0], a[2])
    b = np.concatenate([enc.encode(texts[:1]), enc.encode(texts[1:])])
    assert np.allclose(a, b, atol=1e-5)
