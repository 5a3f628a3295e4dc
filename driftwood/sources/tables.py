"""Declared schemas of the store's tables and a reader that applies them.

Every table is read with its declared schema, so no job depends on schema
inference and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftwood.session import ensure_utc

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVENT_SCHEMA = _schema(
    ("event_id", S), ("event_type", S), ("user_id", S), ("item_id", S), ("category", S), ("price", D),
    ("quantity", I), ("session_id", S), ("timestamp", TS), ("platform", S), ("region", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "user_events": _schema(*[(f.name, f.dataType) for f in EVENT_SCHEMA.fields], ("received_at", TS)),
    "event_messages": _schema(
        ("msg_offset", L), ("topic_partition", I), ("topic", S), ("msg_key", T.BinaryType()),
        ("msg_value", T.BinaryType()), ("msg_time", TS),
    ),
    "feature_log": _schema(
        ("id", L), ("entity_id", S), ("event_id", S), ("event_type", S), ("feature_version", S),
        ("timestamp", TS), ("features_json", S), ("created_at", TS),
    ),
    "online_entries": _schema(("redis_key", S), ("payload", S), ("written_at", TS), ("expires_at", TS)),
    "lookup_requests": _schema(("request_id", L), ("position", I), ("entity_id", S), ("requested_at", TS)),
    "feature_definitions": _schema(
        ("id", I), ("feature_name", S), ("feature_type", S), ("version", S), ("description", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "registration_calls": _schema(
        ("call_id", L), ("feature_name", S), ("feature_type", S), ("description", S), ("version", S), ("called_at", TS),
    ),
    "snapshot_features": _schema(
        ("version", S), ("feature", S), ("mean", D), ("std", D), ("min", D), ("max", D), ("p25", D), ("p50", D),
        ("p75", D), ("histogram", T.ArrayType(L)), ("bin_edges", T.ArrayType(D)), ("n_samples", L), ("created_at", TS),
    ),
    "drift_reports": _schema(
        ("id", L), ("checked_at", TS), ("window_minutes", I), ("n_samples", I), ("n_features_checked", I),
        ("n_features_drifted", I), ("max_psi", D), ("avg_psi", D), ("drift_detected", B),
        ("trigger_retraining", B), ("report_json", S),
    ),
    "model_runs": _schema(
        ("run_id", S), ("version", S), ("accuracy", D), ("n_train", L), ("n_test", L), ("start_time_ms", L),
        ("status", S), ("params", T.MapType(S, S)), ("tags", T.MapType(S, S)),
    ),
    "model_promotions": _schema(
        ("version", S), ("run_id", S), ("accuracy", D), ("registered_at", TS), ("artifact_dir", S),
    ),
    "model_trees": _schema(
        ("version", S), ("label", S), ("round", L), ("split_features", T.ArrayType(S)), ("thresholds", T.ArrayType(D)),
        ("leaf_values", T.ArrayType(D)),
    ),
    "retraining_logs": _schema(
        ("id", I), ("triggered_at", TS), ("trigger_reason", S), ("samples_used", I), ("accuracy_before", D),
        ("accuracy_after", D), ("model_version", S), ("status", S),
    ),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the store from ``base_dir`` with its declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
