"""Feature registry: name-based type inference, upserts and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.config import EMBEDDING_DIM, METADATA_KEYS, TRAINING_FEATURES
from driftwood.functions.columns import registry_description, registry_type
from driftwood.session import scratch_path
from driftwood.sources.tables import read_table

REGISTRY_COLUMNS = ["feature_name", "feature_type", "version", "description", "created_at", "updated_at"]


def infer_definitions(names: DataFrame) -> DataFrame:
    """``feature_name`` → inferred ``feature_type`` and ``description``."""
    n = F.col("feature_name")
    return names.select("*", registry_type(n).alias("feature_type"), registry_description(n).alias("description"))


def logged_feature_names(feature_log: DataFrame) -> DataFrame:
    """Distinct top-level keys of the logged vectors, metadata keys excluded."""
    # NaN and infinity are no JSON, and one of them would hide all keys of its vector.
    strict = F.regexp_replace("features_json", r"(:\s*)(?:NaN|[-+]?Infinity)\b", "$1null")
    keys = feature_log.select(F.explode(F.json_object_keys(strict)).alias("feature_name"))
    return keys.filter(~F.col("feature_name").isin(*METADATA_KEYS)).distinct()


def registry_infer_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature names present in the log with their inferred type and description."""
    return infer_definitions(logged_feature_names(read_table(spark, base_dir, "feature_log")))


def apply_registrations(registry: DataFrame, calls: DataFrame) -> DataFrame:
    """Registry after applying calls in ``(called_at, call_id)`` order.

    A known name takes the last call's version and description (null as '')
    and ``updated_at``; its type, creation time and id never change. An
    unknown name is created by its first call and then updated like a known one.
    """
    order = F.struct("called_at", "call_id")
    per_name = calls.groupBy("feature_name").agg(
        F.min_by(F.struct("feature_type", "called_at"), order).alias("_first"),
        F.max_by(F.struct("version", F.coalesce("description", F.lit("")).alias("description"), "called_at"), order).alias("_last"),
    )
    reg = registry.select(*REGISTRY_COLUMNS, F.lit(True).alias("_known"))
    joined = reg.join(per_name, "feature_name", "full_outer")
    known = F.coalesce(F.col("_known"), F.lit(False))
    called = F.col("_last").isNotNull()
    return joined.select(
        "feature_name",
        F.when(known, F.col("feature_type")).otherwise(F.col("_first.feature_type")).alias("feature_type"),
        F.when(called, F.col("_last.version")).otherwise(F.col("version")).alias("version"),
        F.when(called, F.col("_last.description")).otherwise(F.col("description")).alias("description"),
        F.when(known, F.col("created_at")).otherwise(F.col("_first.called_at")).alias("created_at"),
        F.when(called, F.col("_last.called_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def registry_upsert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the registration calls to the registry and write the new registry table."""
    out = apply_registrations(read_table(spark, base_dir, "feature_definitions"), read_table(spark, base_dir, "registration_calls"))
    path = scratch_path(spark, "registry")
    out.write.parquet(path)
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def pipeline_feature_names(spark: SparkSession, embedding_dim: int = EMBEDDING_DIM) -> DataFrame:
    """The 27 training features then ``emb_0..emb_{dim-1}``, with their place."""
    base = spark.createDataFrame([(i, n) for i, n in enumerate(TRAINING_FEATURES)], "ordinal int, feature_name string")
    emb = spark.range(embedding_dim).select(
        (F.col("id") + len(TRAINING_FEATURES)).cast("int").alias("ordinal"), F.concat(F.lit("emb_"), F.col("id").cast("string")).alias("feature_name")
    )
    return base.unionByName(emb)


def registry_sync_query(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Register every feature name the pipeline produces (version v1) and write the registry.

    ``as_of`` (the registration time) defaults to the registry's newest change.
    """
    registry = read_table(spark, base_dir, "feature_definitions")
    if as_of is None:
        as_of = registry.agg(F.max(F.greatest("created_at", F.coalesce("updated_at", "created_at")))).first()[0]
    calls = infer_definitions(pipeline_feature_names(spark)).select(
        F.col("ordinal").cast("bigint").alias("call_id"),
        "feature_name", "feature_type", "description", F.lit("v1").alias("version"), F.lit(as_of).cast("timestamp").alias("called_at"),
    )
    out = apply_registrations(registry, calls)
    path = scratch_path(spark, "registry")
    out.write.parquet(path)
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def registry_list_query(spark: SparkSession, base_dir: str, limit: int = 50, exclude_embeddings: bool = True) -> DataFrame:
    """Definitions in name order, optionally without embedding dimensions, limited, with totals."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must lie in 1..500")
    reg = read_table(spark, base_dir, "feature_definitions")
    total = reg.count()
    shown = reg.filter(~F.col("feature_name").startswith("emb_")) if exclude_embeddings else reg
    top = shown.orderBy("feature_name").limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("feature_name")).cast("int"))
    ranked = ranked.withColumn("shown", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))
    return ranked.select("rank", "feature_name", "feature_type", "version", "description", "created_at",
                         F.lit(total).cast("bigint").alias("total"), "shown")


# DuckDB statement over ``feature_definitions`` for the default listing.
REGISTRY_LIST_SQL = """
WITH f AS (SELECT * FROM feature_definitions WHERE NOT starts_with(feature_name, 'emb_') ORDER BY feature_name LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY feature_name) AS INTEGER) AS rank, feature_name, feature_type, version, description,
       created_at, (SELECT count(*) FROM feature_definitions) AS total, (SELECT count(*) FROM f) AS shown
FROM f
"""
