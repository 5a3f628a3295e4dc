"""Training-distribution snapshots: statistics, histograms, reference samples and storage."""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.config import TRAINING_FEATURES
from driftwood.functions.columns import nan_to_null, parse_features
from driftwood.operators.drift import bin_index
from driftwood.session import scratch_path
from driftwood.sources.tables import SCHEMAS, read_table, read_written

SNAPSHOT_BINS = 20


def training_values(feature_log: DataFrame, until: dt.datetime | None = None, names=TRAINING_FEATURES) -> DataFrame:
    """Long form ``(feature, value)`` of training rows; gaps count as 0.

    A feature whose key appears in no row is left out entirely.
    """
    log = feature_log if until is None else feature_log.filter(F.col("timestamp") < F.lit(until))
    parsed = log.select(
        parse_features("features_json", names).alias("f"),
        *[F.col("features_json").contains(f'"{n}"').alias(f"_has_{i}") for i, n in enumerate(names)],
    )
    pairs = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.coalesce(nan_to_null(F.col(f"f.{n}")), F.lit(0.0)).alias("value"), F.col(f"_has_{i}").alias("present"))
        for i, n in enumerate(names)
    ])
    long = parsed.select(F.inline(pairs))
    present = long.groupBy("feature").agg(F.max("present").alias("_any")).filter("_any").select("feature")
    # At most one row per feature name, so the broadcast is bounded by the feature list.
    return long.join(F.broadcast(present), "feature", "left_semi").select("feature", "value")


def exact_quantiles(values: DataFrame, shares: tuple[float, ...] = (0.25, 0.5, 0.75), buckets: int = 4096) -> DataFrame:
    """Per feature, the exact quantiles (array ``_q``), interpolated between the ranks beside ``share * (n - 1)``.

    Equal values are counted together and the counts added up by ranges of
    values. Only ranges that hold a wanted rank are put in order, so no task
    sees all values of a feature.
    """
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("n"))
    bounds = values.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("total"))
    width = F.greatest((F.col("high") - F.col("low")) / F.lit(float(buckets)), F.lit(5e-324))
    # One row a feature, then at most ``buckets`` rows a feature.
    keyed = counts.join(F.broadcast(bounds), "feature").withColumn("range", F.least(F.floor((F.col("value") - F.col("low")) / width), F.lit(buckets - 1)))
    sizes = keyed.groupBy("feature", "range", "total").agg(F.sum("n").alias("size"))
    until = F.sum("size").over(Window.partitionBy("feature").orderBy("range"))
    places = F.array(*[F.struct(F.lit(s).alias("share"), (F.lit(s) * (F.col("total") - 1)).alias("place")) for s in shares])
    ranks = sizes.withColumn("before", until - F.col("size")).select("*", F.inline(places))
    ranks = ranks.select("feature", "range", "size", "before", "share", "place", F.explode(F.array(F.floor("place"), F.ceil("place"))).alias("rank")).distinct()
    wanted = ranks.where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("size")))
    ordered = keyed.join(F.broadcast(wanted.select("feature", "range", "before").distinct()), ["feature", "range"])
    last = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "range").orderBy("value"))
    spans = ordered.select("feature", "range", "value", (last - F.col("n")).alias("from"), last.alias("to"))
    found = spans.join(F.broadcast(wanted), ["feature", "range"]).where((F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
    weight = F.when(F.floor("place") == F.ceil("place"), 1.0).otherwise(1.0 - F.abs(F.col("rank") - F.col("place")))
    quantiles = found.groupBy("feature", "share").agg(F.sum(weight * F.col("value")).alias("quantile"))
    return quantiles.groupBy("feature").agg(F.transform(F.array_sort(F.collect_list(F.struct("share", "quantile"))), lambda x: x["quantile"]).alias("_q"))


def snapshot_stats(values: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per feature: mean, population std, min, max, quartiles and count.

    Exact quartiles interpolate linearly at rank ``q*(n-1)``. ``approx=True``
    uses a bounded sketch with rank error ``1/accuracy`` instead.
    """
    agg = values.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        *([F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("_q")] if approx else []),
        F.count(F.lit(1)).alias("n_samples"),
    )
    # One row a feature on both sides.
    agg = agg if approx else agg.join(exact_quantiles(values), "feature")
    return agg.select(
        "feature", "mean", "std", "min", "max",
        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"), "n_samples",
    )


def snapshot_histogram(values: DataFrame, k: int = SNAPSHOT_BINS) -> DataFrame:
    """Per feature and bin: edges and count over ``k`` equal-width bins (empty bins included)."""
    bounds = values.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    bounds = bounds.select(
        "feature",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(k)))
    # One row per feature: bounded by the feature list.
    keyed = values.join(F.broadcast(bounds), "feature")
    counts = keyed.groupBy("feature", bin_index(F.col("value"), F.col("lo"), F.col("width"), k).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("width")).alias("lo_edge"),
        F.when(F.col("bin") == k - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("width")).alias("hi_edge"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def build_snapshot(values: DataFrame, version: str, created_at, k: int = SNAPSHOT_BINS) -> DataFrame:
    """Snapshot rows in the stored layout: statistics plus histogram and edges arrays."""
    stats = snapshot_stats(values)
    hist = snapshot_histogram(values, k).groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bin", "count", "lo_edge", "hi_edge"))).alias("_h")
    )
    out = stats.join(hist, "feature").select(
        F.lit(version).alias("version"), "feature", "mean", "std", "min", "max", "p25", "p50", "p75",
        F.transform("_h", lambda x: x["count"]).alias("histogram"),
        F.concat(F.transform("_h", lambda x: x["lo_edge"]), F.array(F.element_at("_h", -1)["hi_edge"])).alias("bin_edges"),
        "n_samples",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
    return out


def reference_values(snapshots: DataFrame) -> DataFrame:
    """Weighted reference sample per (version, feature): bin midpoints by count, or the mean."""
    exploded = snapshots.select("version", "feature", "mean", "bin_edges", F.posexplode_outer("histogram").alias("bin", "count"))
    positive = exploded.filter(F.col("count") > 0).select(
        "version", "feature", F.col("bin").cast("int").alias("bin"),
        ((F.element_at("bin_edges", F.col("bin") + 1) + F.element_at("bin_edges", F.col("bin") + 2)) / 2).alias("value"),
        F.col("count").cast("bigint").alias("weight"),
    )
    empty = snapshots.filter(
        F.coalesce(F.aggregate(F.coalesce("histogram", F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + F.greatest(x, F.lit(0).cast("bigint"))), F.lit(0)) == 0
    ).select("version", "feature", F.lit(-1).alias("bin"), F.col("mean").alias("value"), F.lit(1).cast("bigint").alias("weight"))
    return positive.unionByName(empty)


def active_version(promotions: DataFrame) -> DataFrame:
    """One-row frame with the active model version (newest promotion; ties by greater version)."""
    return promotions.agg(F.max_by("version", F.struct("registered_at", "version")).alias("version")).filter(F.col("version").isNotNull())


def active_snapshot(snapshots: DataFrame, promotions: DataFrame, version: str | None = None) -> DataFrame:
    """Snapshot rows of the active model's version (or of ``version``)."""
    if version is not None:
        return snapshots.filter(F.col("version") == version)
    # The active version is a single row.
    return snapshots.join(F.broadcast(active_version(promotions)), "version", "left_semi")


SAVES = "version string, save string, number bigint"


def save_snapshot(snapshot: DataFrame, root: str) -> None:
    """Store the rows of one or more versions, replacing each version whole.

    Every save has a folder of its own. Readers are switched to it by one small
    file that lists its versions, so they see either the old or the new rows.
    """
    spark, save = snapshot.sparkSession, uuid.uuid4().hex
    snapshot.write.parquet(f"{root}/saves/{save}")
    earlier = read_written(spark, f"{root}/current")
    number = 1 if earlier is None else earlier.agg(F.max("number")).first()[0] + 1
    # A handful of versions.
    versions = [(r[0], save, number) for r in spark.read.parquet(f"{root}/saves/{save}").select("version").distinct().collect()]
    if versions:
        spark.createDataFrame(versions, SAVES).coalesce(1).write.mode("append").parquet(f"{root}/current")


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every version as last saved."""
    current = read_written(spark, f"{root}/current")
    if current is None:
        return spark.createDataFrame([], SCHEMAS["snapshot_features"])
    newest = current.groupBy("version").agg(F.max_by("save", "number").alias("save")).collect()
    folders = {save: [r["version"] for r in newest if r["save"] == save] for save in sorted({r["save"] for r in newest})}
    saves = [spark.read.schema(SCHEMAS["snapshot_features"]).parquet(f"{root}/saves/{s}").where(F.col("version").isin(v)) for s, v in folders.items()]
    return functools.reduce(DataFrame.union, saves)


# ---- registered queries ----------------------------------------------------


def _log(spark, base_dir):
    return read_table(spark, base_dir, "feature_log")


def snapshot_stats_query(spark: SparkSession, base_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Distribution summary of each training feature (gaps as 0)."""
    return snapshot_stats(training_values(_log(spark, base_dir), until))


def snapshot_stats_approx_query(spark: SparkSession, base_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """The same summary with sketch-based quartiles (rank error under 1%)."""
    return snapshot_stats(training_values(_log(spark, base_dir), until), approx=True, accuracy=10000)


def snapshot_histogram_query(spark: SparkSession, base_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """20 equal-width bins per training feature, empty bins included."""
    return snapshot_histogram(training_values(_log(spark, base_dir), until))


def snapshot_reference_values_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted reference samples rebuilt from every stored snapshot."""
    return reference_values(read_table(spark, base_dir, "snapshot_features"))


def snapshot_info_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored snapshot version: time, size, feature names in training order, model accuracy."""
    snaps = read_table(spark, base_dir, "snapshot_features")
    promos = read_table(spark, base_dir, "model_promotions")
    order = F.array_position(F.array(*[F.lit(n) for n in TRAINING_FEATURES]), F.col("feature"))
    ranked = snaps.select(
        "version", "feature", "created_at", "n_samples",
        F.struct(F.when(order > 0, order).otherwise(F.lit(10_000)).alias("o"), F.col("feature").alias("f")).alias("_k"),
    )
    info = ranked.groupBy("version").agg(
        F.max("created_at").alias("created_at"),
        F.max("n_samples").alias("n_samples"),
        F.count(F.lit(1)).cast("int").alias("n_features"),
        F.transform(F.array_sort(F.collect_list("_k")), lambda x: x["f"]).alias("feature_names"),
    )
    acc = promos.groupBy("version").agg(F.max_by("accuracy", "registered_at").alias("accuracy"))
    act = active_version(promos).select(F.col("version").alias("_active"))
    return (
        info.join(acc, "version", "left")
        .join(F.broadcast(act), F.col("version") == F.col("_active"), "left")
        .select("version", "created_at", "n_samples", "n_features", "feature_names", "accuracy",
                F.col("_active").isNotNull().alias("active"))
    )


def snapshot_store_query(spark: SparkSession, base_dir: str, version: str | None = None) -> DataFrame:
    """Save every stored version under a snapshot root, replace the active one whole, and load it."""
    snaps = read_table(spark, base_dir, "snapshot_features")
    promos = read_table(spark, base_dir, "model_promotions")
    root = scratch_path(spark, "snapshots")
    save_snapshot(snaps, root)
    # Replace the active version with a fresh copy of its rows (taken from the source table).
    replacement = active_snapshot(snaps, promos, version)
    save_snapshot(replacement, root)
    return active_snapshot(load_snapshot(spark, root), promos, version).select(*SCHEMAS["snapshot_features"].fieldNames())


# DuckDB statement over ``snapshot_features`` for the weighted reference samples.
SNAPSHOT_REFERENCE_VALUES_SQL = """
WITH b AS (
  SELECT version, feature, histogram, bin_edges, unnest(generate_series(1, len(histogram))) AS i FROM snapshot_features
)
SELECT version, feature, CAST(i - 1 AS INTEGER) AS bin, (bin_edges[i] + bin_edges[i + 1]) / 2 AS value, histogram[i] AS weight
FROM b WHERE histogram[i] > 0
UNION ALL
SELECT version, feature, -1 AS bin, mean AS value, CAST(1 AS BIGINT) AS weight
FROM snapshot_features WHERE coalesce(list_sum(list_transform(histogram, lambda x: greatest(x, 0))), 0) = 0
"""
