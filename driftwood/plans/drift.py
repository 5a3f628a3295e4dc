"""Drift monitoring jobs over the offline feature log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.config import DEFAULTS, TRAINING_FEATURES
from driftwood.functions.columns import parse_features, psi_label
from driftwood.operators import drift as ops
from driftwood.plans.snapshot import active_snapshot, reference_values
from driftwood.session import scratch_path
from driftwood.sources.tables import read_table

RESULT_COLUMNS = [
    "feature", "skipped", "reason", "psi", "psi_label", "ks_statistic", "ks_p_value", "ks_drift_detected",
    "drift_detected", "current_mean", "current_std", "ref_mean",
]
INSUFFICIENT_NOTE = "Insufficient samples for drift check."
NO_SNAPSHOT_ERROR = "no snapshot"


def feature_values(feature_log: DataFrame, start=None, end=None, names=TRAINING_FEATURES) -> DataFrame:
    """Long form ``(id, entity_id, timestamp, feature, value)`` of numeric feature values.

    Absent keys, JSON null, NaN, infinity, text (even numeric text) and booleans give no row.
    """
    log = feature_log
    if start is not None:
        log = log.filter(F.col("timestamp") >= F.lit(start))
    if end is not None:
        log = log.filter(F.col("timestamp") <= F.lit(end))
    parsed = log.select("id", "entity_id", "timestamp", parse_features("features_json", names).alias("f"))
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"f.{n}").alias("value")) for n in names])
    return parsed.select("id", "entity_id", "timestamp", F.inline(pairs)).filter(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    )


def default_split(feature_log: DataFrame, days: int = 5) -> dt.datetime:
    """Start of the UTC day ``days`` before the newest logged vector: the recent period under watch."""
    newest = feature_log.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return dt.datetime(1970, 1, 1)
    start = newest - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day)


def newest_time(df: DataFrame, col: str = "timestamp"):
    return df.agg(F.max(col)).first()[0]


def period_samples(feature_log: DataFrame, split) -> DataFrame:
    """Raw values as weight-1 samples; reference before ``split``, current from it."""
    vals = feature_values(feature_log)
    return vals.select("feature", "value", F.lit(1).cast("bigint").alias("weight"), (F.col("timestamp") < F.lit(split)).alias("is_ref"))


def _split_or_default(log, split):
    return default_split(log) if split is None else split


# ---- registered queries over two periods ------------------------------------


def feature_values_query(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Numeric training-feature values of logged vectors in long form."""
    return feature_values(read_table(spark, base_dir, "feature_log"), start, end)


def psi_bins_query(spark: SparkSession, base_dir: str, split=None, k: int = 10) -> DataFrame:
    """Per feature and bin: both periods' shares and the bin's PSI contribution."""
    log = read_table(spark, base_dir, "feature_log")
    return ops.psi_bins(period_samples(log, _split_or_default(log, split)), [], k, DEFAULTS.psi_epsilon)


def psi_query(spark: SparkSession, base_dir: str, split=None, k: int = 10) -> DataFrame:
    """Population stability index of each feature between the two periods."""
    log = read_table(spark, base_dir, "feature_log")
    return ops.psi(period_samples(log, _split_or_default(log, split)), [], k, DEFAULTS.psi_epsilon).select("feature", "psi", "note")


def ks_statistic_query(spark: SparkSession, base_dir: str, split=None) -> DataFrame:
    """Two-sample KS statistic of each feature between the two periods."""
    log = read_table(spark, base_dir, "feature_log")
    return ops.ks_statistic(period_samples(log, _split_or_default(log, split))).select("feature", "ks_statistic")


def ks_test_query(spark: SparkSession, base_dir: str, split=None, alpha: float = 0.05) -> DataFrame:
    """Two-sided KS test per feature with p-value, significance and moments."""
    log = read_table(spark, base_dir, "feature_log")
    return ops.ks_test(period_samples(log, _split_or_default(log, split)), [], alpha)


def feature_drift_query(spark: SparkSession, base_dir: str, split=None) -> DataFrame:
    """Drift verdict per feature from PSI and the KS test."""
    log = read_table(spark, base_dir, "feature_log")
    s = DEFAULTS
    return ops.feature_drift(period_samples(log, _split_or_default(log, split)), [], s.psi_bins, s.psi_epsilon, s.ks_alpha,
                             s.psi_moderate, s.psi_severe, s.min_drift_samples)


def drift_daily_backfill_query(spark: SparkSession, base_dir: str, split=None) -> DataFrame:
    """Daily drift timeline of each feature against raw training-period values.

    The reference period is compressed to ``(feature, value, weight)`` once and
    then paired with each day of the current period, so its size is bounded by
    distinct values rather than rows.
    """
    log = read_table(spark, base_dir, "feature_log")
    split = _split_or_default(log, split)
    vals = feature_values(log)
    ref = vals.filter(F.col("timestamp") < F.lit(split)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("weight"))
    cur_rows = log.filter(F.col("timestamp") >= F.lit(split)).withColumn("day", F.to_date("timestamp"))
    day_counts = cur_rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_samples"))
    # The list of days is bounded by the calendar span of the current period.
    days = [r[0] for r in day_counts.select("day").collect()]
    if not days:
        return log.sparkSession.createDataFrame([], "day date, feature string, n_samples bigint, skipped boolean, psi double, ks_p_value double, drift_detected boolean")
    ref_days = ref.select(F.explode(F.array(*[F.lit(d) for d in days])).alias("day"), "feature", "value", "weight", F.lit(True).alias("is_ref"))
    cur = vals.filter(F.col("timestamp") >= F.lit(split)).select(
        F.to_date("timestamp").alias("day"), "feature", "value", F.lit(1).cast("bigint").alias("weight"), F.lit(False).alias("is_ref")
    )
    s = DEFAULTS
    res = ops.feature_drift(ref_days.unionByName(cur), ["day"], s.psi_bins, s.psi_epsilon, s.ks_alpha, s.psi_moderate, s.psi_severe, s.min_drift_samples)
    return res.join(F.broadcast(day_counts), "day").select("day", "feature", "n_samples", "skipped", "psi", "ks_p_value", "drift_detected")


# ---- checks against the active snapshot ---------------------------------------


def _snapshot_and_window(spark, base_dir, as_of, window_minutes, version):
    log = read_table(spark, base_dir, "feature_log")
    snaps = read_table(spark, base_dir, "snapshot_features")
    promos = read_table(spark, base_dir, "model_promotions")
    as_of = newest_time(log) if as_of is None else as_of
    start = as_of - dt.timedelta(minutes=window_minutes)
    live = log.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(as_of)))
    snap = active_snapshot(snaps, promos, version)
    return log, snap, live, as_of


def snapshot_samples(snap: DataFrame, live_values: DataFrame) -> DataFrame:
    """Snapshot midpoints (reference) with live values of the snapshot's features (current)."""
    ref = reference_values(snap).select("feature", "value", "weight", F.lit(True).alias("is_ref"))
    feats = snap.select("feature").distinct()
    cur = live_values.join(feats, "feature", "left_semi").select("feature", "value", F.lit(1).cast("bigint").alias("weight"), F.lit(False).alias("is_ref"))
    return ref.unionByName(cur)


def drift_results(snap: DataFrame, live_values: DataFrame) -> DataFrame:
    s = DEFAULTS
    samples = snapshot_samples(snap, live_values)
    return ops.feature_drift(samples, [], s.psi_bins, s.psi_epsilon, s.ks_alpha, s.psi_moderate, s.psi_severe, s.min_drift_samples)


def drift_report_query(spark: SparkSession, base_dir: str, as_of=None, window_minutes: int = 60, version: str | None = None) -> DataFrame:
    """Per-feature drift of the trailing window against the active snapshot's histogram.

    Warning: the reference sample is rebuilt from bin midpoints, which differ from the
    raw training values, so unchanged data can look drifted. Fewer than 30 rows
    in the window, or no snapshot, give zero rows.
    """
    log, snap, live, as_of = _snapshot_and_window(spark, base_dir, as_of, window_minutes, version)
    res = drift_results(snap, feature_values(live)).select(*RESULT_COLUMNS)
    n_live = live.count()
    if n_live < DEFAULTS.min_drift_samples or snap.limit(1).count() == 0:
        return res.limit(0)
    return res


REPORT_SCHEMA = T.StructType([
    T.StructField("checked_at", T.TimestampType()), T.StructField("window_minutes", T.IntegerType()),
    T.StructField("n_samples", T.LongType()), T.StructField("n_features_checked", T.IntegerType()),
    T.StructField("n_features_drifted", T.IntegerType()), T.StructField("max_psi", T.DoubleType()),
    T.StructField("avg_psi", T.DoubleType()), T.StructField("drift_detected", T.BooleanType()),
    T.StructField("trigger_retraining", T.BooleanType()), T.StructField("drifted_features", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()), T.StructField("note", T.StringType()),
])


def summarize_results(results: DataFrame, group: list[str], severe: float = 0.2) -> DataFrame:
    """Roll per-feature results up to one report row per group.

    ``max_psi`` and ``avg_psi`` use the rounded PSI of unskipped features (0
    if none); ``trigger_retraining`` is ``max_psi >= severe``; the drifted
    feature list follows training-feature order.
    """
    order = F.array_position(F.array(*[F.lit(n) for n in TRAINING_FEATURES]), F.col("feature"))
    unskipped_psi = F.when(~F.col("skipped"), F.col("psi"))
    agg = results.groupBy(*group).agg(
        F.count(F.lit(1)).cast("int").alias("n_features_checked"),
        F.count(F.when(F.col("drift_detected"), 1)).cast("int").alias("n_features_drifted"),
        F.coalesce(F.max(unskipped_psi), F.lit(0.0)).alias("_max"),
        F.coalesce(F.avg(unskipped_psi), F.lit(0.0)).alias("_avg"),
        F.array_sort(F.collect_list(F.when(F.col("drift_detected"), F.struct(order.alias("o"), F.col("feature").alias("f"))))).alias("_d"),
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.struct(*RESULT_COLUMNS).alias("r")))).alias("_fr"),
    )
    return agg.select(
        *group, "n_features_checked", "n_features_drifted",
        F.round("_max", 6).alias("max_psi"), F.round("_avg", 6).alias("avg_psi"),
        (F.col("n_features_drifted") > 0).alias("drift_detected"),
        (F.col("_max") >= severe).alias("trigger_retraining"),
        F.transform("_d", lambda x: x["f"]).alias("drifted_features"),
        F.transform("_fr", lambda x: x["r"]).alias("feature_results"),
    )


def run_drift_check(spark: SparkSession, feature_log: DataFrame, snapshots: DataFrame, promotions: DataFrame, as_of,
                    window_minutes: int = 60, version: str | None = None, reports_path: str | None = None) -> DataFrame:
    """One drift check: a report row, appended to ``reports_path`` unless it is an early exit."""
    if not 5 <= window_minutes <= 1440:
        raise ValueError("window_minutes must lie in 5..1440")
    start = as_of - dt.timedelta(minutes=window_minutes)
    live = feature_log.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(as_of)))
    return report_window(feature_values(live), live.count(), active_snapshot(snapshots, promotions, version), as_of, window_minutes, reports_path)


def report_window(live_values: DataFrame, n_live: int, snap: DataFrame, as_of, window_minutes: int, reports_path: str | None = None) -> DataFrame:
    """The report row of one window, given its ``n_live`` vectors' values (``feature``, ``value``) and a snapshot."""
    spark = snap.sparkSession
    if snap.limit(1).count() == 0:
        row = (as_of, window_minutes, None, None, None, None, None, None, None, None, NO_SNAPSHOT_ERROR, None)
        return spark.createDataFrame([row], REPORT_SCHEMA)
    if n_live < DEFAULTS.min_drift_samples:
        row = (as_of, window_minutes, n_live, None, None, None, None, False, False, None, None, INSUFFICIENT_NOTE)
        return spark.createDataFrame([row], REPORT_SCHEMA)
    results = drift_results(snap, live_values)
    report = summarize_results(results, [], DEFAULTS.psi_severe).select(
        F.lit(as_of).cast("timestamp").alias("checked_at"), F.lit(window_minutes).alias("window_minutes"),
        F.lit(n_live).cast("bigint").alias("n_samples"), "*",
    )
    report = report.withColumn("error", F.lit(None).cast("string")).withColumn("note", F.lit(None).cast("string"))
    if reports_path:
        report.write.mode("append").parquet(reports_path)
        stored = spark.read.parquet(reports_path).filter(F.col("checked_at") == F.lit(as_of))
        return stored.select(*REPORT_SCHEMA.fieldNames())
    return report.select(*REPORT_SCHEMA.fieldNames())


def drift_check_query(spark: SparkSession, base_dir: str, as_of=None, window_minutes: int = 60, version: str | None = None) -> DataFrame:
    """Compare the last window of logged vectors with the active snapshot and store the report."""
    log = read_table(spark, base_dir, "feature_log")
    as_of = newest_time(log) if as_of is None else as_of
    return run_drift_check(
        spark, log, read_table(spark, base_dir, "snapshot_features"), read_table(spark, base_dir, "model_promotions"),
        as_of, window_minutes, version, reports_path=scratch_path(spark, "drift-reports"),
    )


def daily_reports(feature_log: DataFrame, snap: DataFrame, reports_path: str) -> DataFrame:
    """The drift report of every UTC day of the log, all days in one job, as :func:`run_drift_check` gives it for that day.

    A day's window ends at ``checked_at``, the next midnight, and includes both
    midnights. Reports are appended to ``reports_path``; days that could not be
    judged (no snapshot, or under 30 vectors) are only returned.
    """
    spark, s = feature_log.sparkSession, DEFAULTS
    midnight = F.date_trunc("day", "timestamp")
    ends = F.array(midnight + F.expr("INTERVAL 1 DAY"), F.when(F.col("timestamp") == midnight, midnight))
    log = feature_log.withColumn("timestamp", F.explode(F.array_compact(ends)))
    # One row a day: bounded by the calendar.
    sizes = log.groupBy(F.col("timestamp").alias("checked_at")).agg(F.count("*").alias("n_samples")).collect()
    known = snap.limit(1).count() > 0
    judged = [r["checked_at"] for r in sizes if known and r["n_samples"] >= s.min_drift_samples]
    unjudged = [
        (r["checked_at"], 1440, r["n_samples"], None, None, None, None, False, False, None, None, INSUFFICIENT_NOTE) if known
        else (r["checked_at"], 1440, None, None, None, None, None, None, None, None, "No snapshot available.", None)
        for r in sizes if r["checked_at"] not in judged
    ]
    out = spark.createDataFrame(unjudged, REPORT_SCHEMA)
    if not judged:
        return out
    days = F.explode(F.array(*[F.lit(day) for day in judged]))
    reference = reference_values(snap).select(days.alias("checked_at"), "feature", "value", "weight", F.lit(True).alias("is_ref"))
    live = feature_values(log.where(F.col("timestamp").isin(judged))).join(snap.select("feature").distinct(), "feature", "left_semi").select(
        F.col("timestamp").alias("checked_at"), "feature", "value", F.lit(1).cast("bigint").alias("weight"), F.lit(False).alias("is_ref")
    )
    results = ops.feature_drift(reference.unionByName(live), ["checked_at"], s.psi_bins, s.psi_epsilon, s.ks_alpha, s.psi_moderate, s.psi_severe, s.min_drift_samples)
    counts = spark.createDataFrame(sizes, "checked_at timestamp, n_samples bigint")
    reports = summarize_results(results, ["checked_at"], s.psi_severe).join(counts, "checked_at").select(
        "*", F.lit(1440).alias("window_minutes"), F.lit(None).cast("string").alias("error"), F.lit(None).cast("string").alias("note")
    )
    reports.select(*REPORT_SCHEMA.fieldNames(), "feature_results").write.mode("append").parquet(reports_path)
    stored = spark.read.parquet(reports_path).where(F.col("checked_at").isin(judged))
    return out.unionByName(stored.select(*REPORT_SCHEMA.fieldNames()))


def drift_check_daily_query(spark: SparkSession, base_dir: str, version: str | None = None) -> DataFrame:
    """Build the daily drift history of the whole feature log against the active snapshot."""
    snap = active_snapshot(read_table(spark, base_dir, "snapshot_features"), read_table(spark, base_dir, "model_promotions"), version)
    return daily_reports(read_table(spark, base_dir, "feature_log"), snap, scratch_path(spark, "drift-reports"))


def drift_feature_pairs_query(spark: SparkSession, base_dir: str, as_of=None, window_minutes: int = 60, version: str | None = None) -> DataFrame:
    """Each active snapshot feature with its reference size and live value count."""
    log, snap, live, as_of = _snapshot_and_window(spark, base_dir, as_of, window_minutes, version)
    ref = snap.groupBy("feature").agg(
        F.sum(F.aggregate(F.coalesce("histogram", F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n_reference")
    )
    cur = feature_values(live).groupBy("feature").agg(F.count(F.lit(1)).alias("n_current"))
    out = ref.join(cur, "feature", "left").select(
        "feature", F.col("n_reference").cast("bigint").alias("n_reference"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
    )
    return out.withColumn("skipped", F.col("n_current") < DEFAULTS.min_drift_samples)


# ---- stored report views -------------------------------------------------------

FEATURE_RESULT_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("skipped", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("psi", T.DoubleType()),
    T.StructField("psi_label", T.StringType()), T.StructField("ks_statistic", T.DoubleType()),
    T.StructField("ks_p_value", T.DoubleType()), T.StructField("ks_drift_detected", T.BooleanType()),
    T.StructField("drift_detected", T.BooleanType()), T.StructField("current_mean", T.DoubleType()),
    T.StructField("current_std", T.DoubleType()), T.StructField("ref_mean", T.DoubleType()),
]))
REPORT_JSON_SCHEMA = T.StructType([
    T.StructField("drifted_features", T.ArrayType(T.StringType())),
    T.StructField("feature_results", FEATURE_RESULT_SCHEMA),
])


def report_features(reports: DataFrame) -> DataFrame:
    """One row per element of each stored report's feature results, with its 0-based place."""
    parsed = reports.select(F.col("id").alias("report_id"), F.from_json("report_json", REPORT_JSON_SCHEMA).alias("_r"))
    return parsed.select("report_id", F.posexplode("_r.feature_results").alias("ordinal", "r")).select(
        "report_id", F.col("ordinal").cast("int").alias("ordinal"), "r.*"
    )


def psi_label_query(spark: SparkSession, base_dir: str, moderate: float = 0.1, severe: float = 0.2) -> DataFrame:
    """Severity label of every stored per-feature PSI."""
    feats = report_features(read_table(spark, base_dir, "drift_reports"))
    return feats.filter(F.col("psi").isNotNull() & ~F.isnan("psi")).select(
        "report_id", "ordinal", "feature", "psi", psi_label(F.col("psi"), moderate, severe).alias("label")
    )
