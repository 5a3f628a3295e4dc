"""Read-only views over the operational tables: drift reports, retraining runs, models, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.config import DEFAULTS, TRAINING_FEATURES
from driftwood.functions.columns import round_half_up
from driftwood.plans.drift import REPORT_JSON_SCHEMA, report_features
from driftwood.plans.snapshot import active_version
from driftwood.sources.tables import read_table

def _newest_first() -> list[F.Column]:
    return [F.col("checked_at").desc(), F.col("id").desc()]


def _reports(spark, base_dir):
    return read_table(spark, base_dir, "drift_reports")


def drift_history_query(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` drift report summaries, newest first."""
    if not 1 <= n <= 200:
        raise ValueError("n must lie in 1..200")
    top = _reports(spark, base_dir).orderBy(*_newest_first()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_newest_first())).cast("int").alias("rank"),
        "id", "checked_at", "window_minutes", "n_samples", "n_features_checked", "n_features_drifted",
        "max_psi", "avg_psi", "drift_detected", "trigger_retraining",
    )


def latest_report(reports: DataFrame) -> DataFrame:
    return reports.orderBy(*_newest_first()).limit(1)


def drift_latest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest full report with its drifted feature list, or nothing."""
    top = latest_report(_reports(spark, base_dir))
    return top.select(
        "id", "checked_at", "max_psi", "avg_psi", "drift_detected", "trigger_retraining",
        F.from_json("report_json", REPORT_JSON_SCHEMA)["drifted_features"].alias("drifted_features"), "report_json",
    )


def drift_timeline_query(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The last ``n`` reports, oldest first, with PSI rounded half up to 4 places."""
    top = _reports(spark, base_dir).orderBy(*_newest_first()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("checked_at", "id")).cast("int").alias("position"),
        "id", "checked_at",
        round_half_up(F.col("max_psi"), 4).alias("max_psi"), round_half_up(F.col("avg_psi"), 4).alias("avg_psi"),
        "drift_detected",
    )


def drift_latest_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked, unskipped features of the newest report."""
    feats = report_features(latest_report(_reports(spark, base_dir)))
    return feats.filter(F.col("skipped").isNull() | ~F.col("skipped")).select(
        "report_id", "ordinal", "feature", "psi", "psi_label", "ks_statistic", "ks_p_value", "drift_detected",
        "current_mean", "current_std", "ref_mean",
    )


def retraining_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All retraining runs newest first with the accuracy change (missing as 0)."""
    logs = read_table(spark, base_dir, "retraining_logs")
    w = Window.orderBy(F.col("triggered_at").desc(), F.col("id").desc())
    return logs.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "triggered_at", "trigger_reason", "samples_used",
        "accuracy_before", "accuracy_after",
        (F.coalesce("accuracy_after", F.lit(0.0)) - F.coalesce("accuracy_before", F.lit(0.0))).alias("accuracy_delta"),
        "model_version", "status",
    )


def _run_version() -> F.Column:
    return F.coalesce(F.col("params")["version"], F.lit("unknown"))


def model_versions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All training runs newest first, with defaults for a missing version or metric."""
    runs = read_table(spark, base_dir, "model_runs")
    w = Window.orderBy(F.col("start_time_ms").desc(), F.col("run_id").asc())
    return runs.select(
        F.row_number().over(w).cast("int").alias("rank"), "run_id", _run_version().alias("version"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"), F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.timestamp_millis("start_time_ms").alias("started_at"), "status",
    )


def model_versions_active_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run marked active or shown with its lower-case status."""
    runs = read_table(spark, base_dir, "model_runs")
    act = active_version(read_table(spark, base_dir, "model_promotions")).select(F.col("version").alias("_active"))
    # The active version is a single row.
    joined = runs.select("run_id", _run_version().alias("version"), "status").join(F.broadcast(act), F.col("version") == F.col("_active"), "left")
    is_active = F.col("_active").isNotNull()
    return joined.select("run_id", "version", is_active.alias("is_active"),
                         F.when(is_active, F.lit("active")).otherwise(F.lower("status")).alias("display_status"))


def active_model(promotions: DataFrame) -> DataFrame:
    """The newest promotion (ties: greater version), or no rows."""
    return promotions.orderBy(F.col("registered_at").desc(), F.col("version").desc()).limit(1)


def model_active_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active model version with its run and accuracy, or nothing."""
    return active_model(read_table(spark, base_dir, "model_promotions")).select("version", "run_id", "accuracy", "registered_at", "artifact_dir")


def _tagged(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Rows of the status tables tagged by source, in one frame, so one aggregate covers all."""
    empty_struct = "struct<a:string,b:double,c:boolean,t:timestamp,k:timestamp,i:bigint>"

    def part(name, tag, payload=None, live=None):
        df = read_table(spark, base_dir, name)
        return df.select(
            F.lit(tag).alias("_src"),
            (payload if payload is not None else F.lit(None)).cast(empty_struct).alias("_p"),
            (live if live is not None else F.lit(None)).cast("boolean").alias("_live"),
        )

    parts = [part("feature_log", "log"), part("feature_definitions", "defs"), part("retraining_logs", "runs")]
    if as_of is not None:
        parts.append(part("online_entries", "online", live=F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of))))
        parts.append(part("model_promotions", "promo", F.struct(
            F.col("version").alias("a"), F.col("accuracy").alias("b"), F.lit(None).cast("boolean").alias("c"),
            F.lit(None).cast("timestamp").alias("t"), F.col("registered_at").alias("k"), F.lit(None).cast("bigint").alias("i"))))
        parts.append(part("drift_reports", "report", F.struct(
            F.lit(None).cast("string").alias("a"), F.col("max_psi").alias("b"), F.col("drift_detected").alias("c"),
            F.col("checked_at").alias("t"), F.col("checked_at").alias("k"), F.col("id").alias("i"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count(tag: str) -> F.Column:
    return F.count(F.when(F.col("_src") == tag, 1))


def store_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of logged vectors, registered features and retraining runs (one aggregate pass)."""
    return _tagged(spark, base_dir).agg(
        _count("log").alias("offline_rows"), _count("defs").alias("registered_features"), _count("runs").alias("retraining_runs"),
    )


def health_summary_query(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One status row: store counts, live online entries, active model, latest drift verdict.

    ``as_of`` defaults to the newest write in the online table.
    """
    if as_of is None:
        as_of = read_table(spark, base_dir, "online_entries").agg(F.max("written_at")).first()[0]
    promo = F.when(F.col("_src") == "promo", F.col("_p"))
    report = F.when(F.col("_src") == "report", F.col("_p"))
    row = _tagged(spark, base_dir, as_of).agg(
        _count("log").alias("offline_rows"), _count("defs").alias("registered_features"), _count("runs").alias("retraining_runs"),
        F.count(F.when((F.col("_src") == "online") & F.col("_live"), 1)).alias("online_live"),
        F.max_by(promo, F.when(F.col("_src") == "promo", F.struct(F.col("_p.k"), F.col("_p.a")))).alias("_a"),
        F.max_by(report, F.when(F.col("_src") == "report", F.struct(F.col("_p.k"), F.col("_p.i")))).alias("_r"),
    )
    return row.select(
        "offline_rows", "registered_features", "retraining_runs", "online_live",
        F.col("_a.a").alias("active_version"), F.col("_a.b").alias("active_accuracy"),
        F.col("_r.t").alias("last_checked_at"), F.col("_r.b").alias("last_max_psi"), F.col("_r.c").alias("last_drift_detected"),
    )


def retrain_decision(reports: DataFrame, busy: bool = False, min_samples: int = DEFAULTS.min_retrain_samples,
                     severe: float = DEFAULTS.psi_severe) -> DataFrame:
    """Per report: whether to retrain and why, first matching rule wins."""
    n = F.col("n_samples")
    reason = (
        F.when(F.lit(busy), F.lit("Retraining already in progress — skipping."))
        .when(~F.coalesce(F.col("trigger_retraining"), F.lit(False)), F.lit("Drift below threshold — no retraining needed."))
        .when(n < min_samples, F.format_string("Insufficient samples: %d < %d. Collect more data before retraining.", n, F.lit(min_samples)))
        .otherwise(F.format_string(f"Drift threshold exceeded: max_psi=%.4f >= {severe}. Samples available: %d.", F.col("max_psi"), n))
    )
    go = ~F.lit(busy) & F.coalesce(F.col("trigger_retraining"), F.lit(False)) & (n >= min_samples)
    return reports.select("id", go.alias("retrain"), reason.alias("reason"))


def retrain_decision_query(spark: SparkSession, base_dir: str, busy: bool = False, min_samples: int = DEFAULTS.min_retrain_samples) -> DataFrame:
    """For each stored drift report, decide whether to retrain and why."""
    return retrain_decision(_reports(spark, base_dir), busy, min_samples)


def promotion_gate(candidates: DataFrame, promotions: DataFrame, floor: float = DEFAULTS.promotion_floor) -> DataFrame:
    """Approve a candidate whose accuracy reaches ``floor`` and at least the then-active model's.

    The active model of a candidate is the newest promotion registered before
    its start: runs and promotions are merged in time order and the last
    promotion seen is carried to each run (promotions sort after runs at equal
    times, so only strictly earlier ones count). Both tables hold one row per
    training run or promotion, so the single ordered pass is small.
    """
    runs = candidates.select(
        "run_id", "accuracy", F.timestamp_millis("start_time_ms").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_ver"), F.lit(None).cast("double").alias("_pacc"),
    )
    promos = promotions.select(
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("double").alias("accuracy"), F.col("registered_at").alias("_t"),
        F.lit(1).alias("_kind"), F.col("version").alias("_ver"), F.col("accuracy").alias("_pacc"),
    )
    order = Window.orderBy("_t", "_kind", "_ver").rowsBetween(Window.unboundedPreceding, 0)
    marked = runs.unionByName(promos).withColumn(
        "_last", F.last(F.when(F.col("_kind") == 1, F.struct(F.col("_pacc").alias("acc"))), ignorenulls=True).over(order)
    )
    act = marked.filter(F.col("_kind") == 0).select("run_id", "accuracy", F.col("_last.acc").alias("active_accuracy"))
    acc = F.col("accuracy")
    approved = acc.isNotNull() & (acc >= floor) & (F.col("active_accuracy").isNull() | (acc >= F.col("active_accuracy")))
    return act.select("run_id", "accuracy", "active_accuracy", F.coalesce(approved, F.lit(False)).alias("approved"))


def promotion_gate_query(spark: SparkSession, base_dir: str, floor: float = DEFAULTS.promotion_floor) -> DataFrame:
    """Gate verdict for every tracked run against the model active when it started."""
    return promotion_gate(read_table(spark, base_dir, "model_runs"), read_table(spark, base_dir, "model_promotions"), floor)


# DuckDB statements over the same tables that state what the views above return.
DRIFT_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY checked_at DESC, id DESC) AS INTEGER) AS rank, id, checked_at, window_minutes,
       n_samples, n_features_checked, n_features_drifted, max_psi, avg_psi, drift_detected, trigger_retraining
FROM drift_reports ORDER BY checked_at DESC, id DESC LIMIT 20
"""

DRIFT_TIMELINE_SQL = """
WITH top AS (SELECT * FROM drift_reports ORDER BY checked_at DESC, id DESC LIMIT 30)
SELECT CAST(row_number() OVER (ORDER BY checked_at, id) AS INTEGER) AS position, id, checked_at,
       CAST(round(CAST(max_psi AS DECIMAL(38,12)), 4) AS DOUBLE) AS max_psi,
       CAST(round(CAST(avg_psi AS DECIMAL(38,12)), 4) AS DOUBLE) AS avg_psi, drift_detected
FROM top
"""

RETRAINING_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY triggered_at DESC, id DESC) AS INTEGER) AS rank, id, triggered_at, trigger_reason,
       samples_used, accuracy_before, accuracy_after,
       coalesce(accuracy_after, 0.0) - coalesce(accuracy_before, 0.0) AS accuracy_delta, model_version, status
FROM retraining_logs
"""

MODEL_VERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time_ms DESC, run_id ASC) AS INTEGER) AS rank, run_id,
       coalesce(element_at(params, 'version')[1], 'unknown') AS version, coalesce(accuracy, 0.0) AS accuracy,
       coalesce(n_train, 0) AS n_train, make_timestamp(start_time_ms * 1000) AS started_at, status
FROM model_runs
"""

STORE_STATS_SQL = """
SELECT (SELECT count(*) FROM feature_log) AS offline_rows, (SELECT count(*) FROM feature_definitions) AS registered_features,
       (SELECT count(*) FROM retraining_logs) AS retraining_runs
"""


def feature_quality(feature_log: DataFrame) -> DataFrame:
    """Per UTC day and training feature: how many logged vectors have a usable value, or why they have none.

    A value is absent (no such key, or the vector is no JSON object), null,
    unusable (not a number, or not a finite one) or usable.
    """
    # NaN and infinity are no JSON; as text they count as unusable without hiding the vector's other features.
    strict = F.regexp_replace("features_json", r"(:\s*)(NaN|[-+]?Infinity)\b", '$1"$2"')
    parsed = feature_log.select(F.to_date("timestamp").alias("day"), F.try_parse_json(strict).alias("vector"))
    value = lambda name: F.try_variant_get("vector", f"$.{name}", "variant")
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.schema_of_variant(value(n)).alias("kind"), F.try_variant_get("vector", f"$.{n}", "double").alias("value")) for n in TRAINING_FEATURES])
    rows = parsed.select("day", F.inline(pairs))
    number = F.col("kind").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)") & (F.abs("value") < float("inf"))
    rows = rows.withColumn("usable", F.coalesce(number, F.lit(False)))
    usable = F.when(F.col("usable"), F.col("value"))
    return rows.groupBy("day", "feature").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("kind").isNull()).alias("n_absent"),
        F.count_if(F.coalesce(F.col("kind") == "VOID", F.lit(False))).alias("n_null"),
        F.count_if(F.col("kind").isNotNull() & (F.col("kind") != "VOID") & ~F.col("usable")).alias("n_unusable"),
        F.count_if("usable").alias("n_usable"),
        F.avg(usable).alias("mean"),
        F.avg((usable == 0).cast("double")).alias("zero_share"),
    )


def feature_quality_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quality of every training feature in the whole log."""
    return feature_quality(read_table(spark, base_dir, "feature_log"))
