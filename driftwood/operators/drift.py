"""Two-sample drift statistics over long-form weighted samples.

Input rows are ``(*group, feature, value, weight, is_ref)``: raw values carry
weight 1, snapshot histograms carry their bin counts (never expanded into
repeated rows). One implementation serves raw periods, snapshots and daily
timelines; ``group`` holds e.g. the day of a timeline.

* PSI: ``lo``/``hi`` span both sides; ``k`` equal-width bins with
  ``edge[i] = lo + i*((hi-lo)/k)``, ``edge[k] = hi``; a value's bin is the
  number of inner edges ``<=`` it. ``share = count/(n + eps)``, a zero share
  becomes ``eps``; ``psi = sum((cur-ref) * ln(cur/ref))``.
* KS: largest gap between the two empirical CDFs, evaluated at each distinct
  value after summing ties. The running sums are computed inside value-range
  buckets plus the totals of all earlier buckets, so a feature with many
  distinct values is spread over many tasks rather than one.
* p-value: asymptotic Kolmogorov series with 100 terms, clamped to [0, 1],
  1 when ``lambda < 0.2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.columns import psi_label
from driftwood.session import written

ALL_EQUAL_NOTE = "all values identical"


def _side_sum(col: Column, ref: bool) -> Column:
    return F.sum(F.when(F.col("is_ref") == F.lit(ref), col))


def sample_bounds(samples: DataFrame, group: list[str]) -> DataFrame:
    """Per (group, feature): pooled min and max and each side's total weight."""
    return samples.groupBy(*group, "feature").agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.coalesce(_side_sum(F.col("weight"), True), F.lit(0)).alias("n_ref"),
        F.coalesce(_side_sum(F.col("weight"), False), F.lit(0)).alias("n_cur"),
    )


def bin_index(value: Column, lo: Column, width: Column, k: int) -> Column:
    """Number of inner edges ``lo + i*width`` (i = 1..k-1) at or below ``value``."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(k - 1)),
        F.lit(0),
        lambda acc, i: acc + F.when(lo + i.cast("double") * width <= value, 1).otherwise(0),
    )


def psi_bins(samples: DataFrame, group: list[str] | None = None, k: int = 10, eps: float = 1e-6) -> DataFrame:
    """Per (group, feature, bin): edges, both shares and the bin's PSI term.

    Features with an empty side, or whose values are all equal, give no bins.
    """
    group = list(group or [])
    bounds = sample_bounds(samples, group).filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0) & (F.col("lo") < F.col("hi")))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(k)))
    keyed = samples.join(bounds.select(*group, "feature", "lo", "width"), [*group, "feature"])
    counts = keyed.groupBy(*group, "feature", bin_index(F.col("value"), F.col("lo"), F.col("width"), k).alias("bin")).agg(
        F.coalesce(_side_sum(F.col("weight"), True), F.lit(0)).alias("c_ref"),
        F.coalesce(_side_sum(F.col("weight"), False), F.lit(0)).alias("c_cur"),
    )
    grid = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin"))
    full = grid.join(counts, [*group, "feature", "bin"], "left")

    def share(c, n):
        s = F.coalesce(F.col(c), F.lit(0)).cast("double") / (F.col(n).cast("double") + F.lit(eps))
        return F.when(s == 0, F.lit(eps)).otherwise(s)

    out = full.select(
        *group,
        "feature",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * F.col("width")).alias("lo_edge"),
        F.when(F.col("bin") == k - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("width")).alias("hi_edge"),
        share("c_ref", "n_ref").alias("ref_share"),
        share("c_cur", "n_cur").alias("cur_share"),
    )
    return out.withColumn("term", (F.col("cur_share") - F.col("ref_share")) * F.log(F.col("cur_share") / F.col("ref_share")))


def psi(samples: DataFrame, group: list[str] | None = None, k: int = 10, eps: float = 1e-6) -> DataFrame:
    """Per (group, feature) with both sides non-empty: ``psi``, ``note`` and the first bin's reference share."""
    group = list(group or [])
    bins = psi_bins(samples, group, k, eps)
    varied = bins.groupBy(*group, "feature").agg(
        F.sum("term").alias("psi"),
        F.min_by("ref_share", "bin").alias("ref_first_bin_pct"),
    ).withColumn("note", F.lit(None).cast("string"))
    bounds = sample_bounds(samples, group).filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    constant = bounds.filter(F.col("lo") == F.col("hi")).select(
        *group, "feature", F.lit(0.0).alias("psi"), F.lit(0.0).alias("ref_first_bin_pct"), F.lit(ALL_EQUAL_NOTE).alias("note")
    )
    return varied.unionByName(constant)


def _value_weights(samples: DataFrame, group: list[str]) -> DataFrame:
    return samples.groupBy(*group, "feature", "value").agg(
        F.coalesce(_side_sum(F.col("weight"), True), F.lit(0)).cast("double").alias("w_ref"),
        F.coalesce(_side_sum(F.col("weight"), False), F.lit(0)).cast("double").alias("w_cur"),
    )


def ks_statistic(samples: DataFrame, group: list[str] | None = None, buckets: int = 256) -> DataFrame:
    """Per (group, feature) with both sides non-empty: ``ks_statistic``, ``n_ref``, ``n_cur``."""
    group = list(group or [])
    keys = [*group, "feature"]
    bounds = sample_bounds(samples, group).filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
    per_value = _value_weights(samples, group).join(bounds, keys)
    span = F.col("hi") - F.col("lo")
    bucket = F.when(span > 0, F.least(F.floor((F.col("value") - F.col("lo")) / span * buckets), F.lit(buckets - 1))).otherwise(F.lit(0))
    per_value = per_value.withColumn("_b", bucket.cast("int"))
    # Totals per bucket are at most (groups x features x buckets) rows; prefix sums over them are cheap.
    bucket_totals = per_value.groupBy(*keys, "_b").agg(F.sum("w_ref").alias("_br"), F.sum("w_cur").alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_br").over(before), F.lit(0.0)).alias("_or"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0.0)).alias("_oc"),
    )
    running = Window.partitionBy(*keys, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = per_value.join(offsets, [*keys, "_b"]).select(
        *keys, "n_ref", "n_cur",
        ((F.col("_or") + F.sum("w_ref").over(running)) / F.col("n_ref")).alias("f_ref"),
        ((F.col("_oc") + F.sum("w_cur").over(running)) / F.col("n_cur")).alias("f_cur"),
    )
    return cdf.groupBy(*keys).agg(
        F.max(F.abs(F.col("f_ref") - F.col("f_cur"))).alias("ks_statistic"),
        F.first("n_ref").alias("n_ref"),
        F.first("n_cur").alias("n_cur"),
    )


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Two-sided asymptotic p-value of the KS statistic ``d`` for sizes ``n`` and ``m``."""
    lam = d * F.sqrt(n.cast("double") * m.cast("double") / (n + m).cast("double"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(F.lit(-2.0) * (j * j).cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def moments(samples: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per (group, feature): weighted mean, population std and size of each side (two-pass)."""
    group = list(group or [])
    keys = [*group, "feature"]
    pv = _value_weights(samples, group)
    first = pv.groupBy(*keys).agg(
        F.sum("w_ref").alias("ref_n"), F.sum("w_cur").alias("cur_n"),
        (F.sum(F.col("w_ref") * F.col("value")) / F.sum("w_ref")).alias("ref_mean"),
        (F.sum(F.col("w_cur") * F.col("value")) / F.sum("w_cur")).alias("cur_mean"),
    )
    second = pv.join(first, keys).groupBy(*keys).agg(
        F.first("ref_n").alias("ref_n"), F.first("cur_n").alias("cur_n"),
        F.first("ref_mean").alias("ref_mean"), F.first("cur_mean").alias("cur_mean"),
        F.sum(F.col("w_ref") * (F.col("value") - F.col("ref_mean")) ** 2).alias("_ssr"),
        F.sum(F.col("w_cur") * (F.col("value") - F.col("cur_mean")) ** 2).alias("_ssc"),
    )
    return second.select(
        *keys,
        "ref_mean",
        F.sqrt(F.col("_ssr") / F.col("ref_n")).alias("ref_std"),
        F.col("ref_n").cast("bigint").alias("ref_n"),
        "cur_mean",
        F.sqrt(F.col("_ssc") / F.col("cur_n")).alias("cur_std"),
        F.col("cur_n").cast("bigint").alias("cur_n"),
    )


def ks_test(samples: DataFrame, group: list[str] | None = None, alpha: float = 0.05) -> DataFrame:
    """KS statistic, p-value, significance and both sides' moments."""
    group = list(group or [])
    keys = [*group, "feature"]
    ks = ks_statistic(samples, group)
    mo = moments(samples, group)
    out = ks.join(mo, keys).withColumn("p_value", ks_p_value(F.col("ks_statistic"), F.col("n_ref"), F.col("n_cur")))
    return out.select(
        *keys, "ks_statistic", "p_value", (F.col("p_value") < alpha).alias("significant"),
        "ref_mean", "ref_std", "ref_n", "cur_mean", "cur_std", "cur_n",
    )


def feature_drift(
    samples: DataFrame,
    group: list[str] | None = None,
    k: int = 10,
    eps: float = 1e-6,
    alpha: float = 0.05,
    moderate: float = 0.1,
    severe: float = 0.2,
    min_current: int = 30,
) -> DataFrame:
    """Drift verdict per (group, feature) with a non-empty reference.

    Under ``min_current`` current values the feature is skipped with a reason.
    Otherwise drift is ``psi >= moderate`` or ``p < alpha``, judged before
    the published numbers are rounded to 6 places.

    The samples are read once, when this is called: they are reduced to weights
    of distinct values, which are written and serve every statistic.
    """
    group = list(group or [])
    keys = [*group, "feature"]
    samples = written(samples.groupBy(*keys, "value", "is_ref").agg(F.sum("weight").alias("weight")), "drift-samples")
    bounds = sample_bounds(samples, group).filter(F.col("n_ref") > 0)
    enough = samples.join(bounds.filter(F.col("n_cur") >= min_current).select(*keys), keys, "left_semi")
    p = psi(enough, group, k, eps)
    t = ks_test(enough, group, alpha)
    judged = p.join(t, keys).select(
        *keys,
        F.lit(False).alias("skipped"),
        F.lit(None).cast("string").alias("reason"),
        F.round("psi", 6).alias("psi"),
        psi_label(F.col("psi"), moderate, severe).alias("psi_label"),
        F.round("ks_statistic", 6).alias("ks_statistic"),
        F.round("p_value", 6).alias("ks_p_value"),
        (F.col("p_value") < alpha).alias("ks_drift_detected"),
        ((F.col("psi") >= moderate) | (F.col("p_value") < alpha)).alias("drift_detected"),
        F.round("cur_mean", 6).alias("current_mean"),
        F.round("cur_std", 6).alias("current_std"),
        F.round("ref_mean", 6).alias("ref_mean"),
        F.col("ref_first_bin_pct"),
    )
    skipped = bounds.filter(F.col("n_cur") < min_current).select(
        *keys,
        F.lit(True).alias("skipped"),
        F.format_string("Too few samples: %d (need >= %d)", F.col("n_cur").cast("bigint"), F.lit(min_current)).alias("reason"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("psi", "double"), ("psi_label", "string"), ("ks_statistic", "double"), ("ks_p_value", "double"),
            ("ks_drift_detected", "boolean"), ("drift_detected", "boolean"), ("current_mean", "double"),
            ("current_std", "double"), ("ref_mean", "double"), ("ref_first_bin_pct", "double"),
        )],
    )
    return judged.unionByName(skipped)
