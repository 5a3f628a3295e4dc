"""Event hygiene: schema checks, NaN clean-up, repeated deliveries and generated ids.

These run before any feature is computed, so a malformed or repeated event
can never reach a user's window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.config import EVENT_FIELDS, EVENT_TYPES, PLATFORMS, REGIONS, REQUIRED_FIELDS
from driftwood.functions.columns import nan_to_null

_ENUMS = {"event_type": EVENT_TYPES, "platform": PLATFORMS, "region": REGIONS}


def validation_errors() -> F.Column:
    """Array of ``FIELD:missing`` / ``FIELD:invalid`` codes, in field order."""
    checks = []
    for field in REQUIRED_FIELDS:
        col = F.col(field)
        check = F.when(col.isNull(), F.lit(f"{field}:missing"))
        if field in _ENUMS:
            check = check.when(~col.isin(*_ENUMS[field]), F.lit(f"{field}:invalid"))
        checks.append(check)
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_events(events: DataFrame) -> DataFrame:
    """Every input row with NaN prices as null, an ``errors`` list and ``valid``."""
    cleaned = events.withColumn("price", nan_to_null("price"))
    return cleaned.withColumn("errors", validation_errors()).withColumn("valid", F.size("errors") == 0)


def is_valid_event() -> F.Column:
    """Row predicate equal to ``size(errors) = 0`` without building the list."""
    cond = F.lit(True)
    for field in REQUIRED_FIELDS:
        cond = cond & F.col(field).isNotNull()
    for field, allowed in _ENUMS.items():
        cond = cond & F.col(field).isin(*allowed)
    return cond


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reasons)."""
    checked = validate_events(events)
    return checked.filter("valid").drop("errors", "valid"), checked.filter(~F.col("valid"))


def quality_summary(events: DataFrame) -> DataFrame:
    """Per UTC event date and check: rows passing (``valid``) or failing each check."""
    checked = validate_events(events)
    codes = F.when(F.col("valid"), F.array(F.lit("valid"))).otherwise(F.col("errors"))
    return (
        checked.select(F.to_date("timestamp").alias("event_date"), F.explode(codes).alias("check"))
        .groupBy("event_date", "check")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dedupe_summary(events: DataFrame) -> DataFrame:
    """One row per non-null event id: copies, first and last arrival, time of the first arrival."""
    return (
        events.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min_by("timestamp", F.struct("received_at", "timestamp")).alias("timestamp"),
        )
    )


def generated_event_id() -> F.Column:
    """Deterministic content hash for events that arrived without an id."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("event_type", "user_id", "item_id", "category", "session_id", "platform", "region")]
    parts.append(F.coalesce(F.unix_micros("timestamp").cast("string"), F.lit("")))
    parts.append(F.coalesce(F.unix_micros("received_at").cast("string"), F.lit("")))
    return F.md5(F.concat_ws("|", *parts))


def assign_missing_ids(events: DataFrame) -> DataFrame:
    """Give each row without an event id its own id ``gen-<md5>-<n>``.

    Identical id-less rows get consecutive suffixes, so every row stays a
    distinct event. Only the id-less rows are shuffled for this.
    """
    with_id = events.filter(F.col("event_id").isNotNull())
    without = events.filter(F.col("event_id").isNull()).withColumn("_h", generated_event_id())
    w = Window.partitionBy("_h").orderBy(F.col("price").asc_nulls_first(), F.col("quantity").asc_nulls_first())
    named = without.withColumn(
        "event_id", F.concat(F.lit("gen-"), F.col("_h"), F.lit("-"), F.row_number().over(w).cast("string"))
    ).drop("_h")
    return with_id.unionByName(named)


def first_arrivals(events: DataFrame) -> DataFrame:
    """Keep one row per event id: the earliest ``received_at`` (ties by content).

    An aggregation rather than a window, so repeated deliveries collapse in the
    map-side partial aggregate before the shuffle.
    """
    cols = [c for c in events.columns if c != "event_id"]
    order_key = F.struct(
        F.col("received_at"),
        F.col("timestamp"),
        F.col("event_type"),
        F.col("item_id"),
        F.col("price"),
    )
    picked = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), order_key).alias("_r"))
    return picked.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*events.columns)


def counted_events(user_events: DataFrame) -> DataFrame:
    """Valid events, NaN prices as null, one row per event id (first arrival)."""
    valid = user_events.withColumn("price", nan_to_null("price")).filter(is_valid_event())
    return first_arrivals(assign_missing_ids(valid))


def event_columns() -> list[str]:
    return list(EVENT_FIELDS)
