"""Erasing users: every store is written anew without their rows, with a report of what was found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.store import KEY_PREFIX
from driftwood.session import scratch_path
from driftwood.sources.messages import decode_messages
from driftwood.sources.tables import read_table

# The stores that hold user data, with the report's column for each.
COUNTS = {"user_events": "n_events", "event_messages": "n_messages", "feature_log": "n_vectors", "online_entries": "n_online"}


def with_owners(name: str, rows: DataFrame) -> DataFrame:
    """A store's whole rows as ``row``, with the ids of the users they belong to as ``owners``.

    A message belongs to the user in its key and to the one in its payload.
    """
    rows = rows.withColumn("row", F.struct(*rows.columns))
    if name == "event_messages":
        rows, owners = decode_messages(rows, keep=("row",)), ["msg_key", "user_id"]
    elif name == "online_entries":
        owners = [F.when(F.col("redis_key").startswith(KEY_PREFIX), F.expr(f"substring(redis_key, {len(KEY_PREFIX) + 1})"))]
    else:
        owners = ["user_id" if name == "user_events" else "entity_id"]
    return rows.select("row", F.array_distinct(F.array_compact(F.array(*owners))).alias("owners"))


def erase_users(users: DataFrame, stores: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each store to ``out`` without the rows of ``users`` (``entity_id``), and count what each held of them.

    Ids are compared exactly; null and empty ones are ignored. All other rows
    are kept as they are, equal ones equally often. A store that ``out`` already
    holds is never overwritten: the job stops with an error.
    """
    users = users.where("entity_id <> ''").select("entity_id").distinct()
    report = users
    for name, rows in stores.items():
        owned = with_owners(name, rows)
        # Counted by user before the join, so a busy user's rows never meet in one task.
        found = owned.select(F.explode("owners").alias("entity_id")).groupBy("entity_id").agg(F.count("*").alias(COUNTS[name]))
        report = report.join(found, "entity_id", "left")
        for place in range(2 if name == "event_messages" else 1):
            owned = owned.join(users, F.get("owners", F.lit(place)) == users["entity_id"], "left_anti")
        owned.select("row.*").write.parquet(f"{out}/{name}.parquet")
    return report.select("entity_id", *[F.coalesce(COUNTS[name], F.lit(0)).alias(COUNTS[name]) for name in stores])


def user_erasure_query(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Erase the users that lead a lookup request (position 0) from all four stores, written to ``out`` (default: a new folder)."""
    users = read_table(spark, base_dir, "lookup_requests").where("position = 0")
    stores = {name: read_table(spark, base_dir, name) for name in COUNTS}
    return erase_users(users, stores, out or scratch_path(spark, "erasure"))
