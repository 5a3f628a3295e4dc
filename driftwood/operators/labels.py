"""Labels for training that lie in an event's future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(events: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Add ``label`` and ``label_time``: type and time of the same user's next event, both null after the last one.

    The next event is strictly later. Of several at one time, the type that comes
    first in text order counts. The search runs within time buckets, so a busy
    user is spread over tasks; an event that is the last of its bucket looks at
    the first event of the user's next bucket, in a table of one row a bucket.
    """
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    keyed = events.withColumn("_bucket", bucket).withColumn("_at", F.struct("timestamp", "event_type"))
    firsts = keyed.groupBy("user_id", "_bucket").agg(F.min("_at").alias("_first"))
    following = firsts.select("user_id", "_bucket", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_bucket")).alias("_following"))
    later = Window.partitionBy("user_id", "_bucket").orderBy(-F.unix_micros("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    found = keyed.withColumn("_next", F.min("_at").over(later)).join(following, ["user_id", "_bucket"])
    upcoming = F.coalesce("_next", "_following")
    return found.select(*events.columns, upcoming["event_type"].alias("label"), upcoming["timestamp"].alias("label_time"))
