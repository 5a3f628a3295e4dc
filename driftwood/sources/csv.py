"""Event history as CSV files with a header, under a declared schema.

Writing keeps values exact: timestamps with six fraction digits in UTC,
doubles in their shortest round-trip form, leading and trailing spaces kept,
nulls and NaN as empty cells. Reading turns empty cells and NaN into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.config import EVENT_FIELDS
from driftwood.functions.columns import nan_to_null
from driftwood.sources.tables import EVENT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write the 11 event columns in timestamp order (nulls last), one file per sorted range."""
    out = events.select(*[nan_to_null(n).alias(n) if n == "price" else F.col(n) for n in EVENT_FIELDS])
    ordered = out.orderBy(F.col("timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_last())
    ordered.write.options(**_OPTIONS).option("emptyValue", "").option("nullValue", "").mode("error").csv(path)


def read_events_csv(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read event CSV files with the declared schema; empty cells and NaN become null.

    ``numbered`` adds ``row_number``, each row's place in the files from 1, in the order of their names.
    """
    df = (
        spark.read.schema(EVENT_SCHEMA).options(**_OPTIONS).option("multiLine", "true").option("nanValue", "NaN")
        .option("mode", "PERMISSIVE").csv(path)
    )
    string_fields = {f.name for f in EVENT_SCHEMA.fields if f.dataType.simpleString() == "string"}

    def clean(n):
        if n == "price":
            return nan_to_null(n).alias(n)
        if n in string_fields:
            return F.when(F.col(n) != "", F.col(n)).alias(n)
        return F.col(n)

    cleaned = [clean(n) for n in EVENT_FIELDS]
    if not numbered:
        return df.select(*cleaned)
    # One task reads a file from its beginning, so these numbers rise with the place in it.
    placed = df.select(F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"), *cleaned)
    # One row a file.
    files = placed.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.coalesce(F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = files.select("_file", (earlier - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(shifts), "_file").select((F.col("_at") + F.col("_shift")).alias("row_number"), *EVENT_FIELDS)
