"""Results of a job's stages in the shared folder, so that a lost executor costs no rerun of them."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import driftwood
from driftwood.session import scratch_path

_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that they need no copy of their own."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        _SHIPPED.add(context.applicationId)
        home = os.path.dirname(os.path.dirname(os.path.abspath(driftwood.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="driftwood-code-"), "driftwood-code")
        context.addPyFile(shutil.make_archive(archive, "zip", home, "driftwood"))


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A corpus table, by any path that Spark can read."""
    ship_code(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a stage's result under ``spark.checkpoint.dir`` and read it back."""
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_bytes_total(documents: DataFrame, column: str = "text") -> int:
    """Bytes of all texts; sizes the partitions of later steps."""
    from pyspark.sql import functions as F

    return documents.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]
