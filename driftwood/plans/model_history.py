"""Comparing promoted models on the same data: every model scores the whole feature log, day by day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.config import TRAINING_FEATURES
from driftwood.plans.reports import active_model
from driftwood.plans.training import LABEL, training_frame
from driftwood.sources.tables import read_table

TREE_DEPTH, BATCH_ROWS = 4, 2000
ACCURACY = "version string, day date, n_rows bigint, n_correct bigint, accuracy double, n_gained bigint, n_lost bigint"


def tree_tables(trees: DataFrame) -> list[tuple]:
    """Each version's trees as arrays: version, labels in text order, each tree's label, features, thresholds, leaves.

    Saved models are small, a few hundred trees a version, so they are brought to the driver and sent to every task.
    """
    place = {name: i for i, name in enumerate(TRAINING_FEATURES)}
    versions: dict[str, list] = {}
    for row in trees.collect():
        versions.setdefault(row["version"], []).append(row)
    tables = []
    for version, rows in sorted(versions.items()):
        labels = sorted({r["label"] for r in rows}, key=str.encode)
        # A feature that the vectors lack counts as zero: it reads the column after the last one.
        features = [[place.get(name, len(place)) for name in r["split_features"]] for r in rows]
        tables.append((
            version, labels, np.array([labels.index(r["label"]) for r in rows]), np.array(features),
            np.array([r["thresholds"] for r in rows]), np.array([r["leaf_values"] for r in rows]),
        ))
    return tables


def predict_versions(matrix: DataFrame, tables: list[tuple]) -> DataFrame:
    """Add ``predictions`` to rows with a ``features`` array: each version's label, by version.

    A tree sends a value up to its threshold to the left. A label's score sums
    its trees; the greatest score wins, on a tie the first label in text order.
    """
    depth, batch_rows = TREE_DEPTH, BATCH_ROWS

    @F.pandas_udf("map<string,string>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for first in range(0, len(batch), batch_rows):
                values = np.stack(batch.iloc[first : first + batch_rows].to_numpy()).astype(np.float64)
                values = np.pad(values, ((0, 0), (0, 1)))
                rows, predicted = np.arange(len(values))[:, None], {}
                for version, labels, owner, features, thresholds, leaves in tables:
                    tree, node = np.arange(len(owner))[None, :], np.zeros((len(values), len(owner)), dtype=np.int64)
                    for _ in range(depth):
                        node = 2 * node + 1 + (values[rows, features[tree, node]] > thresholds[tree, node])
                    votes = leaves[tree, node - (2**depth - 1)]
                    scores = np.stack([votes[:, owner == label].sum(axis=1) for label in range(len(labels))], axis=1)
                    predicted[version] = np.array(labels, dtype=object)[scores.argmax(axis=1)]
                found += [dict(zip(predicted, row)) for row in zip(*predicted.values())]
            yield pd.Series(found)

    return matrix.withColumn("predictions", predict("features"))


def accuracy_by_day(feature_log: DataFrame, promotions: DataFrame, trees: DataFrame) -> DataFrame:
    """Per promoted version and UTC day: vectors, right predictions, and those won and lost against the active model.

    Versions without saved trees are left out; if the active one has none,
    nothing can be won or lost, and both counts are null.
    """
    tables = tree_tables(trees.join(promotions.select("version").distinct(), "version", "left_semi"))
    if not tables:
        return feature_log.sparkSession.createDataFrame([], ACCURACY)
    active = active_model(promotions).first()["version"]
    vectors = training_frame(feature_log).select(F.to_date("timestamp").alias("day"), LABEL, F.array(*TRAINING_FEATURES).alias("features"))
    scored = predict_versions(vectors, tables).withColumn("active_right", F.col("predictions")[active] == F.col(LABEL))
    right = scored.select("day", "active_right", LABEL, F.explode("predictions").alias("version", "prediction")).withColumn("right", F.col("prediction") == F.col(LABEL))
    known = any(version == active for version, *_ in tables)
    count = lambda condition: F.count_if(condition) if known else F.lit(None).cast("bigint")
    return right.groupBy("version", "day").agg(
        F.count("*").alias("n_rows"), F.count_if("right").alias("n_correct"),
        F.round(F.count_if("right").cast("decimal(20,0)") / F.count("*"), 4).cast("double").alias("accuracy"),
        count(F.col("right") & ~F.col("active_right")).alias("n_gained"), count(~F.col("right") & F.col("active_right")).alias("n_lost"),
    )


def model_accuracy_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily accuracy of every promoted model over the whole feature log, to see when the active one decays."""
    return accuracy_by_day(*[read_table(spark, base_dir, name) for name in ("feature_log", "model_promotions", "model_trees")])
