"""Drawing a training mixture with target weights for domains, languages and sources.

The token budget runs down a tree of domain, language and source by weight. What
a node cannot fill goes to its siblings first; only what a whole family lacks is
shared out one level higher. Each source then gives the first documents of a
seeded order, whole epochs first and the beginning of one more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table

LEVELS = ("domain", "language", "source")
#: Weights of the tree's branches by their path; all others weigh 1.
WEIGHTS = {"article": 3.0, "long": 2.0, "article/en": 4.0, "long/en": 4.0, "short/en": 4.0}
WORDS = "[^ \\t\\n\\u000B\\f\\r]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def length_domain(words: Column) -> Column:
    """Notes, articles and long reads, as domains that every document has."""
    return F.when(words < 100, "short").when(words < 2000, "article").otherwise("long")


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    found = F.lit(1.0)
    for name, weight in weights.items():
        found = F.when(path == name, F.lit(float(weight))).otherwise(found)
    return found


def _path(depth: int) -> Column:
    return F.concat_ws("/", *LEVELS[:depth]) if depth else F.lit("")


def budgets(leaves: DataFrame, weights: Mapping[str, float], total: float) -> DataFrame:
    """Each leaf's budget, given the tokens that each can give at most (``capacity``).

    The children of a node get a common multiple of their weights, or their
    capacity if that is less. With children sorted by capacity per weight, the
    multiple is the largest that any of them would give for the rest.
    """
    known = leaves.withColumn("budget", F.lit(float(total)))
    for depth in range(1, len(LEVELS) + 1):
        nodes = known.groupBy(_path(depth - 1).alias("parent"), _path(depth).alias("node")).agg(
            F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("budget")
        )
        nodes = nodes.withColumn("weight", _weight(F.col("node"), weights)).where("weight > 0")
        order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("multiple", (F.col("budget") - before) / rest)
        share = F.least("room", F.col("weight") * F.max("multiple").over(Window.partitionBy("parent")))
        known = known.drop("budget").withColumn("node", _path(depth)).join(nodes.select("node", share.alias("budget")), "node").drop("node")
    return known


def mix_sources(documents: DataFrame, weights: Mapping[str, float] = WEIGHTS, share: float = 1.0, epochs: int = 2, seed: int = 1) -> DataFrame:
    """The drawn documents with all their columns, then mix_domain, mix_tokens and mix_epoch (0, 1, ...).

    The budget is ``share`` of the words in ``documents``; a source gives each
    document ``epochs`` times at most. Documents without words, null texts
    included, are not drawn. A null language or source is a branch of its own.
    Rows that repeat a doc_id are drawn together.
    """
    tokens = word_count(F.col("text"))
    kept = [c for c in documents.columns if c.lower() not in ("mix_domain", "mix_tokens", "mix_epoch")]
    documents = documents.select(*[F.col(f"`{c}`") for c in kept], tokens.alias("mix_tokens")).withColumn("mix_domain", length_domain(F.col("mix_tokens")))
    branch = [F.col("mix_domain"), F.coalesce("lang", F.lit("(none)")), F.coalesce("source", F.lit("(none)"))]
    counted = stored(documents.where("mix_tokens > 0").select(*[b.alias(level) for b, level in zip(branch, LEVELS)], F.col("doc_id").alias("id"), F.col("mix_tokens").alias("tokens")), "mixture-counts")

    leaves = counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * share
    leaves = budgets(leaves.withColumn("capacity", F.col("tokens") * epochs), weights, total)
    leaves = leaves.withColumn("full", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    leaves = stored(leaves.withColumn("open", F.greatest(F.col("budget") - F.col("full") * F.col("tokens"), F.lit(0.0))).select(*LEVELS, "full", "open"), "mixture-budgets")

    # The order of the epoch that is cut short. Sums over buckets of it show which bucket holds the cut.
    def place(key: str, epoch: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), epoch), 1)

    ordered = counted.join(leaves, list(LEVELS)).withColumn("place", place("id", "full")).withColumn("bucket", F.shiftright("place", 53))
    by_leaf = Window.partitionBy(*LEVELS)
    sums = ordered.groupBy(*LEVELS, "open", "bucket").agg(F.sum("tokens").alias("size"))
    sums = sums.withColumn("before", F.sum("size").over(by_leaf.orderBy("bucket")) - F.col("size"))
    cut = sums.where("before <= open and before + size > open").select(*LEVELS, "bucket", "before")
    within = ordered.join(cut, [*LEVELS, "bucket"]).groupBy(*LEVELS, "open", "before", "place").agg(F.sum("tokens").alias("size"))
    reached = F.col("before") + F.sum("size").over(by_leaf.orderBy("place"))
    ends = within.withColumn("reached", reached).where("reached > open").groupBy(*LEVELS).agg(F.min("place").alias("end"))
    plan = leaves.join(ends, list(LEVELS), "left").select(*[F.col(c).alias(f"_{c}") for c in LEVELS], F.col("full").alias("_full"), F.coalesce("end", F.lit(0)).alias("_end"))

    same = [column.eqNullSafe(F.col(f"_{level}")) for column, level in zip(branch, LEVELS)]
    drawn = documents.join(stored(plan, "mixture-plan"), same)
    copies = F.col("_full") + (place("doc_id", "_full") < F.col("_end")).cast("int")
    drawn = drawn.withColumn("_copies", copies).where("_copies > 0 and mix_tokens > 0")
    return drawn.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))).select(*[F.col(f"`{c}`") for c in kept], "mix_domain", "mix_tokens", "mix_epoch")


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture drawn from the whole ``documents`` table, one row for each time that a document is read."""
    drawn = mix_sources(table(spark, sf_dir, "documents"))
    return drawn.select("doc_id", "mix_domain", "lang", "source", "mix_tokens", "mix_epoch")
