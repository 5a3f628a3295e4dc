"""Manifests that prove each document of a dataset by a short chain of digests.

The documents of a language are the leaves of a tree, in the order of their
ids. Every inner node is the digest of its children's digests; the languages'
trees are in turn the leaves of one tree, whose root stands for the dataset.
Records from a node's digest to its children's digests are all that is stored.
A proof is found from the root downwards: the digits of a leaf's number say
which child to follow, and the other children are what the proof needs.

Records of ten levels lie together, keyed by the digest above them, so one
join leads ten levels down, and no node is asked for by more than 1,024 others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored

SEGMENT_LEVELS = 10
TASK_LEAVES = 500_000
STEP = "struct<before string, after string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_SEGMENT = pa.schema(
    [("tree", pa.string()), ("number", pa.int64()), ("size", pa.int64()), ("digest", pa.string()), ("levels", pa.int32()), ("children", pa.map_(pa.string(), pa.list_(pa.string())))]
)


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of values in lower-case hex: ``-`` for null, else the value's length in bytes, a colon and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def _join(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def build_segment(digests: list[str]) -> tuple[str, int, dict[str, list[str]]]:
    """The digest above up to 1,024 nodes, the levels between, and the children of each node there."""
    children, levels = {}, (len(digests) - 1).bit_length()
    for _ in range(levels):
        digests = [_record(children, digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], levels, children


def _record(children: dict[str, list[str]], nodes: list[str]) -> str:
    digest = _join(nodes)
    children[digest] = nodes
    return digest


def descend(digest: str, levels: int, number: int, children: dict[str, list[str]]) -> tuple[str, list[dict[str, str]]]:
    """Follow a number's binary digits down from a digest; gives the node there and, from it upwards, what stands beside the path."""
    steps = []
    for level in reversed(range(levels)):
        nodes, digit = children[digest], number >> level & 1
        steps.append({"before": "".join(nodes[:digit]), "after": "".join(nodes[digit + 1 :])})
        digest = nodes[digit]
    return digest, steps[::-1]


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number each tree's nodes from 0 in the given order, and add the tree's size; a large tree is spread over many tasks."""
    tasks = nodes.count() // TASK_LEAVES + 1
    ordered = nodes.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes").withColumn("task", F.shiftright("at", 33))
    # One row for each task and tree in it.
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("here").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "task"]).withColumn("number", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _segments(nodes: DataFrame) -> DataFrame:
    """Hash runs of 1,024 nodes (tree, number, digest, size) up to one digest each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                digest, levels, children = build_segment([n["digest"] for n in row["nodes"]])
                # The last run of a larger tree may be short, but rises as far as the others.
                while levels < SEGMENT_LEVELS and row["size"] > 1 << SEGMENT_LEVELS:
                    digest, levels = _record(children, [digest]), levels + 1
                size = (row["size"] - 1 >> SEGMENT_LEVELS) + 1
                found = {"tree": row["tree"], "number": row["run"], "size": size, "digest": digest, "levels": levels, "children": list(children.items())}
                yield pa.RecordBatch.from_pylist([found], _SEGMENT)

    runs = nodes.groupBy("tree", F.shiftright("number", SEGMENT_LEVELS).alias("run"), "size").agg(
        F.sort_array(F.collect_list(F.struct("number", "digest"))).alias("nodes")
    )
    return runs.mapInArrow(build, "tree string, number long, size long, digest string, levels int, children map<string, array<string>>")


@dataclass
class Forest:
    """Trees over numbered leaves: the leaves, the records of each ten levels from below, and each tree's top (tree, digest, height)."""

    leaves: DataFrame
    records: list[DataFrame]
    tops: DataFrame

    @classmethod
    def build(cls, leaves: DataFrame, *order: str) -> Forest:
        """Build a tree for each value of ``tree`` over the column ``digest``."""
        leaves = stored(_numbered(leaves, *order), "leaves")
        nodes, records, tops = leaves.select("tree", "number", "digest", "size"), [], None
        while nodes.head(1):
            done = stored(_segments(nodes), "segments")
            top = done.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("height"))
            tops = top if tops is None else tops.union(top)
            nodes = done.where("size > 1").select("tree", "number", "digest", "size")
            # Equal subtrees have one digest and need one record.
            records.append(done.groupBy("digest").agg(F.first("levels").alias("levels"), F.first("children").alias("children")))
        return cls(leaves, records, leaves.select("tree", "digest", F.lit(0).alias("height")).limit(0) if tops is None else tops)

    def proofs(self, requests: DataFrame, above: DataFrame | None = None) -> DataFrame:
        """For requests of leaves (tree, number, item): the leaf's digest, its tree's top and its steps, from the leaf upwards.

        A step has the digests that stand before and after a node among its
        parent's children, both empty if it is an only child. ``item`` is handed
        through. ``above`` (tree, steps) continues each tree's steps beyond its top.
        """

        def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                item = batch.schema.field("wanted").type.value_type.field("item").type
                schema = pa.schema([("tree", pa.string()), ("top", pa.string()), ("number", pa.int64()), ("digest", pa.string()), ("steps", _STEPS), ("item", item)])
                for row in batch.to_pylist():
                    children, found = dict(row["children"]), []
                    for asked in row["wanted"]:
                        digest, steps = descend(row["digest"], row["levels"], asked["number"], children)
                        found.append({"tree": row["tree"], "top": row["top"], "digest": digest, "steps": steps + row["steps"]} | asked)
                    yield pa.RecordBatch.from_pylist(found, schema)

        steps = F.array().cast(f"array<{STEP}>").alias("steps")
        tops = self.tops.withColumn("steps", steps) if above is None else self.tops.join(above, "tree")
        at = requests.select("tree", F.lit("").alias("top"), "number", F.lit("").alias("digest"), steps, "item").limit(0)
        for height in reversed(range(len(self.records))):
            starts = tops.where(F.col("height") == height).select("tree", F.col("digest").alias("top"), F.lit(0).cast("long").alias("run"), "digest", "steps")
            if height + 1 < len(self.records):
                starts = starts.union(at.select("tree", "top", F.col("number").alias("run"), "digest", "steps"))
            wanted = requests.select("tree", "number", "item")
            if height:
                wanted = wanted.select("tree", F.shiftright("number", SEGMENT_LEVELS * height).alias("number"), F.lit(0).alias("item")).distinct()
            kind = wanted.schema["item"].dataType.simpleString()
            wanted = wanted.groupBy("tree", F.shiftright("number", SEGMENT_LEVELS).alias("run")).agg(F.collect_list(F.struct("number", "item")).alias("wanted"))
            rows = starts.join(wanted, ["tree", "run"]).join(self.records[height], "digest")
            at = rows.select("tree", "top", "digest", "levels", "children", "steps", "wanted").mapInArrow(
                lead, f"tree string, top string, number long, digest string, steps array<{STEP}>, item {kind}"
            )
        return at


def fold(digest: Column, steps: Column) -> Column:
    """The digest at the end of a proof's steps."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_documents(documents: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and check each document, as received, against its root.

    ``documents`` has doc_id, lang, ``leaf`` (``row_digest`` of the document on
    record) and ``received`` (the same of the copy to check). The result has
    doc_id, leaf, subroot (its language's digest), root, proof_sha256 (digest of
    the proof's digests in order), folded_root (what the received copy leads to)
    and verified (whether that is the root).

    A null lang is a language of its own, before the others. Null ids come first.
    Rows that repeat an id are leaves of their own, ordered by their digests. An
    empty table gives an empty result; other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit("")).alias("tree")
    leaves = documents.select(tree, F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "received")
    languages = Forest.build(stored(leaves, "row-digests"), "doc_id", "digest", "received")
    dataset = Forest.build(languages.tops.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest"), "lang")
    above = dataset.proofs(dataset.leaves.withColumn("item", F.col("lang")))
    root = F.lit((dataset.tops.first() or {"digest": None})["digest"]).cast("string")
    found = languages.proofs(languages.leaves.withColumn("item", F.struct("doc_id", "received")), above.select(F.col("item").alias("tree"), "steps"))
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        "item.doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"), F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.col("item.received"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
