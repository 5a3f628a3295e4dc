"""Near copies among embeddings, by binary codes that learned rotations make.

Iterative quantisation turns the vectors until their signs lose least. The sign bits
are cut into chunks, each the key of one table; two vectors that share a
key are compared by their original values. There are so many tables that a pair at
the threshold shares no key with a chance of one in 10,000 only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components, smallest_reachable
from driftwood.llm.storage import stored, table
from driftwood.llm.text import mix

SAMPLE = 10_000
MISSED = 1e-4
BLOCK = 512


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """The rotation that brings vectors closest to the corners that their signs name."""
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(vectors @ turned).T @ vectors)
        turned = (left @ right).T
    return turned


def bit_agreement(units: np.ndarray, mean: np.ndarray, threshold: float) -> np.ndarray:
    """For each unit vector, how likely a sign bit is the same for it and a made partner at the threshold.

    The bits are taken around the mean. Where vectors share a direction, that
    widens the angle between them.
    """
    beside = np.random.default_rng(11).normal(size=units.shape)
    beside -= np.einsum("ij,ij->i", beside, units)[:, None] * units
    beside /= np.maximum(np.linalg.norm(beside, axis=1, keepdims=True), 1e-300)
    one, two = units - mean, threshold * units + np.sqrt(max(1 - threshold**2, 0)) * beside - mean
    lengths = np.maximum(np.linalg.norm(one, axis=1) * np.linalg.norm(two, axis=1), 1e-300)
    return 1 - np.arccos(np.clip(np.einsum("ij,ij->i", one, two) / lengths, -1, 1)) / pi


def tables_needed(agreement: np.ndarray, width: int, missed: float = MISSED) -> int:
    """The least number of tables of ``width`` bits in which pairs share no key with a mean chance of ``missed``."""
    shared, low, high = np.clip(agreement, 1e-3, 1 - 1e-12) ** width, 0, 1
    while ((1 - shared) ** high).mean() > missed:
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if ((1 - shared) ** middle).mean() > missed else (low, middle)
    return high


def table_keys(vectors: np.ndarray, labels: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], width: int, tables: int) -> np.ndarray:
    """For each vector one key for each table: label, table and ``width`` sign bits."""
    bits = np.hstack([(vectors - mean) @ r > 0 for r in rotations])
    weights = (np.uint64(1) << np.arange(width, dtype=np.uint64))
    keys = np.zeros((len(vectors), tables), dtype=np.uint64)
    for number in range(tables):
        chunk = bits[:, number * width : (number + 1) * width] @ weights
        keys[:, number] = mix(mix(chunk + (np.uint64(number + 1) << np.uint64(40))) ^ mix(labels.astype(np.int64).view(np.uint64)))
    return keys.view(np.int64)


def compare_bucket(number: int, ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, vectors: np.ndarray, threshold: float, both: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one links with in this table, and the smallest id that these links lead to.

    Pairs that share a key of an earlier table were counted there. ``both`` marks the
    pairs that this group is to compare, if it isn't all of them.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    linked = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(linked, False)
    if both is not None:
        linked &= both
    for earlier in range(number):
        linked &= keys[:, earlier, None] != keys[None, :, earlier]
    return linked @ copies, smallest_reachable(linked, ids)


def near_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept.

    Vectors link if their labels are equal and their cosine reaches ``threshold``.
    Those without label, null, of length zero or with null or non-finite parts link with
    nothing. Vectors of different lengths raise a ValueError. The component is the smallest vec_id that links lead to; its vector is kept.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = "label is not null and vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    full = vectors.where(usable)
    distinct = stored(full.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    count = distinct.count()
    widths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if len(widths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(widths)}")

    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) <= min(1.0, SAMPLE / count) * 1_000_003).select("vector").toArrow()
    sample = np.array(sample["vector"].to_pylist(), dtype=np.float64).reshape(-1, widths[0])
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    mean = sample.mean(axis=0) if len(sample) else np.zeros(widths[0])
    # Keys as long as it takes to tell this many vectors apart.
    width = max(8, ceil(log2(count)))
    tables = tables_needed(bit_agreement(sample, mean, min(threshold, 1.0)), width) if len(sample) else 1
    rotations = [learn_rotation(sample - mean, seed) for seed in range(ceil(tables * width / widths[0]))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, widths[0])
            own = own / np.abs(own).max(axis=1, keepdims=True)
            unit = own / np.linalg.norm(own, axis=1, keepdims=True)
            keys = table_keys(unit, batch.column(2).to_numpy(), mean, rotations, width, tables)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables), pa.array(keys.ravel()))
            units = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * widths[0]), pa.array(unit.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), units, batch.column(3), lists], ["id", "vector", "copies", "keys"])

    coded = stored(distinct.select("id", "vector", "label", "copies").mapInArrow(encode, "id long, vector array<double>, copies long, keys array<long>"), "vector-codes")
    keys = coded.select("id", F.posexplode("keys").alias("number", "key"))
    shared = keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size")
    # Large buckets are compared block by block, each pair of blocks in a group of its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = keys.join(shared, "key").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = placed.select("id", "number", "key", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    groups = groups.join(coded, "id").repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            names = np.column_stack([held[c].to_numpy() for c in ("key", "one", "two")])
            begins = np.flatnonzero(np.append(True, (names[1:] != names[:-1]).any(axis=1)))
            yield from compared(held[: begins[-1]], begins)
            held = held[begins[-1] :]
        if held is not None:
            yield from compared(held, np.array([0, len(held)]))

    def compared(rows: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        ids, copies, number, block, one, two = (rows[c].to_numpy() for c in ("id", "copies", "number", "block", "one", "two"))
        own = rows["keys"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
        values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, widths[0])
        links, lowest = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        for a, b in zip(begins[:-1], begins[1:]):
            both = block[a:b, None] != block[None, a:b] if one[a] != two[a] else None
            links[a:b], lowest[a:b] = compare_bucket(int(number[a]), ids[a:b], copies[a:b], own[a:b], values[a:b], threshold, both)
        found = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(lowest[found])], ["id", "links", "low"])

    found = stored(groups.select("id", "number", "key", "block", "one", "two", "vector", "copies", "keys").mapInArrow(compare, "id long, links long, low long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = distinct.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return full.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id").union(
        vectors.where(f"not coalesce({usable}, false)").select("vec_id", F.lit(0).cast("long"), "vec_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all rows of ``embeddings``."""
    return near_vectors(table(spark, sf_dir, "embeddings"))
