"""Documents whose sets of word shingles are nearly equal, found without comparing all of them.

The join treats sets by size. Two similar sets share all but a few elements. A
small set therefore gives one key for each subset it may share with a partner.
A large set has too many of those: it is cut into parts by the elements' hashes,
one part more than there may be differences, so that two similar sets agree in
at least one part. In a set of few elements that part may be empty, so such sets are cut
in several independent ways. Sets that share a key form a family, and inside a family
inverted lists from shingles to sets count the exact overlaps.

In a large corpus, common phrases chain unlike sets into ever larger families.
These are split first: short sketches of the sets tell which of those that share
a key can be similar at all, and only such pairs stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from math import ceil, comb, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwood.llm.components import connected_components, smallest_reachable
from driftwood.llm.storage import stored, table
from driftwood.llm.text import Words, mix, rolling, words_of

BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
BROADCAST_MEMBERS = 1_000_000
LONGEST = 2**40
MISSED = 1e-9
#: Beyond this size one way to cut a set is enough.
FEW_ELEMENTS = 120
SKETCH_BITS = 256
#: Up to this many documents of a key are compared by a join.
FEW_SHARE = 16
SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]


def miss_chance(parts: int, differences: int, shared: int, fullness: int) -> float:
    """The chance that two sets, cut into parts by hash, agree in no part of ``fullness`` elements or more."""
    touched = np.zeros(parts + 1)
    touched[0] = 1
    for _ in range(differences):
        touched[1:] = touched[1:] * np.arange(1, parts + 1) / parts + touched[:-1] * np.arange(parts, 0, -1) / parts
        touched[0] = 0
    # Ways to fill the untouched parts with too few elements each, the rest being in touched ones.
    fill, chance = np.ones(1), 0.0
    few = np.exp([-lgamma(n + 1) for n in range(fullness)])
    for untouched in range(parts + 1):
        if touched[parts - untouched]:
            for inside, ways in enumerate(fill[: shared + 1]):
                rest = shared - inside
                if ways and (untouched < parts or not rest):
                    placed = lgamma(shared + 1) - lgamma(rest + 1) - shared * log(parts) + (rest * log(parts - untouched) if rest else 0)
                    chance += touched[parts - untouched] * ways * exp(placed)
        fill = np.convolve(fill, few)
    return min(chance, 1.0)


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingles; a row with fewer words is one shingle, a row without words has none."""
    runs = rolling(words.hashes, length)
    sets = []
    for first, stop in zip(words.rows[:-1], words.rows[1:]):
        if stop - first >= length:
            sets.append(np.unique(runs[first : stop - length + 1]))
        elif stop > first:
            sets.append(rolling(words.hashes[first:stop], int(stop - first)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Each set's sketch as a row of 64-bit integers: one bit of the least element in each of many random orders.

    A bit differs with half the chance that an element of both sets is in one of them only.
    """
    bits = np.zeros((len(sets), SKETCH_BITS), dtype=bool)
    full = np.flatnonzero([len(s) for s in sets])
    if len(full):
        elements = mix(np.concatenate([sets[i] for i in full]))
        begins = np.concatenate(([0], np.cumsum([len(sets[i]) for i in full])[:-1]))
        for place, factor in enumerate(mix(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)) | np.uint64(1)):
            bits[full, place] = mix(np.minimum.reduceat(elements * factor, begins)) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def most_different_bits(percent: int) -> int:
    """How many bits the sketches of two similar sets may differ in; more do with a chance under MISSED."""
    chance = (100 - percent) / 200
    for bits in range(ceil(SKETCH_BITS * chance) + 1, SKETCH_BITS):
        share = bits / SKETCH_BITS
        if SKETCH_BITS * (share * log(share / chance if chance else 2**64) + (1 - share) * log((1 - share) / (1 - chance))) > -log(MISSED):
            return bits
    return SKETCH_BITS


class KeyPlan:
    """Which keys sets of each size give, so that any two sets with 100 * shared >= percent * united share one."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 1
        while self._subsets(self.light + 1) <= 2 * (self._differences(self.light + 1) + 2):
            self.light += 1
        # Size classes: a partner of a set is in the same class or the next.
        self.classes = [self.light + 1]
        largest = self.light * 100 // percent
        while self.classes[-1] < LONGEST:
            self.classes.append(max(largest, self.classes[-1]) + 1)
            largest = (self.classes[-1] - 1) * 100 // percent
        self.parts = [self._differences(c - 1) + 2 + self._differences(c - 1) // 20 for c in self.classes[1:]]
        self.fullness = [self._fullness(c, parts) for c, parts in zip(self.classes, self.parts)]
        self.ways = [self._ways(*scheme) for scheme in zip(self.classes, self.classes[1:], self.parts, self.fullness)]

    def missing(self, size: int) -> int:
        """How many elements of a set of this size a partner may lack."""
        return size - -(-self.percent * size // 100)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, lost) for lost in range(self.missing(size) + 1))

    def _differences(self, size: int) -> int:
        """How many elements may be in one set only, if the smaller set has this size."""
        return (100 - self.percent) * size // self.percent

    def _fullness(self, size: int, parts: int) -> int:
        """How many elements a part must hold to give a key.

        Unlike sets often agree in a part that holds one common phrase. Similar
        sets agree in about a third of the parts or more; the bar is as high as it
        can be while the chance that it hides all of those stays under 1 in 10**9.
        """
        mean, bar = size / parts, 1
        term = below = exp(-mean)
        while bar < 4:
            term *= mean / bar
            below += term
            if below ** (parts / 3) >= 1e-9:
                break
            bar += 1
        return bar

    def _ways(self, smallest: int, beyond: int, parts: int, fullness: int) -> int:
        """In how many independent ways sets of these sizes are cut, so that a pair is missed with a chance under MISSED."""
        worst = 0.0
        for size in range(smallest, min(beyond, FEW_ELEMENTS)):
            for lost in range(self.missing(size) + 1):
                added = (100 * (size - lost) - self.percent * size) // self.percent
                worst = max(worst, miss_chance(parts, lost + added, size - lost, fullness))
        return ceil(log(MISSED) / log(worst)) if worst else 1

    def subset_keys(self, elements: np.ndarray) -> np.ndarray:
        """Keys of a small set, or of one that may be partner of a small set."""
        size = len(elements)
        if not size or size * self.percent > self.light * 100:
            return np.zeros(0, dtype=np.uint64)
        spread = mix(elements)
        total = spread.sum(dtype=np.uint64)
        sums = [total - spread[list(lost)].sum(dtype=np.uint64) for n in range(self.missing(size) + 1) for lost in combinations(range(size), n)]
        return mix(np.array(sums, dtype=np.uint64))

    def part_keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Keys of large sets and the number of the set that each belongs to."""
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        own = np.searchsorted(self.classes, sizes, side="right") - 1
        keys, owners = [], []
        for lower, way in product((0, 1), range(max(self.ways))):
            chosen = np.flatnonzero((own >= lower) & (np.array(self.ways)[own - lower] > way))
            if not len(chosen):
                continue
            scheme = own[chosen] - lower
            parts = np.array(self.parts, dtype=np.uint64)[scheme]
            elements, counts = np.concatenate([sets[i] for i in chosen]), sizes[chosen]
            owner = np.repeat(np.arange(len(chosen)), counts)
            if way:
                elements = mix(elements ^ np.uint64(way))
                elements = elements[np.lexsort((elements, owner))]
            # Elements are sorted, so those of a part are side by side.
            part = ((elements >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))))
            place = part[begins] + (scheme[owner[begins]].astype(np.uint64) << np.uint64(40)) + (np.uint64(way) << np.uint64(56))
            full = np.diff(np.append(begins, len(elements))) >= np.array(self.fullness)[scheme[owner[begins]]]
            keys.append(mix(np.add.reduceat(mix(elements), begins) ^ mix(place + np.uint64(1)))[full])
            owners.append(chosen[owner[begins]][full])
        return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _documents(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def set_sizes(documents: DataFrame, length: int) -> DataFrame:
    """Each document's n_shingles, two hashes that are equal for equal sets only, and its sketch."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words in words_of(batch.column(1), fold_case=True):
                sets = shingle_sets(words, length)
                sums = [[mix(s).sum(dtype=np.uint64) for s in sets], [mix(s ^ np.uint64(77)).sum(dtype=np.uint64) for s in sets]]
                hashes = [np.array(s, dtype=np.uint64).view(np.int64) for s in sums]
                counts = np.array(list(map(len, sets)), dtype=np.int64)
                yield _batch(["doc_id", "n_shingles", "hash1", "hash2", *SKETCH], batch.column(0)[first:stop], counts, *hashes, *sketches(sets).T.copy())

    return _documents(documents).mapInArrow(measure, ", ".join(f"{n} long" for n in ("doc_id", "n_shingles", "hash1", "hash2", *SKETCH)))


def candidate_keys(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The keys of each document (key, doc_id). Of equal sets in a task only the first gives keys."""
    plan = KeyPlan(percent)

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, words in words_of(batch.column(1), fold_case=True):
                new, sets = [], []
                for number, elements in enumerate(shingle_sets(words, length)):
                    name = np.array([mix(elements).sum(dtype=np.uint64), mix(elements ^ np.uint64(77)).sum(dtype=np.uint64)]).tobytes()
                    if len(elements) and name not in seen:
                        seen.add(name)
                        new.append(ids[first + number])
                        sets.append(elements)
                keys, owners = plan.part_keys(sets)
                small = [(number, plan.subset_keys(s)) for number, s in enumerate(sets) if len(s) * percent <= plan.light * 100]
                keys = np.concatenate([keys, *[k for _, k in small]])
                owners = np.concatenate([owners, *[np.full(len(k), number) for number, k in small]]).astype(np.int64)
                if len(keys):
                    yield _batch(["key", "doc_id"], keys.view(np.int64), np.array(new, dtype=np.int64)[owners])

    return _documents(documents).mapInArrow(enumerate_keys, "key long, doc_id long")


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that tie each set to the smallest id it is linked with in this group, directly or by others."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    begins = np.flatnonzero(np.concatenate(([True], elements[1:] != elements[:-1])))
    counts = np.diff(np.append(begins, len(elements)))
    # Inverted lists with two sets or more, a few thousand at a time, as columns of a matrix.
    listed = np.repeat(counts > 1, counts)
    owner, column = owner[listed], np.repeat(np.arange(int((counts > 1).sum())), counts[counts > 1])
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        lists = np.zeros((len(sets), int(column[high - 1]) - start + 1), dtype=np.float32)
        lists[owner[low:high], column[low:high] - start] = 1
        shared += lists @ lists.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    return [(int(a), int(b)) for a, b in zip(ids, smallest_reachable(linked, ids)) if a != b]


def near_sketches(keys: DataFrame, bits: int, few: int = FEW_SHARE) -> DataFrame:
    """Edges (a, b) that lead from each document of ``keys`` to all with a common key and a chain of sketches that differ in up to ``bits`` bits.

    Documents of a key that ``few`` or fewer share are joined with each other. Those
    of a common key are compared in blocks, which give one edge a document and not one a pair.
    """
    counted = keys.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    one = counted.where(F.col("n") <= few).drop("n")
    two = one.toDF(*[f"{c}_2" for c in one.columns])
    different = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_2"))) for c in SKETCH), F.lit(0))
    near = one.join(two, (F.col("key") == F.col("key_2")) & (F.col("doc_id") < F.col("doc_id_2")) & (different <= bits))

    def tie(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sketch = np.stack([group[c].to_numpy() for c in SKETCH], axis=1).view(np.uint8)
        signs = np.unpackbits(sketch, axis=1).astype(np.float32) * 2 - 1
        lowest = smallest_reachable(signs @ signs.T >= SKETCH_BITS - 2 * bits, ids)
        return pa.table({"a": pa.array(ids[ids != lowest], pa.int64()), "b": pa.array(lowest[ids != lowest], pa.int64())})

    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    tied = (
        counted.where(F.col("n") > few)
        .withColumns({"block": F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .groupBy("key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .applyInArrow(tie, "a long, b long")
    )
    return near.select(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).union(tied)


def split_families(families: DataFrame, shared: DataFrame, sizes: DataFrame, percent: int, largest: int = BLOCK_SETS) -> DataFrame:
    """Families (node, component_id) of which those with more than ``largest`` members keep together only what can be similar.

    ``shared`` has the keys (key, doc_id) that several documents give, ``sizes`` their sketches.
    """
    large = families.groupBy("component_id").count().where(F.col("count") > largest).select("component_id")
    members = families.join(large, "component_id", "left_semi").select(F.col("node").alias("doc_id"))
    sketched = sizes.join(members, "doc_id", "left_semi").select("doc_id", *SKETCH).distinct()
    one = stored(shared.select("key", "doc_id").join(sketched, "doc_id"), "sketched-keys")
    split = connected_components(near_sketches(one, most_different_bits(percent)))
    return families.join(large, "component_id", "left_anti").select("node", "component_id").union(split)


def similar_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Each document's doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents are linked if 100 * shared >= percent * united shingles of
    ``length`` words, ASCII letters in lower case. Documents without words, null
    ones included, have no links. Rows that repeat a doc_id come back once each,
    in the same component.
    """
    sizes = stored(set_sizes(documents, length), "set-sizes")
    full = sizes.where("n_shingles > 0")
    firsts = full.groupBy("hash1", "hash2", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = full.join(firsts, ["hash1", "hash2", "n_shingles"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    by_key = Window.partitionBy("key")
    keys = candidate_keys(documents, length, percent).withColumns({"hub": F.min("doc_id").over(by_key), "last": F.max("doc_id").over(by_key)})
    shared = stored(keys.where("hub <> last").drop("last"), "shared-keys")
    families = connected_components(shared.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    families = split_families(families, shared, sizes, percent)

    # Families are compared in blocks of bounded size, each pair of blocks in a task of its own.
    members = families.withColumnsRenamed({"node": "doc_id", "component_id": "family"}).join(full.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    blocks = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = stored(members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "families")
    # Few enough members (24 bytes each) go to the texts; otherwise both sides are shuffled.
    near = F.broadcast(members) if members.count() <= BROADCAST_MEMBERS else members

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words in words_of(batch.column(1), fold_case=True):
                content = pa.array([s.tobytes() for s in shingle_sets(words, length)], pa.binary())
                rest = [batch.column(i)[first:stop] for i in (0, 2, 3, 4)]
                yield pa.RecordBatch.from_arrays([rest[0], content, *rest[1:]], ["doc_id", "shingles", "family", "blocks", "block"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        pairs = linked_pairs(ids, [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group["shingles"]], percent)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    others = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        _documents(documents)
        .join(near.select("doc_id", "family", "blocks", "block"), "doc_id")
        .mapInArrow(sets, "doc_id long, shingles binary, family long, blocks int, block int")
        .withColumn("other", others)
        .groupBy("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .applyInArrow(compare, "a long, b long")
    )
    found = connected_components(copies.union(links))
    return sizes.join(found, sizes["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies in the whole ``documents`` table: shingles of 4 words, 85 of 100 shared."""
    return similar_documents(table(spark, sf_dir, "documents"), length=4, percent=85)
