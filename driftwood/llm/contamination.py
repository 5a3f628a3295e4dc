"""Finding benchmark items inside documents.

An item is short and a document may be long, so their sets of shingles are never
alike as a whole. Items are therefore put into classes by size, and documents are
read in windows of each class's size. A window and an item are candidates if any of 64
minimum hashes agrees, and a candidate counts if the document holds enough
of the item's own shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import table
from driftwood.llm.text import Words, rolling, runs_within, words_of

SHINGLE_WORDS = 5
CONTAINED = 0.8
HASHES = 64
ITEMS_AT_ONCE = 20_000
FILTER_BITS = 18

_FACTORS = np.random.default_rng(3).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NONE = np.uint32(2**32 - 1)


def _short(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Items by size class, each with its minimum hashes."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        self.item_ids, self.sets = [], []
        short: dict[int, list[tuple[int, int]]] = {}
        for first, _, words in words_of(pa.array(texts, pa.string()), fold_case=True, drop_marks=True):
            for number, (begin, end) in enumerate(zip(words.rows[:-1], words.rows[1:])):
                if end - begin >= SHINGLE_WORDS:
                    self.item_ids.append(item_ids[first + number])
                    self.sets.append(np.unique(rolling(words.hashes[begin:end], SHINGLE_WORDS)))
                elif end > begin:
                    length = int(end - begin)
                    short.setdefault(length, []).append((int(rolling(words.hashes[begin:end], length)[0]), item_ids[first + number]))
        # Items that are too short for a shingle are one run of words each.
        self.short = {length: (np.array(sorted({run for run, _ in items}), dtype=np.uint64), items) for length, items in short.items()}
        self.classes = {}
        levels = np.array([len(s).bit_length() - 1 for s in self.sets], dtype=np.int64)
        for level in np.unique(levels):
            members = np.flatnonzero(levels == level)
            tables = []
            for factor in _FACTORS:
                values = np.array([(_short(self.sets[i]) * factor).min() for i in members], dtype=np.uint32)
                order = np.argsort(values)
                present = np.zeros(1 << FILTER_BITS, dtype=bool)
                present[self._slot(values)] = True
                tables.append((values[order], members[order], np.packbits(present)))
            self.classes[1 << int(level)] = tables

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        # Minimum values are small, so their lower bits tell them apart.
        return (values ^ (values >> np.uint32(15))) & np.uint32((1 << FILTER_BITS) - 1)

    def _candidates(self, words: Words, runs: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a row and an item whose window and item share a minimum hash."""
        counts = np.maximum(np.diff(words.rows) - SHINGLE_WORDS + 1, 0)
        # Each row gets whole blocks of the largest class, which halve into those of the smaller ones.
        largest = max(self.classes)
        room = -(-counts // largest) * largest
        begins = np.cumsum(room) - room
        place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        laid = np.zeros(int(room.sum()), dtype=np.uint32)
        used = np.zeros(len(laid), dtype=bool)
        used[place + np.repeat(begins, counts)] = True
        laid[used] = _short(runs[place + np.repeat(words.rows[:-1], counts)])
        unused = np.flatnonzero(~used)
        found = set()
        for number, factor in enumerate(_FACTORS):
            least, size = laid * factor, 1
            least[unused] = _NONE
            while True:
                if size in self.classes:
                    found |= self._matches(least, size, number, begins // size)
                if size == largest:
                    break
                least, size = np.minimum(least[0::2], least[1::2]), size * 2
        return found

    def _matches(self, least: np.ndarray, size: int, number: int, begins: np.ndarray) -> set[tuple[int, int]]:
        """An item lies within three blocks on end, and one of the three holds the minimum of such a window."""
        values, members, present = self.classes[size][number]
        slot = self._slot(least)
        maybe = np.flatnonzero((present[slot >> np.uint32(3)] >> (np.uint32(7) - (slot & np.uint32(7)))) & np.uint32(1))
        low, high = np.searchsorted(values, least[maybe], side="left"), np.searchsorted(values, least[maybe], side="right")
        hit = high > low
        rows = np.searchsorted(begins, maybe[hit], side="right") - 1
        found = set()
        for block, row, a, b in zip(maybe[hit], rows, low[hit], high[hit]):
            first = begins[row]
            stop = begins[row + 1] if row + 1 < len(begins) else len(least)
            if any(least[block] <= least[max(start, first) : min(start + 3, stop)].min() for start in range(block - 2, block + 1)):
                found.update((int(row), int(i)) for i in members[a:b])
        return found

    def _short_items(self, words: Words) -> list[tuple[int, int, float]]:
        """The same for items of fewer than five words, which a row holds if it has their words in a row."""
        found = set()
        for length, (known, items) in self.short.items():
            runs = rolling(words.hashes, length)
            hits = np.flatnonzero(np.isin(runs, known) & runs_within(words.rows, length)) if len(runs) else []
            by_run = {}
            for run, item in items:
                by_run.setdefault(run, []).append(item)
            for row, run in {(int(np.searchsorted(words.rows, hit, side="right")) - 1, int(runs[hit])) for hit in hits}:
                found.update((row, item, 1.0) for item in by_run[run])
        return sorted(found)

    def search(self, words: Words) -> list[tuple[int, int, float]]:
        """Row, item id and contained share for each item that a row holds."""
        own, found = {}, self._short_items(words)
        runs = rolling(words.hashes, SHINGLE_WORDS)
        if not len(runs) or not self.classes:
            return found
        for row, item in sorted(self._candidates(words, runs)):
            if row not in own:
                own = {row: runs[words.rows[row] : words.rows[row + 1] - SHINGLE_WORDS + 1]}
            share = float(np.isin(self.sets[item], own[row]).mean())
            if share >= CONTAINED:
                found.append((row, self.item_ids[item], share))
        return found


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """All items in blocks of about 20,000, so that one block at a time is held by the driver and the tasks."""
    blocks = benchmark.count() // ITEMS_AT_ONCE + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item in it: doc_id, item_id, containment.

    A document holds an item if it has 80% or more of the item's distinct
    shingles of five words; case and ASCII punctuation don't count. An item with
    fewer words is one shingle of its own length. Items without words, null ones
    included, are found nowhere.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = None
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, words in words_of(batch.column(1), fold_case=True, drop_marks=True):
                    found = shared.value.search(words)
                    columns = [batch.column(0).take(pa.array([first + f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        found = documents.mapInArrow(search, "doc_id long, item_id long, containment double")
        result = found if result is None else result.union(found)
    return result


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    schema = documents.schema
    place = schema.fieldNames().index("text")
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for first, _, words in words_of(batch.column(place), fold_case=True, drop_marks=True):
                    clean[[first + f[0] for f in shared.value.search(words)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, schema)
    return documents


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item inside every document."""
    return contained_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
