"""Removing passages that an earlier document has already.

Every window of 50 words chooses one phrase in it by hash, so equal windows choose
equal phrases. Phrases chosen in two documents or more lead to the windows that
may recur, and the windows' own hashes confirm which do. From these, passages
that cover all recurring words are compiled into Aho-Corasick automata, one for
each shard of documents, and the documents are streamed through them to
locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table
from driftwood.llm.text import Words, rolling, runs_within, words_of

WINDOW = 50
PHRASE = 8


def chosen_phrases(words: Words, window: int) -> np.ndarray:
    """For each window, the least hash of the phrases in it."""
    least, width = rolling(words.hashes, min(PHRASE, window)), 1
    wanted = window - min(PHRASE, window) + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = wanted - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def _row_of(words: Words, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.rows, places, side="right") - 1


def joined_words(words: Words, keep: np.ndarray) -> list[bytes]:
    """Each row's kept words with single spaces between them."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    stops = np.cumsum(sizes)
    source = np.repeat(starts - (stops - sizes), sizes) + np.arange(int(stops[-1]) if len(stops) else 0)
    out = words.data[np.minimum(source, max(len(words.data) - 1, 0))]
    out[stops - 1] = 32
    kept_before = np.append(0, np.cumsum(keep))[words.rows]
    cuts = np.append(0, stops)[kept_before]
    return [out[a : max(b - 1, a)].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def _phrases(documents: DataFrame, window: int) -> DataFrame:
    """The distinct phrases that each document's windows choose: phrase, doc_id."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, words in words_of(batch.column(1)):
                if len(words.hashes) < window:
                    continue
                valid = np.flatnonzero(runs_within(words.rows, window))
                phrases, rows = chosen_phrases(words, window)[valid], _row_of(words, valid)
                new = np.ones(len(valid), dtype=bool)
                new[1:] = (phrases[1:] != phrases[:-1]) | (rows[1:] != rows[:-1])
                columns = [pa.array(phrases[new].view(np.int64)), pa.array(ids[first + rows[new]])]
                yield pa.RecordBatch.from_arrays(columns, ["phrase", "doc_id"])

    return documents.mapInArrow(choose, "phrase long, doc_id long")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """The windows whose phrase recurs: window (a hash), doc_id, places (its first words' numbers)."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, words in words_of(batch.column(1)):
                phrases, hashes = chosen_phrases(words, window), rolling(words.hashes, window)
                for number, (begin, end) in enumerate(zip(words.rows[:-1], words.rows[1:])):
                    recurring = batch.column(2)[first + number].values.to_numpy().view(np.uint64)
                    places = np.flatnonzero(np.isin(phrases[begin : max(end - window + 1, begin)], recurring))
                    # A run of one repeated word is the same window over and over.
                    order = np.argsort(hashes[begin + places], kind="stable")
                    own = hashes[begin + places[order]]
                    cuts = np.flatnonzero(np.append(own[1:] != own[:-1], True)) + 1 if len(own) else np.zeros(0, dtype=np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(places[order], pa.int32()))
                    columns = [pa.array(own[cuts - 1].view(np.int64)), pa.array(np.full(len(cuts), ids[first + number])), lists]
                    yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "places"])

    return candidates.mapInArrow(list_windows, "window long, doc_id long, places array<int>")


def _covering(windows: DataFrame, window: int) -> DataFrame:
    """Windows that start in a smaller doc_id too, as few as cover the same words: doc_id, places, firsts."""
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    known = windows.join(firsts.select("window", "first"), "window").where("doc_id > first")
    known = known.select("doc_id", "first", F.explode("places").alias("place"))
    near = Window.partitionBy("doc_id").orderBy("place")
    inner = (F.lag("place").over(near) == F.col("place") - 1) & (F.lead("place").over(near) == F.col("place") + 1)
    needed = known.withColumn("inner", F.coalesce(inner, F.lit(False))).where(~F.col("inner") | (F.col("place") % window == 0))
    return needed.groupBy("doc_id").agg(F.collect_list(F.struct("place", "first")).alias("passages"))


def mark_occurrences(words: Words, doc_ids: np.ndarray, passages: list[list[tuple[int, int]]], window: int) -> np.ndarray:
    """Which words lie in a passage that a document with a smaller id has.

    The passages of all rows make one automaton over word numbers, and all rows are streamed through it.
    """
    numbers = np.unique(words.hashes, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for begin, own in zip(words.rows, passages):
        for place, first in own:
            automaton.add_word(tuple(numbers[begin + place : begin + place + window]), first)
    known = np.zeros(len(numbers) + 1, dtype=np.int64)
    if len(automaton):
        automaton.make_automaton()
        for begin, end, doc_id in zip(words.rows[:-1], words.rows[1:], doc_ids):
            for last, first in automaton.iter(tuple(numbers[begin:end])):
                if first < doc_id:
                    known[begin + last - window + 1] += 1
                    known[begin + last + 1] -= 1
    return np.cumsum(known[:-1]) > 0


def remove_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text (null where nothing was removed), kept_sha256.

    Removed are the words of every run of ``window`` words that also starts in a
    document with a smaller doc_id, judged on the texts as given. The hash is
    that of the kept words joined by single spaces. A null text has no words.
    The doc_id must be unique: rows that repeat one count as one document's copies
    and remove nothing from each other.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words in words_of(batch.column(1)):
                hashes = [sha256(t).hexdigest() for t in joined_words(words, np.ones(len(words.hashes), dtype=bool))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], pa.array(np.diff(words.rows), pa.int64()), pa.array(hashes, pa.string())], ["doc_id", "n_words", "whole_sha256"])

    phrases = stored(_phrases(documents, window), "phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    wanted = phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    candidates = stored(documents.join(wanted, "doc_id"), "passage-candidates")
    windows = stored(_windows(candidates, window), "windows")
    passages = _covering(windows, window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, stop, words in words_of(batch.column(1)):
                own = [[(p["place"], p["first"]) for p in row.as_py()] for row in batch.column(2)[first:stop]]
                removed = mark_occurrences(words, ids[first:stop], own, window)
                texts = joined_words(words, ~removed)
                counts = np.diff(np.append(0, np.cumsum(removed))[words.rows])
                columns = [batch.column(0)[first:stop], pa.array(counts, pa.int64()), pa.array([t.decode() for t in texts], pa.string()), pa.array([sha256(t).hexdigest() for t in texts], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "kept_text", "kept_sha256"])

    changed = candidates.select("doc_id", "text").join(passages, "doc_id").mapInArrow(remove, "doc_id long, n_removed long, kept_text string, kept_sha256 string")
    whole = documents.mapInArrow(measure, "doc_id long, n_words long, whole_sha256 string")
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept_text", F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256")
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every whole text of ``documents`` without passages of 50 words that an earlier one has."""
    return remove_passages(table(spark, sf_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
