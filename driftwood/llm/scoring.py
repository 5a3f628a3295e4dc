"""Log-probabilities of texts under a context tree over bytes, beside those of a word count model.

A byte's context is the up to five bytes before it. Each byte is eight binary
choices, and each choice has an estimate from the counts in every context that
ends there, from the empty one to the longest. Context-tree weighting mixes
these: a context's own estimate and that of its longer contexts get the weights
under which the training text is likeliest. Every context of the training texts
is in the tree. It is never in one place: tasks hold the branches of some contexts,
only the part up to TOP bytes, whose size has a bound, is gathered, and a block of
texts gets the probabilities of those bytes in context that it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table, text_bytes_total
from driftwood.llm.text import row_slices, text_bytes, words_of

DEPTH = 5
TOP = 2
BLOCK_BYTES = 12_000_000
END = 255  # no byte of UTF-8; stands before and after each text


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with DEPTH marks before each and after the last, and where each text begins."""
    begins = offsets[:-1] + DEPTH * np.arange(1, len(offsets))
    framed = np.full(len(data) + DEPTH * len(offsets), END, dtype=np.uint8)
    framed[np.arange(len(data)) + np.repeat(DEPTH * np.arange(1, len(offsets)), np.diff(offsets))] = data
    return framed, begins


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte and each text's end as one number: the byte itself, then the DEPTH bytes before it, the nearest first."""
    framed, begins = _framed(data, offsets)
    runs = np.zeros(len(framed) - DEPTH, dtype=np.uint64)
    for back in range(DEPTH + 1):
        runs |= framed[back : back + len(runs)].astype(np.uint64) << np.uint64(8 * back)
    wanted = np.zeros(len(framed) + 1, dtype=np.int32)
    wanted[begins] += 1
    np.add.at(wanted, begins + np.diff(offsets) + 1, -1)
    return runs[np.cumsum(wanted)[DEPTH : DEPTH + len(runs)] > 0]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """For x >= 0.5, by Stirling's series for x + 6."""
    lower = np.ones_like(x)
    for step in range(6):
        lower *= x + step
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(lower)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky and Trofimov's log-probability of a bit sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def weigh(keys: np.ndarray, drops: Iterable[int], zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of one binary choice from long contexts to short ones.

    ``keys`` are sorted, and without their last ``drops`` bits they name ever shorter
    contexts. ``below`` is the log-probability that longer contexts give the training
    text, and ``chance`` their chance of a 1, not a number where they never met the choice.
    Returns where each of the shortest contexts begins, its log-probability, and each key's chance.
    """
    longer = None
    for drop in drops:
        own = keys >> np.uint64(drop)
        begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        place = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
        zero, one = np.add.reduceat(zeros, begins), np.add.reduceat(ones, begins)
        alone = weighted = _log_estimate(zero, one)
        share = np.ones(len(begins))
        if below is not None:
            below = np.add.reduceat(below, begins if longer is None else np.searchsorted(longer, begins))
            weighted = np.logaddexp(alone, below) - np.log(2)
            share = np.exp(alone - np.log(2) - weighted)
        estimate = np.where(zero + one > 0, (one + 0.5) / (zero + one + 1), np.nan)[place]
        chance = np.where(np.isnan(chance), estimate, chance + share[place] * (estimate - chance))
        below, longer = weighted, begins
    return begins, below, chance


def _choice(runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte's bits before this one with its context, and the bit itself."""
    unread = np.uint64(8 * DEPTH + 8 - bit)
    context = np.uint64((1 << 8 * DEPTH) - 1)
    return (runs >> unread << unread) | (runs & context), (runs >> (unread - np.uint64(1))) & np.uint64(1)


def branch_chances(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The chance of each of a run's eight bits in contexts longer than TOP, and what shorter contexts need to know.

    The latter is for each bit: contexts of TOP bytes, their counts of 0 and 1, and the
    log-probability by longer contexts. All runs that share TOP + 1 bytes of context must be given at once.
    """
    chances, shorter = np.zeros((len(runs), 8), dtype=np.float32), []
    for bit in range(8):
        keys, ones = _choice(runs, bit)
        order = np.argsort(keys)
        keys, is_one, count = keys[order], ones[order] > 0, counts[order].astype(np.float64)
        begins, below, chance = weigh(keys, range(0, 8 * (DEPTH - TOP), 8), count * ~is_one, count * is_one, None, np.full(len(keys), np.nan))
        chances[order, bit] = np.where(is_one, chance, 1 - chance)
        nodes = keys >> np.uint64(8 * (DEPTH - TOP))
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        shorter.append((nodes[first], np.add.reduceat(count * ~is_one, first), np.add.reduceat(count * is_one, first), np.add.reduceat(below, np.searchsorted(begins, first))))
    return chances, shorter


class TreeTop:
    """The contexts of up to TOP bytes, which turn the chances from longer ones into final ones."""

    def __init__(self, shorter: list[tuple[np.ndarray, ...]]):
        self.choices = []
        for nodes, zeros, ones, below in shorter:
            # The result is linear in the chance from longer contexts, so that of 0, of 1 and of none tell all.
            given = np.repeat([[0.0], [1.0], [np.nan]], len(nodes), axis=1)
            chance = weigh(nodes, range(0, 8 * TOP + 1, 8), zeros, ones, below, given)[2] if len(nodes) else given
            self.choices.append((nodes, np.where(np.isnan(chance), 0.5, chance)))

    def log10(self, runs: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Each run's log10 probability of its byte after its context."""
        total = np.zeros(len(runs))
        for bit, (nodes, (low, high, alone)) in enumerate(self.choices):
            keys, ones = _choice(runs, bit)
            place, one, given = np.searchsorted(nodes, keys >> np.uint64(8 * (DEPTH - TOP))), ones > 0, chances[:, bit].astype(np.float64)
            mixed = np.where(one, low[place], 1 - high[place]) + (high - low)[place] * given
            total += np.log10(np.where(np.isnan(given), np.where(one, alone[place], 1 - alone[place]), mixed))
        return total


def _block_counts(documents: DataFrame, items: Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]], name: str) -> DataFrame:
    """How often the training texts of each block have each item, 0 if only others have it.

    ``items`` gives for slices of a text column the first and last row, all items, and where each row's begin.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0

        def listed() -> Iterator[pa.RecordBatch]:
            for block, parts in held.items():
                found, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block, dtype=np.int32)), pa.array(found.view(np.int64)), pa.array(counts)], ["block", name, "count"])

        for batch in batches:
            blocks, training = batch.column(0).to_numpy(), ~batch.column(1).to_numpy(zero_copy_only=False)
            for first, stop, hashes, rows in items(batch.column(2)):
                sizes = np.diff(rows)
                own, counted = np.repeat(blocks[first:stop], sizes), np.repeat(training[first:stop], sizes)
                for block in np.unique(own):
                    for kind in (True, False):
                        found, counts = np.unique(hashes[(own == block) & (counted == kind)], return_counts=True)
                        held.setdefault(int(block), []).append((found, counts * kind))
                        size += len(found)
                if size > 3_000_000:
                    yield from listed()
                    held, size = {}, 0
        yield from listed()

    return documents.select("block", "held_out", "text").mapInArrow(count, f"block int, {name} long, count long")


def _byte_items(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, stop in row_slices(offsets):
        own = offsets[first : stop + 1] - offsets[first]
        yield first, stop, byte_runs(data[offsets[first] : offsets[stop]], own), own + np.arange(len(own))


def _word_items(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, stop, words in words_of(column, fold_case=True):
        yield first, stop, words.hashes, words.rows


def byte_scores(documents: DataFrame, tasks: int) -> DataFrame:
    """Per block of documents and byte in context in it: block, run and log10, its log10 probability."""

    def weigh_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        blocks, runs, counts = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(3))
        order = np.lexsort((blocks, runs.view(np.uint64)))
        blocks, runs, counts = blocks[order], runs.view(np.uint64)[order], counts[order]
        new = np.append(True, runs[1:] != runs[:-1])
        begins, first = np.flatnonzero(new), new | np.append(True, blocks[1:] != blocks[:-1])
        chances, shorter = branch_chances(runs[begins], np.add.reduceat(counts, begins))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(first))[np.append(begins, len(runs))].astype(np.int32)), pa.array(blocks[first]))
        eights = pa.ListArray.from_arrays(pa.array(np.arange(len(begins) + 1, dtype=np.int32) * 8), pa.array(chances.ravel()))
        none = [pa.nulls(len(begins), kind) for kind in (pa.int32(), pa.float64(), pa.float64(), pa.float64())]
        names = ["run", "blocks", "chances", "bit", "zeros", "ones", "below"]
        whole = pa.table([pa.array(runs[begins].view(np.int64)), lists, eights, *none], names)
        yield from whole.to_batches(max_chunksize=100_000)
        for bit, (nodes, *sums) in enumerate(shorter):
            empty = [pa.nulls(len(nodes), kind) for kind in (lists.type, eights.type)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *empty, pa.array(np.full(len(nodes), bit, dtype=np.int32)), *map(pa.array, sums)], names)

    near = F.shiftrightunsigned("run", 8 * (DEPTH - TOP - 1)).bitwiseAND((1 << 8 * (TOP + 1)) - 1)
    counts = _block_counts(documents, _byte_items, "run").repartition(tasks, near)
    branches = stored(counts.mapInArrow(weigh_branches, "run long, blocks array<int>, chances array<float>, bit int, zeros double, ones double, below double"), "tree-branches")
    sums = branches.where("bit is not null").groupBy("bit", "run").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).orderBy("bit", "run").toArrow()
    bits, nodes, *sums = (c.to_numpy() for c in sums.columns)
    top = documents.sparkSession.sparkContext.broadcast(TreeTop([(nodes[bits == bit].view(np.uint64), *(s[bits == bit] for s in sums)) for bit in range(8)]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, chances = batch.column(0).to_numpy().view(np.uint64), batch.column(2).flatten().to_numpy().reshape(-1, 8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(top.value.log10(runs, chances))], ["run", "blocks", "log10"])

    found = branches.where("bit is null").select("run", "blocks", "chances").mapInArrow(finish, "run long, blocks array<int>, log10 double")
    return found.select(F.explode("blocks").alias("block"), "run", "log10")


def word_counts(documents: DataFrame) -> DataFrame:
    """Per block of documents and word in it: block, word (a hash), count and total (in the block's and all training texts), first (in one block only)."""
    by_word = Window.partitionBy("word")
    counts = _block_counts(documents, _word_items, "word")
    return counts.select("*", F.sum("count").over(by_word).alias("total"), (F.row_number().over(by_word.orderBy("block")) == 1).alias("first"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Both models learn from the documents with crc32(doc_id) mod 7 other than 2
    and score all, with ASCII letters in lower case for the words. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the words and one end mark; ``score`` is the
    context tree's log10 probability of the text's bytes and its end. A null text
    counts as empty.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("held_out", held_out)
    blocks = text_bytes_total(documents) // BLOCK_BYTES + 1
    # Neighbouring ids mostly lie in the same files, so a task counts few blocks.
    bounds = documents.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    block = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("doc_id"))) if bounds else F.lit(0)
    documents = documents.withColumn("block", F.coalesce(block, F.lit(0)).cast("int"))

    scores = byte_scores(documents, 2 * blocks)
    words = stored(word_counts(documents), "word-counts")
    ends = documents.where("not held_out").count()
    seen = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("first") & (F.col("total") > 0))).first()
    tokens, distinct = seen[0] + ends, seen[1] + (ends > 0)

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        counts, runs = values.filter(pc.field("is_word")), values.filter(~pc.field("is_word"))
        order = np.argsort(counts["item"].to_numpy())
        known, totals = counts["item"].to_numpy()[order], np.append(counts["value"].to_numpy()[order], 0)
        log10, runs = runs["value"].to_numpy(), runs["item"].combine_chunks()
        results = []
        for batch in texts.combine_chunks().to_batches():
            data, offsets = text_bytes(batch.column(1))
            for first, stop, found in words_of(batch.column(1), fold_case=True):
                count = totals[np.searchsorted(known, found.hashes.view(np.int64))]
                sums = np.append(0, np.cumsum(np.log10(count + 1.0)))[found.rows]
                n_tokens = np.diff(found.rows) + 1
                base = np.diff(sums) + np.log10(ends + 1.0) - n_tokens * np.log10(tokens + distinct + 1.0)
                n_known = np.diff(np.append(0, np.cumsum(count > 0))[found.rows]) + (ends > 0)
                begins = offsets[first : stop + 1] - offsets[first]
                place = pc.index_in(pa.array(byte_runs(data[offsets[first] : offsets[stop]], begins).view(np.int64)), value_set=runs)
                own = np.add.reduceat(log10[place.to_numpy()], begins[:-1] + np.arange(stop - first))
                columns = [batch.column(0)[first:stop], batch.column(2)[first:stop], n_tokens, n_known, np.full(stop - first, tokens), base, own]
                results.append(pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema))
        return pa.Table.from_batches(results)

    schema = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    left = documents.select("doc_id", "text", "held_out", "block").groupBy("block")
    values = words.select("block", F.lit(True).alias("is_word"), F.col("word").alias("item"), F.col("total").cast("double").alias("value"))
    values = values.union(scores.select("block", F.lit(False), "run", "log10"))
    return left.cogroup(values.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every whole text of ``documents``."""
    return score_documents(table(spark, sf_dir, "documents"))
