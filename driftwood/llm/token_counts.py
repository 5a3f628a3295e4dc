"""Token counts of documents, without moving any text between tasks.

Two tables answer most lookups: lengths of frequent pieces, sent to every
worker, and what a worker has encoded itself since. Pieces are the strings
into which a byte-level tokenizer cuts a text before it merges bytes, so a
text's count is the sum over its pieces.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import table
from driftwood.llm.text import row_slices, text_bytes

TOKEN_LIMIT = 1024
SAMPLE_TEXTS = 2000
SAMPLE_PIECES = 500
FREQUENT_PIECES = 50_000
CACHE_CHARS = 60_000_000
PIECE_COST = 60
LONG_TEXT = 1_000_000
# How byte-level tokenizers with their standard pattern cut texts.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TokenCounter:
    """Counts the tokens that the ``tokenizers`` library gives for whole texts.

    Texts are encoded whole where sums over pieces could differ: with
    tokenizers of another kind, with added tokens written out in the text, and
    with characters that the library's Unicode tables class in another way.
    """

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        # Spark runs a task on each core already; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        cutter = settings["pre_tokenizer"] or {}
        standard = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
        self.in_pieces = standard and settings["normalizer"] is None
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.same, self.other = set(map(chr, range(128))), set()
        self.frequent = frequent or {}
        self._forget()

    def _forget(self) -> None:
        self.known, self.room = dict(self.frequent), CACHE_CHARS

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut_alike(self, text: str) -> bool:
        """Whether the library and ``PIECE`` see the same letters, digits and spaces in a text."""
        if text.isascii():
            return True
        found = set(text)
        for char in found - self.same - self.other:
            probe = f"a{char}1{char}!{char}"
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            (self.same if spans == [m.span() for m in PIECE.finditer(probe)] else self.other).add(char)
        return found.isdisjoint(self.other)

    def _lookup(self, pieces: list[str]) -> int:
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            self.known.update(zip(new, self._encode(new)))
            self.room -= sum(map(len, new)) + PIECE_COST * len(new)
        return sum(map(self.known.__getitem__, pieces))

    def count(self, text: str) -> int:
        """The number of tokens of one text."""
        if not self.in_pieces or any(t in text for t in self.added) or not self._cut_alike(text):
            return self._encode([text])[0]
        if self.room < 0:
            self._forget()
        if len(text) < LONG_TEXT:
            return self._lookup(PIECE.findall(text))
        found, total = (m[0] for m in PIECE.finditer(text)), 0
        while some := list(islice(found, LONG_TEXT)):
            total += self._lookup(some)
        return total


_COUNTERS: dict[str, TokenCounter] = {}


def _texts(column: pa.Array) -> Iterator[list[str]]:
    """A column's texts in lists of bounded size; null counts as empty."""
    column = pc.fill_null(column, "")
    for first, stop in row_slices(text_bytes(column)[1]):
        yield column[first:stop].to_pylist()


def frequent_pieces(documents: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """Token counts of the pieces that occur most often in a sample of about ``SAMPLE_TEXTS`` texts.

    The sample only decides which lengths every worker has from the start. Each
    sampled text gives at most ``SAMPLE_PIECES`` pieces, so what reaches the
    driver has a fixed bound.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for batch in batches:
            for texts in _texts(batch.column(0)):
                found = Counter()
                for text in texts:
                    found.update(dict(Counter(p for p in PIECE.findall(text) if len(p) <= 40).most_common(SAMPLE_PIECES)))
                if counter.in_pieces and found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()), pa.array(counter._encode(list(found)), pa.int64())],
                        ["piece", "times", "tokens"],
                    )

    rows = documents.count()
    sample = documents.select(F.col("text").cast("string")).sample(min(1.0, SAMPLE_TEXTS / max(rows, 1)), seed=7)
    times, tokens = Counter(), {}
    for row in sample.mapInArrow(common, "piece string, times long, tokens long").toLocalIterator():
        times[row["piece"]] += row["times"]
        tokens[row["piece"]] = row["tokens"]
    return {piece: tokens[piece] for piece, _ in times.most_common(FREQUENT_PIECES)}


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each document's whole text: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library, in a place that
    every worker can read. No begin, end or other special token is added; special
    tokens written out in a text count as that library counts them. A null or empty
    text has 0 bytes and 0 tokens. Repeated rows and null ids stay as they are, an
    empty table gives an empty result, and other columns are ignored.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_pieces(documents, tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _COUNTERS:
            _COUNTERS[tokenizer_path] = TokenCounter(tokenizer_path, frequent.value)
        counter = _COUNTERS[tokenizer_path]
        for batch in batches:
            counts = [counter.count(text) for texts in _texts(batch.column(1)) for text in texts]
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table by the 50,000-token byte-level tokenizer in ``TOKENIZER_DIR``."""
    return count_tokens(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
