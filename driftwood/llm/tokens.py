"""Token ids of a corpus in compressed files that answer queries without being unpacked.

Each file is a wavelet matrix: the ids of its documents, renumbered by frequency,
are split into one plane of bits for each binary digit. A plane lists that digit
for every token, after the tokens were parted stably by the digits above it.
Ranks within the planes lead from a position to its token, and from a token to
its count and to the places where it occurs.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table
from driftwood.session import scratch_path

MAGIC = b"WAVM0001"
SHARD_TOKENS = 4_000_000
END_ID = 2
PIECES_KEPT = 1_200_000
BATCH_BYTES = 4_000_000
_CUT = re.compile(r" (?=\S)")
_NO_CUT = r" ([\s\v\x1c-\x1f\x{85}\p{Z}]|$)"


class PieceEncoder:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Such a tokenizer always starts a new token at a space before a visible
    character, so texts can be cut there without changing their ids.
    """

    def __init__(self, path: str, pieces_kept: int = PIECES_KEPT):
        # Spark runs a task on each core already; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)
        self.dtype = np.uint16 if len(self.lengths) <= 65536 else np.uint32
        self.pieces_kept = pieces_kept
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=self.dtype)
        self.begins = np.zeros(1, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, each after a space, in long strings and part the ids by the pieces' bytes."""
        joined = [" " + " ".join(pieces[i : i + 500]) for i in range(0, len(pieces), 500)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=self.dtype) for e in encoded])
        ends = np.cumsum(self.lengths[ids])
        sizes = np.fromiter((len(p.encode()) + 1 for p in pieces), dtype=np.int64, count=len(pieces))
        stops = np.searchsorted(ends, np.cumsum(sizes), side="left") + 1
        self.known.update(zip(pieces, range(len(self.begins) - 1, len(self.begins) - 1 + len(pieces))))
        self.begins = np.concatenate([self.begins, stops + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        """Each text's pieces: its beginning, then what follows each space before a visible character."""
        cut = pc.split_pattern(texts, " ")
        # A space before white space is no place to cut; such texts need the slower pattern.
        slow = pc.match_substring_regex(texts, _NO_CUT).to_numpy(zero_copy_only=False)
        # Added tokens are found before texts are cut, so a text that holds one stays whole.
        whole = np.zeros(len(texts), dtype=bool)
        for content in self.added:
            whole |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(slow | whole)
        if len(rows):
            order = np.arange(len(texts))
            order[rows] = len(texts) + np.arange(len(rows))
            mended = pa.array([[t] if whole[row] else _CUT.split(t) for row, t in zip(rows, texts.take(pa.array(rows)).to_pylist())], cut.type)
            cut = pa.concat_arrays([cut, mended]).take(pa.array(order))
        return cut

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end_id`` after each text, and each text's count."""
        if len(self.known) > self.pieces_kept:
            self._forget()
        cut = self._cut(texts)
        offsets = cut.offsets.to_numpy()
        firsts = offsets[:-1] - offsets[0]
        flat = cut.flatten()
        # Heads have no space before them, so they aren't cut from a longer string but encoded alone.
        heads = self.tokenizer.encode_batch_fast(flat.take(pa.array(firsts)).to_pylist(), add_special_tokens=False)
        head_ids = [np.array(e.ids, dtype=self.dtype) for e in heads]
        later = np.ones(len(flat), dtype=bool)
        later[firsts] = False
        pieces = flat.filter(pa.array(later)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[pieces.indices.to_numpy()]
        sizes = self.begins[numbers + 1] - self.begins[numbers]
        total = np.cumsum(np.append(0, sizes))
        body = self.ids[np.repeat(self.begins[numbers] - total[:-1], sizes) + np.arange(total[-1])]
        cuts = total[np.append(firsts - np.arange(len(texts)), len(numbers))]
        end = np.array([end_id], dtype=self.dtype)
        parts = [x for i, head in enumerate(head_ids) for x in (head, body[cuts[i] : cuts[i + 1]], end)]
        lengths = np.diff(cuts) + np.fromiter(map(len, head_ids), dtype=np.int64, count=len(texts)) + 1
        return np.concatenate(parts), lengths


_ENCODERS: dict[str, PieceEncoder] = {}


def encode_documents(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids as little-endian numbers of 2 or 4 bytes: doc_id, width, ids.

    A null text counts as empty and has the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer_path, None) or PieceEncoder(tokenizer_path)
        _ENCODERS[tokenizer_path] = encoder
        width = np.dtype(encoder.dtype).itemsize
        for batch in batches:
            texts, at = pc.fill_null(batch.column(1), ""), 0
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            while at < len(texts):
                stop = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_BYTES)) + 1
                some = texts[at:stop]
                at += len(some)
                ids, lengths = encoder.encode(some, end_id)
                offsets = np.append(0, np.cumsum(lengths) * width).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                keys = batch.column(0)[at - len(some) : at]
                yield pa.RecordBatch.from_arrays([keys, pa.array([width] * len(some), pa.int32()), binary], ["doc_id", "width", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, width int, ids binary"
    )


class WaveletMatrix:
    """Tokens as planes of bits with ranks."""

    def __init__(self, planes: list[np.ndarray], length: int, alphabet: np.ndarray):
        self.length, self.alphabet = length, alphabet
        self.planes = planes
        self.ranks = [np.append(0, np.cumsum(np.bitwise_count(p), dtype=np.int64)) for p in planes]
        self.zeros = [length - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Renumber tokens by falling frequency, so that most upper digits are 0, and part them."""
        counts = np.bincount(tokens) if len(tokens) else np.zeros(0, dtype=np.int64)
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code = np.zeros(len(counts), dtype=np.uint32)
        code[order] = np.arange(len(order))
        codes = code[tokens].astype(np.uint16 if len(order) <= 65536 else np.uint32)
        planes = []
        for digit in reversed(range(max(len(order) - 1, 0).bit_length())):
            bits = (codes >> digit) & 1 == 1
            planes.append(np.packbits(bits))
            codes = np.concatenate([codes[~bits], codes[bits]])
        return cls(planes, len(tokens), order.astype(np.uint32))

    def _ones_before(self, level: int, place: int) -> int:
        byte, rest = divmod(place, 8)
        ones = int(self.ranks[level][byte])
        return ones + (int(self.planes[level][byte]) >> (8 - rest)).bit_count() if rest else ones

    def __getitem__(self, place: int) -> int:
        """The token at a position, by one rank in each plane."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        code = 0
        for level, zeros in enumerate(self.zeros):
            bit = (int(self.planes[level][place // 8]) >> (7 - place % 8)) & 1
            ones = self._ones_before(level, place)
            place = zeros + ones if bit else place - ones
            code = code * 2 + bit
        return int(self.alphabet[code])

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        found = np.flatnonzero(self.alphabet == token)
        if not len(found):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            low, high = self._ones_before(level, start), self._ones_before(level, stop)
            if int(found[0]) >> (len(self.planes) - 1 - level) & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs between two positions."""
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """All positions of a token in ascending order: its range in the last plane, selected back upwards."""
        low, high = self._range(token, 0, self.length)
        places = np.arange(low, high)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length)
            ones = places >= self.zeros[level]
            if len(places):
                side = np.flatnonzero(bits == int(ones[0]))
                places = side[places - self.zeros[level] * int(ones[0])]
        return places

    def tokens(self) -> np.ndarray:
        """All tokens in order, put together plane by plane from the last."""
        codes = np.zeros(self.length, dtype=np.uint16 if len(self.alphabet) <= 65536 else np.uint32)
        for digit, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(codes)
            above[~bits] = codes[: self.zeros[level]]
            above[bits] = codes[self.zeros[level] :] | codes.dtype.type(1 << digit)
            codes = above
        return self.alphabet[codes] if self.length else np.zeros(0, dtype=np.uint32)


def pack_shard(order: int, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """A file's bytes: magic, header length, header, then zstd blocks of the documents, the alphabet and the planes."""
    matrix = WaveletMatrix.build(tokens)
    press = zstandard.ZstdCompressor(level=1).compress
    blocks = [press(np.ascontiguousarray(x).tobytes()) for x in (doc_ids.astype("<i8"), lengths.astype("<i8"), matrix.alphabet.astype("<u4"), *matrix.planes)]
    header = json.dumps({"order": order, "documents": len(doc_ids), "tokens": len(tokens), "blocks": [len(b) for b in blocks]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *blocks])


def shard_header(content: bytes) -> tuple[dict, int]:
    """A file's header and where its blocks begin."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    size = struct.unpack("<I", content[8:12])[0]
    return json.loads(content[12 : 12 + size]), 12 + size


def unpack_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The documents' ids, their token counts and the wavelet matrix of a file."""
    header, at = shard_header(content)
    blocks = []
    for size in header["blocks"]:
        blocks.append(zstandard.ZstdDecompressor().decompress(content[at : at + size]))
        at += size
    planes = [np.frombuffer(b, dtype=np.uint8) for b in blocks[3:]]
    matrix = WaveletMatrix(planes, header["tokens"], np.frombuffer(blocks[2], dtype="<u4"))
    return np.frombuffer(blocks[0], dtype="<i8"), np.frombuffer(blocks[1], dtype="<i8"), matrix


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents and write their ids in ascending doc_id order, a wavelet matrix of about ``shard_tokens`` a file.

    Documents that repeat a doc_id stay as they are, side by side. The ids go to
    shared storage first, so the sort moves 2 bytes a token and no text.
    """
    encoded = stored(encode_documents(documents, tokenizer_path, end_id), "token-ids")
    total = encoded.agg(F.coalesce(F.sum(F.octet_length("ids") / F.col("width")), F.lit(0))).first()[0]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, written = TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
            content = pack_shard((partition << 24) + written, np.array(keys, dtype=np.int64), lengths, np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for key, width, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                keys.append(key)
                parts.append(np.frombuffer(ids.as_buffer(), dtype=f"<u{width}").copy())
                size += len(parts[-1])
                if size >= shard_tokens:
                    yield shard()
                    keys, parts, size, written = [], [], 0, written + 1
        if keys:
            yield shard()

    ordered = encoded.repartitionByRange(int(total // shard_tokens) + 1, "doc_id").sortWithinPartitions("doc_id")
    # The text writer puts a row's bytes into a file as they are; readers pass over the line end after them.
    ordered.mapInArrow(build, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files at ``path``: doc_id, start, n_tokens, ids_crc32; start counts the ids of all documents before it."""
    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shard_header(x.as_py())[0] for x in batch.column(0)]
            yield pa.RecordBatch.from_pylist([{"shard": h["order"], "tokens": h["tokens"]} for h in found], pa.schema([("shard", pa.int64()), ("tokens", pa.int64())]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                doc_ids, lengths, matrix = unpack_shard(content)
                ids = matrix.tokens().astype("<u4")
                stops = np.cumsum(lengths)
                checks = [zlib.crc32(ids[a:b].data) for a, b in zip(stops - lengths, stops)]
                shard = np.full(len(doc_ids), shard_header(content)[0]["order"])
                columns = [shard, doc_ids, stops - lengths, lengths, np.array(checks, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    # One row a file, so the running total over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(headers, "shard long, tokens long").select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    rows = files.mapInArrow(documents, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, "shard").select("doc_id", (F.col("place") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write documents as token files in the shared folder and list what the files hold."""
    spark = documents.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(documents, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, listed by document."""
    return token_files(table(spark, sf_dir, "documents"))
