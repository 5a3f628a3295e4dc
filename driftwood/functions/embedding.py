"""Sentence encoders for event text, used inside Arrow-batched pandas UDFs.

An encoder is built once per task by a factory and maps a list of texts to an
``(n, dim)`` float32 array of unit-length rows. Two are provided:

* :class:`OnnxSentenceEncoder` runs an exported transformer (ONNX model plus
  a ``tokenizers`` JSON file) with mean pooling, for production use.
* :class:`HashingSentenceEncoder` needs no weights: signed feature hashing of
  word unigrams and bigrams. It is deterministic and keeps the vector laws
  (dimension, unit norm, equal texts give equal vectors), so pipelines run
  where no model is available.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalize(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return (mat / norms).astype(np.float32)


class HashingSentenceEncoder:
    """Weight-free deterministic encoder: signed hashing of word unigrams and bigrams."""

    def __init__(self, dim: int = 384):
        self.dim = dim

    def _index(self, token: str) -> tuple[int, float]:
        h = int.from_bytes(hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest(), "little")
        return h % self.dim, (1.0 if (h >> 63) & 1 else -1.0)

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            words = (text or "").lower().split()
            tokens = words + [a + " " + b for a, b in zip(words, words[1:])]
            if not tokens:
                tokens = [""]
            for tok in tokens:
                i, s = self._index(tok)
                out[row, i] += s
        return _normalize(out)


class OnnxSentenceEncoder:
    """Transformer sentence encoder from an ONNX export and its tokenizer file (mean pooling)."""

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 256):
        import onnxruntime
        from tokenizers import Tokenizer

        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(max_length)
        self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def encode(self, texts: list[str]) -> np.ndarray:
        enc = self.tokenizer.encode_batch([t or "" for t in texts])
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        feed = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.zeros_like(ids)
        hidden = self.session.run(None, feed)[0]
        summed = (hidden * mask[..., None]).sum(axis=1)
        counts = np.clip(mask.sum(axis=1, keepdims=True), 1, None)
        return _normalize(summed / counts)


def embedding_udf(encoder_factory: Callable[[], object], batch_size: int = 32) -> Callable[[Column], Column]:
    """An iterator pandas UDF that encodes a text column in batches of ``batch_size``."""
    import sys

    from driftwood.session import ship_by_value

    ship_by_value(sys.modules[__name__])

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            values = texts.tolist()
            parts = [encoder.encode(values[i:i + batch_size]) for i in range(0, len(values), batch_size)]
            mat = np.concatenate(parts) if parts else np.zeros((0, 0), dtype=np.float32)
            yield pd.Series([row for row in mat])

    return encode
