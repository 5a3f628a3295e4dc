"""Token counts against those of the tokenizers library for whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from driftwood.llm import token_counts
from driftwood.llm.token_counts import TokenCounter, count_tokens

TEXTS = [
    "", None, " ", "Hello, world! It's 12 o'clock.", "a  b\n\n  c \t", "<|endoftext|> in a text <|endoftext|>", "naïve Ünïcode: 東京 ١٢٣  x y",
    "new letters \U0001e4d0\U0001e4d1! Ƛ?Ꟛ", "word " * 3000, "x" * 20000, "'s's'S ' s", "\r\n\x0b\x1c a", "Hello, world! It's 12 o'clock.",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "a b", 1)], "doc_id long, text string, n_tokens int").repartition(2)
    found = {r["doc_id"]: r for r in count_tokens(frame, path).collect()}
    assert len(found) == len(TEXTS) + 1 and found[None]["n_bytes"] == 3
    for i, text in enumerate(TEXTS):
        expected = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["n_bytes"], found[i]["over_limit"]) == (expected, len((text or "").encode()), expected > 1024), text


def test_long_texts_and_full_caches(monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_TEXT", 50)
    monkeypatch.setattr(token_counts, "CACHE_CHARS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, plain = TokenCounter(path, {" the": 1}), Tokenizer.from_file(path)
    for text in ["all the words and spaces  in\n\nlong texts " * 20, "other the words, other caches " * 9]:
        assert counter.count(text) == len(plain.encode(text, add_special_tokens=False).ids)
    assert len(counter.known) < 20


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(frame, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect() == []
