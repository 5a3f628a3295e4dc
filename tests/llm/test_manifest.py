"""Proofs of a small dataset against trees built with plain lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from driftwood.llm import manifest
from driftwood.llm.manifest import prove_documents, row_digest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain(leaves):
    """The top of a tree and, for each leaf, the digests beside its path."""
    beside, groups, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for at, members in enumerate(groups):
            for leaf in members:
                beside[leaf].extend(level[at ^ 1 : (at ^ 1) + 1])
        level = [digest(level[i : i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], beside


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "SEGMENT_LEVELS", levels)
    langs = ["é"] * 9 + ["a"] + [None] * 4 + ["b"] * 2 + [""]
    rows = [(i * 3, lang, f"text {i}" if i % 5 else None, i) for i, lang in enumerate(langs)]
    rows += [rows[0], (None, "a", "x", None)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, size long").repartition(3)
    changed = F.col("size") + (F.col("doc_id") == 6).cast("int")
    documents = documents.withColumn("leaf", row_digest("doc_id", "lang", "text", "size")).withColumn("received", row_digest("doc_id", "lang", "text", changed))
    found = prove_documents(documents).collect()
    assert len(found) == len(rows)

    trees = {}
    for lang in sorted(set(langs), key=lambda x: (x is not None, (x or "").encode())):
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0]))
        trees[lang] = members, *plain([digest(map(field, r)) for r in members])
    root, above = plain([top for _, top, _ in trees.values()])
    expected = {}
    for (members, top, beside), upper in zip(trees.values(), above):
        for row, path in zip(members, beside):
            expected.setdefault((row[0], digest(map(field, row))), []).append((top, root, digest(path + upper)))
    for row in found:
        assert (row["subroot"], row["root"], row["proof_sha256"]) in expected[row["doc_id"], row["leaf"]]
        assert row["verified"] == (row["folded_root"] == root) == (row["doc_id"] != 6)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, lang string, leaf string, received string")
    assert prove_documents(frame).collect() == []


def test_one_document(spark):
    frame = spark.createDataFrame([(1, "de", "ab", "ab"), ], "doc_id long, lang string, leaf string, received string")
    row = prove_documents(frame).first()
    assert row["root"] == row["subroot"] == "ab" and row["verified"]
    assert row["proof_sha256"] == hashlib.sha256().hexdigest()
