"""Passages, near copies and near vectors against comparisons of everything with everything.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from driftwood.llm.passages import remove_passages
from driftwood.llm.similar import SKETCH, KeyPlan, near_sketches, similar_documents, sketches, split_families
from driftwood.llm.vectors import near_vectors


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_passages_removed(spark):
    random.seed(4)
    draw = lambda n: [f"w{random.randrange(400)}" for _ in range(n)]
    shared = [draw(n) for n in (49, 50, 51, 100)] + [["again"] * 120]
    rows = []
    for number in range(150):
        text = draw(random.choice([0, 3, 50, 200]))
        for _ in range(random.randrange(3)):
            passage = random.choice(shared)
            at = random.randrange(len(text) + 1)
            text[at:at] = passage[random.choice([0, 0, 10]) :]
        rows.append((number * 3, random.choice([" ", "\n ", "\t"]).join(text)))
    rows += [(5000, rows[7][1]), (5001, None), (5002, "")]
    first, expected = {}, {}
    for doc_id, text in sorted(rows):
        own = words(text)
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), doc_id)
    for doc_id, text in rows:
        own = words(text)
        gone = {i for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < doc_id for i in range(at, at + 50)}
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        expected[doc_id] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_passages(frame).collect()}
    assert found == expected
    assert any(0 < removed < total for total, removed, _ in expected.values())
    assert remove_passages(frame.limit(0)).count() == 0


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80), (1, 85)])
def test_every_link_between_documents_found(spark, length, percent):
    random.seed(length)
    rows = []
    for _ in range(80):
        text = [f"w{random.randrange(300)}" for _ in range(random.choice([1, 2, 5, 8, 12, 14, 18, 22, 60, 200]))]
        for _ in range(random.choice([1, 2, 4])):
            own = list(text)
            for _ in range(random.choice([0, 1, 2]) * max(1, len(own) // 60)):
                own.insert(random.randrange(len(own) + 1), f"w{random.randrange(300)}")
            rows.append((len(rows), " ".join(own).upper() if random.random() < 0.2 else "\n".join(own)))
    rows += [(9000, None), (9001, ""), (9002, " \n")]
    sets = {}
    for doc_id, text in rows:
        own = [w.lower() for w in words(text)]
        sets[doc_id] = {tuple(own[i : i + length]) for i in range(max(len(own) - length + 1, 1))} if own else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = components(ids, links)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame, length, percent).collect()}
    assert found == {i: (len(sets[i]), low[i]) for i in ids}
    assert links


def test_unlike_sets_with_a_common_key_are_parted(spark):
    draw = np.random.default_rng(1)
    sets = []
    for _ in range(20):
        one = draw.integers(0, 2**63, 100).astype(np.uint64)
        sets += [np.unique(one), np.unique(np.concatenate((one[:95], draw.integers(0, 2**63, 5).astype(np.uint64))))]
    sizes = spark.createDataFrame([(i, *map(int, s)) for i, s in enumerate(sketches(sets))], ["doc_id", *SKETCH])
    shared = spark.createDataFrame([(7, i, 0) for i in range(40)] + [(8, 50, 50), (8, 51, 50)], "key long, doc_id long, hub long")
    families = spark.createDataFrame([(i, 0) for i in range(40)] + [(50, 50), (51, 50)], "node long, component_id long")
    split = {tuple(r) for r in split_families(families, shared, sizes, 80, largest=10).collect()}
    assert split == {(i, i // 2 * 2) for i in range(40)} | {(50, 50), (51, 50)}


@pytest.mark.parametrize("percent, size, changed", [(80, 8, 2), (80, 10, 2), (80, 15, 3), (85, 12, 2)])
def test_short_sets_share_a_key(percent, size, changed):
    random = np.random.default_rng(size)
    longer = np.sort(random.integers(0, 2**64, (20_000, size + changed), dtype=np.uint64), axis=1)
    shorter = [np.sort(random.permutation(s)[:size]) for s in longer]
    assert 100 * size >= percent * (size + changed)
    keys, owners = KeyPlan(percent).part_keys([*longer, *shorter])
    pairs = np.unique(np.column_stack([owners % len(longer), owners // len(longer), keys.view(np.int64)]), axis=0)
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
    shared = (pairs[1:, [0, 2]] == pairs[:-1, [0, 2]]).all(axis=1)
    assert len(np.unique(pairs[1:][shared, 0])) == len(longer)


def test_near_vectors(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 16))
    rows = [(i * 2, int(random.integers(3)), (centres[random.integers(20)] + random.normal(size=16) * random.choice([0, 0.05, 0.15])).tolist()) for i in range(300)]
    rows += [(5001, None, rows[0][2]), (5003, 1, None), (5005, 1, [0.0] * 16), (5007, 1, [float("nan")] * 16), (5009, 1, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    known = [(i, label, np.array(v, dtype=float)) for i, label, v in frame.collect() if i < 5000]
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(i, j) for i, k, a in known for j, m, b in known if i < j and k == m and cosine(a, b) >= 0.98]
    low = components([r[0] for r in rows], links)
    counts = {r[0]: sum(r[0] in link for link in links) for r in rows}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    assert found == {i: (counts[i], low[i], low[i] == i) for i in counts}
    assert near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_that_share_a_direction(spark):
    random = np.random.default_rng(2)
    # Unit vectors whose mean has a length of about 0.95, each with a partner just above the threshold.
    one = random.normal(size=(1500, 32)) / np.sqrt(32) * 0.33
    one[:, 0] += 1
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    beside = random.normal(size=one.shape)
    beside -= np.einsum("ij,ij->i", beside, one)[:, None] * one
    beside /= np.linalg.norm(beside, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.981 * one + np.sqrt(1 - 0.981**2) * beside])
    assert 0.9 < np.linalg.norm(vectors.mean(axis=0)) < 0.97
    linked = vectors @ vectors.T >= 0.98
    expected = linked.sum(axis=1) - 1
    frame = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    found = np.array([r.n_links for r in near_vectors(frame).orderBy("vec_id").collect()])
    assert (found <= expected).all() and found.sum() >= 0.999 * expected.sum()


def test_a_key_of_many_near_copies_gives_few_edges(spark):
    """Near copies that share a key are tied by about one edge each, and unlike documents with that key stay apart."""
    rng = np.random.default_rng(5)
    near, far = rng.bytes(32), rng.bytes(32)
    flip = lambda sketch, bit: (int.from_bytes(sketch, "little") ^ (1 << bit)).to_bytes(32, "little")
    rows = [(7, number, *np.frombuffer(flip(near if number < 200 else far, number % 200), dtype=np.int64).tolist()) for number in range(230)]
    keys = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in ("key", "doc_id", *SKETCH)))
    edges = {tuple(r) for r in near_sketches(keys, bits=10).collect()}
    assert edges == {(n, 0) for n in range(1, 200)} | {(n, 200) for n in range(201, 230)}
    few = near_sketches(keys.where("doc_id between 195 and 204"), bits=10).collect()
    assert {r.a // 200 == r.b // 200 for r in few} == {True} and len(few) == 20
