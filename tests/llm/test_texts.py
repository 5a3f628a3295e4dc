"""Benchmark search, language, scores, tokens and mixture on small made-up texts."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from driftwood.llm import language, mixture, scoring, tokens
from driftwood.llm.contamination import contained_items, without_items

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [(3, "a   b \n c  d\te  "), (1, None), (2, ""), (4, "x  \n\n y"), (9, " lead  <|endoftext|> x"), (7, "   a b\x1c c \x85 d"), (20, "Été é")]


def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_benchmark_items_found(spark):
    random.seed(2)
    draw = lambda n: [f"w{random.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(draw(random.choice([3, 5, 6, 12, 40, 90, 200])))) for i in range(100)]
    rows = []
    for number in range(200):
        text, item = draw(random.choice([0, 5, 300, 3000])), random.choice(items)[1].split()
        if random.random() < 0.4 and len(item) > 20:
            item[random.randrange(len(item))] = "changed"
        at = random.randrange(len(text) + 1)
        rows.append((number, "  ".join(text[:at] + [w.upper() + "," for w in item] + text[at:])))
    items += [(900, None), (901, ""), (902, "a b")]
    shingles = lambda text: {tuple(own[i : i + 5]) for own in [re.findall(r"[a-z0-9]+", (text or "").lower())] for i in range(len(own) - 4)}
    wanted = {i: shingles(text) for i, text in items}
    held = {d: shingles(text) for d, text in rows}
    expected = {(d, i): len(s & own) / len(s) for d, own in held.items() for i, s in wanted.items() if s and len(s & own) / len(s) >= 0.8}
    plain = lambda text: f" {' '.join(re.findall('[a-z0-9]+', (text or '').lower()))} "
    expected |= {(d, i): 1.0 for d, text in rows for i, item in items if item and len(item.split()) < 5 and plain(item) in plain(text)}
    assert any(len(items[i][1].split()) == 3 for _, i in expected)
    documents, benchmark = spark.createDataFrame(rows + [(999, None)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.containment for r in contained_items(documents, benchmark).collect()} == expected
    assert {r.doc_id for r in without_items(documents, benchmark).collect()} == {*held, 999} - {d for d, _ in expected}
    assert contained_items(documents, benchmark.limit(0)).count() == 0


def test_network_gradients():
    random = np.random.default_rng(0)
    weights = language._start(3, 4, 1)
    codes, labels = random.integers(0, 256, (6, 5)), np.array([0, 1, 2, 0, 1])
    loss = lambda: -np.log(language.position_probabilities(codes, weights)[labels, :, np.arange(5)]).mean()
    for name, gradient in language._gradients(codes, labels, weights).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, sides = weights[name][place], []
        for step in (0.01, -0.01):
            weights[name][place] = value + step
            sides.append(loss())
        weights[name][place] = value
        assert math.isclose(gradient[place], (sides[0] - sides[1]) / 0.02, rel_tol=0.02)


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = [r for r in found.collect() if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out)
    rows = spark.createDataFrame([(1, None, "en"), (2, "12 34", "en"), (3, "", None), *[(i, "the end", "en") for i in range(6, 12)]], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.languages(rows).collect()} == {1: "und", 2: "und", 3: "und", **dict.fromkeys(range(6, 12), "en")}


def test_copies_of_one_text_leave_room_for_others(spark):
    rows = [("de", "der immer gleiche Satz")] * 3000 + [("de", f"ein anderer Satz {i}") for i in range(40)] + [("en", f"one more sentence {i}") for i in range(40)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language, "train", lambda texts, labels, count: (texts, labels))
        names, (texts, labels) = language.learn_languages(labelled, per_language=30, chars=100)
    assert names == ["de", "en"] and 10 <= labels.count(0) <= 45 and len(set(texts)) == len(texts)


def test_context_tree_is_a_distribution():
    data = np.frombuffer(b"abracadabra abracad abra cadabra " * 5, dtype=np.uint8)
    seen = scoring.byte_runs(data, np.array([0, 60, len(data)]))
    assert len(seen) == len(data) + 2
    contexts = np.append(seen, scoring.byte_runs(np.frombuffer(b"abrxyz", dtype=np.uint8), np.array([0, 6]))) & np.uint64((1 << 8 * scoring.DEPTH) - 1)
    following = np.arange(256, dtype=np.uint64) << np.uint64(8 * scoring.DEPTH)
    runs = np.unique(np.unique(contexts)[:, None] | following)
    counts = np.bincount(np.searchsorted(runs, seen), minlength=len(runs))
    chances, shorter = scoring.branch_chances(runs, counts)
    log10 = scoring.TreeTop(shorter).log10(runs, chances)
    sums = np.zeros(len(np.unique(contexts)))
    np.add.at(sums, np.searchsorted(np.unique(contexts), runs & np.uint64((1 << 8 * scoring.DEPTH) - 1)), 10.0**log10)
    assert np.allclose(sums, 1, atol=1e-5)
    assert -(log10 * counts).sum() * math.log2(10) < 2 * len(data)


def test_rare_contexts_are_kept(spark):
    random.seed(6)
    learnt = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2]
    known, new = [i for i in range(100) if i not in learnt][:2]
    names = ["".join(random.choices("abcdefgh", k=6)) for _ in range(40)]
    rows = [(i, " ".join(random.choices(names, k=300))) for i in learnt[2:]]
    rows += [(i, "0123456789") for i in (*learnt[:2], known)] + [(new, "0864297531")]
    scores = {r.doc_id: r.score for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[known] > scores[new] + 10


def test_word_scores(spark):
    split = lambda text: re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    counts = Counter(w for d, t in ODD if zlib.crc32(str(d).encode()) % 7 != 2 for w in [*split(t), "end"])
    total, distinct = sum(counts.values()), len(counts)
    for row in scoring.score_documents(odd(spark)).collect():
        own = [*split(dict(ODD)[row.doc_id]), "end"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert row.score < 0


def test_token_files_round_trip(spark):
    plain = Tokenizer.from_file(TOKENIZER)
    start, expected = 0, []
    for doc_id, text in sorted(ODD):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokens.token_files(odd(spark), TOKENIZER).collect())) == expected
    assert tokens.token_files(odd(spark).limit(0), TOKENIZER).count() == 0


def test_wavelet_matrix():
    ids = [5, 1, 5, 7, 5, 1, 900, 3, 3, 5]
    matrix = tokens.unpack_shard(tokens.pack_shard(0, np.array([1]), np.array([10]), np.array(ids)))[2]
    assert [matrix[i] for i in range(10)] == ids == matrix.tokens().tolist()
    assert (matrix.count(5, 1, 9), matrix.count(8)) == (2, 0)
    assert {t: matrix.find(t).tolist() for t in (5, 900, 8)} == {5: [0, 2, 4, 9], 900: [6], 8: []}


def test_budgets_fill_siblings_before_other_branches(spark):
    rows = [("a", "x", "1", 10), ("a", "x", "2", 100), ("a", "y", "1", 40), ("b", "x", "1", 500)]
    leaves = spark.createDataFrame(rows, "domain string, language string, source string, capacity long")
    found = {(r.domain, r.language, r.source): round(r.budget, 6) for r in mixture.budgets(leaves, {"b": 2.0}, 300).collect()}
    # Domain a gets 100 of 300, its languages 40 (all that y has) and 60, of which source 1 can give 10.
    assert found == {("a", "x", "1"): 10, ("a", "x", "2"): 50, ("a", "y", "1"): 40, ("b", "x", "1"): 200}


def test_mixture_keeps_to_budgets(spark):
    rows = [(i, "w " * (1 + i % 50), ["en", "de", None][i % 3], f"s{i % 4}", 0, "x") for i in range(600)] + [(900, None, "en", "s1", 0, "x"), (901, "", None, None, 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `full` string")
    drawn = mixture.mix_sources(documents).collect()
    total = sum(1 + i % 50 for i in range(600))
    assert 0.9 * total <= sum(r.mix_tokens for r in drawn) <= total
    assert max(Counter((r.doc_id, r.mix_epoch) for r in drawn).values()) == 1 and {r.mix_epoch for r in drawn} == {0, 1}
    assert mixture.mix_sources(documents.limit(0)).count() == 0


def test_pieces_give_the_same_ids_as_whole_texts():
    encoder = tokens.PieceEncoder(TOKENIZER)
    # Made up for the test: odd white space around the places where texts are cut.
    texts = ["plain words, again words", "", " ", "  two  spaces ", "line \n end \n", "wide　 　space", "no   break", " \x1c\x85 odd", "it's  'quoted' ", "a  <|endoftext|> b  c", "<|endoftext|>"]
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(texts), tokens.END_ID)
        stops = np.cumsum(lengths)
        for text, begin, stop in zip(texts, stops - lengths, stops):
            assert ids[begin:stop].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [tokens.END_ID]
