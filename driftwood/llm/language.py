"""Language identification by a recurrent network that reads bytes in both directions.

Two gated recurrent layers, one reading forwards and one backwards, give every
byte a probability for each language. A document's probabilities are the mean
over all its bytes. The network is trained here, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import table
from driftwood.llm.text import row_slices, text_bytes

UNKNOWN = "und"
UNITS = 8
SPAN = 128
LANES = 2048
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 600

Weights = dict[str, np.ndarray]


def _start(languages: int, units: int, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    weights = {"bias": np.zeros(languages)}
    for side in ("f", "b"):
        # The byte's part of all three gates (update, reset, candidate), with their biases.
        weights[f"in_{side}"] = random.normal(0, 0.3, (256, 3 * units))
        weights[f"state_{side}"] = random.normal(0, units**-0.5, (units, 3 * units))
        weights[f"out_{side}"] = random.normal(0, units**-0.5, (units, languages))
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _step(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One byte further in every lane: new state, gates, candidate, and the state's part of the candidate."""
    units = state.shape[1]
    mixed = state @ recurrent
    gates = mixed[:, : 2 * units] + inputs[:, : 2 * units]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    inner = mixed[:, 2 * units :]
    candidate = gates[:, units:] * inner
    candidate += inputs[:, 2 * units :]
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= gates[:, :units]
    new += candidate
    return new, gates, candidate, inner


def _add_scores(codes: np.ndarray, weights: Weights, side: str, scores: np.ndarray) -> None:
    """Add one direction's part of the scores: by language, position and lane, for ``codes`` by position and lane.

    The same arithmetic as ``_step`` with lanes in rows, halved gates folded into the weights, and no new arrays.
    """
    units, lanes = weights[f"state_{side}"].shape[0], codes.shape[1]
    halves = np.repeat(np.array([0.5, 0.5, 1], dtype=np.float32), units)
    inputs = np.ascontiguousarray((weights[f"in_{side}"] * halves).T)
    recurrent = np.ascontiguousarray(weights[f"state_{side}"].T) * np.float32(0.5)
    output = np.ascontiguousarray(weights[f"out_{side}"].T)
    own, mixed = (np.empty((3 * units, lanes), dtype=np.float32) for _ in range(2))
    gates, update, reset = own[: 2 * units], own[:units], own[units : 2 * units]
    candidate, inner = own[2 * units :], mixed[2 * units :]
    state = np.zeros((units, lanes), dtype=np.float32)
    for at in range(len(codes)) if side == "f" else reversed(range(len(codes))):
        np.take(inputs, codes[at], axis=1, out=own, mode="clip")
        np.matmul(recurrent, state, out=mixed)
        gates += mixed[: 2 * units]
        np.tanh(gates, out=gates)
        # A gate is (1 + tanh) / 2; the halves are in the weights.
        candidate += inner
        inner *= reset
        candidate += inner
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= np.float32(0.5)
        candidate += state
        state *= update
        state += candidate
        scores[:, at] += output @ state


def position_probabilities(codes: np.ndarray, weights: Weights) -> np.ndarray:
    """The probability of each language (first axis) at each position of each lane."""
    scores = np.empty((len(weights["bias"]), *codes.shape), dtype=np.float32)
    scores[:] = weights["bias"][:, None, None]
    for side in ("f", "b"):
        _add_scores(codes, weights, side, scores)
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _gradients(codes: np.ndarray, labels: np.ndarray, weights: Weights) -> Weights:
    """Gradients of the mean cross-entropy over all positions."""
    length, lanes = codes.shape
    kept, sides = {}, {}
    for side in ("f", "b"):
        order = list(range(length)) if side == "f" else list(reversed(range(length)))
        state = np.zeros((lanes, weights[f"state_{side}"].shape[0]), dtype=np.float32)
        states, trace = np.zeros((length, *state.shape), dtype=np.float32), []
        for at in order:
            new, *rest = _step(weights[f"in_{side}"][codes[at]], state, weights[f"state_{side}"])
            trace.append((at, state, *rest))
            states[at] = state = new
        kept[side], sides[side] = trace, states
    errors = sides["f"] @ weights["out_f"] + sides["b"] @ weights["out_b"] + weights["bias"]
    errors = np.exp(errors - errors.max(axis=2, keepdims=True))
    errors /= errors.sum(axis=2, keepdims=True)
    errors[:, np.arange(lanes), labels] -= 1
    errors /= length * lanes
    found = {"bias": errors.sum(axis=(0, 1))}
    for side in ("f", "b"):
        units = sides[side].shape[2]
        found[f"out_{side}"] = np.einsum("tbu,tbc->uc", sides[side], errors)
        d_in, d_state = np.zeros_like(weights[f"in_{side}"]), np.zeros_like(weights[f"state_{side}"])
        carried = np.zeros((lanes, units), dtype=np.float32)
        for at, state, gates, candidate, inner in reversed(kept[side]):
            carried += errors[at] @ weights[f"out_{side}"].T
            update, reset = gates[:, :units], gates[:, units:]
            d_candidate = carried * (1 - update) * (1 - candidate**2)
            d_update = carried * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * inner * reset * (1 - reset)
            np.add.at(d_in, codes[at], np.hstack([d_update, d_reset, d_candidate]))
            d_mixed = np.hstack([d_update, d_reset, d_candidate * reset])
            d_state += state.T @ d_mixed
            carried = carried * update + d_mixed @ weights[f"state_{side}"].T
        found[f"in_{side}"], found[f"state_{side}"] = d_in, d_state
    return found


def train(texts: list[bytes], labels: list[int], languages: int, units: int = UNITS, steps: int = 300, seed: int = 7) -> Weights:
    """Fit the network to pieces of labelled texts, every language equally often, by Adam."""
    weights, random = _start(languages, units, seed), np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    by_language = [[t for t, label in zip(texts, labels) if label == number and t] for number in range(languages)]
    length, lanes = 48, 192
    for step in range(1, steps + 1):
        chosen = np.arange(lanes) % languages
        codes = np.zeros((length, lanes), dtype=np.uint8)
        for lane, number in enumerate(chosen):
            text = by_language[number][random.integers(len(by_language[number]))]
            begin = random.integers(max(len(text) - length, 0) + 1)
            piece = np.frombuffer(text[begin : begin + length], dtype=np.uint8)
            codes[:, lane] = np.resize(piece, length)
        rate = 0.02 * (1 - step / (steps + 1))
        for name, gradient in _gradients(codes, chosen, weights).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            weights[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def document_probabilities(data: np.ndarray, offsets: np.ndarray, weights: Weights) -> np.ndarray:
    """Each row's mean probabilities over all its bytes; rows without bytes get zeros.

    Rows are read in spans of 128 bytes side by side.
    """
    sizes = np.diff(offsets)
    spans = -(-sizes // SPAN)
    row = np.repeat(np.arange(len(sizes)), spans)
    begin = offsets[:-1][row] + (np.arange(len(row)) - (np.cumsum(spans) - spans)[row]) * SPAN
    length = np.minimum(offsets[1:][row] - begin, SPAN)
    sums = np.zeros((len(sizes), len(weights["bias"])))
    order = np.argsort(length, kind="stable")
    for at in range(0, len(order), LANES):
        some = order[at : at + LANES]
        places = begin[some] + np.arange(length[some[-1]])[:, None]
        inside = np.arange(length[some[-1]])[:, None] < length[some]
        codes = np.where(inside, data[np.minimum(places, len(data) - 1)], np.uint8(32)).astype(np.intp)
        found = position_probabilities(codes, weights)
        found *= inside
        np.add.at(sums, row[some], found.sum(axis=1).T)
    return sums / np.maximum(sizes, 1)[:, None]


def _has_letter(data: np.ndarray, text: pa.Scalar) -> bool:
    folded = data | 32
    return bool(((folded >= 97) & (folded <= 122)).any()) or any(map(str.isalpha, text.as_py() or ""))


def predict_languages(documents: DataFrame, names: list[str], weights: Weights) -> DataFrame:
    """All columns of ``documents`` with lang_pred and score (0 to 1) after them, replacing columns so named.

    Texts that are null or have no letter get ``und`` and score 0, as do all if no language was learned.
    """
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    documents = documents.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string").alias("_text"))
    schema = documents.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            data, offsets = text_bytes(texts)
            languages, scores = [], []
            for first, stop in row_slices(offsets):
                if not names:
                    languages += [UNKNOWN] * (stop - first)
                    scores += [0.0] * (stop - first)
                    continue
                own = data[offsets[first] : offsets[stop]]
                found = document_probabilities(own, offsets[first : stop + 1] - offsets[first], weights)
                for number in range(first, stop):
                    lettered = _has_letter(data[offsets[number] : offsets[number + 1]], texts[number])
                    best = int(found[number - first].argmax())
                    languages.append(names[best] if lettered else UNKNOWN)
                    scores.append(float(min(found[number - first][best], 1)) if lettered else 0.0)
            columns = [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema.fields])

    return documents.mapInArrow(predict, schema)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, chars: int = SAMPLE_CHARS) -> tuple[list[str], Weights]:
    """Train on about ``per_language`` texts of each value of lang, a piece of ``chars`` characters from each.

    Texts are chosen and cut by a hash of the text, and equal ones count once. Rows without lang or letters are passed over.
    """
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null and text rlike '\\\\p{L}'")
    counts = {row["lang"]: row["texts"] for row in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()}
    if not counts:
        return [], {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    key = F.pmod("hash", F.lit(1_000_003))
    piece = F.substring("text", F.pmod(key, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1, F.lit(chars))
    sampled = labelled.where(key <= share[F.col("lang")] * 1_000_003).groupBy("lang", "hash").agg(F.first(piece).alias("piece"))
    chosen = sampled.select("lang", "piece").collect()
    names = sorted({row["lang"] for row in chosen})
    pieces = sorted((names.index(row["lang"]), row["piece"].encode()) for row in chosen)
    return names, train([text for _, text in pieces], [label for label, _ in pieces], len(names))


def languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones.

    Documents with crc32(doc_id) mod 3 = 1 are held out of training, so their predictions measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    names, weights = learn_languages(documents.where(~held_out))
    return predict_languages(documents, names, weights).withColumn("held_out", held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every whole text of ``documents``."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = languages(documents)
    return found.select("doc_id", "held_out", "lang_pred", "score")
