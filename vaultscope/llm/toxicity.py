"""Toxic text by a small convolutional network over hashed word embeddings, trained by all tasks on their own texts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultscope.llm.calibration import best_threshold, drawn, fit_logistic, sigmoid
from vaultscope.llm.common import all_labelled, held_out

BITS = 17  # each word has a row in two tables of 2**BITS rows; words seldom share both
DIM = 8  # columns of each table
WIDTHS = (1, 2, 3)  # words that a filter sees
FILTERS = 8  # of each width
SLAB = 1 << 15  # words convolved at once
LEARNED = 0.01  # an error below this is not passed back
TOXIC_AT = 0.7  # every language's threshold is brought to this score
# Frequent short words that tell a text's language.
FREQUENT = {
    "en": "the of and to in is that it for was with are this",
    "de": "der die und das ist nicht mit von zu den ein sich auf",
    "fr": "le les des et est dans que qui une pour pas sur du",
    "es": "el los las y que del se con para una por su al",
}
WORDS = re.compile(r"\w+")


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words met of late."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) >> 1
        return value


HASHES = WordHashes()
TELLING = {name: np.array(sorted(HASHES[w] for w in words.split())) for name, words in FREQUENT.items()}


def hashed(text: str | None) -> np.ndarray:
    return np.array(list(map(HASHES.__getitem__, WORDS.findall((text or "").lower()))), np.int64)


def language(words: np.ndarray) -> str:
    """The language whose frequent words stand in the text most often, "" if none does.

    It only chooses the threshold.
    """
    counts = {name: int(np.isin(words, telling).sum()) for name, telling in TELLING.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else ""


TABLE_ROWS = 2 << BITS
DENSE = [(w * 2 * DIM, FILTERS) for w in WIDTHS] + [(len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS + 1,)]
ROWS = TABLE_ROWS + -(-sum(math.prod(shape) for shape in DENSE) // DIM)


class ToxicityModel:
    """All weights are one matrix of ``ROWS`` rows; the tables, filters, bias and output weights are views of it."""

    def __init__(self, weights: np.ndarray, thresholds: dict[str, float] | None = None):
        self.weights, self.thresholds = weights, thresholds or {}
        self.tables, self.filters, self.bias, self.out = parts(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.thresholds)

    def vectors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = (1 << BITS) - 1
        a, b = words & mask, words >> BITS & mask
        return a, b, np.concatenate([self.tables[0][a], self.tables[1][b]], axis=1)

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over the whole text, and where it is."""
        top = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
        at = np.zeros(len(top), np.int64)
        for start in range(0, max(1, len(words)), SLAB):
            part = words[start : start + SLAB + max(WIDTHS) - 1]
            x = np.zeros((len(part) + max(WIDTHS) + 1, 2 * DIM), np.float32)
            x[: len(part)] = self.vectors(part)[2]
            for k, width in enumerate(WIDTHS):
                n = len(x) - width
                response = sum(x[i : i + n] @ self.filters[k][i * 2 * DIM : (i + 1) * 2 * DIM] for i in range(width))
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                best = response.argmax(0)
                value = response[best, np.arange(FILTERS)]
                better = value > top[own]
                top[own] = np.where(better, value, top[own])
                at[own] = np.where(better, start + best, at[own])
        return np.maximum(0, top + self.bias), at

    def logit(self, words: np.ndarray) -> float:
        return float(self.pooled(words)[0] @ self.out[:-1] + self.out[-1])

    def score(self, text: str | None) -> float:
        words = hashed(text)
        limit = self.thresholds.get(language(words), self.thresholds[""])
        return float(sigmoid(self.logit(words) - limit + np.log(TOXIC_AT / (1 - TOXIC_AT))))


def parts(weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Views of the two word tables, each width's filters, their bias and the weights of the pooled filters, the constant last."""
    dense, views, at = weights[TABLE_ROWS:].reshape(-1), [], 0
    for shape in DENSE:
        views.append(dense[at : at + math.prod(shape)].reshape(shape))
        at += math.prod(shape)
    return weights[:TABLE_ROWS].reshape(2, 1 << BITS, DIM), views[:-2], views[-2], views[-1]


def _start(texts: DataFrame, pick: np.random.Generator) -> ToxicityModel:
    """Embeddings whose first column is the log odds of a word's row between the classes; the rest is small noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((TABLE_ROWS + 1, 2), np.int64)  # the last row counts the texts
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = hashed(text)
                for k in range(2):
                    counts[np.unique(words >> BITS * k & ((1 << BITS) - 1)) + (k << BITS), label] += 1
                counts[-1, label] += 1
        found = np.flatnonzero(counts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found, 0]), pa.array(counts[found, 1])], ["id", "n0", "n1"])

    counts = np.zeros((TABLE_ROWS + 1, 2))
    found = texts.mapInArrow(run, "id long, n0 long, n1 long").groupBy("id").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    counts[found["id"].to_numpy()] = np.column_stack([found["n0"].to_numpy(), found["n1"].to_numpy()])
    share = (counts[:-1] + 0.5) / (counts[-1] + 1)
    seen = counts[:-1].sum(1)
    model = ToxicityModel(pick.normal(0, 0.02, (ROWS, DIM)).astype(np.float32))
    model.weights[:TABLE_ROWS, 0] = np.log(share[:, 1] / share[:, 0]) * seen / (seen + 3)
    for f in model.filters:
        f[:] = pick.normal(0, 0.1, f.shape)
        f[::DIM] += 0.5 / (len(f) // (2 * DIM))
    model.bias[:] = -0.5
    model.out[:] = 2 / len(model.bias)
    model.out[-1] = -1
    return model


def learn(model: ToxicityModel, sums: np.ndarray, words: np.ndarray, label: int, rate: float) -> None:
    """One step of AdaGrad on a text; ``sums`` are the squared slopes so far, laid out like the weights.

    Only the words at which a filter responds pass the error back, so a step costs little more than
    reading the text, and a text that the model already gets right changes nothing.
    """
    tables, filters, bias, out = parts(sums)
    top, at = model.pooled(words)
    error = np.float32(sigmoid(top @ model.out[:-1] + model.out[-1]) - label)
    if abs(error) < LEARNED:
        return

    def step(param: np.ndarray, total: np.ndarray, where, slope: np.ndarray) -> None:
        total[where] += slope**2
        param[where] -= rate * slope / np.sqrt(total[where])

    back = error * model.out[:-1] * (top > 0)
    step(model.out, out, slice(None), np.append(top, 1).astype(np.float32) * error)
    step(model.bias, bias, slice(None), back)
    for k, width in enumerate(WIDTHS):
        for j in np.flatnonzero(back[k * FILTERS : (k + 1) * FILTERS]):
            g, place = back[k * FILTERS + j], at[k * FILTERS + j]
            a, b, x = model.vectors(words[place : place + width])
            rows = slice(0, x.size)
            weights = model.filters[k][rows, j].reshape(-1, 2 * DIM).copy()
            step(model.filters[k], filters[k], (rows, j), g * x.ravel())
            for n in range(len(x)):
                step(model.tables, tables, (0, a[n]), g * weights[n, :DIM])
                step(model.tables, tables, (1, b[n]), g * weights[n, DIM:])


def _train(model: ToxicityModel, sums: np.ndarray, texts: DataFrame, rate: float, seed: int) -> None:
    """One pass over all texts: each task goes on from the same weights, and each row of them becomes the mean of the tasks that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast((model, sums))
    columns = [f"w{i}" for i in range(DIM)] + [f"s{i}" for i in range(DIM)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, pick = shared.value[1], np.random.default_rng(seed)
        own, total = ToxicityModel(shared.value[0].weights.copy()), before.copy()
        for batch in batches:
            rows, labels = batch.column("text"), batch.column("label")
            for i in pick.permutation(len(rows)):
                words = hashed(rows[i].as_py())
                if len(words):
                    learn(own, total, words, labels[i].as_py(), rate)
        found = np.flatnonzero((total != before).any(1))
        values = np.concatenate([own.weights[found], total[found]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, np.ascontiguousarray(values.T))], ["id", *columns])

    means = texts.mapInArrow(run, ", ".join(["id long", *[f"{c} float" for c in columns]])).groupBy("id").agg(
        *[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
    at, values = means["id"].to_numpy(), np.column_stack([means[c].to_numpy() for c in columns])
    model.weights[at], sums[at] = values[:, :DIM], values[:, DIM:]
    shared.unpersist()


def _judge(model: ToxicityModel, texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Languages, labels, logits to the hundredth and how many of the texts have them; few rows, however many texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [hashed(t) for t in batch.column("text").to_pylist()]
            logits = [round(100 * min(50.0, max(-50.0, shared.value.logit(w)))) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language(w) for w in words], pa.string()), batch.column("label"), pa.array(logits, pa.int32())],
                ["name", "label", "logit"])

    found = texts.mapInArrow(run, "name string, label int, logit int").groupBy("name", "label", "logit").count().orderBy(
        "name", "label", "logit").toArrow()
    names, truth, logits, count = (found[c].to_numpy() for c in ("name", "label", "logit", "count"))
    return names, truth.astype(float), logits / 100, count.astype(float)


def fit_toxicity(texts: DataFrame, epochs: int = 4, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train on four fifths of the labelled ``texts`` (doc_id, text, label); set each language's threshold on the rest.

    Every text counts, whatever its length.  What reaches the driver is the model and the
    counts of rounded logits, whose sizes are fixed.  Thresholds of languages with few texts
    of either class stay near the common one.
    """
    pick = np.random.default_rng(seed)
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 4
    train = texts.where(~aside).select("text", "label")
    model = _start(train, pick)
    sums = np.full_like(model.weights, 1e-3)
    for epoch in range(epochs):
        _train(model, sums, train, rate, seed + epoch)
    names, truth, logits, count = _judge(model, texts.where(aside).select("text", "label"))
    slope = fit_logistic(logits[:, None], truth, count)[0] if len(set(truth)) == 2 else 1.0
    model.out *= np.float32(max(slope, 0.1))
    logits = logits * max(slope, 0.1)
    model.thresholds[""] = best_threshold(logits, truth, count) if truth.any() else float(logits.max(initial=0)) + 1
    for name in FREQUENT:
        own = names == name
        if rarer := min(count[own & (truth == 1)].sum(), count[own & (truth == 0)].sum()):
            best = best_threshold(logits[own], truth[own], count[own])
            model.thresholds[name] = float(drawn(best, rarer, model.thresholds[""]))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; predicted is 1 from a score of 0.7.

    The network learns from every labelled text that is not held out; it scores whole texts of any
    length.  A null text counts as empty.  Repeated rows are scored each; an empty table
    gives no rows.
    """
    model = fit_toxicity(all_labelled(docs, labels, "toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed: two tables of 2**BITS rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInArrow(run, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))
    )
