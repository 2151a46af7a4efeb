"""Training passages that hold benchmark items: a BM25 index of the items with block maxima, queried by every passage."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75  # the usual BM25 constants
BLOCK = 8  # items under one maximum
PRESENT = 0.5  # the share of its words that a part of an edited item keeps at least
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence has its last third there."""
    ends = [m.end() for m in re.finditer(r"[.!?:]\s+(?=\S)", text)]
    cut = next((e for e in reversed(ends) if len(words_of(text[e:])) >= 3 and len(words_of(text[:e])) >= 3), None)
    if cut is None:
        spans = [m.start() for m in WORDS.finditer(text)]
        cut = spans[len(spans) * 2 // 3] if spans else 0
    return text[:cut], text[cut:]


def overlap(part: list[str], passage: set[tuple[str, ...]], width: int) -> float:
    """The share of a part's word shingles that the passage holds; a shorter part is one shingle."""
    width = min(width, len(part))
    grams = {tuple(part[i : i + width]) for i in range(len(part) - width + 1)} if part else set()
    return len(grams & passage) / len(grams) if grams else 1.0


def words_in_place(question: list[str], answer: list[str], passage: list[str]) -> tuple[float, float, float]:
    """The shares of the item's, the question's and the answer's words that stand in order where the passage is most like the item.

    Each word that is changed, added or left out there counts as one that is missing.
    """
    item, at = [*question, *answer], np.arange(len(passage) + 1)
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    held = np.array([codes.get(w, -1) for w in passage])
    unit = len(item) + len(passage) + 1  # a cost holds all faults in units, and those of the question besides
    costs = np.zeros(len(passage) + 1, np.int64)  # of the item's words so far, by where they end; they may begin anywhere
    for i, word in enumerate(item):
        fault = unit + (i < len(question))
        below = costs + fault
        below[1:] = np.minimum(below[1:], costs[:-1] + fault * (held != codes[word]))
        costs = np.minimum.accumulate(below - fault * at) + fault * at
    faults, asked = divmod(int(costs.min()), unit)
    share = lambda missing, words: max(0.0, 1 - missing / len(words)) if words else 1.0
    return share(faults, item), share(asked, question), share(faults - asked, answer)


class ItemIndex:
    """Inverted index of items; a posting holds the term's share of the item's highest BM25 score.

    So a passage's score for an item runs from 0 to 1, and one threshold serves all items.
    """

    def __init__(self, items: list[tuple[int, str]], df: dict[str, int], total: int, mean: float, threshold: float, width: int):
        self.threshold, self.width = threshold, width
        self.ids, self.parts = [], []
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.pivots: set[str] = set()
        self.short: dict[str, list[tuple[list[str], int]]] = defaultdict(list)  # by first word
        longest = 0
        for item_id, text in sorted(items):
            words = words_of(text)
            if len(words) < width:
                if words:
                    self.short[words[0]].append((words, item_id))
                continue
            longest = max(longest, len(words))
            norm = K1 * (1 - B + B * len(words) / mean)
            worth = {w: log(1 + (total - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in _counts(words)}
            full, rest = sum(worth.values()), 0.0
            for word, value in sorted(worth.items(), key=lambda x: (-x[1], x[0])):
                self.postings[word].append((len(self.ids), value / full))
                if rest <= 1 - threshold + 1e-9:  # without all of these, the other terms stay under the threshold
                    self.pivots.add(word)
                rest += value / full
            self.ids.append(item_id)
            self.parts.append(tuple(map(words_of, question_and_answer(text))))
        self.passage = 2 * (longest + longest // 4)  # with room for added words
        self.maxima = {w: self._blocks(p) for w, p in self.postings.items()}

    @staticmethod
    def _blocks(postings: list[tuple[int, float]]) -> list[tuple[int, float]]:
        best: dict[int, float] = {}
        for item, share in postings:
            best[item // BLOCK] = max(share, best.get(item // BLOCK, 0))
        return list(best.items())

    def search(self, terms: set[str]) -> Iterator[tuple[int, float]]:
        """Every item whose score reaches the threshold.

        As in block-max WAND, the maxima bound what a block's items can reach; blocks whose
        bound is under the threshold are passed over, and items are scored in the others only.
        """
        held = [t for t in terms if t in self.maxima]
        blocks = {item // BLOCK for t in held if t in self.pivots for item, _ in self.postings[t]}
        bound = dict.fromkeys(blocks, 1e-9)
        for term in held:
            for block, most in self.maxima[term]:
                if block in bound:
                    bound[block] += most
        for block in sorted(b for b, most in bound.items() if most >= self.threshold):
            scores: dict[int, float] = defaultdict(lambda: 1e-9)
            for term in held:
                postings = self.postings[term]
                for at in range(bisect_left(postings, (block * BLOCK, 0.0)), len(postings)):
                    item, share = postings[at]
                    if item >= (block + 1) * BLOCK:
                        break
                    scores[item] += share
            yield from ((item, score) for item, score in scores.items() if score >= self.threshold)

    def leaks(self, text: str | None, least: float) -> dict[int, tuple[float, float, float, int]]:
        """By item: score, overlap of question and of answer, and the passage's first word, for the best passage."""
        words = words_of(text)
        half = self.passage // 2
        pivots = self.pivots
        starts = {at // half for at, w in enumerate(words) if w in pivots} if half else set()
        found: dict[int, tuple[float, float, float, int]] = {}
        for start in sorted(starts | {s - 1 for s in starts if s}):  # each passage shares half its words with the next
            passage = words[start * half : start * half + self.passage]
            grams: dict[int, set[tuple[str, ...]]] = {}
            for item, score in self.search(set(passage)):
                question, answer = self.parts[item]
                for n in {min(self.width, len(p)) for p in (question, answer)}:
                    if n not in grams:
                        grams[n] = set(zip(*(passage[i:] for i in range(n))))
                shares = [overlap(p, grams[min(self.width, len(p))], self.width) for p in (question, answer)]
                if min(shares) < least:
                    whole, *shares = words_in_place(question, answer, passage)
                    if whole < least or min(shares) < PRESENT:
                        continue
                found[self.ids[item]] = max(found.get(self.ids[item], (0.0,)), (score, *shares, start * half))
        for at, word in enumerate(words) if self.short else ():
            for item, item_id in self.short.get(word, ()):
                if words[at : at + len(item)] == item:
                    found.setdefault(item_id, (1.0, 1.0, 1.0, at))
        return found


def _counts(words: list[str]) -> list[tuple[str, int]]:
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    return list(counts.items())


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.7, least: float = 0.8, width: int = 5, block_chars: int = 20_000_000
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap, first_word) for each benchmark item in each document.

    Every passage of every document is a query.  An item is retrieved if the passage has
    terms worth ``threshold`` of the item's highest score, and reported if the passage then
    holds ``least`` of the ``width``-word shingles of both its question and its answer, or
    ``least`` of the item's words in order, with half of each part's: one changed word can
    empty a short part of shingles.
    Items of fewer than ``width`` words are found where all their words stand in a row; items
    without words, and null texts, are in no document.  Repeated rows
    are reported each.
    """
    return reduce(DataFrame.union, [_search(docs, index, least) for index in _indexes(items, threshold, width, block_chars)])


def _indexes(items: DataFrame, threshold: float = 0.7, width: int = 5, block_chars: int = 20_000_000) -> Iterator[Broadcast]:
    """Indexes that hold all items together, for tasks to search one after the other.

    Each holds about ``block_chars`` characters, the most that is sent to a task at once; term
    statistics are those of all items.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, n) for t in batch.column("text").to_pylist() for w, n in _counts(words_of(t))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["term", "n"])

    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.count("*").alias("items"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, -(-(size["chars"] or 0) // block_chars))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    used = items.select("text").mapInArrow(terms, "term string, n long")
    length = used.agg(F.sum("n")).first()[0] or 1
    df = used.groupBy("term").agg(F.count("*").alias("df"))
    for block in range(blocks):
        own = items.where(F.col("block") == block)
        counts = df.join(own.select("text").mapInArrow(terms, "term string, n long"), "term", "left_semi").collect()
        rows = [(r["item_id"], r["text"]) for r in own.collect()]
        index = ItemIndex(rows, {r["term"]: r["df"] for r in counts}, size["items"], length / max(1, size["items"]), threshold, width)
        yield items.sparkSession.sparkContext.broadcast(index)


def _search(docs: DataFrame, index: Broadcast, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, item_id, *leak)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for item_id, leak in index.value.leaks(text.as_py(), least).items()
            ]
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in FOUND.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows whose own text holds no benchmark item, whatever their doc_id; see ``find_leaks``.

    Rows are dropped as they are searched, so nothing is shuffled.
    """
    for index in _indexes(items):
        docs = _without(docs, index, least)
    return docs


def _without(docs: DataFrame, index: Broadcast, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not index.value.leaks(t.as_py(), least) for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
