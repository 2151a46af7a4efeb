"""Phrases whose words stand together more often than chance has it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vaultscope.session import scratch_path

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches over these
BREAK = b"\xff"  # stands in no UTF-8 text
PLAIN = bytes.maketrans(CAPITALS + b"\t" + ENDS, CAPITALS.lower() + b" " + BREAK * len(ENDS))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, f long"


class Numbers(dict):
    """Words numbered as they are met; 0 is the break between pieces."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: bytes) -> np.ndarray:
        words = text.translate(PLAIN).replace(BREAK, b" \xff ").split() + [BREAK]
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _slots(lang: str, words: list[np.ndarray], bits: int) -> np.ndarray:
    """Places in a table of 2**bits for phrases, from the hashes of their first words, their second words and so on."""
    mixed = reduce(lambda held, word: held * FACTOR + word, words, np.full(1, xxh64_intdigest(lang), np.uint64))
    mixed = (mixed ^ mixed >> np.uint64(29)) * FACTOR
    return mixed >> np.uint64(64 - bits)


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64)


def count_pairs(left: np.ndarray, right: np.ndarray, side: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair (left, right) with its count, the most frequent first, and for each place the number of its pair.

    Left and right are numbered by frequency.  The square of all pairs is cut into tiles of
    ``side`` by ``side``.  Tiles with many pairs are counted cell by cell, the others
    together as a sorted list of coordinates.
    """
    last = 255  # what lies beyond so many tiles is sparse
    tile = (np.minimum(left // side, last) * (last + 1) + np.minimum(right // side, last)).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    loads = np.bincount(tile, minlength=(last + 1) ** 2)
    begins = np.cumsum(loads) - loads
    number = np.arange(len(loads))
    dense = (loads >= side * side // 4) & (number % (last + 1) < last) & (number // (last + 1) < last)
    found, pair, size = [], np.empty(len(left), np.int64), 0
    for t in np.flatnonzero(dense):
        at = order[begins[t] : begins[t] + loads[t]]
        cell = left[at] % side * side + right[at] % side
        counts = np.bincount(cell, minlength=side * side)
        held = np.flatnonzero(counts)
        place = np.zeros(side * side, np.int64)
        place[held] = size + np.arange(len(held))
        pair[at] = place[cell]
        found.append((t // (last + 1) * side + held // side, t % (last + 1) * side + held % side, counts[held]))
        size += len(held)
    at = order[~dense[tile[order]]]
    width = int(right.max(initial=0)) + 1
    keys, place, counts = np.unique(left[at] * width + right[at], return_inverse=True, return_counts=True)
    pair[at] = size + place
    found.append((keys // width, keys % width, counts))
    lefts, rights, counts = (np.concatenate(c) for c in zip(*found))
    ranked = np.argsort(-counts, kind="stable")
    rank = np.empty(len(ranked), np.int64)
    rank[ranked] = np.arange(len(ranked))
    return lefts[ranked], rights[ranked], counts[ranked], rank[pair]


def count_phrases(ids: np.ndarray, numbers: Numbers, lang: str, length: int, frequent: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
    """The phrases of ``length`` words in a stretch of text, with their counts.

    ``frequent`` is a table of bits that holds every frequent phrase one word shorter;
    phrases are left out if their beginning or end is surely not among these.
    """
    words = list(numbers)
    if length == 1:
        counts = np.bincount(ids, minlength=len(words))[1:]
        return [b"", *words[1:]], np.concatenate([[counts.sum()], counts])  # the empty phrase counts all words
    size = max(0, len(ids) - length + 1)
    hashed = _hashes(words)[ids]
    bits = (len(frequent) * 64).bit_length() - 1
    slot = _slots(lang, [hashed[j : size + 1 + j] for j in range(length - 1)], bits)
    shorter = frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
    good = shorter[:size] & shorter[1 : size + 1]
    for j in range(length):
        good &= ids[j : size + j] != 0
    at = np.flatnonzero(good)
    columns = [ids[at + j] for j in range(length)]
    used = np.bincount(np.concatenate(columns), minlength=len(words))
    ranked = np.argsort(-used, kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[ranked] = np.arange(len(words))
    words = [words[i] for i in ranked[: np.count_nonzero(used)]]
    phrases, place, counts = words, rank[columns[0]], np.zeros(0, np.int64)
    for column in columns[1:]:  # phrases take the place of words in the next step
        lefts, rights, counts, place = count_pairs(place, rank[column])
        phrases = [phrases[a] + b" " + words[b] for a, b in zip(lefts.tolist(), rights.tolist())]
    return phrases, counts


def phrase_counts(texts: DataFrame, length: int, frequent: np.ndarray | None = None, stretch: int = 1_000_000) -> DataFrame:
    """(lang, phrase, f) over all ``texts`` (lang, text), counted in stretches of about so many words before they are summed."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(lang: str, numbers: Numbers, parts: list[np.ndarray]) -> pa.RecordBatch:
            phrases, counts = count_phrases(np.concatenate(parts), numbers, lang, length, table.value)
            columns = [pa.array([lang]).take(pa.array(np.zeros(len(phrases), np.int32))), pa.array(phrases, pa.binary()).cast(pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], ["lang", "phrase", "f"])

        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                numbers, parts, held = Numbers(), [], 0
                for row in np.flatnonzero(langs.indices.to_numpy() == code):
                    parts.append(numbers.read(batch.column("text")[row].as_py()))
                    held += len(parts[-1])
                    if held > stretch:
                        yield counted(lang, numbers, parts)
                        numbers, parts, held = Numbers(), [], 0
                if parts:
                    yield counted(lang, numbers, parts)

    return texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def bit_table(phrases: DataFrame, bits: int = 26) -> np.ndarray:
    """A table of 2**bits bits, whatever the number of phrases (lang, phrase); each phrase's bit is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [
                int(_slots(lang, [np.array([xxh64_intdigest(w)], np.uint64) for w in phrase.split(" ")], bits)[0])
                for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    slots = phrases.select("lang", "phrase").mapInArrow(run, "slot long")
    bit = F.expr("shiftleft(1L, cast(slot % 64 AS int))")
    rows = slots.groupBy((F.col("slot") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("held")).toArrow()
    table = np.zeros((1 << bits) // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["held"].to_numpy().view(np.uint64)
    return table


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 to ``longest`` words in each language.

    Texts (null: empty) are lower-cased in A-Z, cut into pieces at ``.,;:!?`` and line ends,
    and those into words at spaces and tabs.  A phrase counts wherever its words stand in a row
    inside a piece; ``a`` is its count, at least ``least``, and ``n`` that of all words of the
    language (null: und).  A cut parts the phrase in two that stand ``l`` and ``r`` times;
    the score is floor(1000 a n / (l r)) at the cut where it is lowest, ties to the
    shortest first part.  A phrase gives way to a longer one around it that has at least
    ``percent`` hundredths of its count.  Order: score, count, then phrase in byte order.
    Repeated rows count each; an empty table gives no rows.

    Phrases grow word by word.  A phrase is counted only if those one word shorter may be
    frequent, which every task sees in a bit table of fixed size; it can let rare phrases
    through, never keep a frequent one out.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    path, frequent = scratch_path(spark, "phrases"), None
    for length in range(1, longest + 1):
        found = phrase_counts(texts, length, frequent).where((F.col("f") >= least) | (F.col("phrase") == ""))
        found.write.parquet(f"{path}/words={length}")
        frequent = bit_table(spark.read.parquet(f"{path}/words={length}").where("phrase <> ''"))
        if not frequent.any():
            break
    known = spark.read.schema(f"{COUNTS}, words int").parquet(path)
    phrases = known.where("words > 1")
    # One row for each language, in a table of its own whose size Spark can see.
    sizes = scratch_path(spark, "languages")
    known.where("phrase = ''").select("lang", F.col("f").alias("n")).write.parquet(sizes)

    def part(name: str, size: str) -> DataFrame:
        return known.where("phrase <> ''").select("lang", F.col("phrase").alias(name), F.col("f").alias(size))

    wide = "decimal(38,0)"
    cut = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
        .join(part("first", "l"), ["lang", "first"])
        .join(part("rest", "r"), ["lang", "rest"])
        .join(spark.read.parquet(sizes), "lang")
        .withColumn("score", F.expr(f"cast(cast(1000 * cast(f AS decimal(19,0)) AS decimal(23,0)) * cast(n AS decimal(15,0)) AS {wide}) div (cast(l AS decimal(19,0)) * cast(r AS decimal(18,0)))"))
        .groupBy("lang", "phrase", F.col("f").alias("a"), "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest"))
    )
    around = (
        phrases.where("words > 2")
        .select("lang", "f", F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        cut.join(around, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
