"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vaultscope.llm.common import ranked
from vaultscope.session import cut_lineage

BYTES = ByteLevel(add_prefix_space=False, use_regex=False)  # spells bytes as the vocabulary does
LATIN_END = "\u0250"
MARKS = (b"\xcc", b"\xcd")  # first bytes of the combining marks U+0300 to U+036F
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of words in UTF-8; it remembers the words met of late."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most

    def __missing__(self, word: bytes) -> bytes:
        if word[-2:-1].isalpha() and word[-1] in b",.":  # the tokenizer parts a letter from the mark behind it
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self._ids(word.decode()), "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def _ids(self, word: str) -> list[int]:
        lower = word.lower()
        if lower.isalpha() and max(lower) < LATIN_END:  # one run of letters goes to the vocabulary as it is
            return [token.id for token in self.model.tokenize(BYTES.pre_tokenize_str(lower)[0][0])]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


@cache
def _words(path: str) -> WordIds:
    return WordIds(Tokenizer.from_file(path))


def encode(text: str | None, words: WordIds, end_id: int) -> bytes:
    """A text's token ids with ``end_id`` behind them.

    The tokenizer ignores case, drops white space and never joins what it separates, so a
    text's ids are those of its words one after the other.  It joins letters with combining
    marks before it ignores case, and some letters have such a form in one case only, so
    texts with marks keep theirs.
    """
    data = (text or "").encode()
    if not any(lead in data for lead in MARKS):
        data = data.lower()
    known = map(words.__getitem__, data.replace(b"\n", b" ").split(b" "))
    return b"".join(known) + end_id.to_bytes(4, "little")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's token ids in pieces of at most ``capacity``: place, length and checksum of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, step = _words(tokenizer), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py(), words, end_id)
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _fill(free: np.ndarray, capacity: int) -> dict[int, int]:
    """One sequence's lengths with their counts, from ``free`` counts by length.

    It takes the longest piece that fits until none does.  Then it takes the smallest out
    again if two others fill the wider gap more tightly.
    """
    lengths = np.flatnonzero(free)
    took: dict[int, int] = {}
    gap = capacity
    while gap and (at := int(np.searchsorted(lengths, gap, "right"))):
        length = int(lengths[at - 1])
        took[length] = min(int(free[length]), gap // length)
        gap -= took[length] * length
        lengths = lengths[: at - 1]
    smallest = min(took)
    if gap:
        left = free.copy()
        left[list(took)] -= list(took.values())
        lengths = np.flatnonzero(left[: gap + smallest + 1])
        if len(lengths):
            partner = lengths[np.maximum(np.searchsorted(lengths, gap + smallest - lengths, "right") - 1, 0)]
            both = lengths + partner
            both[(both > gap + smallest) | ((lengths == partner) & (left[lengths] < 2))] = 0
            best = int(both.argmax())
            if both[best] > smallest:
                took[smallest] -= 1
                for length in (int(lengths[best]), int(partner[best])):
                    took[length] = took.get(length, 0) + 1
    return {length: n for length, n in took.items() if n}


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """How pieces fill sequences, from their number by length alone.

    Rows (first, sequence, each, offset, length): of the pieces in order of length, those
    from ``first`` on fill sequence after sequence, ``each`` in one, from ``offset`` on.  A
    filling is repeated while the pieces for it last, so the plan's size depends on the
    capacity and not on the number of pieces.
    """
    free = counts.astype(np.int64)
    next_ = np.concatenate([[0], np.cumsum(free)[:-1]])
    rows, sequence = [], 0
    while free.any():
        took = _fill(free, capacity)
        times = min(int(free[length]) // n for length, n in took.items())
        offset = 0
        for length, n in sorted(took.items(), reverse=True):
            rows.append((next_[length], sequence, n, offset, length))
            next_[length] += times * n
            free[length] -= times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...) so that few sequences hold them all."""
    pieces = cut_lineage(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    rows = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            first, sequence, each, offset, length = rows.value[np.searchsorted(rows.value[:, 0], rank, "right") - 1].T
            turn = rank - first
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names]
                + [pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                [*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    return ranked(pieces, ["length", "doc_id", "piece"]).mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise all documents and pack them: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is a tokenizer file that drops white space; by default the word
    vocabulary in the folder that TOKENIZER_DIR names.  A null text counts as empty and
    still has its end token.  Only documents over ``capacity`` tokens are cut.  Repeated
    rows are packed each; an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, tokenizer, capacity, end_id), capacity)
