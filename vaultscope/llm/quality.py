"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultscope.llm.calibration import fit_logistic, sigmoid
from vaultscope.llm.common import held_out, labelled_texts

# A text is compressed in pieces of a few words, which meet the dictionaries and not the text's own past.  Longer
# pieces let repetitive text shrink by itself, whatever the dictionary, and then the two sizes hardly differ.
LEVEL, PIECE = 3, 64


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """Equal shares of the texts, end to end; zstandard takes any bytes as a dictionary."""
    share = max(64, size // max(1, len(texts)))
    return b"\n".join(t[(len(t) - share) // 2 :][:share] if len(t) > share else t for t in texts)[-size:] or b" " * 64


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def open(self) -> QualityModel:
        self._good, self._bad = _compressor(self.good), _compressor(self.bad)
        return self

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes the text than the bad one (below 0), or larger, from -1 to 1."""
        data = (text or "").encode()
        good = bad = 0
        for start in range(0, max(1, len(data)), PIECE):
            piece = data[start : start + PIECE]
            good += len(self._good.compress(piece))
            bad += len(self._bad.compress(piece))
        return (good - bad) / max(good, bad)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])

    def features(self, texts: list[str | None]) -> np.ndarray:
        return 10 * np.array([self.difference(t) for t in texts], float).reshape(-1, 1)


def _own_lines(text: str, seen: Counter) -> bytes:
    return "\n".join(line for line in text.split("\n") if seen[line] == 1).encode()


def fit_quality(rows: list[tuple[str, int]], dictionary_bytes: int = 100_000) -> QualityModel:
    """Build the dictionaries from every other labelled text and calibrate on the rest, classes weighted alike.

    Lines that several texts share say nothing about quality and stay out of the dictionaries.
    With one class only, or none, every score is 0.5 or on that class's side.
    """
    build, rest = rows[::2], rows[1::2]
    seen = Counter(line for t, _ in build for line in set(t.split("\n")))
    texts = [[_own_lines(t, seen) for t, y in build if y == label] for label in (0, 1)]
    model = QualityModel(_dictionary(texts[1], dictionary_bytes), _dictionary(texts[0], dictionary_bytes)).open()
    y = np.array([y for _, y in rest], float)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum())) * len(y)
    model.weights = fit_logistic(model.features([t for t, _ in rest]), y, weight)
    return QualityModel(model.good, model.bad, model.weights)


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2500, max_chars: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; predicted is 1 from a score of 0.5.

    The classifier learns from at most about ``per_class`` labelled texts of each class, none
    of them held out, and none over ``max_chars`` characters; it scores whole texts of any
    length.  A null text counts as empty.  Repeated rows are scored each; an empty table
    gives no rows.
    """
    model = fit_quality(labelled_texts(docs, labels, "quality", per_class, max_chars)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            scores = model.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInArrow(run, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def keep_good(docs: DataFrame, labels: DataFrame, per_class: int = 2500, max_chars: int = 20_000) -> DataFrame:
    """The rows whose own text the classifier does not reject, whatever their doc_id; see ``score_quality``.

    Rows are dropped as they are scored, so nothing is shuffled.
    """
    model = fit_quality(labelled_texts(docs, labels, "quality", per_class, max_chars)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text").to_pylist()) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
