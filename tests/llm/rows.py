"""Small document tables that the corpus tests build."""

import random

from pyspark.sql import types as T

DOCUMENT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def documents(spark, texts, first=0):
    """A table with the given texts, or (doc_id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "made", None if t is None else len(t)) for i, t in pairs]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(seed, words):
    """Invented text of so many words in short lines."""
    pick = random.Random(seed)
    out = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(3, 7))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + 9]) for i in range(0, words, 9))
