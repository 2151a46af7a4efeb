"""Removal of multi-line passages that stand in the documents already, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultscope.session import cut_lineage


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1


def line_chunks(text: Column, long_words: int = 25, spread: int = 3) -> Column:
    """Array of (text, lines, at) whose texts, joined by newlines, are the whole text; ``at`` is the first line's place.

    A rolling hash over the hashes of two lines in a row ends a chunk at about every
    ``spread``-th line.  It depends on these lines only, so that inserted text moves no
    boundary further on.  A line of ``long_words`` words or more fills several lines when it
    is shown, and is a chunk by itself.
    """
    return F.transform(F.array(F.split(text, "\n", -1)), lambda lines: _chunks(lines, long_words, spread))[0]


def _chunks(lines: Column, long_words: int, spread: int) -> Column:
    marks = F.transform(lines, lambda x: F.when(_words(x) >= long_words, F.lit(None)).otherwise(F.xxhash64(x)))
    return F.transform(F.array(marks), lambda m: _cut(lines, m, spread))[0]


def _cut(lines: Column, marks: Column, spread: int) -> Column:
    def begins(i: Column) -> Column:
        here, above = F.get(marks, i), F.get(marks, i - 1)
        rolled = F.pmod(F.xxhash64(F.get(marks, i - 2), above), F.lit(spread)) == 0
        return (i == 0) | here.isNull() | above.isNull() | rolled

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(lines)))
    return F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda s: F.struct(
            F.array_join(F.slice(lines, s["a"] + 1, s["b"] - s["a"]), "\n").alias("text"),
            (s["b"] - s["a"]).alias("lines"),
            s["a"].alias("at"),
        ),
    )


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def line_runs(text: Column, words: int = 25) -> Column:
    """Array of (key, at, upto): from each line down and up, the shortest run of lines that holds ``words`` words.

    A passage of so many words has the same runs in every text that holds it, whatever stands
    around it, and each of its lines is in one of them.  Lines without words do not count and
    go with the line above them.  Keys are SHA-256 digests, so equal keys mean equal lines.
    """

    def columns(lines: Column) -> Column:
        counted = F.transform(lines, lambda x, i: F.struct(i.alias("at"), F.regexp_count(x, F.lit(r"\S+")).alias("words")))
        return _let(
            F.filter(counted, lambda x: x["words"] > 0),
            lambda held: F.struct(
                held["at"].alias("at"),
                held["words"].alias("words"),
                F.transform(held, lambda x: F.sha2(F.get(lines, x["at"]), 256)).alias("keys"),
                F.size(lines).alias("end"),
            ),
        )

    return _let(F.split(text, "\n", -1), lambda lines: _let(columns(lines), lambda held: _runs(held, words)))


def _runs(held: Column, least: int) -> Column:
    def reach(near: Column, then: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        more = lambda s, n: F.struct((s["lines"] + 1).alias("lines"), (s["words"] + n).alias("words"))
        return F.aggregate(near, start, lambda s, n: F.when(s["words"] >= least, s).otherwise(more(s, n)), then)

    def span(a: Column, b: Column) -> Column:
        return F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))

    def down(n: Column, i: Column) -> Column:
        near = F.slice(held["words"], i + 1, F.lit(least))
        return F.when(n >= least, span(i, i + 1)).otherwise(
            reach(near, lambda s: F.when(s["words"] >= least, span(i, i + s["lines"])))
        )

    def up(n: Column, i: Column) -> Column:
        near = F.reverse(F.slice(held["words"], F.greatest(i + 2 - least, F.lit(1)), F.least(i + 1, F.lit(least))))
        # A run that is long enough without its last line is not found on the way down.
        return F.when(n < least, reach(near, lambda s: F.when(s["words"] - n >= least, span(i + 1 - s["lines"], i + 1))))

    spans = F.filter(F.concat(F.transform(held["words"], down), F.transform(held["words"], up)), lambda s: s.isNotNull())
    return F.transform(
        spans,
        lambda s: F.struct(
            F.unhex(F.sha2(F.array_join(F.slice(held["keys"], s["a"] + 1, s["b"] - s["a"]), ""), 256)).alias("key"),
            F.get(held["at"], s["a"]).alias("at"),
            F.coalesce(F.get(held["at"], s["b"]), held["end"]).alias("upto"),
        ),
    )


def _short_chunks(text: Column, words: int) -> Column:
    """The chunks of several lines that are too short to hold a run, as (key, at, upto)."""
    short = F.filter(line_chunks(text, words), lambda c: (c["lines"] > 1) & (F.regexp_count(c["text"], F.lit(r"\S+")) < words))
    return F.transform(
        short, lambda c: F.struct(F.unhex(F.sha2(c["text"], 256)).alias("key"), c["at"].alias("at"), (c["at"] + c["lines"]).alias("upto"))
    )


def repeated_lines(docs: DataFrame, long_words: int = 25) -> DataFrame:
    """(doc_id, text_id, spans): the (at, upto) of lines that stand in an earlier document, or further up, too.

    These are all passages of ``long_words`` words or more, in one line or several, and
    shorter chunks of several lines.  text_id tells rows apart that share a doc_id.
    """
    spans = F.concat(line_runs(F.col("text"), long_words), _short_chunks(F.col("text"), long_words))
    runs = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.explode(spans).alias("s")
    ).select("doc_id", "text_id", "s.*")
    place = F.struct("doc_id", "text_id", "at")
    firsts = runs.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("held")).where("held > 1")
    later = runs.join(firsts.drop("held"), "key").where(place > F.col("first"))
    return cut_lineage(later.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("at", "upto")).alias("spans")))


def drop_repeated_chunks(docs: DataFrame, long_words: int = 25) -> DataFrame:
    """The documents with each passage only where it stands first, by doc_id and place in the text.

    All columns stay; ``n_chars`` follows the text where there is one.  Rows with a null
    text or doc_id come back as they are, as do single short lines.  Rows that share a
    doc_id and the text count as one, those with other texts as documents of their own.  A
    text that loses all its lines becomes empty.  An empty table gives no rows.
    """
    gone = repeated_lines(docs, long_words).select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), F.col("spans").alias("_gone"))
    both = docs.join(gone, (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_text"]), "left")
    places = F.flatten(F.transform(gone["_gone"], lambda s: F.sequence(s["at"], s["upto"] - 1)))
    left = _let(
        F.split(docs["text"], "\n", -1),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: F.get(lines, i)), "\n"
        ),
    )
    text = F.when(gone["_gone"].isNull(), docs["text"]).otherwise(left)
    out = both.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out
