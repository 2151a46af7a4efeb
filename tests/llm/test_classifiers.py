import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from vaultscope.llm import quality, toxicity
from vaultscope.llm.calibration import drawn
from vaultscope.llm.common import all_labelled, read

POOL = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(3000)]


def text(seed, bad=None):
    pick = random.Random(seed)
    words = ["the", "of", "and", *pick.choices(POOL, k=pick.randint(20, 120))]
    if bad == "marks":
        words = [w + "%%%" for w in words]
    if bad == "insult":  # made up for the test
        words[pick.randrange(len(words))] = pick.choice(["dimwit", "Blockhead,"])
    return " ".join(words)


@pytest.mark.parametrize(("score", "label", "bad", "bad_label"), [
    (quality.score_quality, "quality", "marks", 0), (toxicity.score_toxicity, "toxic", "insult", 1),
])
def test_held_out_documents_are_told_apart(spark, score, label, bad, bad_label):
    wrong = [i % 3 == 0 for i in range(900)]
    texts = [text(i, bad if w else None) for i, w in enumerate(wrong)] + [None, "", text(5, bad) + " word" * 90_000]
    labels = spark.createDataFrame(
        [(i, bad_label if w else 1 - bad_label) for i, w in enumerate(wrong)] + [(5000, None), (None, 1)], f"doc_id long, {label} int"
    )
    docs = documents(spark, texts).selectExpr("*", "1 as score", "2 as label", "3 as held_out")
    out = score(docs, labels).collect()
    assert sorted(r.doc_id for r in out) == list(range(len(texts)))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in out)
    aside = [r for r in out if r.held_out and r.doc_id < 900]
    right = sum(r.predicted == (bad_label if wrong[r.doc_id] else 1 - bad_label) for r in aside)
    assert right >= 0.95 * len(aside)


def test_toxicity_is_learned_from_long_texts_too(spark):
    """All insulting texts, made up for the test, are long; none may stay out of the training."""
    wrong = [i % 4 == 0 for i in range(240)]
    docs = documents(spark, [text(i, "insult") + " word" * 10_100 if w else text(i) + " word" * (i % 2) for i, w in enumerate(wrong)])
    labels = spark.createDataFrame([(i, int(w)) for i, w in enumerate(wrong)], "doc_id long, toxic int")
    aside = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out]
    assert sum(r.predicted == wrong[r.doc_id] for r in aside) >= 0.95 * len(aside)


def test_training_texts_are_mixed_even_if_the_table_is_sorted(spark, tmp_path):
    """All insulting texts, made up for the test, stand at the table's end."""
    docs = documents(spark, [text(i, "insult" if i >= 3000 else None) for i in range(4000)]).repartitionByRange(4, "doc_id")
    labels = spark.createDataFrame([(i, int(i >= 3000)) for i in range(4000)], "doc_id long, toxic int")
    for name, rows in (("documents", docs), ("labels", labels)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, labels = (read(spark, str(tmp_path), name) for name in ("documents", "labels"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = all_labelled(docs, labels, "toxic").groupBy(F.input_file_name()).agg(F.avg("label").alias("share")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) > 1 and all(0.1 < r.share < 0.4 for r in found)


def test_difference_of_compressed_sizes():
    good, bad = " ".join(POOL[:200]), " ".join(POOL[200:400])
    model = quality.QualityModel(good.encode(), bad.encode()).open()
    assert model.difference(good) < -0.3 and model.difference(bad) > 0.3
    assert model.difference(None) == model.difference("") == 0
    sizes = [sum(len(c.compress(good[i : i + 64].encode())) for i in range(0, len(good), 64)) for c in (model._good, model._bad)]
    assert model.difference(good) == (sizes[0] - sizes[1]) / max(sizes)


def test_rows_are_kept_by_their_own_text(spark):
    wrong = [i % 3 == 0 for i in range(900)]
    labels = spark.createDataFrame([(i, 1 - w) for i, w in enumerate(wrong)], "doc_id long, quality int")
    pairs = [(i, text(i, "marks" if w else None)) for i, w in enumerate(wrong)]
    odd = [(None, text(1000)), (None, text(1001, "marks")), (2000, text(1002)), (2000, text(1003, "marks")), (2000, text(1002))]
    docs = documents(spark, pairs + odd).selectExpr("*", "1 as score", "doc_id as _bad")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    rest = [r.text for r in kept.collect() if r.doc_id is None or r.doc_id == 2000]
    assert sorted(rest) == sorted([text(1000), text(1002), text(1002)])
    assert quality.keep_good(docs.where("false"), labels).count() == 0


def test_thresholds_of_few_texts_stay_near_the_common_one():
    assert [drawn(1.0, n, 0.0) for n in (0, 30, 270)] == [0, 0.5, 0.9]


def test_tables_without_rows_or_labels(spark):
    docs = documents(spark, ["some text", None])
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        labels = spark.createDataFrame([], f"doc_id long, {label} int")
        assert score(docs, labels).count() == 2 and score(docs.where("false"), labels).count() == 0
