from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from vaultscope.llm import line_chunks

LONG = " ".join(f"word{i}" for i in range(60))


def cleaned(docs, **options):
    return {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs, **options).collect()}


def test_chunks_join_to_the_text(spark):
    texts = ["", "\n", "one", "a\n\nb\n", prose(1, 500), f"x\n{LONG}\ny\nz"]
    chunks = documents(spark, texts).select("text", line_chunks.line_chunks(F.col("text")).alias("c")).collect()
    for r in chunks:
        assert "\n".join(c.text for c in r.c) == r.text
        assert sum(c.lines for c in r.c) == r.text.count("\n") + 1


def test_inserted_lines_move_no_boundary_further_on(spark):
    text = prose(2, 900)
    docs = documents(spark, [text, "new first line\n" + text])
    a, b = (r.c for r in docs.orderBy("doc_id").select(line_chunks.line_chunks(F.col("text")).alias("c")).collect())
    assert len({c.text for c in a} & {c.text for c in b}) >= len(a) - 2 and len(a) > 20


def test_long_passage_stays_in_the_first_document_only(spark):
    own = [prose(s, 40) for s in range(4)]
    docs = documents(spark, [f"{own[0]}\n{LONG}", f"{own[1]}\n{LONG}\n{own[2]}", f"{LONG}\n{own[3]}", LONG])
    assert cleaned(docs) == {0: f"{own[0]}\n{LONG}", 1: f"{own[1]}\n{own[2]}", 2: own[3], 3: ""}


def test_multi_line_passage_goes_and_short_common_lines_stay(spark):
    passage, own = prose(5, 400), [prose(s, 90) for s in (6, 7)]
    out = cleaned(documents(spark, [f"{own[0]}\n{passage}", f"{own[1]}\n{passage}", f"Read more\n{own[0][:20]}", "Read more"]))
    left = set(out[1].split("\n"))
    assert set(own[1].split("\n")) <= left and len(left & set(passage.split("\n"))) <= 8
    assert out[2].startswith("Read more") and out[3] == "Read more"


def test_shared_runs_of_short_lines_go_whole_wherever_they_stand(spark):
    passages = [prose(100 + s, words) for s, words in enumerate([27, 54, 63, 100, 240] * 4)]
    passages.append(f"One\n\n{LONG}\ntwo\n \nthree")
    own = [prose(200 + s, 45) for s in range(2 * len(passages))]
    first = [f"{own[2 * i]}\n{p}\nend {i}" for i, p in enumerate(passages)]
    later = [f"start {i}\n{p}\n{own[2 * i + 1]}" for i, p in enumerate(passages)]
    out = cleaned(documents(spark, first + later))
    n = len(passages)
    assert [out[i] for i in range(n)] == first
    assert [out[n + i] for i in range(n)] == [f"start {i}\n{own[2 * i + 1]}" for i in range(n)]


def test_passage_repeated_in_one_document_stays_once(spark):
    passage, own = prose(300, 60), [prose(s, 45) for s in range(301, 306)]
    docs = documents(spark, [f"{own[0]}\n{passage}\n{own[1]}\n{passage}\n{passage}\n{own[2]}", (5, f"{own[3]}\n{LONG}"), (5, f"{LONG}\n{own[4]}")])
    out = sorted((r.doc_id, r.text) for r in line_chunks.drop_repeated_chunks(docs).collect())
    assert out[0] == (0, f"{own[0]}\n{passage}\n{own[1]}\n{own[2]}")
    assert sum(LONG in text for _, text in out) == 1 and all(any(o in text for _, text in out) for o in own)


def test_odd_rows_and_extra_columns(spark):
    docs = documents(spark, [(1, LONG), (1, LONG), (None, LONG), (2, None), (3, f"{LONG}\n{LONG}"), (4, f"a\n{LONG}")])
    docs = docs.selectExpr("*", "1 as hash", "2 as chunk", "3 as owner", "4 as c")
    out = line_chunks.drop_repeated_chunks(docs)
    assert out.schema == docs.schema
    rows = sorted((r.doc_id or 0, "-" if r.text is None else r.text, r.n_chars) for r in out.collect())
    n = len(LONG)
    assert rows == [(0, LONG, n), (1, LONG, n), (1, LONG, n), (2, "-", None), (3, "", 0), (4, "a", 1)]
    assert line_chunks.drop_repeated_chunks(documents(spark, [])).count() == 0
