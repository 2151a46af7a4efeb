from tests.llm.rows import documents, prose
from vaultscope.llm import decontamination as d


def index(items, threshold=0.7):
    df = {}
    for _, text in items:
        for w in set(d.words_of(text)):
            df[w] = df.get(w, 0) + 1
    mean = sum(len(d.words_of(t)) for _, t in items) / len(items)
    return d.ItemIndex(items, df, len(items), mean, threshold, 5)


def test_search_finds_what_scoring_every_item_finds():
    items = [(i, " ".join(prose(i % 40, 30 + i % 7).split()[: 20 + i % 9])) for i in range(90)]
    for threshold in (0.3, 0.7):
        ix = index(items, threshold)
        for seed in range(60):
            terms = set(prose(seed, 25).split()) | set(items[seed][1].split()[:12])
            scores = {}
            for term in terms:
                for item, share in ix.postings.get(term, ()):
                    scores[item] = scores.get(item, 1e-9) + share
            expected = {i for i, s in scores.items() if s >= threshold}
            assert {i for i, _ in ix.search(terms)} == expected


def test_items_with_one_word_changed_added_or_left_out_are_found():
    items = [(i, f"What is {prose(i, 8 + i)}? {prose(100 + i, 3 + i % 6)}.") for i in range(30)]
    ix = index(items)
    for i, text in items[::4]:
        words = text.split()
        for at in range(len(words)):
            for edited in ([*words[:at], "other", *words[at + 1 :]], [*words[:at], "other", *words[at:]], words[:at] + words[at + 1 :]):
                assert i in ix.leaks(f"{prose(500, 70)} {' '.join(edited)} {prose(501, 90)}", 0.8)
        question = text.split("?")[0]
        assert not ix.leaks(f"{prose(500, 70)} {question}? {prose(501, 90)}", 0.8)


def test_items_of_few_words_are_found_whole():
    short = index([(1, "Seven blue stones?"), (2, "stones"), (3, "...")])
    assert set(short.leaks("the SEVEN blue, stones fell", 0.8)) == {1, 2}
    assert set(short.leaks("seven stones", 0.8)) == {2} and not short.leaks("seven blue", 0.8)


def test_leaks_are_reported_and_clean_texts_are_not(spark):
    items = [(i, f"What is {prose(i, 20)}? {prose(100 + i, 8)}.") for i in range(30)] + [(98, None), (99, "too short"), (97, "")]
    leak = items[3][1].upper().replace("\n", "  ")
    texts = [
        f"{prose(500, 700)} {leak} {prose(501, 90)}",
        f"{prose(502, 60)} {items[4][1].split('?')[0]}? {prose(503, 60)}",  # the question alone
        prose(504, 3000),
        f"{items[5][1]} {items[6][1]}",
        None,
        "",
    ]
    docs = documents(spark, texts).selectExpr("*", "1 as item_id", "2 as score")
    table = spark.createDataFrame(items, "item_id long, text string")
    for chars in (20_000_000, 900):
        found = d.find_leaks(docs, table, block_chars=chars).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 3), (3, 5), (3, 6)]
        assert all(r.question_overlap == r.answer_overlap == 1 for r in found)
    kept = d.drop_contaminated(docs, table)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]
    odd = documents(spark, [(None, texts[0]), (7, texts[0]), (7, texts[2]), (None, texts[2]), (None, None)])
    assert sorted(str(r.doc_id) for r in d.drop_contaminated(odd, table).collect()) == ["7", "None", "None"]
    assert d.find_leaks(docs, table.where("false")).count() == 0
    assert d.find_leaks(docs.where("false"), table).count() == 0
