import random
import re

from tests.llm.rows import documents
from vaultscope.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_phrases(text):
    """Every place of the base phrases, by looking at each word."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (label, i)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), places


def test_phrases_are_found_at_every_place(spark):
    pick = random.Random(4)
    pool = "cc by general public license all rights reserved gnu the under licensed x é".split()
    texts = [" ".join(pick.choices(pool, k=pick.randint(0, 60))) for _ in range(150)]
    texts += [None, "", "CC-BY\xa0all", "All rights\nreserved.ALL RIGHTS RESERVED", "cc by " * 5000]
    for r in licenses.scan_licenses(documents(spark, texts)).collect():
        words, places = plain_phrases(texts[r.doc_id])
        starts = [at for _, at in places]
        assert (r.n_words, r.n_base) == (words, len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for label, _ in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_matching_statistics_equal_the_longest_template_part():
    pick = random.Random(5)
    templates = [("t", " ".join(pick.choices("abcd", k=12))) for _ in range(4)]
    automaton = licenses.Automaton(templates, {})
    padded = [f" {t} " for _, t in templates]
    for _ in range(200):
        words = pick.choices("abcde", k=25)
        longest = [
            max(n for n in range(i + 1) if n == 0 or any(f" {' '.join(words[i - n : i])} " in t for t in padded))
            for i in range(1, 26)
        ]
        expected = [(n, i) for i, n in enumerate(longest, 1) if n >= 3 and (i == 25 or longest[i] != n + 1)]
        assert [(n, end) for _, n, end in automaton.scan([w.encode() for w in words])[1]] == expected


def test_changed_words_leave_a_template_covered():
    text = licenses.TEMPLATES[2][1].replace("associated", "all related")
    (label, share, first, end), = licenses.license_spans(f"Here. {text} and more")
    assert label == "mit" and 0.9 < share < 1 and first == 1
    assert licenses.license_spans("the license of the software is free of charge") == []


def test_empty_table_has_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
