import random
import re
from collections import Counter

import numpy as np

from vaultscope.llm import collocations as co

ROW = "doc_id long, lang string, text string, phrase string"


def plain(rows, least, longest, top, percent):
    """The same report by counting every phrase in a dictionary."""
    out = []
    for lang in sorted({r[1] or "und" for r in rows}):
        f, n = Counter(), 0
        for _, own, text, _ in rows:
            if (own or "und") == lang:
                lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n-\r]", lower):
                    words = re.findall("[^ \t]+", piece)
                    n += len(words)
                    f.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
        held = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        report = []
        for p, a in held.items():
            inside = any(len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in held.items())
            if not inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                report.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], n, score))
        for rank, r in enumerate(sorted(report)[:top], 1):
            out.append((lang, rank, r[2].decode(), *r[3:]))
    return out


def test_report_equals_counting_every_phrase(spark):
    pick = random.Random(2)
    words = ["The", "the", "of", "café", "x", "ß", "\x1c", "a b", "é"]
    rows = []
    for i in range(120):
        text = "".join(pick.choice(words[: pick.randint(2, 9)]) + pick.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(pick.randint(0, 60)))
        rows.append((i, pick.choice(["en", "en", None, "fr"]), text + pick.choice(["", " one two three four five six"]), "taken"))
    rows += [(0, "en", None, ""), (None, None, "", ""), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, ROW)
    for least, longest, top, percent in [(5, 5, 40, 100), (3, 3, 1000, 60)]:
        found = co.mine_collocations(docs, least, longest, top, percent)
        want = plain(rows, least, longest, top, percent)
        assert sorted(map(tuple, found.collect())) == want and len(want) > 50


def test_empty_tables_and_texts_without_phrases(spark):
    assert co.mine_collocations(spark.createDataFrame([], ROW)).count() == 0
    assert co.mine_collocations(spark.createDataFrame([(1, "en", "a. b", "")], ROW), least=1).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    pick = np.random.default_rng(1)
    left, right = (np.minimum(pick.zipf(1.3, 60_000) - 1, 70_000) for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for side in (8, 256):
        lefts, rights, counts, pair = co.count_pairs(left, right, side)
        assert dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist())) == want
        assert (np.diff(counts) <= 0).all() and (lefts[pair] == left).all() and (rights[pair] == right).all()
