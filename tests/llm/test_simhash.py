from itertools import combinations

import numpy as np
import xxhash

from tests.llm.rows import documents, prose
from vaultscope.llm import simhash
from vaultscope.llm.graph import components


def plain_fingerprint(text, width=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest member reachable from each (id, fingerprint), by comparing all pairs."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (i, x), (j, y) in combinations(prints, 2):
            if (x ^ y).bit_count() <= distance and least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_any_four_shared_positions_hold_an_indexed_set():
    sets = simhash.shared_positions(4, 3)
    assert all(any(set(s) <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n\t", "One", "a b c", "É A\x0bB\x1cC d e f", " x y z w v", prose(1, 70), "no " * 200):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = [prose(s, 60) for s in range(12)]
    near = [t.replace(t.split()[30], "Changed") for t in texts[:6]] + [t + " end" for t in texts[2:9]]
    texts = [*texts, *near, texts[0], texts[0], None, "", " ", "one", "ONE", prose(99, 6000)]
    found = simhash.near_duplicates(documents(spark, texts, first=5)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts, 5)]
    assert {(r.doc_id, r.fingerprint) for r in found} == {(i, f"{p:016x}") for i, p in prints}
    assert {r.doc_id: r.component_id for r in found} == groups(prints, 4)


def test_links_join_chains_and_long_lists(spark):
    pick = np.random.default_rng(3)
    centre = int(pick.integers(1 << 62))
    close = {centre} | {centre ^ (1 << int(b)) ^ (1 << int(c)) for b, c in pick.integers(0, 63, (150, 2))}
    chain = [centre ^ 0x7F << 8 * 3]
    for bit in range(0, 60, 3):
        chain.append(chain[-1] ^ (0b111 << bit))
    prints = sorted(close | set(chain) | {int(x) for x in pick.integers(1 << 62, size=200)})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for cell_rows in (8192, 20):
        found = {r.node: r.root for r in components(simhash.links(table, 4, cell_rows)).collect()}
        expected = groups([(p, p) for p in prints], 4)
        assert {p: found.get(p, p) for p in prints} == expected


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50), prose(2, 50), None, ""]).selectExpr("*", "1 as fp", "2 as component_id")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_unnamed_and_repeated_rows_leave_one_of_each_group(spark):
    a, b, c = (prose(s, 50) for s in (1, 2, 3))
    docs = documents(spark, [(None, a), (None, b), (None, b), (7, c), (7, c), (8, c), (None, c), (7, prose(4, 50))])
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted([(0, a), (0, b), (7, c), (7, prose(4, 50))])
