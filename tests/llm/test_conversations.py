import hashlib
import random
import re
from itertools import product

from vaultscope.llm import conversations as conv

TURNS = "conv_id long, turn long, role string, text string, place string"
EMPTY = hashlib.sha256(b"").hexdigest()


def plain(rows):
    """(cost, audit, sha256) by trying every edit of every row and up to two inserts at each place."""
    best = None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    options = []
    for role, text, fault in rows:
        options.append([inserts_ for inserts_ in inserts])
        edits = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            edits += [("K", more, role), ("R", 1 + more, "user"), ("R", 1 + more, "assistant")]
        options.append([(*e, text) for e in edits])
    options.append(inserts)
    for choice in product(*options):
        cost, audit, lines = 0, "", []
        for at, c in enumerate(choice):
            if at % 2 == 0:
                cost, audit = cost + 5 * len(c), audit + "I" * len(c)
                lines += [(r, "") for r in c]
            else:
                cost, audit = cost + c[1], audit + c[0]
                lines += [(c[2], c[3])] if c[2] is not None else []
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return best


def test_edits_are_the_cheapest_and_sort_first():
    pick = random.Random(3)
    for _ in range(150):
        rows = [
            (pick.choice(["system", "user", "user", "assistant", "tool", ""]), f"t{i}", pick.choice([None, None, None, "blank", "truncated"]))
            for i in range(pick.randint(0, 3))
        ]
        want = plain(rows)
        for audits in (conv.Audits(), conv.Audits(modulus=1), conv.Audits(modulus=5)):  # small ones make hashes collide
            repair = conv.Repair(audits, most=pick.choice([3, 100]))
            for i, row in enumerate(rows):
                repair.read(i, *row)
            assert repair.report()[-3:] == want


def test_long_conversations_agree_with_compared_strings():
    """The same search with whole strings in place of shared nodes."""
    pick = random.Random(5)
    for _ in range(30):
        rows = [(pick.choice(["system", "user", "assistant"]), "x", pick.choice([None, None, "blank", "truncated"])) for _ in range(60)]
        paths = {0: (0, "")}

        def offer(into, q, cost, audit):
            into[q] = min(into.get(q, (cost, audit)), (cost, audit))

        def insert(into):
            for initial in "ua":
                for p, q in conv.MOVES[initial]:
                    if p in into:
                        offer(into, q, into[p][0] + 5, into[p][1] + "I")

        insert(paths)
        for role, _, fault in rows:
            after = {}
            for p, (cost, audit) in paths.items():
                offer(after, p, cost + 2, audit + "D")
                for initial in "sua" if fault != "blank" else "":
                    for before, q in conv.MOVES[initial]:
                        if before == p and (initial == role[0] or initial != "s"):
                            letter = "K" if initial == role[0] else "R"
                            offer(after, q, cost + (letter == "R") + 5 * (fault is not None), audit + letter)
            insert(after)
            paths = after
        want = min(paths[q] for q in (0, 3) if q in paths)
        for most in (10, 100_000):
            repair = conv.Repair(most=most)
            for i, row in enumerate(rows):
                repair.read(i, *row)
            assert repair.report()[-3:-1] == want


def test_faults_and_repairs(spark):
    # The conversations are made up for the test.
    rows = [
        (1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Yes!", ""),
        (2, 5, "user", "A?", ""), (2, 5, "user", "A?", ""), (2, 8, "assistant", " \t\n", ""), (2, 9, "assistant", "b", ""),
        (3, None, None, None, ""),
        (None, None, "user", "Ok. \n", ""), (None, None, "user", "Z.", ""),
    ]
    ids = spark.createDataFrame([(1,), (7,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conv.repair_conversations(spark.createDataFrame(rows, TURNS), ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Yes!")),
        2: (2, 1, 1, 1, 2, 8, "DDDD", EMPTY),
        3: (0, 1, 0, 0, 0, 2, "D", EMPTY),
        7: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:Ok. \n\nassistant:Z.")),
    }
    assert conv.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
