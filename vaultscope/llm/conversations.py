"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # the price of leaving in a text that breaks off
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends in so far
MOVES = {
    "s": [(START, SYSTEM)],
    "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
TURNS = [("u", "user"), ("a", "assistant")]
LEGAL = {"su", "ua", "au"}
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Audits:
    """Sequences of edit letters that share their beginnings.

    Each sequence is a node that links to the one without its last letter, to its
    ancestors 1, 2, 4 ... letters up, and keeps a rolling hash of all its letters.
    """

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letter, self.hash, self.depth = [""], [0], [0]
        self.up: list[tuple[int, ...]] = [()]
        self.twin = [0]  # an equal sequence met before, or the node itself

    def add(self, node: int, letter: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % self.modulus)
        self.depth.append(self.depth[node] + 1)
        self.up.append(tuple(up))
        self.twin.append(len(self.twin))
        return len(self.twin) - 1

    def letters(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(out))

    def before(self, x: int, y: int) -> bool:
        """Whether x sorts before y: by the letter behind their longest common prefix."""
        depth = min(self.depth[x], self.depth[y])
        a, b = self._prefix(x, depth), self._prefix(y, depth)
        if self.hash[a] == self.hash[b]:
            if self._equal(a, b):
                return self.depth[x] < self.depth[y]
            return self.letters(x) < self.letters(y)
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and self.hash[self.up[a][k]] != self.hash[self.up[b][k]]:
                a, b = self.up[a][k], self.up[b][k]
        if self._equal(self.up[a][0], self.up[b][0]):
            return self.letter[a] < self.letter[b]
        return self.letters(x) < self.letters(y)

    def _prefix(self, node: int, depth: int) -> int:
        while extra := self.depth[node] - depth:
            node = self.up[node][extra.bit_length() - 1]
        return node

    def _first(self, node: int) -> int:
        while self.twin[node] != node:
            self.twin[node] = node = self.twin[self.twin[node]]
        return node

    def _equal(self, x: int, y: int) -> bool:
        """Whether two sequences of equal hash are equal; what was once compared is remembered."""
        met = []
        while (x := self._first(x)) != (y := self._first(y)):
            if self.letter[x] != self.letter[y]:
                return False
            met.append((x, y))
            x, y = self.up[x][0], self.up[y][0]
        for x, y in met:
            self.twin[self._first(x)] = self._first(y)
        return True


class Repair:
    """One conversation, read turn by turn.

    For each role that the repaired conversation can end in, it holds the cheapest edits so
    far and a hash of the text that they leave.  Texts themselves are not held.
    """

    def __init__(self, audits: Audits | None = None, most: int = 100_000):
        self.audits, self.most, self.settled = audits or Audits(), most, []
        self.paths: dict[int, tuple[int, int, hashlib._Hash | None]] = {START: (0, 0, None)}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.illegal, self.last = [], 0, None  # turns: first, last, how many different ones
        self._insert()

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns = [self.turns[0], turn, self.turns[2] + 1]
        if self.last is not None:
            self.illegal += self.last + role[:1] not in LEGAL
        self.last = role[:1]
        if fault:
            self.faults[fault] += 1
        offers = [(q, path, DELETE, 0, None) for q, path in self.paths.items()]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault else 0
            choices = [(KEEP, role[:1], role), *((REROLE, *t) for t in TURNS)]
            for letter, initial, name in choices:
                line = f"{name}:{text}".encode()
                offers += [(q, self.paths[p], letter, more, line) for p, q in MOVES.get(initial, ()) if p in self.paths]
        self.paths = self._best(offers)
        self._insert()
        if ASSISTANT in self.paths:  # what can only lose is given up, which lets the others settle
            bound = self.paths[ASSISTANT][0]
            for state, ahead in ((START, COST[DELETE]), (SYSTEM, 0)):
                if state in self.paths and self.paths[state][0] > bound + ahead:
                    del self.paths[state]
        if len(self.audits.letter) > self.most:
            self._settle()

    def _insert(self) -> None:
        for initial, name in TURNS:
            line = f"{name}:".encode()
            offers = [(q, self.paths[p], INSERT, 0, line) for p, q in MOVES[initial] if p in self.paths]
            self.paths |= self._best(offers, self.paths)

    def _best(self, offers: list, held: dict | None = None) -> dict:
        """The cheapest offer for each role, ties to the edits that sort first; ``held`` paths compete as they are."""
        best = {q: (path[0], path, None, None, path[1]) for q, path in (held or {}).items()}
        for q, path, letter, more, line in offers:
            cost, other = path[0] + COST[letter] + more, best.get(q)
            if other is None or cost < other[0]:
                best[q] = (cost, path, letter, line, None)
            elif cost == other[0]:
                if other[4] is None:
                    other = best[q] = (*other[:4], self.audits.add(other[1][1], other[2]))
                node = self.audits.add(path[1], letter)
                if self.audits.before(node, other[4]):
                    best[q] = (cost, path, letter, line, node)
        out = {}
        for q, (cost, path, letter, line, node) in best.items():
            digest = path[2]
            if line is not None:
                digest = digest.copy() if digest else hashlib.sha256()
                digest.update(line if path[2] is None else b"\n" + line)
            out[q] = (cost, self.audits.add(path[1], letter) if node is None else node, digest)
        return out

    def _settle(self) -> None:
        """Put the letters that all paths share aside and start the tree anew behind them."""
        letters = {q: self.audits.letters(path[1]) for q, path in self.paths.items()}
        shared = len(os.path.commonprefix(list(letters.values())))
        self.settled.append(next(iter(letters.values()))[:shared])
        self.audits = Audits(self.audits.modulus)
        for q, (cost, _, digest) in self.paths.items():
            node = 0
            for letter in letters[q][shared:]:
                node = self.audits.add(node, letter)
            self.paths[q] = (cost, node, digest)
        self.most = max(self.most, 2 * len(self.audits.letter))

    def report(self) -> tuple:
        """The values of ``REPORT``."""
        ends = [self.paths[q] for q in (START, ASSISTANT) if q in self.paths]
        cost, node, digest = min(ends, key=lambda p: (p[0], self.audits.letters(p[1])))
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        audit = "".join(self.settled) + self.audits.letters(node)
        return gaps, *self.faults.values(), self.illegal, cost, audit, (digest or hashlib.sha256()).hexdigest()


def _fault(text: Column, again: Column) -> Column:
    end = F.substring(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    return F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id: its faults and the cheapest edits that repair it; see ``REPORT``.

    ``turns`` has conv_id, turn, role and text.  Rows are taken by turn (nulls first), those
    of one turn by role and text.  A row is blank if its text is white space, duplicate if
    role and text stood earlier, truncated if the text ends without ``.``, ``!`` or ``?``;
    the first that holds counts.  A repaired conversation is empty, or an optional system
    turn and then user and assistant in turn.  Edits, in order, are Keep, Rerole, Delete
    (for blank and duplicate rows the only one) and Insert of an empty turn; of equally cheap
    ones, those whose letters sort first.  ``illegal`` counts neighbours out of order before
    the repair, ``repaired_sha256`` is of the repaired ``role:text`` lines.

    Null roles and texts count as one space; a null conv_id is a conversation of its own.
    ids of ``conversations`` (conv_id) that have no turns get zeros and no edits; an empty
    table gives no rows.

    A conversation's turns go through one task, as a hash of its whole text needs them in
    order, but they stream: only the edits of the paths still open are held.
    """
    blank = F.lit(" ")
    key = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(
        key, F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"), F.lit(True).alias("real")
    )
    if conversations is not None:
        ids = conversations.select(key).distinct()
        rows = rows.union(ids.select("conv_id", F.lit(None).cast("long"), blank, blank, F.lit(False)))
    # The window's groups lie inside those of the shuffle, so it needs none of its own.
    same = Window.partitionBy("conv_id", "role", "text", "real").orderBy(F.asc_nulls_first("turn"))
    place = F.row_number().over(same)
    ordered = (
        rows.repartition("conv_id")
        .withColumn("place", place)
        .withColumn("fault", _fault(F.col("text"), F.col("place") > 1))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "place")
        .select("conv_id", "turn", "role", "text", "fault", "real")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), *[pa.int64()] * 6, pa.string(), pa.string())
        names = ["conv_id", *(field.split()[0] for field in REPORT.split(", "))]
        done, current, repair = [], None, None
        for batch in batches:
            for conv_id, turn, role, text, fault, real in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != current:
                    if repair:
                        done.append((current, *repair.report()))
                    current, repair = conv_id, Repair()
                if real:
                    repair.read(turn, role, text, fault)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if repair:
            last = (current, *repair.report())
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names)

    return ordered.mapInArrow(run, f"conv_id long, {REPORT}")
