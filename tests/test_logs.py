"""Raw logs and explorer pages (all rows are made up for the test)."""

import json
from decimal import Decimal

from vaultscope.operators import logs, native, treasury

MOVE = "block bigint, tx_hash string, sender string, receiver string, value decimal(38,0)"


def word(n):
    return f"{n % (1 << 256):064x}"


def test_words_become_typed_fields(spark):
    event = logs.Event("0xaa", (("who", "address"), ("n", "uint256"), ("delta", "int256"), ("on", "bool"), ("key", "bytes32")))
    top = 10**38 - 1
    numbers = [(0, 0), (top, -top), (top + 1, top), (1 << 255, -1)]
    rows = [(1, i, "0xT", "0xC", ["0xAA", "0x" + word(0xAB).upper()], "0x" + word(n) + word(d) + word(1) + word(5)) for i, (n, d) in enumerate(numbers)]
    rows += [(1, 8, "t", "c", ["0xbb"], "0x"), (1, 9, "t", "c", ["0xaa"], "0x" + word(1)), (1, 10, "t", "c", [], None)]
    table = spark.createDataFrame(rows, "block bigint, log_index int, tx_hash string, address string, topics array<string>, data string")
    found = {r.log_index: tuple(r)[4:] for r in logs.decode_events(table, event).collect()}
    who, rest = "0x" + "0" * 38 + "ab", (True, "0x" + word(5))
    assert found == {0: (who, 0, 0, *rest), 1: (who, top, -top, *rest), 2: (who, None, top, *rest), 3: (who, None, -1, *rest)}
    picked = logs.scan_logs(table, ["0xc", "C"], ["0xAA", ["0x" + word(0xAB), "x"]], 1, 1)
    assert sorted(r.log_index for r in picked.collect()) == [0, 1, 2, 3]
    assert logs.scan_logs(table, topics=[None, "0x" + word(0xAB)]).count() == 4


def test_page_edges_lose_and_double_nothing(spark):
    def entry(block, value, to="0xME", error="0"):
        return {"blockNumber": str(block), "hash": f"0x{block}", "from": "0xpool", "to": to, "value": str(value), "isError": error}

    twice = [entry(2, 5), entry(2, 5)]
    pages = [
        ("0xme", 1, json.dumps({"status": "1", "result": [entry(1, 9), *twice]})),
        ("0xme", 2, json.dumps({"status": "1", "result": [*twice, entry(2, 6), entry(3, 7, error="1"), entry(3, 8, to="0xother")]})),
        ("0xpool", 1, json.dumps({"status": "1", "result": [entry(1, 9)]})),
        ("0xme", 3, "no page"), ("0xme", 4, None)]
    found = native.load_internal_transfers(spark.createDataFrame(pages, "address string, page int, body string"),
                                           spark.createDataFrame([("0xMe",), ("0xme",)], "address string"))
    assert sorted((r.block, int(r.value)) for r in found.collect()) == [(1, 9), (2, 5), (2, 5), (2, 6)]


def test_batch_payments_show_each_leg_once(spark):
    def moves(*rows):
        return spark.createDataFrame([(1, t, a, b, Decimal(v)) for t, a, b, v in rows], MOVE)

    paid = moves(("t1", "0xsafe", "0xbatch", 10), ("t1", "0xbatch", "0xann", 4), ("t2", "0xsafe", "0xbob", 1))
    traces = moves(("t1", "0xbatch", "0xann", 4), ("t1", "0xbatch", "0xann", 4), ("t1", "0xbatch", "0xbob", 2), ("t1", "0xann", "0xeve", 4),
                   ("t3", "0xbatch", "0xbob", 3))
    found = native.expand_batch_payments(paid, traces, "0xBatch")
    assert sorted((r.tx_hash, r.receiver, int(r.value)) for r in found.collect()) == [
        ("t1", "0xann", 4), ("t1", "0xann", 4), ("t1", "0xbatch", 10), ("t1", "0xbob", 2), ("t2", "0xbob", 1)]


def test_one_ledger_of_coin_movements(spark):
    def moves(*rows):
        return spark.createDataFrame([(b, t, a, c, Decimal(v)) for b, t, a, c, v in rows], MOVE)

    internal = moves((1, "t1", "0xpool", "0xme", 5), (1, "t1", "0xpool", "0xme", 5))
    wraps = spark.createDataFrame([(1, "T2", "0xME", 7), (1, "t3", "0xother", 8), (2, "t4", "0xme", 9)],
                                  "block bigint, tx_hash string, account string, value bigint")
    wrapped = native.wrap_movements(wraps, spark.createDataFrame([("0xMe",), ("0xme",)], "address string"), "0xCoin", internal)
    blocks = spark.createDataFrame([(1, 100)], "block bigint, ts bigint")
    found = native.native_movements(blocks, internal=internal, wraps=wrapped).collect()
    assert sorted((r.feed, r.tx_hash, r.sender, r.receiver, int(r.value), r.ts) for r in found) == [
        ("internal", "t1", "0xpool", "0xme", 5, 100), ("internal", "t1", "0xpool", "0xme", 5, 100), ("wraps", "t2", "0xme", "0xcoin", 7, 100)]


def test_escrows_of_one_token(spark):
    def created(i, token, amount):
        words = [word(0xE), word(amount), word(1_600_000_000), word(86_400), word(0)]
        return 1, i, "0xT", "0xC", [treasury.VESTING_CREATED.topic, "0x" + word(0xF), "0x" + word(token), "0x" + word(0xA)], "0x" + "".join(words)

    table = spark.createDataFrame([created(1, 0xBB, 10**37 + 1), created(2, 0xCC, 5)],
                                  "block bigint, log_index int, tx_hash string, address string, topics array<string>, data string")
    (row,) = treasury.vesting_packages(table, "0x" + "0" * 38 + "BB").collect()
    assert (row.amount, row.recipient[-1], row.escrow[-1], row.duration, row.cliff) == (10**37 + 1, "a", "e", 86_400, 0)
    assert row.start.timestamp() == 1_600_000_000
