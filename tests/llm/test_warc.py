import gzip
import io

import pytest

from vaultscope.llm import warc
from vaultscope.session import scratch_path

PAGE = "page_id long, url string, html string, first string"


def archived(spark, rows, **options):
    files = warc.write_archives(spark.createDataFrame(rows, PAGE), scratch_path(spark, "warc"), **options)
    return files, {r.page_id: r for r in warc.read_archives(files).collect()}


def test_pages_come_back_whole_and_equal_ones_are_revisits(spark):
    long = "".join(chr(97 + i * i % 26) for i in range(700_000))
    html = {9: "<p>é\r\n\r\n</p>", 4: "<p>é\r\n\r\n</p>", 5: "", 2: None, 7: long, 8: "x", 1: "x"}
    rows = [(i, f"https://a.test/{i}\r\n x", h, "taken") for i, h in html.items()]
    _, found = archived(spark, rows)
    assert len(found) == len(html)
    for i, h in html.items():
        same = min(j for j, other in html.items() if (other or "") == (h or ""))
        row, data = found[i], (h or "").encode()
        assert (row.record_type, row.refers_to) == (("response", None) if i == same else ("revisit", same))
        assert found[same].payload == data
        assert (row.payload_bytes, row.payload_digest, row.problem) == (len(data), warc.sha1(data), None)
        assert row.url == f"https://a.test/{i}%0D%0A%20x"


def test_short_payloads_can_be_kept_as_responses(spark):
    _, found = archived(spark, [(1, None, "ab", ""), (2, None, "ab", ""), (3, None, "abc", ""), (4, None, "abc", "")], revisit_from=3)
    assert [found[i].record_type for i in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "u", "a", ""), (1, "u", "a", ""), (None, "u", "a", ""), (None, None, "b", ""), (None, None, "b", "")]
    files = warc.write_archives(spark.createDataFrame(rows, PAGE), scratch_path(spark, "warc"), file_bytes=1)
    assert [r.records for r in files.collect()] == [1] * 5
    found = sorted((r.page_id or 0, r.payload or b"", r.record_type, r.refers_to or 0) for r in warc.read_archives(files).collect())
    assert found == [(0, b"", "revisit", 1), *[(0, b"b", "response", 0)] * 2, *[(1, b"a", "response", 0)] * 2]
    assert archived(spark, [])[1] == {}


def test_archives_are_plain_gzip_and_small_reads_give_the_same():
    made = [warc.record(i, "u", bytes(range(256)) * i, None, "2021-01-01T00:00:00Z", False) for i in range(5)]
    assert gzip.decompress(b"".join(made)).count(b"WARC/1.1\r\n") == 5
    for chunk in (1, 7, 1 << 18):
        rows = [warc.read_record(m, True) for m in warc.members(io.BytesIO(b"".join(made)), chunk)]
        assert [(r[0], r[6], r[7]) for r in rows] == [(i, bytes(range(256)) * i, None) for i in range(5)]


def test_damage_is_noticed():
    good = gzip.decompress(warc.record(1, "u", b"payload", None, "2021-01-01T00:00:00Z", False))

    def read(data):
        return [warc.read_record(m, True) for m in warc.members(io.BytesIO(data))]

    assert read(gzip.compress(good.replace(b"payload\r", b"pAyload\r")))[0][7] == "block digest differs; payload digest differs"
    for broken in (good.replace(b"payload\r", b"payloads\r"), good.replace(b"payload\r", b"pay\r")):
        with pytest.raises(ValueError):
            read(gzip.compress(broken))
    with pytest.raises(ValueError):
        read(gzip.compress(good)[:-20])
