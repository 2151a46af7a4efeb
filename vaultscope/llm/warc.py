"""Web pages written to WARC archives and read back."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, problem string"
)


def sha1(data: bytes) -> str:
    """A digest as archives spell it: base32 in capitals."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, revisit: bool) -> bytes:
    """One page as a gzip member of its own; a revisit names the page with the same payload instead of repeating it."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url)
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _page(refers_to)}
    text = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())])
    packer = zlib.compressobj(wbits=31)
    return packer.compress(text.encode() + END + block + END) + packer.flush()


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in the new folder ``path``; returns (file, records).

    The payload is the html in UTF-8, a null html an empty one.  Of equal payloads of at
    least ``revisit_from`` bytes, the page with the smallest page_id is a response, and the
    others are revisits of it.  Rows repeated with that page_id are each a response; a null
    page_id is never the smallest.  Spaces and control characters in a url are
    percent-encoded.  A task starts a new file after ``file_bytes``.  The returned list of
    files is written when all are complete: files that a lost or repeated task leaves
    behind are not in it.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha2(html, 256).alias("same"))
    copies = (
        rows.where(F.octet_length("payload") >= revisit_from)
        .groupBy("same")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1 AND first IS NOT NULL")
    )
    # A written table has a known size, by which Spark chooses how to join it.
    copies.select("same", "first").write.parquet(f"{path}/copies")
    named = rows.join(spark.read.parquet(f"{path}/copies"), "same", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(f"{path}/archives")
        store.create_dir(folder, recursive=True)
        out, name, size, count = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size, count = store.open_output_stream(f"{folder}/{name}", compression=None), 0, 0
                first = first.as_py()
                data = record(page_id.as_py(), url.as_py(), payload.as_py(), first, date, first is not None)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= file_bytes:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_pydict(
            {"file": [f"{path}/archives/{n}" for n, _ in done], "records": [c for _, c in done]},
            pa.schema([("file", pa.string()), ("records", pa.int64())]),
        )

    named.mapInArrow(write, "file string, records long").write.parquet(f"{path}/files")
    return spark.read.parquet(f"{path}/files")


def members(stream: BinaryIO, chunk: int = 1 << 18) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as pieces of at most ``chunk`` bytes; take one whole before the next."""
    raw = stream.read(chunk)

    def pieces() -> Iterator[bytes]:
        nonlocal raw
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            raw = raw or stream.read(chunk)
            piece = inflate.decompress(raw, chunk)
            if not raw and not piece and not inflate.eof:
                raise ValueError("the archive ends inside a record")
            raw = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            if piece:
                yield piece
        raw = raw or stream.read(chunk)

    while raw:
        yield pieces()


def _head(pieces: Iterator[bytes], held: bytes = b"") -> tuple[dict[str, str], bytes]:
    """The fields before the first empty line, their names in lower case, and what came along behind it."""
    while (at := held.find(END)) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record has no end of its head")
        held += piece
    lines = held[:at].decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, held[at + len(END) :]


def read_record(pieces: Iterator[bytes], keep: bool) -> tuple:
    """One record as a row of ``RECORDS``, framed by its content length; ``keep`` holds the payload too."""
    fields, rest = _head(pieces)
    length, digest = int(fields["content-length"]), hashlib.sha1()

    def block() -> Iterator[bytes]:
        left, piece = length, rest
        while left:
            own, piece = piece[:left], piece[left:]
            digest.update(own)
            left -= len(own)
            yield own
            if left and (piece := next(pieces, None)) is None:
                raise ValueError("a record is shorter than its content length")
        if piece + b"".join(pieces) != END:
            raise ValueError("a record does not end behind its content length")

    content = block()
    http, first = _head(content) if fields.get("content-type", "").startswith("application/http") else ({}, b"")
    payload, size, kept = hashlib.sha1(first), len(first), [first] if keep else []
    for piece in content:
        payload.update(piece)
        size += len(piece)
        if keep:
            kept.append(piece)
    stated, revisit = fields.get("warc-payload-digest"), fields["warc-type"] == "revisit"
    named = [(fields.get("warc-block-digest"), digest, "block"), (None if revisit else stated, payload, "payload")]
    problems = [f"{what} digest differs" for told, own, what in named if told and told != f"sha1:{b32encode(own.digest()).decode()}"]
    full = int(http.get("content-length", size))
    if not revisit and full != size:
        problems.append("payload length differs")
    return (
        _page_id(fields["warc-record-id"]),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        _page_id(fields.get("warc-refers-to")),
        full if revisit else size,
        (stated or "").removeprefix("sha1:") if revisit else b32encode(payload.digest()).decode(),
        b"".join(kept) if keep and not revisit else None,
        "; ".join(problems) or None,
    )


def read_archives(files: DataFrame, payloads: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """All records of the archives in ``files`` (file), one row each; see ``RECORDS``.

    Every archive is read from start to end in small pieces.  Lengths and digests are
    computed from the content and compared with those that the record states; ``problem``
    tells where they differ.  A revisit holds no payload: its length and digest are the
    ones it states.  An archive that breaks off or is not framed as stated raises an error.
    Without ``payloads`` none is held, whatever its length.  An empty list gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string())
        names = [field.split()[0] for field in RECORDS.split(", ")]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for files_ in batches:
            for file in files_.column("file").to_pylist():
                store, at = FileSystem.from_uri(file)
                with store.open_input_stream(at, compression=None) as stream:
                    for pieces in members(stream):
                        rows.append(read_record(pieces, payloads))
                        held += 500 + len(rows[-1][6] or b"")
                        if held > batch_bytes:
                            yield batch()
                            rows, held = [], 0
        if rows:
            yield batch()

    tasks = max(1, files.count())  # one for each archive
    return files.select("file").repartition(tasks).mapInArrow(read, RECORDS)
