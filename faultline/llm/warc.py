"""Write web pages to WARC archives and read archives record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.frames import stored

_CHUNK = 1 << 16
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload string, verified boolean"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1"] + [f"{k}: {' '.join(v.split())}" for k, v in headers] + [f"Content-Length: {len(block)}", "", ""]
    return zlib.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, 31)


def _page_record(row: dict) -> bytes:
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{row['page_id']}>"),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", row["url"] or ""),
               ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", _digest(payload)), ("WARC-Block-Digest", _digest(block))]
    if revisit:
        headers += [("WARC-Profile", _SAME), ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>")]
    return _member(headers, block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 1 << 30,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a WARC record for every page and return the finished files: ``path``, ``records``, ``bytes``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id holds the payload
    and the others are revisit records that refer to it. Each task writes its pages to files of its own and starts
    a new one at ``file_bytes``. The list names only files of tasks that succeeded, so what a lost executor left is
    never read. ``folder`` may lie in any store that pyarrow reaches.

    A null payload counts as empty. Pages without an id are responses. Repeated rows of the page that holds a
    payload are all responses. Other columns are ignored; no pages give no files.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    digests = stored(rows.where(F.octet_length("html") >= least_bytes)
                     .select("page_id", F.unhex(F.sha2("html", 256)).alias("payload")), "payloads")
    shared = digests.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(shared, "payload").where("page_id < refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, files = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or files[-1][2] >= file_bytes:
                    if out is not None:
                        out.close()
                    name = f"{base}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(name, compression=None)
                    files.append([name, 0, 0])
                data = _page_record(row)
                out.write(data)
                files[-1][1:] = files[-1][1] + 1, files[-1][2] + len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [x[0] for x in files], "records": [x[1] for x in files], "bytes": [x[2] for x in files]})

    return stored(rows.join(revisits, "page_id", "left").mapInArrow(write, "path string, records long, bytes long"), "archives")


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as decompressed chunks. A member must be used up before the next."""
    rest = b""

    def one(first: bytes) -> Iterator[bytes]:
        nonlocal rest
        inflate, data = zlib.decompressobj(31), first
        while True:
            yield inflate.decompress(data)
            if inflate.eof:
                rest = inflate.unused_data
                return
            data = stream.read(_CHUNK)
            if not data:
                raise ValueError("the archive ends within a record")

    while rest or (rest := stream.read(_CHUNK)):
        yield one(rest)


def _framed(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record. Its Content-Length, not the member's end, says where the block ends."""
    data = bytearray()
    for chunk in chunks:
        data += chunk
        if (end := data.find(b"\r\n\r\n")) >= 0:
            break
    else:
        raise ValueError("a record has no complete headers")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = int(headers["content-length"])
    del data[:end + 4]
    for chunk in chunks:
        data += chunk
    if data[length:] != b"\r\n\r\n":
        raise ValueError("a record's length doesn't fit its content")
    return headers, bytes(data[:length])


def read_records(stream) -> Iterator[dict]:
    """Read a WARC file front to back, one record in memory at a time, and check each record's digests."""
    for member in _members(stream):
        headers, block = _framed(member)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers.get("warc-type") == "revisit"
        sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        expected = [(headers.get("warc-block-digest"), block)] + [(headers.get("warc-payload-digest"), payload)] * (not revisit)
        name = lambda k: headers[k].strip("<>") if k in headers else None
        yield {"record_id": name("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": headers.get("warc-type"),
               "refers_to": name("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
               "payload_bytes": int(sizes[0]) if sizes else len(payload), "payload": None if revisit else payload.decode("utf-8", "replace"),
               "verified": all(want is None or want == _digest(data) for want, data in expected)}


def read_archives(files: DataFrame) -> DataFrame:
    """Read the records of the WARC files in column ``path``, a file at a time in each task.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to`` (a record_id), ``payload_digest`` and ``payload_bytes``
    (both of the full payload, also for a revisit), ``payload`` (null for a revisit) and ``verified`` (the record's
    digests fit its content). A file that is cut short or isn't framed as WARC raises ValueError.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    held, size = [], 0
                    for record in read_records(stream):
                        held.append(record)
                        size += record["payload_bytes"]
                        if size > 8 << 20 or len(held) >= 1000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[x.split()[1]]) for x in _RECORD.split(", ")])
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, _RECORD)
