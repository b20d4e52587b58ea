"""Web pages as WARC archives with an index, and reads of selected records by byte ranges.

Writing returns the index: for every record its archive, offset, length, URL
and payload digest. Reading takes any rows of that index, sorts them by place,
joins neighbouring ranges into one read each and parses the records. Every
record is a gzip member of its own, as in `.warc.gz` files elsewhere.

Pages with equal payloads of at least `REVISIT_BYTES` are stored once: the one
with the largest id is the response and the others revisit it, with the headers
of the response but no payload. A null payload is an empty one. Null ids are
never the largest; rows that repeat the largest id are responses themselves.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import fresh_folder, written
from parlor.llm.files import located, new_file

REVISIT_BYTES = 1000
GAP = 1 << 16
LONGEST_READ = 8 << 20
BYTES_PER_TASK = 4 << 20

INDEX = ("page_id long, url string, record_type string, refers_to long, digest string, "
         "archive string, offset long, length long")
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


def roles(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of every page; `refers_to` is null for responses."""
    body = F.coalesce(pages[payload], F.lit(""))
    own = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), body.alias("payload"),
                       F.sha1(body.cast("binary")).alias("digest"))
    stored = (own.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    earlier: Column = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    return own.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", earlier.alias("refers_to"))


def _record(page: dict, date: str) -> bytes:
    body = page["payload"].encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if revisit else http + body
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid4()}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(page['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{page['digest']}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To-Page: {page['refers_to']}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _write(folder: str, date: str):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, store, path = new_file(folder, ".warc.gz")
        with store.open_output_stream(path, compression=None) as out:
            offset = 0
            for batch in batches:
                index = []
                for page in map(dict, (zip(batch.schema.names, row) for row in zip(*batch.to_pydict().values()))):
                    record = _record(page, date)
                    out.write(record)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    index.append({**page, "record_type": kind, "archive": uri, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(index, _schema(INDEX))

    return of_partition


def write_archives(pages: DataFrame, folder: str | None = None, **columns: str) -> DataFrame:
    """Writes a record for every page to archives in `folder` and returns their index, itself written."""
    folder = folder or fresh_folder(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(roles(pages, **columns).mapInArrow(_write(folder, date), INDEX), "warc-index")


def ranges(rows: list[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """Joins index rows, sorted by place, into reads (archive, start, end, rows)."""
    group: list[dict] = []
    for row in rows:
        end = row["offset"] + row["length"]
        if group and (row["archive"] != group[0]["archive"] or row["offset"] - last > GAP
                      or end - group[0]["offset"] > LONGEST_READ):
            yield group[0]["archive"], group[0]["offset"], last, group
            group = []
        group.append(row)
        last = end
    if group:
        yield group[0]["archive"], group[0]["offset"], last, group


def parsed(member: bytes) -> dict:
    """Type, reference, digest, size and payload of one record; a response's digest is that of what was read."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return {"record_type": "revisit", "refers_to": int(fields["WARC-Refers-To-Page"]), "digest": digest,
                "payload_bytes": size, "payload": None}
    if len(body) != size or sha1(body).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_type": "response", "refers_to": None, "digest": digest, "payload_bytes": size, "payload": body}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, start, end, rows in ranges(batch.to_pylist()):
            store, path = located(archive)
            with store.open_input_file(path) as source:
                data = source.read_at(end - start, start)
            found = [{"page_id": row["page_id"], "url": row["url"],
                      **parsed(data[row["offset"] - start:row["offset"] - start + row["length"]])} for row in rows]
            yield pa.RecordBatch.from_pylist(found, _schema(RECORD))


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index name; a revisit has no payload but its size and digest."""
    placed = index.select("page_id", "url", "archive", "offset", "length")
    # Rows of the index are short; what they make a task read decides how many tasks there are.
    tasks = (placed.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK + 1
    return (placed.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(_read, RECORD))
