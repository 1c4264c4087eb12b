"""Web archives: writing pages as WARC records and reading archives back.

A file holds one gzip member per record, so it can be read from any member on.
The reader goes through it in order: it inflates a block at a time, takes the
content by its declared length and checks it against the recorded digest.
Pages with the same content are stored once; later ones are ``revisit``
records that refer to the first.

Files are written by the tasks into a folder that all executors share, under
names that no other attempt uses. Only files of finished tasks are listed in
the manifest, so a lost executor leaves no half-written archive in it.

Defined results: a null payload is an empty one; a null URL is left out; line
breaks in a URL are percent-encoded; an empty table gives an empty manifest.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.tables import checkpointed, table
from chillcast.session import work_path

BLOCK = 1 << 20
RECORD_ID = "urn:page:"
MANIFEST = "path string, records long"
RECORDS = ("record_id string, record_type string, target_uri string, payload_bytes long, "
           "payload_digest string, refers_to string, payload binary")


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a shared path names, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_bytes(record_id: str, record_type: str, uri: str | None, payload: bytes,
                 digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit has the length and digest of its payload, not the payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + (payload if record_type == "response" else b"")
    head = {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if uri is not None:
        head["WARC-Target-URI"] = re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{refers_to}>"
        head["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                "identical-payload-digest")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z"
                   ) -> DataFrame:
    """Writes one archive per partition; returns the manifest (path, records).

    ``records`` has record_id, record_type, target_uri, payload_digest,
    refers_to and payload (binary).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _filesystem(folder)
        out, path, n = None, f"{top}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(top, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for kind in batch.to_pylist():
                gz = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(gz.compress(record_bytes(
                    kind["record_id"], kind["record_type"], kind["target_uri"],
                    kind["payload"] or b"", kind["payload_digest"], kind["refers_to"], date))
                    + gz.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [n]})

    columns = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload"]
    return checkpointed(records.select(*columns).mapInArrow(write, MANIFEST))


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a stream, which is read a block at a time."""
    rest = b""
    while True:
        rest = rest or stream.read(BLOCK)
        if not rest:
            return
        gz, parts = zlib.decompressobj(31), []
        while not gz.eof:
            if not rest and not (rest := stream.read(BLOCK)):
                raise EOFError("the archive ends inside a record")
            parts.append(gz.decompress(rest))
            rest = gz.unused_data
        yield b"".join(parts)


def parse_record(member: bytes) -> dict:
    """The fields of ``RECORDS``; raises if the length or the digest doesn't hold."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']} isn't as long as it says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
    return {"record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            "payload": payload if response else None}


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, each file read in order by one task."""
    schema = RECORDS if with_payload else RECORDS.rpartition(", ")[0]
    names = [c.split()[0] for c in schema.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], type=types.get(c, pa.string())) for c in names],
            names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = _filesystem(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for member in members(stream):
                        rows.append(parse_record(member))
                        held += len(member) if with_payload else 200
                        if held > 8 * BLOCK:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    return manifest.select("path").mapInArrow(read, schema)


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = 100) -> DataFrame:
    """The pages as records: of equal payloads, the smallest id holds the content.

    Payloads under ``min_bytes`` are always stored. Only digests are grouped,
    and groups of one are dropped before they are joined back.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    copied = (named.where(F.octet_length("payload") >= min_bytes)
              .groupBy("payload_digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def uri(page: str) -> Column:
        return F.concat(F.lit(RECORD_ID), F.col(page).cast("string"))

    return named.join(copied, "payload_digest", "left").select(
        F.coalesce(uri("id"), F.lit(RECORD_ID)).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        "payload_digest", F.when(again, uri("first")).alias("refers_to"), "payload")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC files to the shared folder, then read back and described."""
    manifest = write_archives(with_revisits(table(spark, root, "pages")), work_path(spark, "warc"))

    def page(uri: str) -> Column:
        return F.expr(f"try_cast(substring({uri}, {len(RECORD_ID) + 1}) as bigint)")

    return read_archives(manifest, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
