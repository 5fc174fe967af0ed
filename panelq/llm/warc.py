"""Writing web pages to WARC archives and reading them back.

Every record is a gzip member of its own, so an archive can be read from any record on. Pages with equal
payloads are stored once: one is a response, the others are revisit records that refer to it and hold only
the HTTP header. Archives are read in sequence: members are inflated bit by bit, records are framed by their
content length, and the payload of every response is checked against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2026-01-01T00:00:00Z"
RECORDS = "record_id string, record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string"


def gzip_member(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(page: str, uri: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit has the HTTP header of the full payload and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    least_bytes: int = 0, archive_bytes: int = 64 << 20,
) -> None:
    """Write one record per row of `pages` to archives in the folder `path`, which must not exist yet.

    Of pages with equal payloads of at least `least_bytes`, the one with the largest id is the response and the
    others revisit it; rows that repeat this id are responses too. A null page is an empty payload, a null url
    an empty one. A page without an id is a record without one and never the response of others that have an id.
    An archive ends before it exceeds `archive_bytes`, unless a single record does. Spark's own writer makes the
    files, so `path` may be in any store that Spark reaches.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("number"), F.col(url_column).alias("url"),
        html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"),
    )
    heads = rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("number").alias("head"))
    revisits = F.col("head") != F.coalesce("number", F.lit(-1))
    rows = rows.join(heads, "digest", "left").select(
        "id", "url", "digest", "size", F.when(revisits, F.col("head").cast("string")).alias("refers_to"),
        F.when(~F.coalesce(revisits, F.lit(False)), F.col("html")).alias("html"),
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, filled = 0, 0
        for batch in batches:
            found, archives = [], []
            for page, url, digest, size, head, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uri = quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                packed = gzip_member(warc_record(page or "", uri, payload or b"", size, digest, head))
                # The writer below ends every row with a zero byte. A member ends with the size of its record, so
                # that byte is its last one; after a record of 16 MiB or more, an empty member supplies it.
                packed = packed[:-1] if not packed[-1] else packed + gzip_member(b"")[:-1]
                if filled and filled + len(packed) + 1 > archive_bytes:
                    archive, filled = archive + 1, 0
                filled += len(packed) + 1
                found.append(packed)
                archives.append(archive)
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(archives, pa.int32())], names=["value", "archive"])

    # Every task numbers its archives from 0 and writes a file of its own for each.
    packed = rows.withColumn("html", F.col("html").cast("binary")).mapInArrow(members, "value binary, archive int")
    packed.withColumn("value", F.col("value").cast("string")).write.option("lineSep", "\0").partitionBy("archive").text(path)


def records_of(archive: bytes, chunk: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, inflating at most one record at a time."""
    at = 0
    while at < len(archive):
        unpacker, held, need, head = zlib.decompressobj(31), bytearray(), None, {}
        while not unpacker.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            part = archive[at:at + chunk]
            held += unpacker.decompress(part)
            at += len(part) - len(unpacker.unused_data)
            if need is None and (end := held.find(b"\r\n\r\n")) >= 0:
                version, *lines = held[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError("a member does not begin with a WARC record")
                head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                need = int(head["content-length"])
                del held[:end + 4]
        if need is None:
            if held:
                raise ValueError("a member holds no complete header")
            continue
        if len(held) != need + 4 or held[need:] != b"\r\n\r\n":
            raise ValueError("a record does not have the length it states")
        yield head, bytes(held[:need])


def read_record(head: dict[str, str], block: bytes) -> tuple[str, str, str, str | None, int, str, bytes | None]:
    """Id, type, uri, id referred to, size and digest of the full payload, and the payload if it is stored."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:"))
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    revisit = head["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {head['warc-record-id']} does not match its digest")
    bare = lambda name: head.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    return (
        bare("warc-record-id"), head["warc-type"], head["warc-target-uri"], bare("warc-refers-to"), size, digest,
        None if revisit else payload,
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives in folder `path`, with the payload (null for revisits) if asked for.

    Fails on broken members, wrong lengths and payloads that do not match their digest.
    """
    fields = RECORDS + (", payload binary" if payloads else "")
    names = [f.split()[0] for f in fields.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))[:len(names)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for head, block in records_of(archive.as_py()):
                    rows.append(read_record(head, block))
                    size += len(block) if payloads else 0
                    if len(rows) == 2000 or size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, fields)
