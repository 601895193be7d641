"""WARC archives of web pages, written and read through an index.

Each record is a gzip member of its own.  Writing returns an index with the
file, offset and length of every record; reading starts from selected rows of
that index and fetches their bytes in few, ordered range reads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.skew import join_groups
from fleetpulse.plans.storage import materialize

#: Payloads from this size on are stored once; copies refer to it.
LEAST_REVISIT_BYTES = 1000
#: Archives are closed at about this size.
FILE_BYTES = 1 << 30
#: Records that lie at most ``GAP`` bytes apart are read at once, up to ``READ_BYTES``.
GAP, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of one archive that one task reads.
SPLIT_BYTES = 64 << 20

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:x-page:"
INDEX = ("key long, url string, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, file string, offset long, length long")


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    folder = re.sub("^file:/*", "/", folder)
    return pa.fs.FileSystem.from_uri(folder)


def base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{f'{ID}{key}' if key is not None else uuid.uuid4().urn}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base32(digest)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:  # white space and control characters would break the header
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.insert(3, f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        head[-1:-1] = [f"WARC-Refers-To: <{ID}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of a record.  The size and digest of a response are those of
    the payload read; a revisit's come from its headers."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(fields[name][len(ID) + 1:-1]) if fields.get(name, "").startswith(f"<{ID}") else None
    out = {"key": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
           "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if out["record_type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return out | {"payload": None, "payload_bytes": size, "payload_digest": stated}
    digest = hashlib.sha1(payload).hexdigest()
    if digest != stated:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} doesn't have its digest")
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a WARC record for each row to new archives in ``folder`` and
    return their index, stored there too.

    Of rows with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one
    with the largest key becomes a response and the others revisit it.  A
    null payload is an empty one.  Rows without a key are always responses.
    ``folder`` is one that all executors share.  If a task is repeated, only
    the archives of the run that succeeded are in the index.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), text.alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    large = (rows.where((F.octet_length("html") >= LEAST_REVISIT_BYTES) & F.col("key").isNotNull())
             .select("key", "digest"))
    firsts = materialize(large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("copies"))
                         .where("copies > 1"), f"{folder}/copies")
    revisits = join_groups(large, firsts, "digest", "copies").where("key != refers_to")
    revisits = revisits.select("key", "digest", "refers_to").distinct()
    rows = rows.join(revisits, ["key", "digest"], "left").select("key", "url", "html", "digest", "refers_to")
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [f.split()[0] for f in INDEX.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        out, name = None, ""
        for batch in batches:
            index = []
            for r in batch.to_pylist():
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                payload = r["html"].encode()
                pack = zlib.compressobj(6, wbits=31)
                data = pack.compress(record(r["key"], r["url"], payload, r["digest"], r["refers_to"], r["date"]))
                data += pack.flush()
                index.append((r["key"], r["url"], "response" if r["refers_to"] is None else "revisit",
                              r["refers_to"], len(payload), r["digest"], name, out.tell(), len(data)))
                out.write(data)
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist([dict(zip(fields, x)) for x in index], schema)
        if out is not None:
            out.close()

    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string())
                        for n, t in (f.split() for f in INDEX.split(", "))])
    return materialize(rows.withColumn("date", date).mapInArrow(write, INDEX), f"{folder}/index")


def read_archives(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Read the records that ``index`` selects: ``key, url, record_type,
    refers_to, payload_bytes, payload_digest, payload``.

    The payload of a revisit is null.  ``payload=False`` leaves the column out
    after each payload was read and held against its digest.
    """
    fields = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields += ", payload binary" * payload
    schema = pa.schema([(n, kinds[t]) for n, t in (f.split() for f in fields.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for name, first, size, members in coalesce(batch.to_pylist()):
                with files.open_input_file(f"{path}/{name}") as source:
                    data = source.read_at(size, first)
                found = [parse(zlib.decompress(data[at - first:at - first + n], wbits=31)) for at, n in members]
                yield pa.RecordBatch.from_pylist([{n: r[n] for n in schema.names} for r in found], schema)

    split = F.floor(F.col("offset") / SPLIT_BYTES)
    # A stated number, because the small rows of an index stand for much data and must not be merged into few tasks.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartition(tasks, "file", split)
            .sortWithinPartitions("file", "offset").mapInArrow(read, fields))


def coalesce(entries: list[dict]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted records into range reads: file, offset, length and the
    offset and length of each record in it."""
    name, first, end, members = None, 0, 0, []
    for e in entries:
        at, size = e["offset"], e["length"]
        if e["file"] != name or at - end > GAP or at + size - first > READ_BYTES:
            if members:
                yield name, first, end - first, members
            name, first, members = e["file"], at, []
        end = at + size
        members.append((at, size))
    if members:
        yield name, first, end - first, members
