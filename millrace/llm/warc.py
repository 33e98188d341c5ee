"""WARC archives: write one record per page with an index, read records back by byte ranges.

Writing gives an index row for each record: file, offset, length, URL and
payload digest.  Reading takes any selection of index rows, sorts it by
position, and fetches neighbouring records in one read.  Of records with equal
payloads, the one with the largest page id is a ``response``; the others are
``revisit`` records that name it and leave the payload out.

Files are gzip members, one per record, as the format prescribes.  They lie in
a folder that all executors share; a repeated task writes a file of its own,
and only the index says which files count.

A null payload is an empty one, a null URL an empty header.  Each input row
gives one record; rows that repeat the largest page id are all responses.
"""

from __future__ import annotations

import base64
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import run_dir, shuffle_partitions

INDEX_SCHEMA = ("file string, offset long, length long, page_id long, url string, record_type string, "
                "payload_digest string")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 64 << 20


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = name[len("<urn:page:"):-1] if name else ""
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
              "WARC-Target-URI": urllib.parse.quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
              "WARC-Payload-Digest": f"sha1:{digest_of(payload)}"}
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": _name(refers_to)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return {key.lower(): value for key, _, value in (line.partition(": ") for line in lines)}


def parse(content: bytes) -> dict:
    """The record's fields and payload; a payload that differs from its digest is an error."""
    header, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit, digest = fields["warc-type"] == "revisit", fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and digest_of(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    return {"page_id": _page_id(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"], "refers_to": _page_id(fields.get("warc-refers-to")),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
            "payload": None if revisit else payload}


def _gzip(content: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def with_originals(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, original``: the largest page id with the same payload of enough bytes.

    Only ids and digests are grouped; ``original`` is null where a payload occurs once.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    repeated.select("digest", "original").write.parquet(f"{folder}/repeated")
    # written out first, so that Spark knows its size when it picks the join
    return rows.join(pages.sparkSession.read.parquet(f"{folder}/repeated"), "digest", "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every page below ``folder`` and return the index, itself stored there."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        system, root = FileSystem.from_uri(folder)
        system.create_dir(f"{root}/records")
        file, offset = f"records/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{file}", compression=None) as out:
            batch: pa.RecordBatch | None = first
            while batch is not None:
                index = []
                for page_id, url, text, original in zip(*(column.to_pylist() for column in batch.columns)):
                    payload, revisit = text.encode(), original is not None and original != page_id
                    packed = _gzip(record(page_id, url, payload, original, revisit, date))
                    out.write(packed)
                    index.append({"file": file, "offset": offset, "length": len(packed), "page_id": page_id,
                                  "url": url, "record_type": "revisit" if revisit else "response",
                                  "payload_digest": digest_of(payload)})
                    offset += len(packed)
                yield pa.RecordBatch.from_pylist(index, schema=_arrow(INDEX_SCHEMA))
                batch = next(batches, None)

    rows = with_originals(pages, folder, least_bytes).select("page_id", "url", "payload", "original")
    rows.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of records that lie close together in one file, from rows sorted by position."""
    file, run = "", []
    for batch in batches:
        for name, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            if run and (name != file or offset > sum(run[-1]) + GAP_BYTES or offset + length > run[0][0] + RANGE_BYTES):
                yield file, run
                run = []
            file = name
            run.append((offset, length))
    if run:
        yield file, run


def read_records(selected: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the selected index rows point to; ``payloads=False`` leaves their bytes out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for file, places in _ranges(batches):
            start, end = places[0][0], sum(places[-1])
            with system.open_input_file(f"{root}/{file}") as source:
                content = source.read_at(end - start, start)
            found = [parse(zlib.decompress(content[at - start:at - start + size], 31)) for at, size in places]
            if not payloads:
                found = [one | {"payload": None} for one in found]
            yield pa.RecordBatch.from_pylist(found, schema=_arrow(RECORD_SCHEMA))

    # the index is small beside the records it points to, so their bytes set the number of tasks
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(shuffle_partitions(selected.sparkSession), total // TASK_BYTES)
    near = F.floor(F.col("offset") / RANGE_BYTES)
    places = selected.select("file", "offset", "length").repartition(tasks, "file", near)
    return places.sortWithinPartitions("file", "offset").mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read all records back."""
    folder = run_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_records(index, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest",
                                                              "record_type", "refers_to", "url")
