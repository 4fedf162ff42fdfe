"""Write pages as WARC archives and read archives back, one gzip member per record.

Archives are read front to back: a member is decompressed piece by piece, its
content length frames the record, and the digests it declares are checked.  A
reader holds one record at a time, whatever the size of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.llm.tables import counted, written
from launchlens.session import new_work_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 16

ARCHIVES = T.StructType([T.StructField("archive", T.StringType()), T.StructField("records", T.LongType())])
RECORDS = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("intact", T.BooleanType()),
    T.StructField("payload", T.BinaryType())])


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    return re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(record_type: str, record_id: str, date: str, block: bytes, content_type: str,
                 **fields: str | None) -> bytes:
    """One WARC/1.1 record, uncompressed; underscores in field names stand for hyphens."""
    lines = {"WARC-Type": record_type, "WARC-Record-ID": f"<{_header_value(record_id)}>", "WARC-Date": date,
             **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
             "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": content_type,
             "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(record_id: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """A response with its payload, or, given the record of an equal payload, a revisit of that record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
            "\r\n\r\n").encode()
    return record_bytes(
        "revisit" if original else "response", record_id, date, http if original else http + payload,
        "application/http; msgtype=response", WARC_Target_URI=_header_value(url) if url else None,
        WARC_Payload_Digest=f"sha1:{digest(payload)}", WARC_Profile=REVISIT_PROFILE if original else None,
        WARC_Refers_To=f"<{_header_value(original)}>" if original else None)


def gzip_member(data: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Content of each gzip member of a stream, decompressed piece by piece."""
    rest = stream.read(_PIECE)
    while rest:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else stream.read(_PIECE)
        yield b"".join(parts)
        rest = rest or stream.read(_PIECE)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Every record of an archive, with its digests checked.

    A revisit has no payload of its own; its length and digest are those it declares.
    """
    for data in members(stream):
        end = data.find(b"\r\n\r\n")
        head = _fields(data[:max(end, 0)])
        length = int(head.get("content-length", -1))
        block, tail = data[end + 4:end + 4 + length], data[end + 4 + length:]
        if not data.startswith(b"WARC/") or end < 0 or length < 0 or tail != b"\r\n\r\n":
            raise ValueError("a record is not framed by its content length")
        kind, declared = head["warc-type"], head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        split = block.find(b"\r\n\r\n") + 4 if head.get("content-type", "").startswith("application/http") else 0
        payload, intact = block[split:], head.get("warc-block-digest") in (None, f"sha1:{digest(block)}")
        size = len(payload)
        if kind == "revisit":
            size, payload = int(_fields(block[:split]).get("content-length", 0)), None
        else:
            found = digest(payload)
            intact, declared = intact and declared in (None, found), found
        yield {"record_type": kind, "record_id": head["warc-record-id"].strip("<>"),
               "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
               "target_uri": head.get("warc-target-uri"), "payload_bytes": size, "payload_digest": declared,
               "intact": intact, "payload": payload}


def write_archives(pages: DataFrame, folder: str, *, record_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0,
                   archive_bytes: int = 256 << 20, level: int = 6) -> DataFrame:
    """Write each page as a record into archives in ``folder``; return the archives' paths and record counts.

    Of pages with one payload of at least ``revisit_bytes``, the one with the largest id is
    stored as a response and the others refer to it.  Only payload digests are compared
    between tasks.  Each task attempt writes files of its own, and the returned table lists
    those of attempts that succeeded, so a lost executor leaves no half archive in it.

    A null page is an empty payload, a null address leaves the field out, and an empty table
    writes no archive.  Rows that repeat an id and a payload are each written.
    """
    body = F.encode(F.coalesce(pages[html], F.lit("")), "UTF-8")
    rows = pages.select(pages[record_id].alias("id"), pages[url].alias("url"), body.alias("payload"))
    rows = rows.withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    again = (rows.where(F.col("size") >= revisit_bytes).groupBy("sha1", "size")
             .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(counted(written(again, "repeated-payloads")), ["sha1", "size"], "left")
    rows = rows.select(F.col("id").cast("string").alias("id"), "url", "payload",
                       F.when(F.col("id") != F.col("original"), F.col("original").cast("string")).alias("original"))
    schema = to_arrow_schema(ARCHIVES)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        task, done, out = TaskContext.get(), [], None
        for batch in batches:
            for page_id, page_url, payload, original in zip(*(c for c in batch.columns)):
                if out is None or out.tell() > archive_bytes:
                    if out:
                        out.close()
                    name = f"{task.partitionId():06d}-{len(done):04d}-{task.taskAttemptId()}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(gzip_member(record_bytes("warcinfo", f"urn:archive:{name}", date, b"format: WARC/1.1\r\n",
                                                       "application/warc-fields"), level))
                    done.append([f"{folder}/{name}", 0])
                of = original.as_py()
                record = page_record(f"urn:page:{page_id.as_py()}", page_url.as_py(), payload.as_py(),
                                     None if of is None else f"urn:page:{of}", date)
                out.write(gzip_member(record, level))
                done[-1][1] += 1
        if out:
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    return written(rows.mapInArrow(write, ARCHIVES), "archives")


def read_archives(archives: DataFrame, *, archive: str = "archive", payloads: bool = True) -> DataFrame:
    """Records of the archives named in a table, apart from the archives' own description.

    Each archive is read by one task.  ``intact`` is false where a declared digest does not
    hold; an archive that is cut off or wrongly framed raises an error.
    """
    schema = to_arrow_schema(RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_stream(name, compression=None) as stream:
                held, size = [], 0
                for record in read_records(stream):
                    if record["record_type"] == "warcinfo":
                        continue
                    size += record["payload_bytes"] if payloads else 0
                    held.append(record | {"archive": path} | ({} if payloads else {"payload": None}))
                    if len(held) >= 5000 or size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)

    paths = archives.select(archives[archive].alias("archive"))
    return paths.repartition(max(paths.count(), 1)).mapInArrow(read, RECORDS)


def archive_folder(spark) -> str:
    """A new folder for archives in the cluster's shared storage."""
    return new_work_dir(spark, "warc")
