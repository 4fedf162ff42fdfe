"""WARC records written and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from launchlens.llm.warc import gzip_member, page_record, read_archives, read_records, write_archives

DATE = "2024-01-01T00:00:00Z"


def test_round_trip_through_archives(spark, tmp_path):
    big = "<p>é</p>" * 50_000
    pages = [(1, "http://a/ b\n", "x"), (2, None, "x"), (3, "http://c", None), (4, "u", ""), (5, "u", big),
             (6, "u", "x"), (7, "u", "WARC/1.1\r\n\r\n\r\n")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, size int")
    archives = write_archives(frame.repartition(3), f"{tmp_path}/warc", archive_bytes=100)
    assert sum(r["records"] for r in archives.collect()) == len(pages) and archives.count() > 3
    rows = {int(r["record_id"].rsplit(":")[-1]): r for r in read_archives(archives).collect()}
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", 0))
    assert set(rows) == {p[0] for p in pages}
    for page_id, _, html in pages:
        payload, row, first = (html or "").encode(), rows[page_id], largest[html or ""]
        assert row["intact"] and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first == page_id:
            assert row["record_type"] == "response" and bytes(row["payload"]) == payload and row["refers_to"] is None
        else:
            assert row["record_type"] == "revisit" and row["refers_to"] == f"urn:page:{first}"
    assert rows[1]["target_uri"] == "http://a/%20b%0A" and rows[2]["target_uri"] is None


def test_short_payloads_are_not_revisited(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    rows = read_archives(write_archives(frame, f"{tmp_path}/warc", revisit_bytes=3)).collect()
    assert [r["record_type"] for r in rows] == ["response", "response"]


def test_no_pages_write_no_archive(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    archives = write_archives(frame, f"{tmp_path}/warc")
    assert archives.collect() == [] and read_archives(archives).collect() == []


def test_standard_gzip_and_damage():
    record = page_record("urn:page:1", "u", b"payload", None, DATE)
    data = gzip_member(record) + gzip_member(record)
    assert gzip.decompress(data) == record * 2
    assert [r["payload"] for r in read_records(io.BytesIO(data))] == [b"payload"] * 2
    # Deliberately corrupted for the test: a changed payload, a cut member, a wrong length.
    assert not next(read_records(io.BytesIO(gzip_member(record.replace(b"payload", b"PAYLOAD")))))["intact"]
    with pytest.raises(ValueError, match="inside a record"):
        list(read_records(io.BytesIO(data[:-9])))
    with pytest.raises(ValueError, match="framed"):
        list(read_records(io.BytesIO(gzip_member(record + b"more"))))
