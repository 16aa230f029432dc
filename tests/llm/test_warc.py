"""Tests for lossless WARC round trips. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
from collections import Counter

import pytest

from linemill.llm import warc
from linemill.llm.warc_format import rewrite_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}CONTENT-LENGTH: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def round_trip(spark, tmp_path, rows: list[tuple]) -> list:
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    source = str(tmp_path / "whole")
    target = str(tmp_path / "split")
    warc.write_pages(documents(spark, rows).withColumnsRenamed(column_mapping), source)
    warc.normalise_archives(spark, source, target)
    return warc.page_manifest(
        warc.read_records(warc.read_index(spark, target))
    ).collect()


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\n",
        record(9, b"inner"),
        random.Random(0).randbytes(3_000_000),
        b"\xff",
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks)]
    source = tmp_path / "in put"
    target = tmp_path / "out+put 1%"
    (source / "é").mkdir(parents=True)
    (source / "é" / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    multi_member_gzip = gzip.compress(records[0][:9]) + gzip.compress(records[0][9:])
    (source / "a.warc.gz").write_bytes(multi_member_gzip)

    archive_stats = warc.normalise_archives(spark, str(source), str(target)).collect()
    assert sorted(row.n_records for row in archive_stats) == [1, 5]
    archive = (target / "é" / "a.warc.gz").read_bytes()
    entries = map(
        json.loads, (target / "é" / "a.warc.gz.index.jsonl").read_text().splitlines()
    )
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in entries
    ] == records
    assert gzip.decompress(archive) == b"".join(records)

    index_df = warc.read_index(spark, str(target))
    records_df = warc.read_records(
        index_df.filter("record_id != '<urn:test:0>'")
    ).orderBy("offset")
    assert [row.payload for row in records_df.collect()] == blocks[1:]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


# These inputs are intentionally malformed.
@pytest.mark.parametrize(
    "data", [record(1, b"block")[:20], record(1, b"block")[:-6], b"<html>\n"]
)
def test_malformed_record_raises(data):
    with pytest.raises(ValueError):
        list(rewrite_records(io.BytesIO(data), io.BytesIO(), level=1))


def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path, as_if_large):
    payloads = [*["é" * 50] * 80, *["x" * 99] * 2, "\r\n\r\nWARC/1.1\r\n"]
    payloads += [generate_text(1, 300_000), *EDGE_CASE_TEXTS]
    rows = [
        (n, html, f"http://example.org/{n}\r\nWARC-Type: x")
        for n, html in enumerate(payloads)
    ]
    rows += [(0, payloads[0], None), (None, payloads[0], None)]

    def make_expected_row(page_id: int | None, html: str | None, _) -> tuple:
        payload = (html or "").encode()
        dedup_fields = ("revisit", 0) if page_id in range(1, 80) else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields

    manifest = round_trip(spark, tmp_path, rows)
    assert Counter(map(tuple, manifest)) == Counter(
        make_expected_row(*row) for row in rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
