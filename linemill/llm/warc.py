"""Web archives: writing pages as WARC, making gzipped archives splittable, and reading them.

A *monolithic* archive is one gzip stream, so it can only be read from its start, by one task. A
*normalised* one has a gzip member for each record, and a sidecar index of their offsets. Any
number of tasks can then read the file in parallel, with random access to individual records.

Tasks open archives through PyArrow's file systems, so paths must be accessible to PyArrow.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from linemill.llm.warc_format import RECORD_END, parse_member, rewrite_records
from linemill.operators.skew import lookup_join
from linemill.scratch import materialize
from linemill.session import enable_pickle_by_value, get_shuffle_partitions
from linemill.sources import filesystem

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "offset bigint, length bigint, type string, record_id string, uri string"
RECORD_SCHEMA = "file string, offset bigint, fields map<string, string>, payload binary"

# Archives are read in splits of about this size.
_SPLIT_BYTES = 2 << 20
_BUFFER_BYTES = 1 << 20


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` to monolithic archives.

    The payload is the html in UTF-8, or empty if that is null. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the page with the lowest id is a ``response``, and each other one is a
    ``revisit`` that refers to it and has no payload. Duplicate rows of that page, and pages with a
    null id, are responses too. A null URL becomes ``about:blank``. ``output_dir`` must not exist.
    Other columns are ignored, and an empty table gives archives without records.
    """
    filesystem.require_absent(pages.sparkSession, output_dir)
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest")
    )
    large_pages = hashed.where(F.octet_length("html") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    candidates = materialize(large_pages.dropna().distinct())
    payloads = candidates.rows.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        candidates, payloads.where("pages > 1").drop("pages"), ["digest"]
    )
    revisits = materialize(duplicates.where("page_id != original")).for_join

    records = hashed.join(revisits, ["page_id", "digest"], "left").select(
        _format_record(captured_at)
    )
    options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    records.write.options(**options, lineSep=RECORD_END.decode()).text(output_dir)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite each ``*.gz`` archive under ``source`` to the same name under the new ``target``.

    Each is decompressed once, as a stream, whether it has one gzip member or many.
    ``ARCHIVE_SUFFIX`` is appended to the name if missing. The index has that name plus
    ``INDEX_SUFFIX``, and a JSON line for each record. Both are written atomically, the index last,
    so a task can safely fail at any point. A corrupt archive fails the job with an error naming it,
    and an empty source directory gives an empty target.

    Returns the ``file``, ``n_records`` and ``n_bytes`` of each archive written.
    """
    enable_pickle_by_value()
    filesystem.require_absent(spark, target)
    reader = spark.read.options(pathGlobFilter="*.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(source).select("_metadata.file_path")
    roots = (
        unquote(filesystem.to_uri_path(spark, source)),
        filesystem.qualify_path(spark, target),
    )
    arrow_fs, path = _resolve_filesystem(roots[1])
    arrow_fs.create_dir(path)
    schema = "file string, n_records bigint, n_bytes bigint"
    return materialize(
        files.mapInArrow(partial(_normalise_batches, *roots, level), schema)
    ).rows


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``file`` and ``INDEX_SCHEMA`` columns for each record of normalised archives."""
    reader = spark.read.options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    )
    index_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    archive_path = F.left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    return reader.json(archive_dir, INDEX_SCHEMA, mode="FAILFAST").select(
        archive_path.alias("file"), "*"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by any rows from ``read_index``, as ``RECORD_SCHEMA``.

    ``fields`` holds the header, keyed by lower-cased name. Large archives are split across tasks.
    """
    enable_pickle_by_value()
    split = F.floor(F.col("offset") / _SPLIT_BYTES).alias("split")
    members = index.select("file", split, "offset", "length")
    # The index is tiny compared with the data it points to, so Spark would use too few partitions.
    partitioned = members.repartition(
        get_shuffle_partitions(index.sparkSession), "file", "split"
    )
    fetch = partial(_fetch_records, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)))
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        fetch, RECORD_SCHEMA
    )


def page_manifest(records: DataFrame) -> DataFrame:
    """Summarise what is stored for each ``page_id`` in records written by ``write_pages``.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the stored payload. A
    revisit takes them from the response it references, whose page id is given in ``refers_to``.
    """
    fields = F.col("fields")
    metadata = records.select(
        fields["warc-page-id"].cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages = materialize(metadata).rows
    payload_cols = ("payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == "revisit"
    responses = pages.where(~is_revisit)
    revisits = pages.where(is_revisit)
    originals = responses.select(
        "holder", F.col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    resolved = lookup_join(revisits.drop(*payload_cols), originals, ["holder"], "left")
    manifest = responses.unionByName(resolved, allowMissingColumns=True)
    return manifest.select("page_id", *payload_cols, "record_type", "refers_to")


def _format_record(captured_at: str) -> Column:
    """Format a page as a WARC record, without the trailing blank lines."""

    def build_record_id(id_col: str) -> Column:
        hex_digest = F.md5(F.concat_ws(":", id_col, "digest"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.isnotnull("original")
    size = F.octet_length("html")
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(F.lit(http_prefix), size.cast("string"), F.lit("\r\n\r\n"))
    uri = F.coalesce("url", F.lit("about:blank"))
    for whitespace in " \t\r\n":
        uri = F.replace(uri, F.lit(whitespace), F.lit(quote(whitespace)))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": uri,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("html")))
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _normalise_batches(
    source_root: str, target_root: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in map(unquote, batch["file_path"].to_pylist()):
            target = target_root + source.partition(source_root)[2]
            target += "" if target.endswith(ARCHIVE_SUFFIX) else ARCHIVE_SUFFIX
            try:
                n_records, n_bytes = _normalise_file(source, target, level)
            except (ValueError, OSError) as error:
                raise ValueError(f"cannot normalise {source}: {error}") from error
            summary = {"file": target, "n_records": n_records, "n_bytes": n_bytes}
            yield pa.RecordBatch.from_pylist([summary])


def _normalise_file(source: str, target: str, level: int) -> tuple[int, int]:
    arrow_fs, path = _resolve_filesystem(source)
    n_records = n_bytes = 0
    with (
        io.BufferedReader(
            arrow_fs.open_input_stream(path, "gzip"), _BUFFER_BYTES
        ) as decompressed,
        _atomic_write(target + INDEX_SUFFIX) as index,
        _atomic_write(target) as archive,
    ):
        for offset, length, fields in rewrite_records(decompressed, archive, level):
            entry = {
                "offset": offset,
                "length": length,
                "type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "uri": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            n_records, n_bytes = n_records + 1, offset + length
    return n_records, n_bytes


def _fetch_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (file, _), members in groupby(
            zip(*batch.to_pydict().values()), itemgetter(0, 1)
        ):
            arrow_fs, path = _resolve_filesystem(file)
            _, _, offsets, lengths = zip(*members)
            with arrow_fs.open_input_file(path) as archive:
                data = archive.read_at(
                    offsets[-1] + lengths[-1] - offsets[0], offsets[0]
                )
            starts = (offset - offsets[0] for offset in offsets)
            records = (
                parse_member(data[start : start + length])
                for start, length in zip(starts, lengths)
            )
            yield pa.record_batch(
                [[file] * len(offsets), offsets, *zip(*records)], schema=schema
            )


@contextmanager
def _atomic_write(file: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    arrow_fs, path = _resolve_filesystem(file)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    arrow_fs.create_dir(parent_dir)
    with arrow_fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def _resolve_filesystem(file: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(file, safe=":/@"))
