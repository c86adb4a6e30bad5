"""Build, read and write WARC 1.1 records, represented as rows of `header` and `payload`.

`header` holds a record's exact bytes up to its payload: the WARC fields and, for HTTP messages, the HTTP headers. A
full record is the header followed by the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lookup import LookupTable

RECORD_END = "\r\n\r\n"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 8 * 2**20


def build_warc_records(
    pages: DataFrame,
    min_dedup_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC record per row of `page_id`, `url` and `html`, with the full UTF-8 page as its payload.

    Identical payloads of at least `min_dedup_bytes` are deduplicated. The page with the highest id, including any ties,
    becomes a `response` record. The others become `revisit` records, which refer to it and omit the payload.

    Null HTML is treated as empty, a null or empty URL becomes `about:blank`, and line breaks in a URL are
    percent-encoded. A null id is written as `unknown` and sorts below all other ids. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = (
        payloads.filter(F.octet_length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    )
    with_originals = LookupTable.of(originals.filter("pages > 1").drop("pages")).attach(
        payloads, "digest", "left"
    )

    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.octet_length("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.expr(
            r"replace(replace(nvl(nullif(url, ''), 'about:blank'), '\r', '%0D'), '\n', '%0A')"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _format_record_id("original")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_header) + F.octet_length(payload)).cast(
            "string"
        ),
    }
    field_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *field_lines, F.lit(""), http_header
    )
    return with_originals.select(
        header.cast("binary").alias("header"), payload.alias("payload")
    )


def extract_warc_field(header: Column, name: str) -> Column:
    """Extract a WARC field's value from a header or full record, or null if the field is missing."""
    fields = F.substring_index(header.cast("string"), RECORD_END, 1)
    return F.get(
        F.regexp_extract_all(fields, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
    )


def parse_page_id(record_id: Column) -> Column:
    """Parse the page id from a record id generated by `build_warc_records`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records as gzipped WARC files that other tools can read. `path` must not already exist."""
    # The text writer passes bytes through unchanged and provides Spark's commit protocol and file system support.
    lines = records.select(F.concat("header", "payload").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep=RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. A task holds one file's raw bytes in memory; a corrupt file fails the job."""

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            stream = io.BytesIO(file["content"])
            is_gzip = file["content"].startswith(b"\x1f\x8b")
            for header, payload in _iter_records(
                gzip.open(stream) if is_gzip else stream, file["path"]
            ):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def _format_record_id(id_column: str) -> Column:
    return F.expr(f"concat('<urn:page:', nvl(string({id_column}), 'unknown'), '>')")


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    blank_line = RECORD_END.encode()
    while warc_header := stream.readline():
        while not warc_header.endswith(blank_line) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            length_match
            and warc_header.startswith(b"WARC/")
            and stream.read(len(blank_line)) == blank_line
        ):
            raise ValueError(
                f"{path} has a damaged WARC record before byte {stream.tell()}"
            )
        is_http = re.search(
            rb"(?i)\r\nContent-Type:[ \t]*application/http", warc_header
        )
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield warc_header + http_header + separator, payload
