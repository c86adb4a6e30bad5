from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import (
    run_corpus_sql,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from touchline.llm import queries, queries_sql
from touchline.llm.archive import ContentArchive
from touchline.llm.warc import (
    parse_page_id,
    build_warc_records,
    read_warc_files,
    extract_warc_field,
    write_warc_files,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "header binary, payload binary"
# Synthetic pages. LARGE is exactly 1,000 bytes, and IMITATION looks like the start of another WARC record.
LARGE = "é" * 500
SMALL = "x" * 999
IMITATION = "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1>\r\n\r\n\x00"
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", LARGE),
    (7, None, LARGE),
    (7, None, LARGE),
    (None, "", LARGE),
    (2, "https://example.org/\r\nWARC-Type: revisit", SMALL),
    (3, "https://example.org/ü", SMALL),
    (4, "https://example.org/b", None),
    (5, "https://example.org/c", ""),
    (6, "https://example.org/d", IMITATION),
    (-8, "https://example.org/e", generate_text(300_000, 0)),
]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.warc_archive(spark, medium_dir),
        run_corpus_sql(queries_sql.ARCHIVED_PAGES, medium_dir),
    )


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_archive_round_trips_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, request, plans
):
    request.getfixturevalue(plans)
    records_df = build_warc_records(
        with_conflicting_columns(
            table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), "payload", "original"
        )
    )
    archive = ContentArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add(with_conflicting_columns(records_df, "has_payload"))
    restored_df = archive.records()
    assert_same_rows(
        restored_df.select("header", "payload"), records_df.union(records_df)
    )
    assert sorted(row.payload for row in archive.payloads().collect()) == sorted(
        {(html or "").encode() for *_, html in EDGE_CASE_PAGES}
    )
    page_id_cols = (
        parse_page_id(extract_warc_field(F.col("record"), name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    assert set(restored_df.select(*page_id_cols, "content").collect()) == {
        (page_id, 7 if page_id in (1, None) else None, (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES
    }


def test_written_files_are_standard_warc_and_round_trip(spark, tmp_path):
    records_df = build_warc_records(table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA))
    write_warc_files(records_df, f"{tmp_path}/warc", records_per_file=3)
    assert_same_rows(read_warc_files(spark, f"{tmp_path}/warc"), records_df)
    contents = [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "warc").glob("*.gz")
    ]
    assert len(contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: re") for content in contents
    )


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    # Synthetic records with unusual whitespace, a binary payload and a deliberately incorrect digest.
    third_party_records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length:  5\r\n\r\nab\r\nc\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: \xff\r\nWARC-Payload-Digest: sha256:"
        + b"0" * 64
        + b"\r\nContent-Length: 256\r\n\r\n"
        + bytes(range(256))
        + b"\r\n\r\n",
    ]
    (tmp_path / "in.warc").write_bytes(b"".join(third_party_records))
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.add(read_warc_files(spark, f"{tmp_path}/in.warc"))
    assert sorted(row.record for row in archive.records().collect()) == sorted(
        third_party_records
    )
    write_warc_files(archive.records(), f"{tmp_path}/out")
    assert_same_rows(
        read_warc_files(spark, f"{tmp_path}/out"),
        read_warc_files(spark, f"{tmp_path}/in.warc"),
    )

    (tmp_path / "cut.warc").write_bytes(third_party_records[1][:-20])
    with pytest.raises(PySparkException, match="damaged WARC record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


@pytest.mark.parametrize(
    ("keep", "complaint"), [("true", "Damaged payload"), ("false", "Payload missing")]
)
def test_read_raises_on_corrupt_or_missing_payload(spark, tmp_path, keep, complaint):
    valid_archive = ContentArchive(spark, f"{tmp_path}/intact")
    corrupt_archive = ContentArchive(spark, f"{tmp_path}/broken")
    valid_archive.add(table(spark, [(b"head", b"body")], RECORD_SCHEMA))
    valid_archive.headers().write.parquet(f"{corrupt_archive.folder}/headers")
    valid_archive.payloads().filter(keep).withColumn(
        "payload", F.lit(b"altered")
    ).write.parquet(f"{corrupt_archive.folder}/payloads")
    with pytest.raises(Exception, match=complaint):
        corrupt_archive.records().collect()


def test_archive_handles_empty_input_and_null_records(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add(build_warc_records(table(spark, [], PAGE_SCHEMA)))
    assert archive.records().isEmpty()
    archive.add(table(spark, [(None, None)], RECORD_SCHEMA))
    assert archive.records().select("header", "payload").collect() == [(b"", b"")]
