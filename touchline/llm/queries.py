"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.archive import ContentArchive
from touchline.llm.decontamination import with_contamination
from touchline.llm.embedding_dedup import cluster_embeddings
from touchline.llm.jaccard_join import jaccard_clusters
from touchline.llm.language_id import fit_languages, with_language
from touchline.llm.licences import with_licences
from touchline.llm.packing import pack_pieces
from touchline.llm.pii import fit_detector, with_pii_spans
from touchline.llm.pii_examples import generate_synthetic_examples
from touchline.llm.sharding import assign_shards
from touchline.llm.tokens import tokenize_into_pieces
from touchline.llm.toxicity import fit_toxicity, with_toxicity
from touchline.llm.warc import parse_page_id, build_warc_records, extract_warc_field
from touchline.scratch import materialize, resolve_output_folder
from touchline.sources.tables import table_path

# Per-row storage overhead in a shard, in addition to the text.
_ROW_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_clusters(read_corpus_table(spark, data_dir, "documents"))


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC records, then read them back and return each record's metadata."""
    archive = ContentArchive(
        spark, f"{resolve_output_folder(spark, output_dir)}/archive"
    )
    archive.add(build_warc_records(read_corpus_table(spark, data_dir, "pages")))
    record = F.col("record")
    return archive.records().select(
        parse_page_id(extract_warc_field(record, "WARC-Record-ID")).alias("page_id"),
        F.octet_length("content").cast("long").alias("payload_bytes"),
        F.sha1("content").alias("payload_digest"),
        extract_warc_field(record, "WARC-Type").alias("record_type"),
        parse_page_id(extract_warc_field(record, "WARC-Refers-To")).alias("refers_to"),
    )


def pattern_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def minimax_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty."""
    document_stats = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(octet_length(nvl(text, ''))) + {_ROW_OVERHEAD_BYTES} AS size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "xxhash64(nvl(text, '')) AS text_hash",
    )
    sharded = assign_shards(
        materialize(document_stats),
        num_shards,
        F.col("size"),
        F.col("text_hash"),
        F.col("doc_id"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and near-duplicate count (cosine similarity >= 0.95)."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict-format matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.`end`)), ',')"

    annotated = with_pii_spans(
        read_corpus_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.is_certain AND span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    digest_expr = f"sha2({format_spans_sql('filter(spans, span -> span.is_certain)')}, 256) AS base_sha256"
    return annotated.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans_sql('spans')} AS spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a quarter of its words substituted.

    Benchmark items shorter than eight words match wherever they appear in full.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(documents.filter(~_is_held_out()))
    return with_language(
        documents.select("doc_id", _is_held_out().alias("held_out"), "text"), model
    ).drop("text")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences matching all or part of each document, as a comma-separated list."""
    scanned = with_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id",
        "text_licence",
        "size(licences) AS n_licences",
        "array_join(licences, ',') AS licences",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the 20% `held_out` split from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = with_toxicity(
        documents.select("doc_id", _is_held_out().alias("held_out"), "text"), model
    )
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def _is_held_out() -> Column:
    """Return a predicate for rows excluded from training: 20% of ids by hash, plus rows with a null id."""
    return F.expr("nvl(crc32(binary(string(doc_id))) % 5 = 0, true)")
