"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Null or empty texts pass every filter, rows with a null ID are never treated as
duplicates, rows sharing an ID are deduplicated to one, and empty input produces empty output. See each operator's
docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.packing import pack_pieces
from touchline.llm.pii import fit_detector, redact_pii
from touchline.llm.pii_examples import generate_synthetic_examples
from touchline.llm.queries import read_corpus_table, default_tokenizer_file
from touchline.llm.tokens import tokenize_into_pieces
from touchline.llm.toxicity import drop_toxic, fit_toxicity
from touchline.scratch import materialize_result, release, scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents covered by the `labels` table and drop all documents it predicts as toxic."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and, if the `n_chars` column exists, recompute it from the redacted text."""
    redacted_df = redact_pii(docs, fit_detector(generate_synthetic_examples(spark)))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a sequence of at most 2,048 tokens."""
    return pack_pieces(tokenize_into_pieces(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scope(spark):
            result_df = materialize_result(stage(spark, docs, sf_dir))
        if docs is not source_df:
            release(docs)
        docs = result_df
    return docs
