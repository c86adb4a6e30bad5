"""The insult and the address here are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, generate_text, table, with_conflicting_columns
from touchline import scratch
from touchline.llm.queries import read_corpus_table, default_tokenizer_file

BENCHMARK_ITEM = generate_text(25, 5000)
CLEAN_DOCS = {n: generate_text(60, n) for n in range(150)} | {
    150: None,
    151: "",
    152: "",
    153: generate_text(50_000, 153),
}
TOXIC_DOCS = {
    n: f"{generate_text(60, n)} snorgwaffle snorgwaffle snorgwaffle"
    for n in range(200, 250)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[2]} more"}
CONTAMINATED_DOCS = {400: f"{generate_text(60, 400)} {BENCHMARK_ITEM}"}
PII_DOCS = {500: f"{generate_text(60, 500)} ann@example.org"}


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> str:
    labels = [(n, int(n in TOXIC_DOCS)) for n in [*range(120), *range(200, 240)]]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")),
            "score",
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def decode_documents(packed_df: DataFrame) -> dict[int | None, str]:
    ids_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    expected_docs = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | {None: CLEAN_DOCS[3]}
    )
    data_dir = write_corpus(
        spark, tmp_path, [*expected_docs.items(), (4, CLEAN_DOCS[4])]
    )
    docs_df = source_df = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_docs in zip(
        cleaning_stages,
        (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
        strict=True,
    ):
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir))
        expected_docs = {
            doc_id: text
            for doc_id, text in expected_docs.items()
            if doc_id not in dropped_docs
        }
        assert docs_df.dtypes == source_df.dtypes, name
        assert {row.doc_id for row in docs_df.collect()} == set(expected_docs), name
    assert docs_df.filter("NOT n_chars <=> length(text) OR score != 'extra'").isEmpty()
    redacted_docs = {
        doc_id: (text or "").replace("ann@example.org", "[EMAIL]")
        for doc_id, text in expected_docs.items()
    }
    assert decode_documents(pack(spark, docs_df, data_dir)) == redacted_docs


def test_run_leaves_only_final_output_in_scratch_dir(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    texts = decode_documents(corpus_pipeline.run(spark, small_dir))
    assert len(list(tmp_path.iterdir())) == 1
    assert (
        0.6 < len(texts) / read_corpus_table(spark, small_dir, "documents").count() < 1
    )
    assert len(set(texts.values())) == len(texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
