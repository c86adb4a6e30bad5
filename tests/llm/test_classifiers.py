"""The languages and insults here are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    run_corpus_sql,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, configured
from touchline.llm import queries
from touchline.llm.language_id import fit_languages, with_language
from touchline.llm.subword_model import sample_examples, train
from touchline.llm.subwords import SubwordVocabulary, present_buckets
from touchline.llm.toxicity import (
    TOXICITY_TRAINING_CONFIG,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from touchline.llm.words import tokenize_normalized

LABELS = "doc_id long, toxic int"
LABELLED = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["sch", "är", "ung", "ter", "ne"],
    "cc": ["да", "но", "ве"],
}
TOXIC_WORDS = ["snorgwaffle", "blitherskunk", "grumpletoad"]


def generate_language_text(syllables: list[str], seed: int, length: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def insulting_corpus(spark):
    doc_rows = [
        (n, generate_text(30, n) + f" {TOXIC_WORDS[n % 3]}" * 3 * (n % 4 == 0))
        for n in range(400)
    ]
    return documents(spark, doc_rows), table(
        spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS
    )


def test_tokenization_is_invariant_to_whitespace_and_punctuation_style():
    tokens = tokenize_normalized(
        pa.array(["Don't stop - ÉTÉ, 42.", "don’t\u00a0stop—«été»\u3000４２。", None])
    )
    assert (
        tokens.vocabulary.take(tokens.codes).to_pylist()
        == ["don", "t", "stop", "e\u0301te\u0301", "42"] * 2
    )


def test_per_word_average_matches_bag_of_subwords_average():
    texts = pa.array(["Ab ab, abc ÄB", None, "", generate_text(50, 0)])
    subwords = SubwordVocabulary((2, 3), np.unique(present_buckets(texts, (2, 3))[1]))
    vectors = np.random.default_rng(0).normal(size=(len(subwords.buckets), 3))
    np.testing.assert_allclose(
        subwords.average(texts, vectors), subwords.shares(texts) @ vectors, atol=1e-12
    )
    assert np.count_nonzero(subwords.shares(pa.array(["AB"]))) == len(
        ["<ab>", "<a", "ab", "b>", "<ab", "ab>"]
    )


def test_language_id_accuracy_on_held_out_set(spark, medium_dir):
    predictions_df = queries.language_identification(spark, medium_dir).toPandas()
    predictions_df = predictions_df.merge(
        run_corpus_sql("SELECT doc_id, lang FROM documents", medium_dir).to_pandas(),
        how="outer",
    )
    assert predictions_df["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions_df["doc_id"]
    ]
    assert predictions_df["score"].between(0, 1).all()
    assert (predictions_df["lang"] == predictions_df["lang_pred"])[
        predictions_df["held_out"]
    ].mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, medium_dir):
    predictions_df = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert (
        predictions_df["score"].between(0, 1).all()
        and (predictions_df["predicted"] == (predictions_df["score"] >= 0.5)).all()
    )
    held_out_df = predictions_df[predictions_df["held_out"]].merge(
        run_corpus_sql("SELECT doc_id, toxic FROM labels", medium_dir).to_pandas()
    )
    positive_rates = held_out_df.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02


@pytest.mark.parametrize(
    "query", [queries.language_identification, queries.toxicity_scores]
)
def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path, query):
    for table_name, label_col, wrong_label_sql in (
        ("documents", "lang", "'xx'"),
        ("labels", "toxic", "1 - toxic"),
    ):
        corrupted_label = F.expr(
            f"if(crc32(binary(string(doc_id))) % 5 = 0, {wrong_label_sql}, {label_col})"
        )
        queries.read_corpus_table(spark, small_dir, table_name).withColumn(
            label_col, corrupted_label
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir))


def test_language_id_handles_edge_cases_and_rejects_unknown_language(spark):
    train_rows = [
        (n, generate_language_text(SYLLABLES[lang], n), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    edge_case_rows = [
        train_rows[0],
        (None, "kalo", "zz"),
        (900, "kalo", None),
        (901, None, "aa"),
        (902, "", "bb"),
    ]
    model = fit_languages(
        with_conflicting_columns(
            table(spark, train_rows + edge_case_rows, LABELLED), "target"
        )
    )
    cases = [
        (1, None, "und", True),
        (1, "", "und", True),
        (None, "12 + 3 = ?", "und", True),
        (2, generate_language_text(SYLLABLES["aa"], 1000, 200_000), "aa", False),
        (3, generate_language_text(SYLLABLES["cc"], 1001, 80).upper(), "cc", False),
        (3, generate_language_text(SYLLABLES["cc"], 1001, 80).upper(), "cc", False),
        (4, f"schär {generate_language_text(['θα', 'ξο', 'ψι'], 1002)}", "bb", True),
    ]
    predictions = with_language(
        with_conflicting_columns(
            documents(spark, [case[:2] for case in cases]), "score"
        ),
        model,
    ).collect()
    assert [
        (row.doc_id, row.text, row.lang_pred, row.rejected) for row in predictions
    ] == cases
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        3
    ].score > 0.99
    assert with_language(documents(spark, []), model).isEmpty()


def test_language_id_classifies_single_words_across_100_languages(spark):
    vocabularies = {f"l{n:02}": words(30, 9000 + n) for n in range(100)}
    train_rows = [
        (n, " ".join(random.Random(n).choices(vocabularies[lang], k=20)), lang)
        for n, lang in enumerate([*vocabularies] * 20)
    ]
    test_df = table(
        spark,
        [
            (None, word, lang)
            for lang, vocabulary in vocabularies.items()
            for word in vocabulary
        ],
        LABELLED,
    )
    predictions = with_language(
        test_df, fit_languages(table(spark, train_rows, LABELLED))
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.9


def test_toxicity_handles_misspellings_and_edge_cases(spark):
    docs_df, labels_df = insulting_corpus(spark)
    edge_labels_df = table(
        spark, [(0, 1), (None, 1), (1, None), (2, 7), (5000, 1), (900, 0)], LABELS
    )
    edge_docs_df = documents(
        spark, [(900, None), (None, "x"), (1, generate_text(30, 1))]
    )
    model = fit_toxicity(
        with_conflicting_columns(docs_df.union(edge_docs_df), "toxic"),
        with_conflicting_columns(labels_df.union(edge_labels_df), "text"),
    )
    clean_rows = [
        (1, None),
        (1, ""),
        (None, generate_text(30, 1000)),
        (2, generate_text(200_000, 1001)),
    ]
    toxic_rows = [
        (
            3,
            f"{generate_text(25, 1002)} snorgwafle BLITHERSKUNC grumpletoads snoorgwaffle",
        )
    ] * 2
    test_df = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows), "score"
    )
    assert [row.score >= 0.5 for row in with_toxicity(test_df, model).collect()] == [
        False
    ] * 4 + [True] * 2
    filtered_df = drop_toxic(test_df, model)
    assert (
        filtered_df.columns == test_df.columns
        and [row[:2] for row in filtered_df.collect()] == clean_rows
    )
    assert with_toxicity(documents(spark, []), model).isEmpty()


def test_every_sampled_subword_is_featurized_and_has_nonzero_embedding(spark):
    docs_df, labels_df = insulting_corpus(spark)
    examples = sample_examples(
        docs_df.where("doc_id < 40"),
        labels_df.toDF("doc_id", "label"),
        TOXICITY_TRAINING_CONFIG,
    )
    sampled_texts = pa.array(
        [row.text for row in docs_df.where("doc_id < 40").orderBy("doc_id").collect()]
    )
    buckets = np.unique(
        present_buckets(sampled_texts, TOXICITY_TRAINING_CONFIG.gram_lengths)[1]
    )
    np.testing.assert_array_equal(examples.subwords.buckets, buckets)
    np.testing.assert_allclose(
        examples.bags, examples.subwords.shares(sampled_texts), rtol=1e-6
    )
    assert train(examples, TOXICITY_TRAINING_CONFIG).embeddings.any(axis=1).all()


@pytest.mark.parametrize("share", [0.05, 1 / 3])
def test_duplicated_toxic_text_does_not_skew_model(spark, share):
    # The duplicated toxic text is synthetic.
    (docs_df, labels_df), toxic_text = (
        insulting_corpus(spark),
        generate_text(400, 7000) + " dribblenewt" * 40,
    )
    duplicate_ids = range(1000, 1000 + round(400 * share / (1 - share)))
    model = fit_toxicity(
        docs_df.union(documents(spark, [(n, toxic_text) for n in duplicate_ids])),
        labels_df.union(table(spark, [(n, 1) for n in duplicate_ids], LABELS)),
    )
    test_df = documents(
        spark,
        [
            (n, generate_text(30, n) + f" {TOXIC_WORDS[n % 3]}" * 3 * (n % 2))
            for n in range(2000, 2200)
        ],
    )
    scores = np.array(
        [row.score for row in sorted(with_toxicity(test_df, model).collect())]
    )
    assert (scores[1::2] >= 0.5).mean() >= 0.95 and (scores[::2] >= 0.5).mean() <= 0.02
    baseline_model = fit_toxicity(
        docs_df.union(documents(spark, [(1000, toxic_text)])),
        labels_df.union(table(spark, [(1000, 1)], LABELS)),
    )
    np.testing.assert_allclose(
        scores,
        [row.score for row in sorted(with_toxicity(test_df, baseline_model).collect())],
    )


def test_classifiers_handle_empty_or_single_class_labels(spark):
    docs_df = documents(spark, [(1, "kalo"), (2, None)])
    for label_rows in ([], [(1, 0), (2, 0)]):
        assert (
            drop_toxic(
                docs_df, fit_toxicity(docs_df, table(spark, label_rows, LABELS))
            ).count()
            == 2
        )
    for train_rows, expected in (([], "und"), ([(1, "kalo", "aa")], "aa")):
        predictions_df = with_language(
            docs_df, fit_languages(table(spark, train_rows, LABELLED))
        )
        assert [row.lang_pred for row in predictions_df.collect()] == [expected, "und"]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    (docs_df, labels_df), config = insulting_corpus(spark), replace(
        TOXICITY_TRAINING_CONFIG, sample_rows=60
    )
    labels_df = labels_df.toDF("doc_id", "label")
    examples = sample_examples(docs_df, labels_df, config)
    assert np.bincount(examples.targets).tolist() == [
        30,
        30,
    ] and examples.priors.tolist() == [0.75, 0.25]
    with configured(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        np.testing.assert_array_equal(
            sample_examples(docs_df.repartition(5), labels_df, config).bags,
            examples.bags,
        )


def test_fit_toxicity_collects_only_model_to_driver(spark):
    (docs_df, labels_df), config = insulting_corpus(spark), replace(
        TOXICITY_TRAINING_CONFIG, steps=200
    )
    expected = train(
        sample_examples(docs_df, labels_df.toDF("doc_id", "label"), config), config
    )
    tracemalloc.start()
    model = fit_toxicity(docs_df, labels_df, config)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * 2**20 + 4 * (
        model.embeddings.nbytes + model.subwords.buckets.nbytes
    )
    np.testing.assert_array_equal(model.subwords.buckets, expected.subwords.buckets)
    np.testing.assert_allclose(model.embeddings, expected.embeddings, rtol=1e-6)
