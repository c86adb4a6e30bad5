"""Toxicity scoring with averaged subword embeddings. A misspelled insult shares most n-grams with the one seen in training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import annotate_texts
from touchline.llm.subword_model import (
    SubwordClassifier,
    TrainingConfig,
    fit_classifier,
)

TOXICITY_TRAINING_CONFIG = TrainingConfig(
    gram_lengths=(3, 4, 5, 6, 7, 8), learning_rate=0.3, weight_decay=1e-6
)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TOXICITY_TRAINING_CONFIG,
) -> SubwordClassifier | None:
    """Train a classifier on at most `config.sample_rows` documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other label values and labels for unknown documents are ignored. Returns None if no labeled documents remain.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    return fit_classifier(documents, valid_labels, config)


def with_toxicity(documents: DataFrame, model: SubwordClassifier | None) -> DataFrame:
    """Add or replace `score`, the probability that `text` as a whole is toxic.

    The score depends only on the text, so duplicate rows get the same score and other columns are unconstrained. Null
    or tokenless text is scored as an empty bag of n-grams. All scores are 0 if `model` is None or was trained without
    toxic examples. Empty input returns an empty DataFrame.
    """
    return _score_documents(documents, model, "score").select("row.*", "found.score")


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier | None, threshold: float = 0.5
) -> DataFrame:
    """Return the documents with a toxicity score below `threshold`, leaving their columns unchanged."""
    return (
        _score_documents(documents, model)
        .filter(F.col("found.score") < threshold)
        .select("row.*")
    )


def _score_documents(
    documents: DataFrame, model: SubwordClassifier | None, *replaced_columns: str
) -> DataFrame:
    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        if model is None or 1 not in model.labels:
            return {"score": np.zeros(len(texts))}
        return {"score": model.probabilities(texts)[:, model.labels.index(1)]}

    return annotate_texts(documents, score_batch, "score double", *replaced_columns)
