"""Language identification from averaged subword embeddings, with calibrated rejection thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.frames import annotate_texts
from touchline.llm.subword_model import (
    TrainingExamples,
    SubwordClassifier,
    TrainingConfig,
    sample_examples,
    softmax,
    subword_relevance,
    train,
)

UNDETERMINED = "und"
LANGUAGE_TRAINING_CONFIG = TrainingConfig(gram_lengths=(1, 2, 3, 4), sample_rows=8000)

# Every nth example of each label is held out from training for calibration.
_CALIBRATION_STRIDE = 5
# Temperatures start at 1, so that an error-free calibration set cannot make the model more confident.
_TEMPERATURES = np.geomspace(1, 20, 40)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with its softmax `temperature` and minimum thresholds for score and familiarity.

    A text's familiarity is the mean `relevance` of its subwords. Vocabulary coverage would be a weak signal, since
    nearly all short n-grams of a script occur in some sampled text.
    """

    classifier: SubwordClassifier
    relevance: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_familiarity: float = 0.0

    def identify(self, texts: pa.Array) -> dict[str, Any]:
        classifier = self.classifier
        averages = classifier.subwords.average(
            texts, np.vstack([classifier.embeddings.T, self.relevance]).T
        )
        probabilities = softmax(classifier.logits(averages[:, :-1]) / self.temperature)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores = np.where(has_letter, probabilities.max(axis=1), 0)
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(classifier.labels)[probabilities.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": scores,
            "rejected": ~has_letter
            | (scores < self.least_score)
            | (averages[:, -1] < self.least_familiarity),
        }


def fit_languages(
    labelled_df: DataFrame,
    config: TrainingConfig = LANGUAGE_TRAINING_CONFIG,
    error_rate: float = 0.005,
) -> LanguageModel | None:
    """Train on up to `config.sample_rows` rows of `doc_id`, `text` and `lang`. Return None if none has an id and label.

    The temperature and two thresholds are calibrated on a holdout set. Of the texts that reach the minimum score, at
    most `error_rate` are misclassified. About `error_rate` of the texts fall below the minimum familiarity, which is
    the threshold that rejects languages not seen in training.
    """
    examples = sample_examples(
        labelled_df, labelled_df.selectExpr("doc_id", "string(lang) AS label"), config
    )
    if examples is None:
        return None
    is_holdout = np.zeros(len(examples.targets), bool)
    for target in range(len(examples.labels)):
        is_holdout[
            np.flatnonzero(examples.targets == target)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train_examples = examples.take(~is_holdout)
    classifier = train(train_examples, config)
    relevance = subword_relevance(train_examples)
    if not is_holdout.any():
        return LanguageModel(classifier, relevance)
    return _calibrate_model(
        classifier, relevance, examples.take(is_holdout), error_rate
    )


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the predicted language of the whole `text` as `lang_pred`, its probability as `score`, and a `rejected` flag.

    Rejected texts keep their prediction, and ties go to the first language in sort order. Texts that are null or have
    no letters, and all texts if `model` is None, are labelled `und` with score 0 and rejected. Predictions depend only
    on the text, so duplicate rows get the same result. Existing columns with the output names are overwritten. Empty
    input produces empty output.
    """

    def predict_undetermined(texts: pa.Array) -> dict[str, Any]:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "rejected": [True] * len(texts),
        }

    predict = model.identify if model else predict_undetermined
    schema = "lang_pred string, score double, rejected boolean"
    return annotate_texts(
        documents, predict, schema, "lang_pred", "score", "rejected"
    ).select("row.*", "found.*")


def _calibrate_model(
    classifier: SubwordClassifier,
    relevance: np.ndarray,
    examples: TrainingExamples,
    error_rate: float,
) -> LanguageModel:
    bags = examples.bags.compact()
    targets = examples.targets
    logits = classifier.logits(bags @ classifier.embeddings)

    def log_loss(temperature: float) -> float:
        return -np.log(
            softmax(logits / temperature)[np.arange(len(targets)), targets] + 1e-300
        ).mean()

    temperature = min(_TEMPERATURES, key=log_loss)
    scores = softmax(logits / temperature).max(axis=1)
    descending_idx = np.argsort(-scores, kind="stable")
    cumulative_errors = np.cumsum((logits.argmax(axis=1) != targets)[descending_idx])
    valid_thresholds = scores[descending_idx][
        cumulative_errors <= error_rate * np.arange(1, len(cumulative_errors) + 1)
    ]
    min_score = valid_thresholds.min(initial=1 - error_rate)
    min_familiarity = np.quantile(bags @ relevance[:, None], error_rate)
    return LanguageModel(classifier, relevance, temperature, min_score, min_familiarity)
