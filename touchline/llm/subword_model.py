"""A text classifier that averages subword embeddings and feeds them to a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Spark takes a bounded sample
of the distinct labelled texts and counts their words. Every hash bucket that occurs in the sample gets an embedding.
The embeddings and softmax layer are then trained jointly by stochastic gradient descent on sparse bags of subwords.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from io import BytesIO
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.arrays import iter_text_chunks
from touchline.llm.bags import SubwordBags
from touchline.llm.frames import select_id_and_text, configure_arrow_batch_size
from touchline.llm.subwords import SubwordVocabulary, build_subword_bags, word_counts
from touchline.scratch import materialize, scope
from touchline.sources.tables import create_small_dataframe

_CHUNK_BYTES = 2**20
_MODEL_PART_BYTES = 2**18
_SLOT_BATCH = 2**16
_MOMENTUM = 0.9
# Examples whose error falls below this threshold are downsampled, subject to a minimum keep probability.
_SETTLED_ERROR, _LEAST_VISITS = 0.2, 1 / 16
_SMOOTHING_TEXTS = 10
# Expected G statistic under independence. Used as a floor so that every subword remains trainable.
_BASELINE_G_STATISTIC = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    `sample_rows` caps the number of distinct labelled training texts, split equally between labels where enough are
    available. Their bags take eight bytes per distinct word in each text, plus four per subword in the vocabulary.
    """

    gram_lengths: Sequence[int]
    sample_rows: int = 12_000
    dimensions: int = 16
    steps: int = 4000
    rows_per_step: int = 32
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled subword bags. `targets` indexes `labels`, and `priors` is each label's share of all distinct texts."""

    labels: list[Any]
    priors: np.ndarray
    subwords: SubwordVocabulary
    bags: SubwordBags
    targets: np.ndarray

    def take(self, mask: np.ndarray) -> TrainingExamples:
        return replace(
            self, bags=self.bags.take(np.flatnonzero(mask)), targets=self.targets[mask]
        )


@dataclass(frozen=True)
class SubwordClassifier:
    labels: list[Any]
    subwords: SubwordVocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, mean_embeddings: np.ndarray) -> np.ndarray:
        return mean_embeddings @ self.weights + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.logits(self.subwords.average(texts, self.embeddings)))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sample_examples(
    documents_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> TrainingExamples | None:
    """Return a deterministic sample of the distinct texts labelled in `labels_df` (`doc_id`, `label`), or None if empty.

    Label rows containing a null are ignored, and texts are deduplicated per label. If several texts share an id, the
    one with the largest hash is used.
    """
    with scope(documents_df.sparkSession):
        sample_df, label_counts = _sample_word_counts(documents_df, labels_df, config)
        return (
            _build_examples(sample_df.toArrow(), label_counts, config)
            if label_counts
            else None
        )


def fit_classifier(
    documents_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> SubwordClassifier | None:
    """Fit the same model as `train` on `sample_examples`, but on an executor to keep the sample off the driver."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = _build_examples(pa.Table.from_batches(batches), label_counts, config)
        pa.default_memory_pool().release_unused()
        model, buffer = train(examples, config), BytesIO()
        np.savez(
            buffer, model.subwords.buckets, model.embeddings, model.weights, model.bias
        )
        buffer.seek(0)
        while part := buffer.read(_MODEL_PART_BYTES):
            yield pa.record_batch({"part": [part]})

    with scope(documents_df.sparkSession):
        sample_df, label_counts = _sample_word_counts(documents_df, labels_df, config)
        if not label_counts:
            return None
        parts = sample_df.repartition(1).mapInArrow(fit, "part binary").collect()
    buckets, *parameters = np.load(
        BytesIO(b"".join(part for (part,) in parts))
    ).values()
    return SubwordClassifier(
        list(label_counts), SubwordVocabulary(config.gram_lengths, buckets), *parameters
    )


def _sample_word_counts(
    documents_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[DataFrame | None, dict[Any, int]]:
    """Return word counts for at most `config.sample_rows` texts, and the number of distinct texts per label."""
    texts_df = configure_arrow_batch_size(select_id_and_text(documents_df)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    labelled_df = (
        labels_df.select(F.col("doc_id").cast("long"), "label")
        .dropna()
        .distinct()
        .join(
            texts_df.groupBy("doc_id").agg(F.max("text_hash").alias("text_hash")),
            "doc_id",
        )
        .groupBy("label", "text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    labelled_df = materialize(labelled_df)
    label_counts = dict(sorted(labelled_df.groupBy("label").count().collect()))
    if not label_counts:
        return None, label_counts
    sample_df = (
        texts_df.join(
            F.broadcast(_stratified_sample(labelled_df, label_counts, config)),
            ["doc_id", "text_hash"],
        )
        .groupBy("doc_id", "target")
        .agg(F.max("text").alias("text"))
        .mapInArrow(
            _count_words_in_batches,
            "doc_id long, target int, words array<string>, counts array<int>",
        )
    )
    return sample_df, label_counts


def _build_examples(
    sample: pa.Table, label_counts: dict[Any, int], config: TrainingConfig
) -> TrainingExamples:
    subwords, bags = build_subword_bags(
        sample["words"], sample["counts"], config.gram_lengths
    )
    targets = sample["target"].to_numpy()
    order = np.lexsort((targets, sample["doc_id"].to_numpy()))
    priors = np.array(list(label_counts.values())) / sum(label_counts.values())
    return TrainingExamples(
        list(label_counts), priors, subwords, bags.take(order), targets[order]
    )


def train(examples: TrainingExamples, config: TrainingConfig) -> SubwordClassifier:
    """Minimize cross-entropy with minibatch SGD, decaying the learning rate linearly to zero.

    The softmax layer uses momentum. Embeddings receive the full cumulative momentum update at once, and their weight
    decay is tracked as a single scalar, so each step only updates the subwords in its batch. Well-fitted examples are
    downsampled and weighted by their inverse keep probability, which keeps the gradient unbiased.

    Each subword's learning rate increases with its relevance, so spurious correlations in a small sample are learned
    last. Each example's update is clipped, so a short text of highly predictive words does not dominate.
    """
    rng = np.random.default_rng(config.seed)
    num_classes = len(examples.labels)
    class_counts = np.bincount(examples.targets, minlength=num_classes)
    sample_weights = (examples.priors / np.maximum(class_counts, 1))[examples.targets]
    batches = rng.choice(
        len(sample_weights),
        (config.steps, config.rows_per_step),
        p=sample_weights / sample_weights.sum(),
    )
    scale, norms = _input_scale(examples)
    subword_rates = scale**2

    weights = _init_weights(rng, config.dimensions, num_classes)
    bias = np.log(examples.priors)
    embeddings = np.zeros((len(scale), len(weights)), np.float32, order="F")
    decay = 1.0
    parameters = (weights, bias)
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    keep_probs = np.ones(len(sample_weights))
    for step, batch in enumerate(batches):
        rows = batch[rng.random(len(batch)) < keep_probs[batch]]
        learning_rate = config.learning_rate * (1 - step / config.steps)
        bags = examples.bags.take(rows).compact()
        hidden = decay * (bags @ embeddings)
        errors = softmax(hidden @ weights + bias)
        errors[np.arange(len(rows)), examples.targets[rows]] -= 1
        target_errors = -errors.min(axis=1)
        errors /= (len(batch) * keep_probs[rows] * np.maximum(1, norms[rows]))[:, None]
        keep_probs[rows] = np.clip(
            target_errors / _SETTLED_ERROR,
            np.maximum(keep_probs[rows] / 4, _LEAST_VISITS),
            1,
        )
        effective_rate = learning_rate / (1 - _MOMENTUM)
        decay *= 1 - effective_rate * config.weight_decay
        bags.spread(
            -effective_rate / decay * errors @ weights.T, embeddings, subword_rates
        )
        gradients = (
            hidden.T @ errors + config.weight_decay * weights,
            errors.sum(axis=0),
        )
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= _MOMENTUM
            velocity += gradient
            parameter -= learning_rate * velocity
    return SubwordClassifier(
        examples.labels, examples.subwords, decay * embeddings, weights, bias
    )


def subword_relevance(examples: TrainingExamples) -> np.ndarray:
    """Score each bucket by the G statistic of the label it best predicts, divided by its smoothed document frequency.

    A rare but strong predictor therefore outranks a common, weak one. Buckets that occur in no text score 0.
    """
    total = len(examples.targets)
    doc_freqs = np.zeros(examples.bags.width, np.int32)
    per_label = []
    for target in np.unique(examples.targets):
        rows, label_freqs = np.flatnonzero(examples.targets == target), np.zeros_like(
            doc_freqs
        )
        for row in rows:
            # Fancy indexing increments a repeated slot only once.
            label_freqs[examples.bags.row(row)[0]] += 1
        doc_freqs += label_freqs
        nonzero_slots = np.flatnonzero(label_freqs).astype(np.int32)
        per_label += [
            (len(rows), slots, label_freqs[slots])
            for slots in np.array_split(
                nonzero_slots, 1 + len(nonzero_slots) // _SLOT_BATCH
            )
        ]
    max_statistic = (doc_freqs > 0) * np.float32(_BASELINE_G_STATISTIC)
    for label_size, slots, label_freqs in per_label:
        in_label = label_freqs.astype(float)
        overall = doc_freqs[slots].astype(float)
        contingency_cells = (
            (in_label, overall * label_size),
            (overall - in_label, overall * (total - label_size)),
            (label_size - in_label, (total - overall) * label_size),
            (
                total - label_size - overall + in_label,
                (total - overall) * (total - label_size),
            ),
        )
        statistic = 2 * sum(
            observed * np.log(observed.clip(1) * total / margins.clip(1))
            for observed, margins in contingency_cells
        )
        max_statistic[slots] = np.maximum(
            max_statistic[slots], statistic * (in_label * total > overall * label_size)
        )
    return np.divide(max_statistic, doc_freqs + _SMOOTHING_TEXTS, dtype=np.float32)


def _input_scale(examples: TrainingExamples) -> tuple[np.ndarray, np.ndarray]:
    """Return the relevance scores and bag norms, scaled so that the largest per-label median norm is 1."""
    relevance = subword_relevance(examples)
    norms = examples.bags.norms(relevance)
    max_median_norm = (
        float(
            max(
                np.median(norms[examples.targets == target])
                for target in np.unique(examples.targets)
            )
        )
        or 1
    )
    return relevance / max_median_norm, norms / max_median_norm


def _init_weights(
    rng: np.random.Generator, dimensions: int, num_classes: int
) -> np.ndarray:
    """Initialize random softmax weights in a basis of the subspace spanned by the differences between class weights.

    Zero-initialized embeddings never leave this subspace, so the other dimensions need not be stored.
    """
    weights = rng.normal(0, dimensions**-0.5, (dimensions, num_classes))
    return np.linalg.qr(weights - weights.mean(axis=1, keepdims=True), "r")[
        : max(1, num_classes - 1)
    ]


def _stratified_sample(
    labelled_df: DataFrame, label_counts: dict[Any, int], config: TrainingConfig
) -> DataFrame:
    """Sample the texts with the lowest hashes per label, prefiltering to about twice the quota before collecting."""
    quota = max(1, config.sample_rows // len(label_counts))
    target = (F.array_position(F.lit(list(label_counts)), F.col("label")) - 1).cast(
        "int"
    )
    sample_key = (
        F.pmod(F.xxhash64(F.lit(config.seed), "text_hash"), F.lit(2**53)) / 2**53
    )
    thresholds = F.lit([(2 * quota + 100) / count for count in label_counts.values()])
    candidates = sorted(
        labelled_df.filter(sample_key < thresholds[target])
        .select(target, sample_key, "doc_id", "text_hash")
        .collect()
    )
    sampled_rows = (
        row
        for _, rows in groupby(candidates, itemgetter(0))
        for row in islice(rows, quota)
    )
    schema = StructType.fromDDL("target int, draw double, doc_id long, text_hash long")
    return create_small_dataframe(labelled_df.sparkSession, sampled_rows, schema)


def _count_words_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words, counts = word_counts(chunk["text"])
        yield chunk.drop_columns("text").append_column("words", words).append_column(
            "counts", counts
        )
