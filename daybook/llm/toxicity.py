"""Toxicity scores from a bidirectional GRU with attention over word and character features.

Each text is split into overlapping windows and takes its maximum window score, so one toxic
passage is not diluted by a long clean text. Labels are document-level, so training alternates
between selecting each example's highest-scoring window and training on those windows.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    Batches,
    sizes_to_offsets,
    prepare_text_batches,
    apply_text_udf,
    release_memory,
)
from daybook.llm.recurrent import Adam, ForwardPass, Weights, initial_weights, sigmoid
from daybook.llm.subwords import (
    HASH_BASE,
    TokenizedTexts,
    select_features,
    feature_rows,
)

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
WINDOWS_PER_PASS = 512

# In each training step, one clean window is truncated to each of these lengths, in words.
SHORT_EXAMPLES = (1, 3, 9)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        max_per_label: maximum number of documents per label, sampled by a seeded hash.
        max_bytes: maximum total text size. A document that would exceed it is skipped entirely.
        phases: number of window selection rounds. Each phase runs ``steps`` updates.
    """

    max_per_label: int = 2500
    max_bytes: int = 24 * 2**20
    inputs: int = 12
    hidden: int = 12
    phases: int = 3
    steps: int = 60
    batch_per_label: int = 32
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """Network weights, including the ``vectors`` embedding table, and the embedded features."""

    features: np.ndarray
    weights: Weights

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, features=self.features, **self.weights)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Model:
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(arrays.pop("features"), arrays)

    def scores(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        windows = Windows(words)
        logits = windows.logits(
            self.weights, feature_rows(words.distinct, self.features)
        )
        return pa.array(sigmoid(logits[windows.worst(logits)].astype(np.float64)))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The score depends only on the full ``text``. Null text is treated as empty, which is tokenized
    as one empty word. Duplicate rows are preserved, and empty input produces empty output.
    """
    return prepare_text_batches(documents, "doc_id").withColumn("score", _score(model))


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns unchanged."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return score(packed, model).filter(F.col("score") < threshold).select("row.*")


def _score(model: Model) -> Column:
    return apply_text_udf("text", model.scores, "double")


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit a model in a single task, on a sample of the documents labelled 0 or 1.

    The model does not depend on partitioning. Null ids and other labels are ignored, and a document
    with conflicting labels counts as toxic. If either class is missing, the model predicts a
    constant score, which is below 0.5 unless there are only toxic examples.

    Args:
        labels: DataFrame with ``doc_id`` and ``toxic`` columns.
    """
    labelled = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    clean, toxic = (
        labelled.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_per_label)
        for label in (0, 1)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("draw", text, "toxic")
        .distinct()
    )

    def fit_partition(batches: Batches) -> Batches:
        model = fit(*_collect_bounded_sample(batches, config), config)
        release_memory()
        yield pa.record_batch({"model": [model.to_bytes()]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "text")
    fitted = sorted_sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        Model.from_bytes(fitted[0]["model"])
        if fitted
        else _constant_model(np.zeros(0), config)
    )


def _collect_bounded_sample(
    batches: Batches, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    texts = []
    labels = []
    remaining_bytes = config.max_bytes
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            if (size := text.as_buffer().size) <= remaining_bytes:
                texts.append(text.as_py())
                labels.append(label)
                remaining_bytes -= size
    return pa.array(texts, pa.string()), np.array(labels, int)


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit a model to in-memory examples."""
    if len(set(labels)) < 2:
        return _constant_model(labels, config)
    unique_indices = _deduplicate_examples(TokenizedTexts.of(texts), labels)
    words, labels = (
        TokenizedTexts.of(texts.take(unique_indices)),
        labels[unique_indices],
    )
    features, log_odds = select_features(words, labels)
    embedding_rows = feature_rows(words.distinct, features)
    windows = Windows(words)

    rng = np.random.default_rng(config.seed)
    weights = initial_weights(config.inputs, config.hidden, rng)
    embeddings = rng.normal(0, 0.01, (1 + len(features), config.inputs))
    embeddings[1:, 0] += 0.1 * log_odds
    weights["vectors"] = embeddings.astype(np.float32)

    # The network is untrained in the first phase, so rank windows by their summed feature log odds.
    prefix_sums = np.append(
        0,
        _sum_embeddings(np.append(0, log_odds), embedding_rows)[words.indices].cumsum(),
    )
    initial_scores = (
        prefix_sums[windows.starts + windows.lengths] - prefix_sums[windows.starts]
    )
    optimiser = Adam(weights)
    targets = np.repeat([0, 1], config.batch_per_label)
    lr_schedule = np.linspace(
        config.rate, config.rate / 10, config.phases * config.steps
    )
    for phase, phase_lrs in enumerate(np.split(lr_schedule, config.phases)):
        top_windows = windows.worst(
            windows.logits(weights, embedding_rows) if phase else initial_scores
        )
        by_label = [top_windows[labels == label] for label in (0, 1)]
        for lr in phase_lrs:
            batch = np.hstack(
                [rng.choice(ids, config.batch_per_label) for ids in by_label]
            )
            inputs, mask = windows.words_of(batch)
            # Any part of a clean window is also clean, so truncate some to train on short texts.
            for example_idx, length in enumerate(
                SHORT_EXAMPLES[: config.batch_per_label // 4]
            ):
                mask[length:, example_idx] = False
            optimiser.step(
                _gradients(weights, embedding_rows, inputs, mask, targets), lr
            )
    return Model(features, weights)


def _constant_model(labels: np.ndarray, config: TrainingConfig) -> Model:
    weights = initial_weights(config.inputs, config.hidden, np.random.default_rng(0))
    weights["vectors"] = np.zeros((1, config.inputs), np.float32)
    weights["bias"] += np.log((np.sum(labels == 1) + 0.5) / (np.sum(labels == 0) + 1))
    return Model(np.zeros(0, np.uint64), weights)


def _deduplicate_examples(words: TokenizedTexts, labels: np.ndarray) -> list[int]:
    """Return one index per group of near-duplicates, whose words would all look discriminative.

    A text is a near-duplicate if nearly all its smallest bigram hashes were seen with its label.
    """
    seen_hashes, unique_indices = (set(), set()), []
    for text_idx, label in enumerate(labels):
        word_ids = words.of_text(text_idx).astype(np.uint64) + 1
        sketch = set(
            np.unique((word_ids[:-1] * HASH_BASE ^ word_ids[1:]) * HASH_BASE)[
                :8
            ].tolist()
        )
        if len(sketch & seen_hashes[label]) < 6:
            unique_indices.append(text_idx)
        seen_hashes[label].update(sketch)
    return unique_indices


def _gradients(
    weights: Weights,
    embedding_rows: pa.ListArray,
    words: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    batch_rows = embedding_rows.take(words.ravel())
    inputs = _sum_embeddings(weights["vectors"], batch_rows).reshape(*words.shape, -1)
    gradients, input_grads = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(labels)
    row_grads = input_grads.reshape(words.size, -1)[
        batch_rows.value_parent_indices().to_numpy()
    ]
    columns = (
        np.bincount(batch_rows.values, column, len(weights["vectors"]))
        for column in row_grads.T
    )
    return gradients | {"vectors": np.column_stack(list(columns))}


def _sum_embeddings(table: np.ndarray, rows: pa.ListArray) -> np.ndarray:
    return np.add.reduceat(table[rows.values.to_numpy()], rows.offsets.to_numpy()[:-1])


class Windows:
    """Overlapping sliding windows over texts. Each text's last window ends at its last word."""

    def __init__(self, words: TokenizedTexts) -> None:
        sizes = np.diff(words.bounds)
        last_starts = np.maximum(sizes - WINDOW_WORDS, 0)
        window_counts = -(-last_starts // WINDOW_STRIDE) + 1
        self._words = words.indices
        self._firsts = sizes_to_offsets(window_counts)[:-1]
        self.texts = np.repeat(np.arange(len(sizes)), window_counts)
        offsets = (
            np.arange(len(self.texts)) - self._firsts[self.texts]
        ) * WINDOW_STRIDE
        self.starts = words.bounds[self.texts] + np.minimum(
            offsets, last_starts[self.texts]
        )
        self.lengths = np.minimum(sizes, WINDOW_WORDS)[self.texts]

    def words_of(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and a mask that is false for padding, both shaped (step, window)."""
        steps = np.arange(self.lengths[window_ids].max())[:, None]
        words = self._words.take(self.starts[window_ids] + steps, mode="clip")
        return words, steps < self.lengths[window_ids]

    def logits(self, weights: Weights, embedding_rows: pa.ListArray) -> np.ndarray:
        embeddings = _sum_embeddings(weights["vectors"], embedding_rows)
        by_length = np.argsort(self.lengths, kind="stable")
        logits = np.empty(len(by_length), np.float32)
        for start in range(0, len(by_length), WINDOWS_PER_PASS):
            window_ids = by_length[start : start + WINDOWS_PER_PASS]
            words, mask = self.words_of(window_ids)
            logits[window_ids] = ForwardPass(
                weights, embeddings.take(words, axis=0), mask
            ).logits
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.texts))[self._firsts]
