"""A toxicity classifier on averaged subword embeddings, based on Joulin et al., "Bag of Tricks".

Each text is represented by the mean embedding of its words' character n-grams, which feeds a
linear softmax layer. A misspelled insult shares most n-grams with the original, so it gets a
similar score even if unseen in training. Spark draws and featurizes a bounded sample, NumPy trains
the embeddings and the softmax jointly, and scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gasday.llm.arrays import Batches, to_list_array, segment_sums, slice_text_batches
from gasday.llm.frames import select_texts
from gasday.llm.sampling import sample_by_label
from gasday.llm.words import SubwordBags

GRAM_LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 20
SAMPLE_BYTES = 3_000_000
LEARNING_RATE = 0.1
DECAY = 1e-5
# An n-gram gets an embedding only if its log ratio between labels exceeds this many standard errors.
RELEVANCE_Z_SCORE = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """`vectors[i]` embeds the n-grams hashed to `buckets[i]`. All others have the zero vector."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bytes_per_label: int = SAMPLE_BYTES,
    embedding_dim: int = 8,
    num_steps: int = 200,
) -> ToxicityModel:
    """Train on (`doc_id`, `text`) documents and (`doc_id`, `toxic`) labels of 0 or 1.

    Training uses at most `bytes_per_label` of distinct, untruncated texts per label and weights
    both classes equally. Other label values, null labels and empty texts are ignored. If nothing
    distinguishes the classes, e.g. when one has no examples, the model always predicts non-toxic.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    shards, targets = _featurize(
        sample_by_label(documents, valid_labels, bytes_per_label)
    )
    return _train(shards, targets, embedding_dim, num_steps)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute `score`, the probability that the full text is toxic, per (`doc_id`, `text`) row.

    Null texts and texts with no words get the score of the zero vector. Duplicate rows are
    preserved. The output layer is linear, so only each n-gram's contribution to the logit is
    broadcast, 4 MiB in total.
    """
    ngram_logits = np.zeros(BUCKETS, np.float32)
    ngram_logits[model.buckets] = model.vectors @ (
        model.weights[:, 1] - model.weights[:, 0]
    )
    broadcast_logits = documents.sparkSession.sparkContext.broadcast(ngram_logits)
    bias = model.bias[1] - model.bias[0]

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            bags = _normalize_bags(SubwordBags.of(batch["text"], GRAM_LENGTHS, BUCKETS))
            scores = _sigmoid(_mean_pool(bags, broadcast_logits.value) + bias)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _featurize(sample: DataFrame) -> tuple[list[SubwordBags], np.ndarray]:
    """Collect a bounded sample as subword bags, one shard per batch, along with all labels."""
    field_names = [field.name for field in fields(SubwordBags)]

    def featurize_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, 1 << 22):
            bags = vars(SubwordBags.of(batch["text"], GRAM_LENGTHS, BUCKETS))
            arrays = bags | {"labels": batch["label"].to_numpy()}
            yield pa.record_batch(
                {
                    k: to_list_array(v.astype(np.int32), [len(v)])
                    for k, v in arrays.items()
                }
            )

    schema = ", ".join(f"{name} array<int>" for name in [*field_names, "labels"])
    table = sample.mapInArrow(featurize_batches, schema).toArrow()
    columns = ([cell.values.to_numpy() for cell in table[name]] for name in field_names)
    shards = [_normalize_bags(SubwordBags(*arrays)) for arrays in zip(*columns)]
    return shards, table["labels"].combine_chunks().flatten().to_numpy()


def _normalize_bags(bags: SubwordBags) -> SubwordBags:
    """Scale word counts so that each text's n-gram weights sum to one."""
    totals = segment_sums(
        bags.times * bags.gram_sizes[bags.words].astype(float), bags.sizes
    )
    return replace(bags, times=bags.times / np.repeat(totals, bags.sizes))


def _mean_pool(bags: SubwordBags, values: np.ndarray) -> np.ndarray:
    """Average the per-n-gram `values` over each text."""
    return segment_sums(
        segment_sums(values[bags.grams], bags.gram_sizes)[bags.words] * bags.times,
        bags.sizes,
    )


def _mean_pool_gradient(
    bags: SubwordBags, errors: np.ndarray, num_features: int
) -> np.ndarray:
    """Backpropagate per-text errors through `_mean_pool` to get the gradient for each n-gram."""
    weighted_errors = np.repeat(errors, bags.sizes) * bags.times
    word_gradients = np.bincount(bags.words, weighted_errors, len(bags.gram_sizes))
    return np.bincount(
        bags.grams, np.repeat(word_gradients, bags.gram_sizes), num_features
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_relevance(
    shards: Sequence[SubwordBags], labels: Sequence[np.ndarray]
) -> np.ndarray:
    """Score each n-gram by how strongly it is associated with one label.

    The score is the squared lower confidence bound of its absolute log frequency ratio.
    """
    counts = np.ones((2, BUCKETS))
    for shard, targets in zip(shards, labels):
        for label in (0, 1):
            counts[label] += _mean_pool_gradient(
                replace(shard, times=1.0), targets == label, BUCKETS
            )
    totals = np.maximum(counts.sum(axis=1) - BUCKETS, 1)
    log_ratios = np.log(counts[1] / counts[0] * totals[0] / totals[1]) * (
        counts.sum(axis=0) > 2
    )
    return (
        np.maximum(
            np.abs(log_ratios) - RELEVANCE_Z_SCORE * np.sqrt((1 / counts).sum(axis=0)),
            0,
        )
        ** 2
    )


def _select_features(bags: SubwordBags, feature_mask: np.ndarray) -> SubwordBags:
    """Keep the n-grams in `feature_mask`, reindexed from 0, and drop words left with none."""
    gram_sizes = segment_sums(
        feature_mask[bags.grams].astype(np.int64), bags.gram_sizes
    )
    has_features = gram_sizes[bags.words] > 0
    sizes = segment_sums(has_features.astype(np.int64), bags.sizes)
    grams = (np.cumsum(feature_mask) - 1)[bags.grams[feature_mask[bags.grams]]]
    return SubwordBags(
        sizes, bags.words[has_features], bags.times[has_features], gram_sizes, grams
    )


def _train(
    shards: Sequence[SubwordBags],
    targets: np.ndarray,
    embedding_dim: int,
    num_steps: int,
) -> ToxicityModel:
    """Train the embeddings and the softmax jointly with Adam to minimize cross-entropy.

    Each embedding is scaled by its n-gram's relevance, so weight decay keeps low-confidence
    n-grams near zero and prevents overfitting to a few texts. With two classes only the logit
    difference matters. Embeddings are projected onto it before pooling, which gives the same
    gradients at a fraction of the cost.
    """
    shard_ends = np.cumsum([len(shard.sizes) for shard in shards], dtype=int)[:-1]
    relevance = _compute_relevance(shards, np.split(targets, shard_ends))
    buckets = np.flatnonzero(relevance)
    if len(buckets) == 0 or len(np.unique(targets)) < 2:
        empty_params = (
            buckets[:0],
            np.zeros((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
        )
        return ToxicityModel(*empty_params, bias=np.array([1.0, -1.0]))
    shards = [_select_features(shard, relevance > 0) for shard in shards]
    scale = relevance[buckets]
    sample_weights = 0.5 / np.bincount(targets)[targets]

    signs = np.array([-1, 1])
    rng = np.random.default_rng(0)
    embeddings = _Adam(
        rng.normal(scale=0.01, size=(len(buckets), embedding_dim)), DECAY
    )
    weights = _Adam(rng.normal(size=(embedding_dim, 2)), DECAY)
    bias = _Adam(np.zeros(2), 0)
    for _ in range(num_steps):
        direction = weights.values @ signs
        ngram_logits = scale * (embeddings.values @ direction)
        logits = (
            np.concatenate([_mean_pool(shard, ngram_logits) for shard in shards])
            + bias.values @ signs
        )
        errors = sample_weights * (_sigmoid(logits) - targets)
        ngram_gradients = scale * sum(
            _mean_pool_gradient(shard, shard_errors, len(buckets))
            for shard, shard_errors in zip(shards, np.split(errors, shard_ends))
        )
        weights.step(np.outer(ngram_gradients @ embeddings.values, signs))
        embeddings.step(np.outer(ngram_gradients, direction))
        bias.step(errors.sum() * signs)
    return ToxicityModel(
        buckets, scale[:, None] * embeddings.values, weights.values, bias.values
    )


class _Adam:
    """Adam optimizer holding a parameter array and the running moments of its gradient."""

    def __init__(self, values: np.ndarray, weight_decay: float) -> None:
        self.values, self._decay = values, weight_decay
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + self._decay * self.values
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-9
        self.values -= LEARNING_RATE * self._mean / (1 - 0.9**self._steps) / rms
