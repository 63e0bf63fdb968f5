"""Language identification based on Lui, Lau and Baldwin's mixture model.

Each word belongs to one language, whose character n-gram frequencies give its likelihood. A
document is a mixture of languages, and expectation-maximization (EM) estimates their proportions.
Languages are then added in descending order of proportion while the log-likelihood gain exceeds a
penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    struct,
)

from gasday.llm.arrays import (
    SLICE_BYTES,
    Batches,
    to_list_array,
    segment_sums,
    slice_text_batches,
)
from gasday.llm.frames import select_texts
from gasday.llm.words import SubwordBags

UNDETERMINED = "und"
GRAM_LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 17
# Together with BUCKETS, this caps the broadcast model at 128 MiB.
MAX_LANGUAGES = 256
# Interpolation weight of the n-gram distribution pooled across all languages.
SMOOTHING = 0.001
# Lower bound on a word's likelihood in any language, relative to its most likely language.
MIN_LIKELIHOOD = 1e-6
EM_STEPS = 15
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the n-gram buckets, with one row per entry of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the (`text`, `lang`) rows that have a letter and a non-null language.

    Counts are pre-aggregated in each task to avoid shuffling a row per document or occurrence.
    """
    examples = examples.select("text", "lang").filter(isnotnull("lang"))
    examples = examples.filter(col("text").rlike(_LETTER_PATTERN))

    def count_ngrams(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                bags = SubwordBags.of(texts, GRAM_LENGTHS, BUCKETS)
                weights = np.repeat(
                    np.bincount(bags.words, bags.times), bags.gram_sizes
                )
                name = language.as_py()
                totals[name] = totals.get(name, 0) + np.bincount(
                    bags.grams, weights, BUCKETS
                )
        for name, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            names = pa.repeat(name, len(nonzero))
            yield pa.record_batch(
                {"lang": names, "bucket": nonzero, "times": counts[nonzero]}
            )

    counts_by_lang = (
        examples.mapInArrow(count_ngrams, "lang string, bucket long, times double")
        .groupBy("lang", "bucket")
        .agg(F.sum("times").cast("float").alias("times"))
        .groupBy("lang")
        .agg(collect_list(struct(col("bucket").cast("int"), "times")).alias("counts"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if counts_by_lang.num_rows > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    counts = np.zeros((counts_by_lang.num_rows, BUCKETS), np.float32)
    for row, sparse_counts in zip(counts, counts_by_lang["counts"]):
        buckets, bucket_counts = sparse_counts.values.flatten()
        row[buckets.to_numpy()] = bucket_counts.to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = (lang_probs.sum(axis=0) + 1 / BUCKETS) / (len(lang_probs) + 1)
    smoothed_probs = (1 - SMOOTHING) * lang_probs + SMOOTHING * pooled_probs
    return LanguageModel(counts_by_lang["lang"].to_pylist(), np.log(smoothed_probs))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict the `languages` of each (`doc_id`, `text`) row, sorted by descending `share`.

    Each additional language must raise the log likelihood by more than
    `penalty * log(1 + word count)`. `lang_pred` is the top language, with ties broken by name.
    `score` is its share times the probability that it fits better than the excluded languages.

    Null texts and texts without letters get `und`, a score of 0 and no languages, as do all texts
    if the model is empty. Duplicate input rows each produce an output row.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    names = model.languages

    def predict(batches: Batches) -> Batches:
        for batch in slice_text_batches(
            batches, 16 * SLICE_BYTES // max(len(names), 16)
        ):
            readable = batch["readable"].to_numpy(zero_copy_only=False)
            shares = np.zeros((batch.num_rows, len(names)))
            scores = np.zeros(batch.num_rows)
            if readable.any():
                word_likelihoods = _WordLikelihoods.of(
                    batch["text"].filter(readable), broadcast_log_probs.value
                )
                mixtures = _select_mixtures(word_likelihoods, penalty)
                shares[readable], scores[readable] = mixtures.T, _compute_confidence(
                    word_likelihoods, mixtures
                )
            order = np.argsort(-shares, axis=1, kind="stable")
            shares = np.take_along_axis(shares, order, axis=1)
            fields = [
                pa.array(names, pa.string()).take(order[shares > 0]),
                shares[shares > 0],
            ]
            languages = to_list_array(
                pa.StructArray.from_arrays(fields, ["lang", "share"]),
                (shares > 0).sum(1),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "languages": languages}
            )

    texts = select_texts(documents).withColumn(
        "readable", col("text").rlike(_LETTER_PATTERN) & bool(names)
    )
    predictions = texts.mapInArrow(
        predict,
        "doc_id long, score double, languages array<struct<lang: string, share: double>>",
    )
    top_language = coalesce(get("languages", 0)["lang"], lit(UNDETERMINED))
    return predictions.select(
        "doc_id", top_language.alias("lang_pred"), "score", "languages"
    )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Word counts and per-language likelihoods, where text `t` has `sizes[t]` distinct words."""

    sizes: np.ndarray
    times: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, log_probabilities: np.ndarray) -> _WordLikelihoods:
        bags = SubwordBags.of(texts, GRAM_LENGTHS, BUCKETS)
        # N-grams of different lengths cover the same characters, so average over the lengths.
        log_likelihoods = segment_sums(
            log_probabilities.take(bags.grams, axis=1), bags.gram_sizes
        ) / len(GRAM_LENGTHS)
        relative = np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)), MIN_LIKELIHOOD
        )
        return cls(bags.sizes, bags.times, relative.take(bags.words, axis=1))

    def narrowed(
        self, text_mask: np.ndarray, languages: np.ndarray
    ) -> _WordLikelihoods:
        """Filter texts by `text_mask`, restricting each to its own column of `languages`."""
        sizes = self.sizes[text_mask]
        words = np.flatnonzero(np.repeat(text_mask, self.sizes))
        rows = np.repeat(languages[:, text_mask], sizes, axis=1)
        return _WordLikelihoods(sizes, self.times[words], self.likelihoods[rows, words])

    def alone(self) -> np.ndarray:
        """Return each text's monolingual log likelihood for every language."""
        return segment_sums(
            (self.times * np.log(self.likelihoods)).astype(float), self.sizes
        )

    def maximize(self) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return each text's language proportions and log likelihood."""
        shares = np.ones((len(self.likelihoods), len(self.sizes)), np.float32)
        for _ in range(EM_STEPS):
            joint = np.repeat(shares, self.sizes, axis=1) * self.likelihoods
            joint *= self.times / joint.sum(axis=0)
            shares = segment_sums(joint, self.sizes)
            shares /= shares.sum(axis=0)
            shares[shares < 1e-12] = 0
        marginal = (np.repeat(shares, self.sizes, axis=1) * self.likelihoods).sum(
            axis=0
        )
        return shares, segment_sums(
            (self.times * np.log(marginal)).astype(float), self.sizes
        )


def _select_mixtures(word_likelihoods: _WordLikelihoods, penalty: float) -> np.ndarray:
    """Greedily select languages by penalized likelihood and return (language, text) proportions."""
    ranking = np.argsort(-word_likelihoods.maximize()[0], axis=0, kind="stable")
    columns = np.arange(len(word_likelihoods.sizes))
    min_gain = penalty * np.log1p(
        segment_sums(word_likelihoods.times, word_likelihoods.sizes)
    )
    mixtures = np.zeros(ranking.shape)
    mixtures[ranking[0], columns] = 1
    best = word_likelihoods.alone()[ranking[0], columns]
    active = np.ones(len(columns), bool)
    for n_languages in range(2, len(ranking) + 1):
        shares, log_likelihoods = word_likelihoods.narrowed(
            active, ranking[:n_languages]
        ).maximize()
        improved = log_likelihoods - best[active] > min_gain[active]
        active[active] = improved
        if not active.any():
            break
        best[active] = log_likelihoods[improved]
        mixtures[ranking[:n_languages, active], columns[active]] = shares[:, improved]
    return mixtures


def _compute_confidence(
    word_likelihoods: _WordLikelihoods, mixtures: np.ndarray
) -> np.ndarray:
    monolingual = word_likelihoods.alone()
    top = np.take_along_axis(monolingual, mixtures.argmax(axis=0)[None], axis=0)
    excluded_log_odds = np.logaddexp.reduce(
        np.where(mixtures == 0, monolingual - top, -np.inf), axis=0
    )
    return mixtures.max(axis=0) * np.exp(-np.logaddexp(0, excluded_log_odds))
