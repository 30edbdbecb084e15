"""Toxicity classifier: logistic regression over hashed unigrams, bigrams and skip-grams, trained with FTRL-Proximal.

Follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). L1 regularisation leaves most
weights at exactly zero, so the model is sparse and cheap to broadcast. Weights are non-negative: a phrase can raise
the toxicity score, but adding harmless phrases cannot contribute negative evidence.

Toxic examples are usually scarce. To compensate, each word also emits prefix stems so that its inflected forms share
features, and features are scaled by their toxic-to-clean log-count ratio, which penalises spuriously correlated words
more heavily (Wang and Manning, "Baselines and Bigrams", ACL 2012).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.functions.values import column
from tiercast.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    mix64,
    offsets_to_row_indices,
    run_offsets,
)
from tiercast.llm.frames import WorkerBroadcast, text_or_empty, with_text_metrics
from tiercast.llm.samples import LabelledSample, draw_labelled_sample
from tiercast.llm.texts import (
    TextBytes,
    slice_by_bytes,
    load_uint64_windows,
    keep_first_bytes,
    is_alphanumeric,
)
from tiercast.operators.columns import unique_column_name
from tiercast.storage.versions import VersionStore

THRESHOLD = 0.3
# Token distances for word-pair features: 1 gives bigrams, larger values give skip-grams.
PAIR_DISTANCES = (1, 2)
# Pairs are far more numerous and sparser than unigrams, so they are down-weighted to make the L1 threshold stricter.
PAIR_FEATURE_VALUE = 0.25
# Prefix lengths in bytes (at most 8) used as stems. Prefix stemming needs no language-specific rules.
STEM_BYTES = (4, 5, 6, 7, 8)
# Additive smoothing: pseudo-count of documents per feature, split between the classes in proportion to word count.
PRIOR_TEXTS = 4


@dataclass(frozen=True)
class Features:
    """Hashed feature occurrences for a batch of texts. The lowest hash bit is set for word-pair features."""

    hashes: np.ndarray
    rows: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        lowercased = TextBytes.of(pc.utf8_lower(texts))
        words = lowercased.words(is_alphanumeric(lowercased.data))
        word_hashes = lowercased.hash_words(words)
        word_rows = offsets_to_row_indices(words.offsets)
        hashes = [word_hashes & ~np.uint64(1)]
        row_indices = [word_rows]
        prefixes = load_uint64_windows(lowercased.data)[words.starts]
        lengths = words.ends - words.starts
        for stem_length in STEM_BYTES:
            long_enough = np.flatnonzero(lengths >= stem_length)
            hashes.append(
                mix64(keep_first_bytes(prefixes[long_enough], stem_length)) << 1
            )
            row_indices.append(word_rows[long_enough])
        for distance in PAIR_DISTANCES:
            same_text = word_rows[:-distance] == word_rows[distance:]
            pair_hashes = mix64(
                word_hashes[:-distance] * GOLDEN_GAMMA
                + word_hashes[distance:]
                + np.uint64(distance)
            )
            hashes.append(pair_hashes[same_text] | np.uint64(1))
            row_indices.append(word_rows[distance:][same_text])
        return cls(
            np.concatenate(hashes), np.concatenate(row_indices), np.diff(words.offsets)
        )

    def values(
        self, vocabulary: HashIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return in-vocabulary features as a sparse matrix in COO format (row, feature, value), sorted by row.

        Each value is the term frequency per 100 words, smoothed for short texts. Counts are capped at one repeat per
        300 words so that common words do not outweigh rare ones.
        """
        matched, feature_ids = vocabulary.matches(self.hashes)
        is_pair = (self.hashes[matched] & np.uint64(1)).view(np.int64)
        keys = np.sort(
            self.rows[matched] << 32 | feature_ids.astype(np.int64) << 1 | is_pair
        )
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        counts = np.diff(offsets)
        n_words = self.n_words[keys >> 32]
        rates = np.minimum(counts, 1 + n_words / 300) * 100 / (n_words + 50)
        return (
            keys >> 32,
            (keys.astype(np.uint32) >> 1).view(np.int32),
            np.where(keys & 1, PAIR_FEATURE_VALUE, 1) * rates,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the hashes and weights of the non-zero features, plus the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        text_col: str = "text",
        output_col: str | None = None,
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), or a struct ``output_col`` of both.

        Texts are scored without truncation and without a shuffle. Null or empty texts get the intercept-only score.
        Duplicate rows are preserved, and existing columns with the same names are overwritten.
        """
        broadcast = WorkerBroadcast(
            docs.sparkSession, (HashIndex(self.hashes), self.weights, self.intercept)
        )

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            vocabulary, weights, intercept = broadcast.value
            row_indices, feature_ids, values = Features.of(texts).values(vocabulary)
            scores = _sigmoid(
                intercept
                + np.bincount(row_indices, weights[feature_ids] * values, len(texts))
            )
            return scores, (scores >= threshold).astype(np.int32)

        return with_text_metrics(
            docs, text_col, score_batch, "score double, predicted int", into=output_col
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with the input schema unchanged."""
        temp_col = unique_column_name(docs, "_toxicity")
        return (
            self.score(docs, threshold, text_col, temp_col)
            .filter(col(temp_col).predicted == 0)
            .drop(temp_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        manifest = {
            "hashes": self.hashes.tolist(),
            "weights": self.weights.tolist(),
            "intercept": self.intercept,
        }
        VersionStore(spark, path).publish(lambda _: manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        manifest = VersionStore(spark, path).current("toxicity model").manifest
        return cls(
            np.array(manifest["hashes"], np.uint64),
            np.array(manifest["weights"]),
            manifest["intercept"],
        )


@dataclass(frozen=True)
class FtrlClassifier:
    """FTRL-Proximal trainer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    FTRL is a sequential online algorithm, so it trains on a sample of at most ``max_rows`` labelled rows and
    ``max_bytes`` of text, split evenly between the classes. The sample is independent of the input partitioning.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.01
    epochs: int = 6
    max_rows: int = 20_000
    max_bytes: int = 32 * 2**20
    seed: int = 42

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels``, which may be the same DataFrame as ``docs``.

        Texts are deduplicated. Null keys and other label values are ignored. If there are no toxic examples, the
        model scores every text close to 0.
        """
        text_df = docs.select(
            column(key_col).alias("key"), text_or_empty(text_col).alias("text")
        )
        label_df = labels.select(
            column(key_col).alias("key"),
            column(label_col).try_cast("int").alias("label"),
        )
        sample = draw_labelled_sample(
            text_df,
            self.max_rows,
            self.max_bytes,
            self.seed,
            label_df.filter("label IN (0, 1)"),
        )
        return self.fit_sample(sample)

    def fit_sample(self, sample: LabelledSample) -> ToxicityModel:
        labels = np.array(sample.labels, float)
        if not labels.any():
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)

        hashes, log_ratios = _select_toxic_features(
            sample.texts.filter(labels == 1), sample.texts.filter(labels == 0)
        )
        vocabulary, vectors = HashIndex(hashes), []
        for texts in slice_by_bytes([sample.texts]):
            row_indices, feature_ids, values = Features.of(texts).values(vocabulary)
            splits = np.searchsorted(row_indices, np.arange(1, len(texts)))
            scaled = values * log_ratios[feature_ids]
            vectors += zip(
                np.split(feature_ids, splits),
                np.split(scaled.astype(np.float32), splits),
                strict=True,
            )

        weights = self._descend(vectors, labels, len(hashes))
        # The classes were sampled at different rates, so correct the intercept to match the full table's class prior.
        intercept = weights[-1] + np.log(sample.rates.get(0, 1.0) / sample.rates[1])
        nonzero = np.flatnonzero(weights[:-1])
        return ToxicityModel(
            hashes[nonzero], weights[nonzero] * log_ratios[nonzero], float(intercept)
        )

    def _descend(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        n_features: int,
    ) -> np.ndarray:
        """Run FTRL for all epochs and return the weights, with the intercept as the last element."""
        z = np.zeros(n_features + 1)
        sqrt_n = np.zeros(n_features + 1)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                feature_ids, values = examples[i]
                feature_ids = np.append(feature_ids, n_features)
                values = np.append(values, 1.0)
                old_sqrt_n = sqrt_n[feature_ids]
                weights = self._weights(z[feature_ids], old_sqrt_n)
                gradient = (_sigmoid(weights @ values) - labels[i]) * values
                sqrt_n[feature_ids] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[feature_ids] += (
                    gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal update from the FTRL accumulators ``z`` and ``sqrt(n)`` of McMahan et al.

        The last coordinate is the intercept, which is exempt from the L1 penalty.
        """
        thresholded = np.maximum(-z - self.l1, 0)
        thresholded[-1] = -z[-1]
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)


def _select_toxic_features(
    toxic_texts: pa.Array, clean_texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-count ratios of the features that are more frequent in toxic than in clean texts."""
    hashes = _select_frequent_features(toxic_texts)
    vocabulary = HashIndex(hashes)
    doc_freqs = np.zeros((2, len(hashes)))
    n_words = np.ones((2, 1))
    for label, texts in enumerate([clean_texts, toxic_texts]):
        for features in map(Features.of, slice_by_bytes([texts])):
            doc_freqs[label] += np.bincount(
                features.values(vocabulary)[1], minlength=len(hashes)
            )
            n_words[label] += features.n_words.sum()
    clean_log_freq, toxic_log_freq = np.log(
        doc_freqs * n_words.sum() / n_words + PRIOR_TEXTS
    )
    is_toxic_feature = toxic_log_freq > clean_log_freq
    return hashes[is_toxic_feature], (toxic_log_freq - clean_log_freq)[is_toxic_feature]


def _select_frequent_features(texts: pa.Array, min_count: int = 2) -> np.ndarray:
    """Return the hashes of the features that occur at least ``min_count`` times."""
    batches = [Features.of(chunk).hashes for chunk in slice_by_bytes([texts])]
    frequent = []
    # Sort one of 16 hash buckets at a time to avoid holding a second full copy of the hashes in memory.
    for bucket in range(16):
        hashes = np.sort(
            np.concatenate([batch[batch >> 60 == bucket] for batch in batches])
        )
        offsets = run_offsets(hashes)
        frequent.append(hashes[offsets[:-1][np.diff(offsets) >= min_count]])
    return np.concatenate(frequent)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
