"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window, followed by max pooling and a softmax layer (Kim,
"Convolutional Neural Networks for Sentence Classification", EMNLP 2014). The input is one-hot, so each filter tap is a
lookup table of 256 weights and convolution reduces to summing table lookups.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.values import column
from tiercast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tiercast.llm.frames import WorkerBroadcast, text_or_empty, with_text_metrics
from tiercast.llm.samples import draw_labelled_sample
from tiercast.llm.texts import TextBytes
from tiercast.storage.versions import VersionStore

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``taps`` has shape (tap, byte, filter) and is zero beyond a filter's width. ``weights`` has shape (filter, language).
    """

    languages: list[str]
    window: int
    taps: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, averaged over the text's windows weighted by byte length.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken by language name. Duplicate rows are kept, and existing columns of the same names are replaced.
        """
        broadcast_model = WorkerBroadcast(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        return with_text_metrics(
            docs, text, lambda texts: broadcast_model.value.classify(texts), schema
        )

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED_LANGUAGE, len(texts)), np.zeros(len(texts))
        lowercased = TextBytes.of(pc.utf8_lower(texts))
        sizes = np.diff(lowercased.offsets)
        n_windows = -(-sizes // self.window)
        window_rows = offsets_to_row_indices(lengths_to_offsets(n_windows))
        starts = lowercased.offsets[window_rows] + self.window * concat_ranges(
            0, n_windows
        )
        lengths = np.minimum(lowercased.offsets[window_rows + 1] - starts, self.window)

        all_windows = _sliding_byte_windows(lowercased, self.window)
        weighted_probs = np.zeros((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            pooled = self._pool(
                _mask_windows(all_windows[starts[batch]], lengths[batch])
            )
            weighted_probs[batch] = (
                _softmax(pooled.astype(float) @ self.weights + self.biases)
                * lengths[batch, None]
            )

        probs = (
            row_sums(weighted_probs, lengths_to_offsets(n_windows))
            / np.maximum(sizes, 1)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(predictions),
            np.minimum(probs.max(axis=1), 1) * has_letter,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        layers = [layer.tolist() for layer in (self.taps, self.weights, self.biases)]
        VersionStore(spark, path).publish(
            lambda _: {
                "languages": self.languages,
                "window": self.window,
                "layers": layers,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        manifest = VersionStore(spark, path).current("language model").manifest
        return cls(
            manifest["languages"],
            manifest["window"],
            *(np.array(layer, np.float32) for layer in manifest["layers"]),
        )

    @cached_property
    def _tap_pairs(self) -> np.ndarray:
        """Precomputed sums of adjacent taps for every byte pair, which halve the number of lookups."""
        return (self.taps[0::2, :, None] + self.taps[1::2, None, :]).reshape(
            len(self.taps) // 2, 2**16, -1
        )

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Return each filter's max-pooled ReLU activation for each window."""
        by_position = np.pad(windows.T, ((0, len(self.taps)), (0, 0))).astype(
            np.intp, order="C"
        )
        byte_pairs = by_position[:-1] << 8 | by_position[1:]
        pooled = np.zeros((len(windows), self.taps.shape[2]), np.float32)
        for position in range(self.window):
            activations = self._tap_pairs[0].take(byte_pairs[position], axis=0)
            for pair in range(1, len(self._tap_pairs)):
                activations += self._tap_pairs[pair].take(
                    byte_pairs[position + 2 * pair], axis=0
                )
            np.maximum(pooled, activations, out=pooled)
        return pooled


@dataclass(frozen=True)
class ByteConvNet:
    """Trains a ``LanguageModel`` with Adam on random windows from a language-balanced sample.

    The sample is limited to ``max_rows`` texts and ``max_bytes`` bytes.
    """

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    window: int = 96
    steps: int = 800
    batch_size: int = 128
    learning_rate: float = 0.02
    max_rows: int = 20_000
    max_bytes: int = 16 * 2**20
    seed: int = 42

    def fit(
        self, labelled_df: DataFrame, label: str = "lang", text: str = "text"
    ) -> LanguageModel:
        """Train on the rows that have a label and contain at least one letter. Duplicate texts count once."""
        examples = labelled_df.select(
            column(label).cast("string").alias("label"),
            text_or_empty(text).alias("text"),
        )
        sample = draw_labelled_sample(
            examples.filter(examples.text.rlike(LETTER_PATTERN)),
            self.max_rows,
            self.max_bytes,
            self.seed,
        )
        languages, labels = np.unique(
            np.array(sample.labels, object), return_inverse=True
        )

        rng = np.random.default_rng(self.seed)
        widths = np.repeat(self.widths, self.filters_per_width)
        tap_mask = np.arange(widths.max() + widths.max() % 2)[:, None, None] < widths
        taps = rng.normal(0, 0.1, (len(tap_mask), 256, len(widths))) * tap_mask
        # Byte 0 pads short windows and must not contribute to activations.
        taps[:, 0] = 0
        layers = [
            taps,
            rng.normal(0, 0.1, (len(widths), len(languages))),
            np.zeros(len(languages)),
        ]
        layers = [layer.astype(np.float32) for layer in layers]
        if len(languages) > 1:
            self._train(layers, TextBytes.of(pc.utf8_lower(sample.texts)), labels, rng)
        return LanguageModel(languages.tolist(), self.window, *layers)

    def _train(
        self,
        layers: list[np.ndarray],
        texts: TextBytes,
        labels: np.ndarray,
        rng: np.random.Generator,
    ):
        all_windows = _sliding_byte_windows(texts, self.window)
        sizes = np.diff(texts.offsets)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (self.steps, self.batch_size),
            p=sample_weights / sample_weights.sum(),
        )
        trainable_mask = layers[0] != 0
        moments = [np.zeros((2, *layer.shape), np.float32) for layer in layers]
        for step, rows in enumerate(batches, start=1):
            # Truncate about half of the windows to mimic short texts and trailing windows at inference time.
            lengths = np.minimum(
                rng.integers(4, 2 * self.window, len(rows)),
                np.minimum(sizes[rows], self.window),
            )
            starts = texts.offsets[rows] + rng.integers(0, sizes[rows] - lengths + 1)
            gradients = loss_gradients(
                *layers, _mask_windows(all_windows[starts], lengths), labels[rows]
            )
            gradients[0] *= trainable_mask
            step_size = (
                self.learning_rate
                * min(1, 2 - 2 * step / self.steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, (first_moment, second_moment) in zip(
                layers, gradients, moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def loss_gradients(
    taps: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to ``taps``, ``weights`` and ``biases``.

    Max pooling backpropagates only through each filter's argmax position.
    """
    n_windows, length = windows.shape
    padded = np.pad(windows, ((0, 0), (0, len(taps))))
    activations = sum(
        table.take(padded[:, tap : tap + length], axis=0)
        for tap, table in enumerate(taps)
    )
    max_positions = activations.argmax(axis=1)
    pooled = np.maximum(activations.max(axis=1), 0)
    grad_logits = _softmax(pooled @ weights + biases)
    grad_logits[np.arange(n_windows), labels] -= 1
    grad_logits /= n_windows
    grad_activations = (grad_logits @ weights.T) * (pooled > 0)
    grad_taps = np.zeros_like(taps)
    for tap, table in enumerate(grad_taps):
        np.add.at(
            table,
            (
                np.take_along_axis(padded, max_positions + tap, axis=1),
                np.arange(taps.shape[2]),
            ),
            grad_activations,
        )
    return [grad_taps, pooled.T @ grad_logits, grad_logits.sum(axis=0)]


def _sliding_byte_windows(texts: TextBytes, length: int) -> np.ndarray:
    return sliding_window_view(np.pad(texts.data, (0, length)), length)


def _mask_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(windows.shape[1]) < lengths[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
