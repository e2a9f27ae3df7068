"""A convolutional text classifier in numpy (Kim, 2014): hashed embeddings, several filter widths, max pooling.

Each word vector combines the embeddings of the word's hash and its stem hashes, so the model generalizes to unseen
inflections. Max pooling gives a few words the same weight in a long text as in a short one. Each filter also
outputs an activation rate, which distinguishes an isolated ambiguous word from sustained abuse.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dealmill.llm.arrays import sizes_to_offsets, byte_slices, concat_ranges, mix64

FILTER_WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
STEM_BYTES = (4, 6)
# Filter activation threshold, and the number of words that activation rates are normalized to.
FIRING_LEVEL, RATE_WORDS = 0.5, 100
SLICE_BYTES = 1 << 19
WINDOWS_AT_ONCE = 1 << 16
MAX_EMBEDDINGS = 1 << 17
BATCH_TEXTS = 32
EPOCHS, MIN_STEPS = 3, 400
LEARNING_RATE, EMBEDDING_RATE = 0.01, 0.2
MAX_EMBEDDING_GRADIENT = 0.05
# Prior probability that a word is a positive-class marker, and a marker's relative rate in negative texts.
MARKER_PRIOR, MARKER_LEAK = 0.01, 0.2
MARKERS_PER_TEXT, CREDIT_PASSES = 24, 6
# A word's term frequency weight saturates at one occurrence per this many words.
PROMINENT_WORDS = 200
# A stem's weight grows with its number of distinct word forms in a text, up to this cap.
TELLING_FORMS = 9
# Initial embedding value for a marker with posterior 1, which nearly saturates its word vector.
EVIDENCE_SCALE = 1.5
# Words are runs of ASCII alphanumerics and non-ASCII characters, excluding the symbols below.
IN_WORD = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte and length for U+0080 to U+00BF and U+2000 to U+2FFF, which include spaces, quotes and dashes.
SYMBOL_LEADS = {0xC2: 2, 0xE2: 3}


def _read_packed_bytes(
    content: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pack ``counts`` bytes (at most 8) from each position into an integer. ``content`` must end in 8 padding bytes."""
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    return uint64_view[positions] << (64 - 8 * np.minimum(counts, 8)).astype(np.uint64)


def hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize UTF-8 texts into ragged arrays with one row per word: 32-bit hashes of the lowercased word and stems."""
    for content, offsets in byte_slices(
        pc.utf8_lower(texts.cast(pa.large_string())), SLICE_BYTES
    ):
        in_word = np.r_[False, IN_WORD[content], False]
        for lead_byte, length in SYMBOL_LEADS.items():
            in_word[
                np.flatnonzero(content == lead_byte)[:, None] + np.arange(1, length + 1)
            ] = False
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts, ends = np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
            is_boundary & in_word[:-1]
        )
        padded = np.r_[content, np.zeros(8, np.uint8)]
        num_chunks = (ends - starts + 7) // 8
        chunk_offsets = 8 * concat_ranges(np.zeros_like(num_chunks), num_chunks)
        positions = np.repeat(starts, num_chunks) + chunk_offsets
        chunk_hashes = mix64(
            _read_packed_bytes(
                padded, positions, np.repeat(ends, num_chunks) - positions
            )
            + chunk_offsets.astype(np.uint64)
        )
        prefix_sums = np.r_[np.uint64(0), np.cumsum(chunk_hashes)][
            sizes_to_offsets(num_chunks)
        ]
        stems = [
            mix64(~_read_packed_bytes(padded, starts, np.minimum(ends - starts, size)))
            + size
            for size in STEM_BYTES
        ]
        yield np.column_stack([np.diff(prefix_sums), *stems]).astype(
            np.uint32
        ), np.searchsorted(starts, offsets)


def _pad_sequences(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with out-of-vocabulary tokens so that no window spans two texts and empty texts still have a window."""
    pad_width = max(FILTER_WIDTHS) - 1
    padded = np.insert(rows, np.repeat(offsets, pad_width), -1, axis=0)
    return padded, offsets + pad_width * np.arange(len(offsets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


def _pool(activations: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation and the summed excess over ``FIRING_LEVEL`` for each text and filter."""
    excess = np.maximum(activations - FIRING_LEVEL, 0)
    return (
        np.maximum.reduceat(activations, starts, axis=1).T,
        np.add.reduceat(excess, starts, axis=1).T,
    )


def _rate_scale(offsets: np.ndarray) -> np.ndarray:
    """Return factors that scale sums to rates per ``RATE_WORDS``, smoothed so one word cannot dominate a short text."""
    return RATE_WORDS / (np.diff(offsets)[:, None] + RATE_WORDS)


@dataclass
class TextCnn:
    """Model weights. ``embeddings`` has a row per entry in ``hashes``, plus a final zero row for unknown hashes.

    ``filters[k, d, f]`` is filter f's weight for dimension d at window position k, and is zero beyond f's width.
    ``output`` holds the weights for the max-pooled features, followed by those for the activation rates.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        return (
            self.hashes.get_indexer(words.ravel()).astype(np.int32).reshape(words.shape)
        )

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh(
            sum(
                self.embeddings.take(indices, axis=0)
                for indices in np.moveaxis(rows, -1, 0)
            )
        )

    def convolve(self, rows: np.ndarray) -> np.ndarray:
        """Return the activations for every complete window in ``rows``, with one row per filter."""
        vectors = self.embed(rows)
        num_windows = len(rows) - len(self.filters) + 1
        windows = np.concatenate(
            [
                vectors[shift : shift + num_windows]
                for shift in range(len(self.filters))
            ],
            axis=1,
        )
        return self.filters.reshape(windows.shape[1], -1).T @ windows.T

    def decide(
        self, max_pooled: np.ndarray, sum_pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's features and probability from its pooled activations."""
        features = np.hstack(
            [
                np.maximum(max_pooled + self.filter_bias, 0),
                np.tanh(sum_pooled * _rate_scale(offsets)),
            ]
        )
        return features, _sigmoid(
            (features * self.output).sum(axis=1) + self.output_bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Predict a probability for each full UTF-8 text. Long texts are convolved in overlapping chunks."""
        scores = [np.zeros(0)]
        for words, offsets in hash_words(texts):
            rows, offsets = _pad_sequences(self.rows_of(words), offsets)
            max_pooled = np.full(
                (len(offsets) - 1, len(self.filter_bias)), -np.inf, self.filters.dtype
            )
            sum_pooled = np.zeros(max_pooled.shape)
            for start in range(0, offsets[-1], WINDOWS_AT_ONCE):
                activations = self.convolve(
                    rows[start : start + WINDOWS_AT_ONCE + len(self.filters) - 1]
                )
                first_text = np.searchsorted(offsets, start, "right") - 1
                end_text = np.searchsorted(offsets, start + activations.shape[1])
                chunk_max, chunk_sum = _pool(
                    activations, np.maximum(offsets[first_text:end_text] - start, 0)
                )
                max_pooled[first_text:end_text] = np.maximum(
                    max_pooled[first_text:end_text], chunk_max
                )
                sum_pooled[first_text:end_text] += chunk_sum
            scores.append(self.decide(max_pooled, sum_pooled, offsets)[1])
        return np.concatenate(scores)

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], tuple]:
        """Return mean log loss gradients for the four dense weights, and sparse (rows, values) for the embeddings."""
        rows, offsets = _pad_sequences(rows, offsets)
        activations = self.convolve(rows)
        features, scores = self.decide(*_pool(activations, offsets[:-1]), offsets)
        d_logits = (scores - labels) / len(labels)
        (maxima, rates), (d_max, d_rate) = np.hsplit(features, 2), np.hsplit(
            d_logits[:, None] * self.output, 2
        )
        d_max = d_max * (maxima > 0)
        d_sum = d_rate * (1 - rates**2) * _rate_scale(offsets)

        # Gradients are sparse: only argmax windows and those above the activation threshold receive one.
        argmax = np.array(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        active = np.union1d(
            argmax, np.flatnonzero(activations.max(axis=0) > FIRING_LEVEL)
        )
        d_conv = d_sum[np.searchsorted(offsets, active, "right") - 1] * (
            activations[:, active].T > FIRING_LEVEL
        )
        d_conv[np.searchsorted(active, argmax), np.arange(len(activations))] += d_max
        d_conv = d_conv.astype(activations.dtype)
        window_rows = rows[active[:, None] + np.arange(len(self.filters))]
        vectors = self.embed(window_rows)
        d_filters = np.tensordot(vectors, d_conv, (0, 0)) * _filter_width_mask()
        d_words = np.tensordot(d_conv, self.filters, (1, 2)) * (1 - vectors**2)
        dense_grads = [
            d_filters,
            d_max.sum(axis=0),
            d_logits @ features,
            d_logits.sum(keepdims=True),
        ]
        return dense_grads, (
            window_rows.ravel(),
            np.repeat(d_words.reshape(-1, DIMENSIONS), rows.shape[1], axis=0),
        )


def _filter_width_mask() -> np.ndarray:
    return np.arange(max(FILTER_WIDTHS))[:, None, None] < np.repeat(
        FILTER_WIDTHS, FILTERS
    )


def _repeated_hashes(texts: list[np.ndarray]) -> np.ndarray:
    """Return the sorted hashes that occur in more than one text. Sorts one column at a time to limit memory use."""
    repeated = []
    for column in range(texts[0].shape[1]):
        hashes = np.concatenate([pd.unique(words[:, column]) for words in texts])
        hashes.sort()
        repeated.append(pd.unique(hashes[1:][hashes[1:] == hashes[:-1]]))
    return np.unique(np.concatenate(repeated))


def _term_salience(
    words: np.ndarray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` index and salience of each known hash in a text. A frequent word has salience 1.

    Several inflections of a stem are stronger evidence than one repeated word but weaker than separate texts, so
    their count is square-rooted. This lets a language with only two or three positive texts have markers.
    """
    hashes, counts = np.unique(words, return_counts=True)
    form_counts = np.unique(
        words[np.unique(words[:, 0], return_index=True)[1]], return_counts=True
    )[1]
    indices = vocabulary.get_indexer(hashes).astype(np.int32)
    frequency = np.minimum(counts * PROMINENT_WORDS / max(len(words), 1), 1)
    salience = (frequency * np.sqrt(np.minimum(form_counts, TELLING_FORMS))).astype(
        np.float32
    )
    return indices[indices >= 0], salience[indices >= 0]


def _marker_posteriors(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the hashes to embed, each with its posterior probability of being a positive-class marker.

    Texts containing a marker are nearly all positive; those containing any other word are positive at the base rate.
    Each text is weighted by the word's salience, since long texts contain many words by chance, and the low prior
    prevents rare words from being misclassified as markers. Credit is also shared among the words of a positive
    text, so that a heavily duplicated text does not turn all its rare words into markers.
    """
    hashes = _repeated_hashes(texts)
    vocabulary = pd.Index(hashes)
    class_counts = np.zeros((2, len(hashes)))
    positives = []
    for words, label in zip(texts, labels):
        indices, salience = _term_salience(words, vocabulary)
        class_counts[label, indices] += salience
        if label:
            positives.append((indices, salience))
    credit = class_counts[1]
    base_rate = (class_counts[1].sum() + 1) / (class_counts.sum() + 2)
    base_logits = np.log(MARKER_PRIOR) + class_counts[0] * np.log(MARKER_LEAK)
    for _ in range(CREDIT_PASSES):
        posteriors = _sigmoid(
            base_logits
            + credit * np.log((1 - MARKER_LEAK * (1 - base_rate)) / base_rate)
        )
        weights = posteriors * credit
        credit = np.zeros(len(hashes))
        for indices, salience in positives:
            shares = (
                MARKERS_PER_TEXT
                * weights[indices]
                / (weights[indices] @ salience + MARKER_PRIOR)
            )
            credit[indices] += salience * np.minimum(shares, 1)
    top_indices = np.lexsort((-class_counts.sum(axis=0), -posteriors.round(2)))[
        :MAX_EMBEDDINGS
    ]
    return hashes[top_indices], posteriors[top_indices]


def _init_model(
    hashes: np.ndarray, posteriors: np.ndarray, logit: float, rng: np.random.Generator
) -> TextCnn:
    """Initialize small random weights, with marker posteriors in one embedding dimension that the filters upweight.

    Max pooling backpropagates only through the argmax window, so with purely random initialization it rarely finds
    the few predictive words in a long text (see Li et al., 2017, on initializing filters with naive Bayes weights).
    """
    num_filters = FILTERS * len(FILTER_WIDTHS)
    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, DIMENSIONS))
    embeddings[:-1, 0], embeddings[-1] = EVIDENCE_SCALE * posteriors, 0
    filters = rng.normal(0, 0.1, (max(FILTER_WIDTHS), DIMENSIONS, num_filters))
    filters[:, 0] += 1
    output = np.full(2 * num_filters, 1 / num_filters)
    weights = (
        embeddings,
        filters * _filter_width_mask(),
        np.zeros(num_filters),
        output,
        np.array([logit]),
    )
    return TextCnn(pd.Index(hashes), *(values.astype(np.float32) for values in weights))


def _clip_embedding_gradients(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique embedding rows and their summed gradients, clipped to norm ``MAX_EMBEDDING_GRADIENT``.

    Once a common word such as "of" activates a filter, it receives gradients from thousands of windows. A single
    unclipped step along their sum can stop the model from responding to that word's entire language.
    """
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    np.add.at(
        sums := np.zeros((len(unique_rows), DIMENSIONS), values.dtype), inverse, values
    )
    return unique_rows, sums / np.maximum(
        np.linalg.norm(sums, axis=1, keepdims=True) / MAX_EMBEDDING_GRADIENT, 1
    )


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int) -> TextCnn:
    """Train a model on texts hashed by ``hash_words`` and their binary labels.

    Dense weights use Adam; embeddings use clipped SGD, which keeps updates to rare words small. Unless both
    classes are present, training is skipped and every text scores 0, or 1 if all labels are 1.
    """
    rng = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        return _init_model(
            np.zeros(0, np.uint32), np.zeros(0), 40.0 if labels.any() else -40.0, rng
        )
    model = _init_model(
        *_marker_posteriors(texts, labels),
        np.log(labels.mean() / (1 - labels.mean())),
        rng,
    )
    dense_weights = [model.filters, model.filter_bias, model.output, model.output_bias]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_weights] for _ in range(2)
    )
    num_steps = max(MIN_STEPS, EPOCHS * len(texts) // BATCH_TEXTS)
    for step in range(1, num_steps + 1):
        indices = rng.choice(len(texts), min(BATCH_TEXTS, len(texts)), replace=False)
        batch = [texts[i] for i in indices]
        dense_grads, sparse_grads = model.gradients(
            model.rows_of(np.concatenate(batch)),
            sizes_to_offsets([len(text) for text in batch]),
            labels[indices],
        )
        lr_scale = min(1.0, 2 * (1 - step / (num_steps + 1)))
        for weights, grad, m, v in zip(
            dense_weights, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            weights -= (
                lr_scale
                * LEARNING_RATE
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
        embedding_rows, embedding_grads = _clip_embedding_gradients(*sparse_grads)
        model.embeddings[embedding_rows] -= lr_scale * EMBEDDING_RATE * embedding_grads
        model.embeddings[-1] = 0
    return model
