"""A text classifier that scores overlapping word windows and max-pools the window scores.

The recurrent network's input for each word is a learned word embedding concatenated with the sum
of its character n-gram embeddings, which also cover out-of-vocabulary words. Labels are per text,
so training backpropagates through each text's highest-scoring window.
"""

import io
import json
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelpace.llm.recurrent import Adam, Weights, init_weights, sigmoid, window_logits
from parcelpace.llm.segments import (
    Segments,
    sizes_to_offsets,
    split_normalized_words,
    concat_ranges,
    raw_bytes,
)

_WINDOWS_PER_BATCH = 512
_NGRAM_CHARS = 7
_NGRAM_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Only features overrepresented in positive texts by this log-likelihood ratio enter the noisy-OR.
_EVIDENCE_THRESHOLD = 6.0
# The probability that a text is positive regardless of its words.
_NOISY_OR_LEAK = 1e-3
_EM_ITERATIONS = 12
_NOISY_OR_SCALE = 4.0
_GUIDED_STEPS = 40
_LONG_TEXT_WORDS = 5_000
# Smoothing: count each word in this many extra negative texts, so rare words shrink toward zero.
_NEGATIVE_PSEUDOCOUNT = 4.0


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        window: Number of words per window.
        stride: Number of words between window starts; less than ``window``, so windows overlap.
        word_size: Word embedding dimension.
        gram_size: Character n-gram embedding dimension.
        hidden: Number of recurrent units per direction.
        min_texts: Minimum document frequency for a word and its n-grams to enter the vocabulary.
        steps: Number of gradient steps.
        batch_texts: Number of texts sampled per class in each step.
        learning_rate: Adam learning rate for the network weights.
        vector_rate: Learning rate for the embeddings. Plain SGD keeps rare words near zero.
    """

    window: int = 32
    stride: int = 24
    word_size: int = 8
    gram_size: int = 4
    hidden: int = 12
    min_texts: int = 2
    steps: int = 240
    batch_texts: int = 12
    learning_rate: float = 0.02
    vector_rate: float = 0.03
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("stride must be positive and less than window")


class _Spellings(NamedTuple):
    """Word and n-gram embedding indices for a set of distinct words."""

    rows: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Spellings":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        ngrams = self.grams[concat_ranges(self.offsets[indices], sizes)]
        return _Spellings(self.rows[indices], ngrams, sizes_to_offsets(sizes))

    def sums(self, ngram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(ngram_values[self.grams], self.offsets[:-1])


class _Windows(NamedTuple):
    """Word IDs and a mask (0 for padding) of shape (step, window), plus each window's text ID."""

    words: np.ndarray
    present: np.ndarray
    texts: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Windows":
        return _Windows(
            self.words[:, indices], self.present[:, indices], self.texts[indices]
        )

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        return embeddings.take(self.words, axis=0).transpose(0, 2, 1)


def _hash_ngrams(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return hashes of the n-grams ending at each character and word end, and per-word offsets."""
    data, _ = raw_bytes(pc.binary_join_element_wise(words, "", " "))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy() + 1
    char_positions = concat_ranges(np.zeros_like(sizes), sizes)
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(_NGRAM_CHARS):
        hashes += np.roll(code_points, shift) * (char_positions >= shift)
        hashes *= _NGRAM_HASH_FACTOR
    return pa.array(hashes), sizes_to_offsets(sizes)


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.intp)
    )


def _build_windows(
    word_ids: np.ndarray, offsets: np.ndarray, settings: NetworkSettings
) -> _Windows:
    """Build sliding windows over all words, shifting each text's last window back to its end."""
    sizes = np.diff(offsets)
    max_starts = np.maximum(sizes - settings.window, 0)
    counts = np.where(sizes > 0, -(-max_starts // settings.stride) + 1, 0)
    text_ids = np.repeat(np.arange(len(sizes)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * settings.stride,
        max_starts[text_ids],
    )
    positions = offsets[text_ids] + starts + np.arange(settings.window)[:, None]
    last = offsets[text_ids + 1] - 1
    return _Windows(
        word_ids[np.minimum(positions, last)],
        (positions <= last).astype(np.float32),
        text_ids,
    )


def _draw(
    class_indices: list[np.ndarray],
    text_lengths: np.ndarray,
    n_samples: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample ``n_samples`` texts per class; return the distinct IDs and their relative frequencies.

    Very long texts are downsampled rather than truncated, so they can't dominate training time.
    """
    weights = 1 / np.maximum(text_lengths, _LONG_TEXT_WORDS)
    samples = [
        rng.choice(ids, n_samples, p=weights[ids] / weights[ids].sum())
        for ids in class_indices
    ]
    text_ids, counts = np.unique(samples, return_counts=True)
    return text_ids, counts / counts.sum()


def _distinct_text_word_pairs(words: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text, word) pairs by sorting, which uses far less memory than hashing."""
    pairs = words.owners() << 32 | words.codes
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _fit_noisy_or(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    encoded_words: _Spellings,
    n_ngrams: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each word's and n-gram's probability of making a text positive (noisy-OR, by EM).

    The estimates initialize one embedding dimension. With zero initialization, the network would
    need many passes to find the few predictive words among the hundreds in each text.

    Args:
        text_ids, word_ids: Parallel arrays of distinct (text, word) pairs.
    """
    n_words = len(encoded_words.rows)
    sizes = np.diff(encoded_words.offsets)

    def sum_by_feature(word_values: np.ndarray) -> np.ndarray:
        ngram_values = np.bincount(
            encoded_words.grams, np.repeat(word_values, sizes), n_ngrams
        )
        return np.append(word_values, ngram_values)

    feature_counts = sum_by_feature(np.bincount(word_ids, minlength=n_words))
    base_rate = labels[text_ids].mean()
    text_ids, word_ids = text_ids[labels[text_ids]], word_ids[labels[text_ids]]
    pos_rate = sum_by_feature(np.bincount(word_ids, minlength=n_words)) / np.maximum(
        feature_counts, 1
    )
    pos_rate = pos_rate.clip(base_rate, 1 - _NOISY_OR_LEAK)
    kl_div = pos_rate * np.log(pos_rate / base_rate) + (1 - pos_rate) * np.log(
        (1 - pos_rate) / (1 - base_rate)
    )
    probs = (feature_counts * kl_div > _EVIDENCE_THRESHOLD) * (pos_rate - base_rate)
    for _ in range(_EM_ITERATIONS):
        word_terms, ngram_terms = np.split(np.log1p(-probs), [n_words])
        log_prob_negative = word_terms + encoded_words.sums(ngram_terms)
        prob_positive = (
            -np.expm1(np.bincount(text_ids, log_prob_negative[word_ids]))
            + _NOISY_OR_LEAK
        )
        inverse_prob_sums = sum_by_feature(
            np.bincount(word_ids, 1 / prob_positive[text_ids], n_words)
        )
        probs *= inverse_prob_sums / (feature_counts + _NEGATIVE_PSEUDOCOUNT)
    return probs[:n_words], probs[n_words:]


@dataclass(frozen=True)
class WindowModel:
    """A trained sliding-window text classifier.

    Attributes:
        words, grams: The vocabularies. Out-of-vocabulary entries share the last embedding.
        prior_logit: Added to every logit to correct for class-balanced sampling during training.
    """

    settings: NetworkSettings
    words: pa.Array
    grams: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights
    prior_logit: float

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        positive_prior: float,
        settings: NetworkSettings,
    ) -> "WindowModel":
        """Train on whole texts. If either class has no text containing words, every score is 0.

        Args:
            labels: One boolean label per text.
            positive_prior: Expected fraction of positive texts at inference time.
        """
        rng = np.random.default_rng(settings.seed)
        words = split_normalized_words(texts)
        pa.default_memory_pool().release_unused()
        text_ids, word_ids = _distinct_text_word_pairs(words)
        is_frequent = (
            np.bincount(word_ids, minlength=len(words.distinct)) >= settings.min_texts
        )
        vocabulary = words.distinct.filter(is_frequent)
        ngrams = _hash_ngrams(vocabulary)[0].unique()
        class_indices = [
            np.flatnonzero((labels == label) & (words.sizes() > 0)) for label in (0, 1)
        ]
        has_both_classes = all(map(len, class_indices))
        model = cls(
            settings,
            vocabulary,
            ngrams,
            np.zeros((len(vocabulary) + 1, settings.word_size), np.float32),
            np.zeros((settings.gram_size, len(ngrams) + 1), np.float32),
            init_weights(settings.word_size + settings.gram_size, settings.hidden, rng),
            (
                math.log(positive_prior / (1 - positive_prior))
                if has_both_classes
                else -math.inf
            ),
        )
        if not has_both_classes:
            return model
        encoded_words = model._spell(words.distinct)
        optimizer = Adam(model.weights, settings.learning_rate)
        pa.default_memory_pool().release_unused()
        word_probs, ngram_probs = _fit_noisy_or(
            text_ids, word_ids, labels, encoded_words, len(ngrams) + 1
        )
        model.word_vectors[:-1, 0] = _NOISY_OR_SCALE * word_probs[is_frequent]
        model.gram_vectors[0, :-1] = _NOISY_OR_SCALE * ngram_probs[:-1]
        for step in range(settings.steps):
            batch, sample_weights = _draw(
                class_indices, words.sizes(), settings.batch_texts, rng
            )
            sizes = words.sizes()[batch]
            batch_codes = pa.array(
                words.codes[concat_ranges(words.bounds[batch], sizes)]
            ).dictionary_encode()
            windows = _build_windows(
                batch_codes.indices.to_numpy(), sizes_to_offsets(sizes), settings
            )
            batch_words = encoded_words.take(batch_codes.dictionary.to_numpy())
            top_windows = model._worst_windows(
                batch_words, windows, guided=step < _GUIDED_STEPS
            )
            model._learn(
                batch_words, top_windows, labels[batch], sample_weights, optimizer
            )
        return model

    def to_bytes(self) -> bytes:
        """Serialize to a NumPy archive of plain arrays, so that loading it executes no code."""
        header = [asdict(self.settings), self.words.to_pylist(), self.prior_logit]
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            header=np.frombuffer(json.dumps(header).encode(), np.uint8),
            grams=self.grams.to_numpy(),
            word_vectors=self.word_vectors,
            gram_vectors=self.gram_vectors,
            **self.weights,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "WindowModel":
        arrays = dict(np.load(io.BytesIO(content)))
        settings, words, prior_logit = json.loads(arrays.pop("header").tobytes())
        return cls(
            NetworkSettings(**settings),
            pa.array(words, pa.string()),
            pa.array(arrays.pop("grams")),
            arrays.pop("word_vectors"),
            arrays.pop("gram_vectors"),
            arrays,
            prior_logit,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum positive probability over its windows, or 0 if it has no words."""
        words = split_normalized_words(texts)
        windows = _build_windows(words.codes, words.bounds, self.settings)
        logits = self._logits(self._vectors(self._spell(words.distinct)), windows)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.texts, logits)
        return sigmoid(max_logits + self.prior_logit)

    def _spell(self, words: pa.Array) -> _Spellings:
        hashes, offsets = _hash_ngrams(words)
        return _Spellings(
            _lookup_indices(words, self.words),
            _lookup_indices(hashes, self.grams),
            offsets,
        )

    def _vectors(self, words: _Spellings) -> np.ndarray:
        return np.column_stack(
            [self.word_vectors[words.rows], *map(words.sums, self.gram_vectors)]
        )

    def _logits(self, embeddings: np.ndarray, windows: _Windows) -> np.ndarray:
        logits = np.empty(len(windows.texts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = windows.take(span := slice(start, start + _WINDOWS_PER_BATCH))
            logits[span], _ = window_logits(
                self.weights, batch.inputs(embeddings), batch.present
            )
        return logits

    def _worst_windows(
        self, words: _Spellings, windows: _Windows, guided: bool
    ) -> _Windows:
        """Return each text's highest-scoring window.

        Args:
            guided: Rank by the noisy-OR embedding dimensions instead of the logits. An untrained
                network that scores predictive windows low would never select or learn from them.
        """
        embeddings = self._vectors(words)
        if guided:
            word_scores = embeddings[:, 0] + embeddings[:, self.settings.word_size]
            window_scores = word_scores[windows.words].max(axis=0)
        else:
            window_scores = self._logits(embeddings, windows)
        sort_order = np.lexsort((window_scores, windows.texts))
        return windows.take(sort_order[np.cumsum(np.bincount(windows.texts)) - 1])

    def _learn(
        self,
        words: _Spellings,
        windows: _Windows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        optimizer: Adam,
    ) -> None:
        """Take one gradient step on the weighted logistic loss, given one window per text."""
        word_ids, inverse_indices = np.unique(windows.words, return_inverse=True)
        words = words.take(word_ids)
        windows = windows._replace(words=inverse_indices)
        embeddings = self._vectors(words)
        logits, backward = window_logits(
            self.weights, windows.inputs(embeddings), windows.present, True
        )
        gradients = {name: np.zeros_like(value) for name, value in self.weights.items()}
        d_inputs = backward((sigmoid(logits) - labels) * sample_weights, gradients)
        optimizer.step(gradients)

        updates = np.zeros_like(embeddings)
        np.add.at(
            updates,
            inverse_indices,
            -self.settings.vector_rate * d_inputs.transpose(0, 2, 1),
        )
        word_updates, ngram_updates = np.split(
            updates, [self.settings.word_size], axis=1
        )
        np.add.at(self.word_vectors, words.rows, word_updates)
        sizes = np.diff(words.offsets)
        for row, update in zip(
            self.gram_vectors, ngram_updates.T / sizes.astype(np.float32)
        ):
            np.add.at(row, words.grams, np.repeat(update, sizes))
