"""Word and character n-gram features for a text classifier.

A word's embedding is the sum of one vector for the word and one for each of its character n-grams
(Bojanowski et al., TACL 2017), so that unseen forms of a known stem are recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.batches import sizes_to_offsets, code_points, release_memory

NGRAM_LENGTHS = range(3, 7)
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Embedding limits per feature type (whole words and each n-gram length). Keep the features most
# strongly associated with the label, plus the most frequent ones for context.
MAX_DISCRIMINATIVE_FEATURES = 4096
MAX_COMMON_FEATURES = 64

# A feature is discriminative if it is more than this many times as frequent with label 1, with a
# log-likelihood ratio equivalent to three standard deviations.
DISCRIMINATIVE_ODDS_THRESHOLD = 3
SIGNIFICANCE_THRESHOLD = 4.5

# Cap on the occurrences of a word counted per text, to limit the influence of repetition.
USES_PER_TEXT = 2

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded, lowercased words. Every text has at least one word, which may be empty.

    Attributes:
        indices: the flattened words of all texts, as indices into ``distinct``.
        bounds: the offsets of each text in ``indices``.
    """

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        _, offsets, content = pa.concat_arrays([texts]).buffers()
        normalized = pa.py_buffer(content.to_pybytes().translate(_NORMALIZATION_TABLE))
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [None, offsets, normalized]
        )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.values.dictionary_encode()
        distinct = pc.utf8_lower(encoded.dictionary)
        return cls(distinct, encoded.indices.to_numpy(), words.offsets.to_numpy())

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.indices[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def feature_rows(words: pa.Array, features: np.ndarray) -> pa.ListArray:
    """Return the embedding table rows to sum for each word.

    Every word includes row 0. ``features`` holds the feature hashes of the remaining rows.
    """
    word_indices = [np.arange(len(words))]
    rows = [np.zeros(len(words), np.int32)]
    for owner, hashes in _hashed_features(words):
        matches = pc.index_in(hashes, pa.array(features))
        word_indices.append(owner[matches.is_valid().to_numpy(zero_copy_only=False)])
        rows.append(matches.drop_null().to_numpy() + 1)
    return _group_by_index(
        np.concatenate(word_indices), np.concatenate(rows), len(words)
    )


def select_features(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the features to embed and their log-odds contributions to label 1.

    Other rare features are excluded because they would only let the model overfit.
    """
    word_uses = np.zeros((2, len(words.distinct)))
    for text_idx, label in enumerate(labels):
        word_ids, counts = np.unique(words.of_text(text_idx), return_counts=True)
        word_uses[label, word_ids] += np.minimum(counts, USES_PER_TEXT)

    by_type = starmap(
        partial(_select_features_of_type, word_uses), _hashed_features(words.distinct)
    )
    features, log_odds = map(np.concatenate, zip(*by_type))
    return features, log_odds


def _select_features_of_type(
    word_uses: np.ndarray, owner: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    release_memory()
    encoded = pa.array(hashes).dictionary_encode()
    observed = np.stack(
        [np.bincount(encoded.indices, counts[owner]) for counts in word_uses]
    )
    totals = observed.sum(axis=0)
    label_priors = (observed.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 2)
    null_weights = label_priors * [[1], [DISCRIMINATIVE_ODDS_THRESHOLD]]
    expected = totals * null_weights / null_weights.sum()
    llr = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    log_odds = np.diff(np.log(observed / label_priors + 1), axis=0)[0]
    is_discriminative = (observed[1] > expected[1]) & (llr > SIGNIFICANCE_THRESHOLD)
    top_by_llr = np.argsort(-llr * is_discriminative, kind="stable")[
        :MAX_DISCRIMINATIVE_FEATURES
    ]
    top_by_count = np.argsort(-totals, kind="stable")[:MAX_COMMON_FEATURES]
    selected = np.union1d(top_by_llr[is_discriminative[top_by_llr]], top_by_count)
    return (
        encoded.dictionary.to_numpy()[selected],
        (log_odds * is_discriminative)[selected],
    )


def _hashed_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes for whole words, then for each n-gram length."""
    characters, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    lengths = np.diff(offsets)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    powers = np.cumprod(np.full(lengths.max(), HASH_BASE))
    positions = (
        np.arange(len(word_ids), dtype=np.int32) - offsets.astype(np.int32)[word_ids]
    )
    yield word_ids[offsets[:-1]], np.add.reduceat(
        powers[positions] * characters, offsets[:-1]
    )

    ngram_hashes = characters
    for length in range(2, NGRAM_LENGTHS.stop):
        ngram_hashes = ngram_hashes[:-1] * HASH_BASE + characters[length - 1 :]
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(ngram_hashes)] == word_ids[length - 1 :]
            yield word_ids[: len(ngram_hashes)][within_word], ngram_hashes[within_word]


def _group_by_index(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.ListArray:
    offsets = sizes_to_offsets(np.bincount(group_ids, minlength=num_groups)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(group_ids, kind="stable")]
    )
