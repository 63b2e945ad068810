"""Token counts under a unigram model, using Viterbi segmentation over a shared trie.

Text is split into pre-tokens at spaces, and each is segmented into the vocabulary pieces with the
highest total score (Kudo, ACL 2018). The best score of a prefix does not depend on what follows,
so the distinct pre-tokens of a batch go into a trie, each node's forward score is computed once,
and a pre-token's count is read from its terminal node. The trie is built breadth-first, vectorized
over all nodes at each depth. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from daybook.llm.batches import Batches, code_points, map_texts

# Represents the space before a word in vocabulary pieces.
WORD_START = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

CHARACTER_BITS = 21
UTF8_LENGTH_STARTS = (0, 0x80, 0x800, 0x10000)
NO_PIECE, ROOT = 0, 1

# With this few pre-tokens left, vectorization is not worth the overhead, so use a scalar loop.
FEW_BRANCHES = 16


class Vocabulary:
    """Pieces and their log probabilities, stored as a trie with one state per piece prefix.

    An unknown character counts as one token, or as one per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(self, pieces: Mapping[str, float], byte_fallback: bool = True) -> None:
        edges, terminal_scores = {}, {}
        for piece, score in pieces.items():
            state = ROOT
            for character in piece:
                edge = state << CHARACTER_BITS | ord(character)
                state = edges.setdefault(edge, ROOT + 1 + len(edges))
            terminal_scores[state] = score
        self._next = edges
        self._edges, self._targets = np.array(
            [(-1, NO_PIECE), *sorted(edges.items())]
        ).T.copy()
        self.scores = np.full(ROOT + 1 + len(edges), -np.inf)
        self.scores[list(terminal_scores)] = list(terminal_scores.values())
        self.unknown_score = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def advance(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each row of the state matrix by that row's character."""
        active = np.nonzero(states)
        keys = states[active] << CHARACTER_BITS | characters[active[0]]
        idx = np.searchsorted(self._edges, keys, side="right") - 1
        next_states = np.zeros_like(states)
        next_states[active] = np.where(
            self._edges[idx] == keys, self._targets[idx], NO_PIECE
        )
        return next_states

    def walk(
        self,
        characters: list[int],
        active_matches: list[tuple],
        best_score: float,
        best_count: int,
    ) -> tuple[int, float]:
        """Resume Viterbi from a node along one branch and return the final token count and score.

        Args:
            active_matches: state, prior score and prior count of each partial match, longest first.
        """
        for character in characters:
            matches = (*active_matches, (ROOT, best_score, best_count))
            advanced = [
                (
                    self._next.get(state << CHARACTER_BITS | character, NO_PIECE),
                    score,
                    count,
                )
                for state, score, count in matches
            ]
            candidates = [
                (score + self.scores.item(state), count + 1)
                for state, score, count in advanced
            ]
            if candidates[-1][0] == -math.inf:
                fallback_tokens = (
                    len(chr(character).encode()) if self.byte_fallback else 1
                )
                candidates[-1] = (
                    best_score + self.unknown_score,
                    best_count + fallback_tokens,
                )
            best_score, best_count = max(candidates, key=itemgetter(0))
            active_matches = [piece for piece in advanced if piece[0] != NO_PIECE]
        return best_count, best_score


def read_pieces(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    A BPE model stores ranks instead, which are converted to probabilities using Zipf's law. Token
    counts then come from a unigram model over its pieces and only approximate the true BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in pieces.values()):
        return pieces
    harmonic = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: -math.log(rank * harmonic) for rank, piece in enumerate(pieces, start=1)
    }


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, pre_tokens, tokens, log_probability`` for the full text of every row.

    A pre-token begins at the start of the text and at each space; other whitespace is not special.
    Ties go to the segmentation with the longest last piece. Null or empty text yields zeros.
    Duplicate rows and rows with a null id are preserved. Other columns are ignored, and empty
    input produces empty output.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_totals(batch["text"], vocabulary)}
            )

    schema = "doc_id long, pre_tokens long, tokens long, log_probability double"
    return map_texts(documents.select("doc_id", "text"), count_partition, schema)


def _totals(texts: pa.Array, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    words = pc.split_pattern(
        pc.replace_substring(texts.cast(pa.string()), WORD_START, " "), " "
    )
    encoded = words.values.dictionary_encode()
    pre_tokens = pc.binary_join_element_wise(WORD_START, encoded.dictionary, "")
    token_counts, scores = viterbi_segment(pre_tokens, vocabulary)
    indices = encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy().astype(np.int64)
    totals = {
        "pre_tokens": np.diff(offsets),
        "tokens": np.add.reduceat(token_counts[indices], offsets[:-1]),
        "log_probability": np.add.reduceat(scores[indices], offsets[:-1]),
    }
    is_empty = pc.binary_length(texts).to_numpy() == 0
    return {name: np.where(is_empty, 0, values) for name, values in totals.items()}


def viterbi_segment(
    pre_tokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token's best segmentation."""
    characters, offsets = code_points(pre_tokens)
    token_counts = np.zeros(len(pre_tokens), np.int64)
    scores = np.zeros(len(pre_tokens))
    pending = np.flatnonzero(np.diff(offsets))
    node_ids = np.zeros_like(pending)
    positions = offsets[pending]

    # Track the forward score and token count of each node at this depth. The matrices have one
    # column per partial piece match, longest first: its state, and the score and count before it.
    best_scores = np.zeros(1)
    best_counts = np.zeros(1, np.int64)
    states = prefix_counts = np.zeros((1, 0), np.int64)
    prefix_scores = np.zeros((1, 0))
    while len(pending) > FEW_BRANCHES:
        edges = node_ids << CHARACTER_BITS | characters[positions]
        edges, node_ids = np.unique(edges, return_inverse=True)
        parent, character = np.divmod(edges, 1 << CHARACTER_BITS)
        states = np.column_stack([states, np.full(len(best_scores), ROOT)])[parent]
        states = vocabulary.advance(states, character)
        prefix_scores = np.column_stack([prefix_scores, best_scores])[parent]
        prefix_counts = np.column_stack([prefix_counts, best_counts])[parent]

        candidate_scores = vocabulary.scores[states]
        is_unknown = np.isinf(candidate_scores[:, -1])
        candidate_scores[is_unknown, -1] = vocabulary.unknown_score
        candidate_scores += prefix_scores
        best_idx = np.arange(len(edges)), candidate_scores.argmax(axis=1)
        best_scores = candidate_scores[best_idx]
        best_counts = prefix_counts[best_idx] + 1
        if vocabulary.byte_fallback:
            is_fallback = is_unknown & (best_idx[1] == states.shape[1] - 1)
            best_counts[is_fallback] += (
                np.digitize(character[is_fallback], UTF8_LENGTH_STARTS) - 1
            )

        at_end = positions + 1 == offsets[pending + 1]
        token_counts[pending[at_end]] = best_counts[node_ids[at_end]]
        scores[pending[at_end]] = best_scores[node_ids[at_end]]
        pending = pending[~at_end]
        node_ids = node_ids[~at_end]
        positions = positions[~at_end] + 1
        is_active = states.any(axis=0)
        states, prefix_scores, prefix_counts = (
            matrix[:, is_active] for matrix in (states, prefix_scores, prefix_counts)
        )

    for idx, node, position in zip(pending, node_ids, positions):
        matches = zip(
            *(
                matrix[node].tolist()
                for matrix in (states, prefix_scores, prefix_counts)
            )
        )
        suffix = characters[position : offsets[idx + 1]].tolist()
        token_counts[idx], scores[idx] = vocabulary.walk(
            suffix, list(matches), best_scores.item(node), best_counts.item(node)
        )
    return token_counts, scores
