import os
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from daybook.llm import token_counts
from daybook.llm.token_counts import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.rows import TEXT_SCHEMA, generate_text, table, with_conflicting_columns


def enumerate_segmentations(word, pieces):
    if not word:
        yield 0.0, 0
    for piece, score in pieces.items():
        if word.startswith(piece):
            yield from (
                (score + suffix_score, 1 + n)
                for suffix_score, n in enumerate_segmentations(
                    word[len(piece) :], pieces
                )
            )


@pytest.fixture(params=[0, 200], ids=["in arrays", "branch by branch"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(token_counts, "FEW_BRANCHES", request.param)


@pytest.mark.usefixtures("either_way")
def test_viterbi_finds_best_segmentation_for_words_with_shared_prefixes():
    pieces = {
        "a": -3.1,
        "b": -2.7,
        "ab": -3.3,
        "ba": -6.9,
        "abb": -4.03,
        "baba": -5.001,
    }
    words = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    tokens, scores = token_counts.viterbi_segment(pa.array(words), Vocabulary(pieces))
    expected_scores, expected_tokens = zip(
        *(max(enumerate_segmentations(word, pieces)) for word in words)
    )
    assert tuple(tokens) == expected_tokens and scores == pytest.approx(expected_scores)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(("byte_fallback", "expected"), [(True, 12), (False, 6)])
def test_unknown_characters_fall_back_to_byte_or_character_tokens(
    byte_fallback, expected
):
    vocabulary = Vocabulary({"a": -1.5}, byte_fallback)
    assert token_counts.viterbi_segment(pa.array(["abé世🙂a"]), vocabulary)[0] == [
        expected
    ]


def test_counts_match_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.read_pieces(path)
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    unigram = Tokenizer(
        models.Unigram([("<unk>", 0.0), *byte_pieces, *pieces.items()], 0, True)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two  spaces,\na line and 🦄 or 世界"),
        (5, "a▁b"),
    ]
    rows += [
        (6, generate_text(0, 20_000)),
        (7, "unbelievable" * 9000),
        (None, "twice"),
        (None, "twice"),
    ]

    def reference_counts(text):
        words = text.replace("▁", " ").split(" ") if text else []
        return len(words), sum(len(unigram.encode(f"▁{word}").ids) for word in words)

    documents_df = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows), "tokens")
    counts_df = token_counts.count_tokens(documents_df, Vocabulary(pieces)).drop(
        "log_probability"
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        token_counts.count_tokens(table(spark, TEXT_SCHEMA), Vocabulary({})).collect()
        == []
    )
