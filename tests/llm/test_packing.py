import os
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import packing
from daybook.llm.encoding import Encoder, TokenizerFile
from tests.llm.rows import TEXT_SCHEMA, generate_text, table, with_conflicting_columns

HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "a",
    "The",
    "'s",
    "'",
    "12",
    "é",
    "世界",
]
FRAGMENTS += ["🙂", "<|endoftext|>", "<", ".", "—", "\x00", "\x85", "x" * 300]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(TokenizerFile.read(path)), Tokenizer.from_file(path)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_token_ids_match_tokenizers_library(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_for_every_fast_path_character(encoders):
    code_points = [
        *range(0x530),
        *range(0x2000, 0x2030),
        *range(0x4E00, 0xA000),
        *range(0xAC00, 0xD7B0),
    ]
    assert_same_ids(
        encoders, ["".join(f" {chr(code)}a{chr(code)}." for code in code_points)]
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_sequence_minimizes_slack_for_remaining_lengths(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in packing.minimum_slack_patterns(Counter(lengths), 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subsets = (
                subset
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            )
            sums = {longest + sum(subset) for subset in subsets}
            assert sum(pattern) == max(total for total in sums if total <= 30)
            assert Counter(pattern) <= remaining
            remaining -= Counter(pattern)
    assert not remaining


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n % 45)) for n in range(300)]
    rows += [
        (300, None),
        (301, generate_text(1, 20_000)),
        (None, "no id"),
        (7, generate_text(7, 7)),
    ]
    documents_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, rows), "length", "ids"
    )
    chunks_df = with_conflicting_columns(
        packing.tokenize_and_chunk(documents_df, tokenizer_path(), 64, end_id=1),
        "pool",
        "offset",
    )
    assigned_df = packing.assign_sequences(chunks_df, 64, pool_size=150)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(assigned_df, 64, pad_id=0).collect()
    }

    actual, seq_lengths = Counter(), defaultdict(int)
    for chunk in sorted(assigned_df.collect(), key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.pool) == (seq_lengths[chunk.sequence_id], "mine")
        seq_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids.tolist()] += 1

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i, len(ids), *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    assert actual == expected
    assert max(seq_lengths.values()) == 64 and sum(
        seq_lengths.values()
    ) > 0.99 * 64 * len(sequences)
    for row in sequences.values():
        assert len(row.ids) // 4 == (row.tokens if row.tokens.bit_count() == 1 else 64)
