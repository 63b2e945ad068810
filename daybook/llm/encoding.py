"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

Most words in a corpus repeat. For a byte-level BPE, texts are therefore split into spans at word
boundaries that no token can cross, and each distinct span is encoded once per batch. Simple spans
are encoded by ``tiktoken`` with the same vocabulary, which is several times faster. All other spans
and tokenizer types fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from daybook.llm.batches import sizes_to_offsets

# Pre-tokenization pattern that a byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# A simple span is a space followed by visible characters whose class is stable across all Unicode
# versions either library may use: Latin to Cyrillic, common punctuation, Han and Hangul.
_VISIBLE = r"!-~\x{A1}-\x{52F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
SIMPLE_SPAN_PATTERN = rf"^ [{_VISIBLE}][\n{_VISIBLE}]*$"
MAX_SIMPLE_SPAN_BYTES = 256


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, held in memory so executors need no local copy.

    Attributes:
        ranks: Mapping of token bytes to token id, or None if the file is not a plain byte-level
            BPE.
    """

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _merge_ranks(json.loads(definition)))


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition.get("added_tokens", [])
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or definition.get("normalizer")
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer.get("add_prefix_space")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    # The file stores visible Latin-1 bytes as is and remaps the rest to code points from U+0100.
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(visible_bytes)), start=0x100)
    )
    byte_tokens = list(map(chr, [*visible_bytes, *byte_decoder]))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in byte_tokens + merged_tokens]
    if min(ids) < 0 or np.any(np.diff(ids[len(byte_tokens) :]) <= 0):
        return None
    tokens = (
        token.translate(byte_decoder).encode("latin-1")
        for token in byte_tokens + merged_tokens
    )
    return dict(zip(tokens, ids))


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding."""

    def __init__(self, file: TokenizerFile) -> None:
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger = None
        if file.ranks:
            self._merger = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(file.ranks.values()) + 1, np.int32)
            self._token_bytes[list(file.ranks.values())] = list(map(len, file.ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._merger is None:
            ids = self._encode_each(texts)
            text_offsets = slice(None)
        else:
            spans, text_offsets = self._cut_before_words(texts)
            ids = self._encode_stretches(spans.dictionary).take(spans.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _cut_before_words(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded spans and return them with each text's offsets."""
        texts = pa.concat_arrays([texts]).cast(pa.large_string())
        byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, byte_offsets[-1])

        starts_word = np.ones(256, bool)
        starts_word[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[data[1:]]
        is_boundary[byte_offsets[1:] - 1] = False
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        )
        return spans.dictionary_encode(), np.searchsorted(boundaries, byte_offsets)

    def _encode_stretches(self, spans: pa.Array) -> pa.ListArray:
        is_simple = pc.and_(
            pc.match_substring_regex(spans, SIMPLE_SPAN_PATTERN),
            pc.less_equal(pc.binary_length(spans), MAX_SIMPLE_SPAN_BYTES),
        )
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(spans, token))
        needs_fallback = pc.invert(is_simple)
        ids = pa.concat_arrays(
            [
                self._merge(spans.filter(is_simple)),
                self._encode_each(spans.filter(needs_fallback)),
            ]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _merge(self, spans: pa.Array) -> pa.ListArray:
        """Encode simple spans as one text, which is safe as each starts at a token boundary."""
        joined = "".join(spans.to_numpy(zero_copy_only=False))
        ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        byte_offsets = sizes_to_offsets(pc.binary_length(spans).to_numpy())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.uint32()))
