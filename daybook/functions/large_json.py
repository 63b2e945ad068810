"""Python fallback parser for JSON that exceeds the JVM parser's limits.

The JVM parser is limited to 1,000 nesting levels, 1,000-digit numbers, 50,000-character keys,
20-million-character strings and a few hundred keys with colliding hashes. This parser has no such
limits. Values are encoded as in ``json_values``. Oversized content inside a nested value is
replaced by its digest, so distinct values remain distinct.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inputs shorter than this cannot hit any of the JVM parser's limits.
SAFE_LENGTH = 990

# Maximum nesting depth that any job reads. Deeper values are validated, then hashed.
MAX_PARSE_DEPTH = 8

_TOKENS = re.compile(r'[\[\]{}]|(?:"(?:[^"\\]++|\\.?)*+"?|[^"\[\]{}]++)++', re.DOTALL)


class _Number(str):
    """A JSON number kept as its original text."""


class _Object(tuple):
    """A JSON object's key-value pairs in document order, including duplicate keys."""


def object_pairs(text: Column, unwrap: bool) -> Column:
    """Parse a large JSON object into pairs. ``unwrap`` also accepts a string-encoded object."""

    @F.arrow_udf("array<struct<key: string, value: string>>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        pair_type = pa.struct({"key": texts.type, "value": texts.type})
        return pa.array(
            [raw and _parse_pairs(raw, unwrap) for raw in texts.to_pylist()],
            pa.list_(pair_type),
        )

    return parse_batch(
        F.when(F.octet_length(text) > SAFE_LENGTH, F.make_valid_utf8(text))
    )


def _parse_pairs(text: str, unwrap: bool) -> list[tuple[str, str | None]] | None:
    try:
        document = _load(_limit_depth(text))
        if unwrap and type(document) is str:
            document = _load(_limit_depth(document))
    except ValueError:
        return None
    if not isinstance(document, _Object):
        return None
    return [
        (_replace_lone_surrogates(key), _encode_value(value))
        for key, value in dict(document).items()
    ]


def _load(text: str) -> object:
    # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
    return json.loads(
        text,
        object_pairs_hook=_Object,
        parse_int=_Number,
        parse_float=_Number,
        parse_constant=int,
    )


def _limit_depth(text: str) -> str:
    """Validate and hash values nested deeper than ``MAX_PARSE_DEPTH``, innermost first."""
    stack = [[]]
    for token in _TOKENS.findall(text):
        if token in "[{":
            stack.append([])
        stack[-1].append(token)
        if token in "]}" and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > MAX_PARSE_DEPTH:
                digest = _digest(_serialize_nested(_load(fragment)))
                fragment = json.dumps([digest] if token == "]" else {"": digest})
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])


def _encode_value(value: object) -> str | None:
    if value is None or isinstance(value, _Number):
        return value
    return (
        f" {_replace_lone_surrogates(value)}"
        if isinstance(value, str)
        else _serialize_nested(value)
    )


def _serialize_nested(value: object) -> str:
    """Serialize to JSON that the JVM can parse, preserving all types and counts under short keys.

    Placeholders for oversized keys, strings and numbers are longer than any preserved value, so
    they cannot collide with one.
    """
    if isinstance(value, _Object):
        members = (
            f"{json.dumps(_truncate_with_digest(key))}:{_serialize_nested(child)}"
            for key, child in value
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_nested, value)) + "]"
    if isinstance(value, _Number):
        return (
            value
            if len(value) < SAFE_LENGTH
            else f"0.{int(_digest(value), 16):0{SAFE_LENGTH}}"
        )
    return json.dumps(
        f" {_truncate_with_digest(value)}" if isinstance(value, str) else value
    )


def _truncate_with_digest(text: str) -> str:
    return text if len(text) <= SAFE_LENGTH else text[:SAFE_LENGTH] + _digest(text)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with a question mark, matching the JVM."""
    return text.encode(errors="replace").decode()
