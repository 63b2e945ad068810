"""Strict parsing of JSON with dynamic keys, using Spark's built-in ``from_json``.

``from_json`` into ``map<string,string>`` preserves key order, but it does not distinguish ``"5"``
from ``5`` and ignores trailing content after the first value. Two steps work around this:

* A space is inserted after every quote that follows a colon or an opening bracket. If the quote
  opens a string, the space tags the value as a string. Otherwise the quote must be closing a
  string, and the space is insignificant whitespace.
* The document is parsed as an array element between two sentinels. They contain an untagged
  string, which the document cannot forge, and enclose it only if it is exactly one value.

In this module, a "value" is a tagged string, the JSON text of any other type, or null for JSON
null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import large_json
from daybook.functions.expressions import let, make_struct, explode_structs

KeyPredicate = Callable[[Column], Column]

_OBJECT = "map<string,string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_members(
    df: DataFrame, column: str, unwrap: bool = False, keep: KeyPredicate | None = None
) -> DataFrame:
    """Add ``members``: a JSON object's key-value pairs, deduplicated by key, or null if invalid.

    Objects can be any size. Only long inputs that the JVM rejects fall back to the Python parser.

    Args:
        unwrap: whether to also accept an object encoded as a JSON string.
        keep: predicate selecting the keys to return (default: all). The whole object is still
            validated.
    """
    text = F.col(column)
    document = (
        F.when(is_string_wrapped(text), parse_string(text)).otherwise(text)
        if unwrap
        else text
    )
    fallback_pairs = large_json.object_pairs(
        F.when(F.isnull("first_reading"), text), unwrap
    )
    if keep:
        fallback_pairs = F.filter(fallback_pairs, lambda pair: keep(pair["key"]))
    members = let(F.coalesce("first_reading", fallback_pairs), without_repeats)
    # Emit each parse result from a generator so it is not recomputed for every reference to it.
    return (
        df.select(
            "*",
            explode_structs(make_struct(first_reading=parse_object(document, keep))),
        )
        .select("*", explode_structs(make_struct(members=members)))
        .drop("first_reading")
    )


def is_string_wrapped(text: Column) -> Column:
    return text.rlike(r'\A\s*"')


def parse_object(text: Column, keep: KeyPredicate | None = None) -> Column:
    """Parse exactly one JSON object into ``(key, value)`` pairs; return null for other input.

    Pairs are in document order and include duplicate keys. Keys that fail ``keep`` are filtered
    out early, because every later step copies or scans all of its input pairs.
    """
    tagged = F.regexp_replace(text, r'[:\[]\s*+"', "$0 ")
    wrapped = F.concat(F.lit('{"items":[{"edge":""},'), tagged, F.lit(',{"edge":""}]}'))

    def extract_pairs(parsed: Column) -> Column:
        before, content, after = (
            F.get(parsed["items"], position) for position in range(3)
        )
        is_valid = (
            parsed["corrupt"].isNull() & (before["edge"] == "") & (after["edge"] == "")
        )
        if keep:
            content = F.map_filter(content, lambda key, _: keep(key))
        return F.when(is_valid, F.map_entries(content))

    return let(
        F.from_json(
            wrapped, f"items array<{_OBJECT}>, corrupt string", _STRICT_JSON_OPTIONS
        ),
        extract_pairs,
    )


def parse_string(text: Column) -> Column:
    """Decode exactly one JSON string; return null for other input."""
    wrapper = parse_object(F.concat(F.lit('{"text":'), text, F.lit("}")))
    return let(
        wrapper,
        lambda pairs: F.when(F.size(pairs) == 1, as_text(F.get(pairs, 0)["value"])),
    )


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def _is_number(value: Column) -> Column:
    """Check for a number, the only type that starts in the ASCII range from ``-`` to ``9``."""
    return (value >= "-") & (value < ":")


def as_text(value: Column) -> Column:
    return F.when(value.startswith(" "), F.substr(value, F.lit(2)))


def as_long(value: Column) -> Column:
    """Cast a JSON integer to long; null for overflow, fractions, exponents and other types."""
    return F.when(_is_number(value) & ~value.contains("."), value.try_cast("long"))


def as_double(value: Column) -> Column:
    """Cast a JSON number to double; return null for other types."""
    return F.when(_is_number(value), value.try_cast("double"))


def as_pairs(value: Column) -> Column:
    """Return the key-value pairs of a nested object, or null for other types."""
    return F.map_entries(F.from_json(F.when(is_object(value), value), _OBJECT))


def first_element(value: Column) -> Column:
    """Return an array's first element, or null for empty arrays and other types."""
    return F.get(F.from_json(F.when(is_array(value), value), "array<string>"), 0)


def lookup(pairs: Column, key: Column | str) -> Column:
    """Return the value for a key, using the last occurrence if the key is duplicated."""
    return F.try_element_at(
        F.filter(pairs, lambda pair: pair["key"] == key), F.lit(-1)
    )["value"]


def without_repeats(pairs: Column) -> Column:
    """Deduplicate pairs by key, keeping each key's first position and last value."""

    def deduplicate(sorted_pairs: Column) -> Column:
        def key_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_pairs,
                lambda pair, i: ~pair["key"].eqNullSafe(
                    F.get(sorted_pairs, i + offset)["key"]
                ),
            )

        def merge_pair(first: Column, last: Column) -> Column:
            return make_struct(
                i=first["i"], pair=make_struct(key=last["key"], value=last["value"])
            )

        return F.sort_array(
            F.zip_with(key_boundaries(-1), key_boundaries(1), merge_pair)
        )["pair"]

    indexed = F.transform(
        pairs, lambda pair, i: make_struct(key=pair["key"], i=i, value=pair["value"])
    )
    has_duplicates = F.size(F.array_distinct(pairs["key"])) < F.size(pairs)
    return F.when(has_duplicates, let(F.sort_array(indexed), deduplicate)).otherwise(
        pairs
    )
