"""URL filtering by allow/block rules, falling back to a classifier on host and path words.

Hostnames concatenate words, so they are segmented by the Viterbi path of a unigram word model. A
multinomial naive Bayes model then scores the host and path words. Both models are fitted on all
rows. The word counts grow with the corpus, so they stay in a DataFrame that is joined to the
substrings of each distinct host. Each host is segmented once, however many URLs it has.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import apply_text_udf
from daybook.operators.joins import join_lookup, union_by_name
from daybook.scratch import materialize_with_stats
from daybook.session import get_shuffle_partitions

LONGEST_WORD = 24

# Number of buckets for feature hashing.
FEATURES = 2**20


class Rule(NamedTuple):
    """Matches a host and its subdomains when the URL path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class Segmenter:
    """Segments names into their most likely words, based on word frequencies.

    An unknown string has the probability of a word seen once, divided by ten for each letter.
    If ``counts`` is a subset of a vocabulary, ``total`` is the sum over the full vocabulary.
    """

    def __init__(self, counts: Mapping[str, float], total: float | None = None) -> None:
        self._once = -math.log((sum(counts.values()) if total is None else total) + 2)
        self._known = {
            word: math.log(count) + self._once for word, count in counts.items()
        }

    @staticmethod
    def learn(texts: DataFrame, known_words: Iterable[str] = ()) -> CorpusSegmenter:
        """Count the words in the ``text`` column, adding the mean count to each known word."""
        known = sorted(set(known_words))
        known_df = texts.sparkSession.tvf.explode(
            F.lit(known).cast("array<string>")
        ).toDF("word")
        words = texts.select(
            F.explode(_extract_letter_runs(F.col("text"))).alias("word")
        )
        words = words.filter(F.length("word") <= LONGEST_WORD)
        stats = materialize_with_stats(
            union_by_name(words, known_df.withColumn("known", F.lit(True)))
            .groupBy("word")
            .agg(
                F.count_if(F.isnull("known")).alias("seen"),
                F.count("known").alias("known"),
            )
        )
        num_words, num_distinct = stats.agg(
            F.sum("seen"), F.count_if(F.col("seen") > 0)
        ).first()
        mean_count = num_words / num_distinct if num_distinct else 1.0
        counts = stats.select(
            "word", (F.col("seen") + F.col("known") * mean_count).alias("count")
        )
        return CorpusSegmenter(counts, (num_words or 0) + len(known) * mean_count)

    def words(self, name: str) -> list[str]:
        return [word for run in _split_letter_runs(name) for word in self._split(run)]

    def with_host_words(self, df: DataFrame) -> DataFrame:
        def segment(hosts: pa.Array) -> pa.Array:
            encoded = hosts.dictionary_encode()
            words = [self.words(name) for name in encoded.dictionary.to_pylist()]
            return pa.array(words, pa.list_(hosts.type)).take(encoded.indices)

        return df.withColumn(
            "host_words", apply_text_udf("host", segment, "array<string>")
        )

    def log_probability(self, word: str) -> float:
        return self._known.get(word, self._once - len(word) * math.log(10))

    def _split(self, letters: str) -> list[str]:
        """Return the Viterbi segmentation, breaking ties by the longest last word."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(
                max(
                    (
                        best[start][0] + self.log_probability(letters[start:end]),
                        end - start,
                    )
                    for start in range(max(0, end - LONGEST_WORD), end)
                )
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[end - best[end][1] : end])
            end -= len(words[-1])
        return words[::-1]


@dataclass(frozen=True)
class CorpusSegmenter:
    """A distributed ``Segmenter``, backed by a ``word, count`` table of any size and its total."""

    counts: DataFrame
    total: float

    def words(self, name: str) -> list[str]:
        """Segment a single name. This triggers Spark jobs, so use ``parse`` for many names."""
        host = self.counts.sparkSession.range(1).select(F.lit(name).alias("host"))
        return self._split(host).first()["host_words"]

    def with_host_words(self, df: DataFrame) -> DataFrame:
        words = materialize_with_stats(self._split(df.select("host").distinct()))
        # Pack the caller's columns into a struct to avoid name collisions in the join.
        packed = df.drop("host_words").select("host", F.struct("*").alias("row"))
        return join_lookup(packed, words, "host", "left").select("row.*", "host_words")

    def _split(self, hosts: DataFrame) -> DataFrame:
        """Return ``host, host_words`` for distinct hosts, using each host's substring counts."""
        total = self.total

        @F.arrow_udf("array<string>")
        def segment(names: pa.Array, vocab_subsets: pa.Array) -> pa.Array:
            def segment_host(name: str, subset: pa.Scalar) -> list[str]:
                counts = {
                    entry["word"]: entry["count"] for entry in subset.as_py() or ()
                }
                return Segmenter(counts, total).words(name)

            return pa.array(
                list(map(segment_host, names.to_pylist(), vocab_subsets)),
                pa.list_(names.type),
            )

        # Hosts may be long, so substrings use a surrogate key. Materialize it to keep it stable.
        keyed_hosts = materialize_with_stats(
            hosts.withColumn("number", F.monotonically_increasing_id())
        )
        keyed_hosts = keyed_hosts.repartition(
            get_shuffle_partitions(hosts.sparkSession), "number"
        )
        longest = apply_text_udf("host", _longest_candidates, "array<string>")
        substrings = (
            keyed_hosts.select("number", F.explode(longest).alias("longest"))
            .withColumn("letters", F.explode(F.sequence(F.lit(1), F.length("longest"))))
            .select("number", F.left("longest", "letters").alias("word"))
        )
        vocab_subsets = (
            join_lookup(substrings, self.counts, "word")
            .groupBy("number")
            .agg(F.collect_set(F.struct("word", "count")).alias("excerpt"))
        )
        return keyed_hosts.join(vocab_subsets.hint("merge"), "number", "left").select(
            "host", segment(F.make_valid_utf8("host"), "excerpt").alias("host_words")
        )


def _split_letter_runs(name: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", name.lower())


def _longest_candidates(names: pa.Array) -> pa.Array:
    """Return each name's longest candidate word at each letter. Shorter ones are its prefixes."""
    candidates = [
        [
            run[start : start + LONGEST_WORD]
            for run in _split_letter_runs(name)
            for start in range(len(run))
        ]
        for name in names.to_pylist()
    ]
    return pa.array(candidates, pa.list_(names.type))


def parse(urls: DataFrame, segmenter: Segmenter | CorpusSegmenter) -> DataFrame:
    """Add the ``host``, ``path`` and ``host_words`` of ``url``, replacing columns of those names.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    """
    host = F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)
    return segmenter.with_host_words(
        urls.withColumns({"host": host, "path": path_of_url()})
    )


def path_of_url() -> Column:
    return _extract_url_part(2)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", group
    )


@dataclass(frozen=True)
class NaiveBayes:
    """URL classifier holding the prior log odds of blocking and a log-odds weight per feature."""

    prior: float
    weights: np.ndarray

    @classmethod
    def train(
        cls, parsed: DataFrame, blocked: Column, smoothing: float = 1.0
    ) -> NaiveBayes:
        """Fit the model on token counts from all parsed URLs where ``blocked`` is not null.

        If either class is missing, all feature weights are zero.
        """
        examples = parsed.select(blocked.alias("blocked"), _features()).dropna(
            subset="blocked"
        )
        # Append a sentinel feature outside the hash range to count the examples in each class.
        feature = F.explode(F.array_append("features", F.lit(FEATURES))).alias(
            "feature"
        )
        table = (
            examples.select(F.col("blocked").cast("int"), feature)
            .groupBy("blocked", "feature")
            .count()
            .toArrow()
        )
        label, feature, count = (column.to_numpy() for column in table.columns)
        counts = np.zeros((2, FEATURES + 1))
        counts[label, feature] = count
        counts, class_counts = counts[:, :-1], counts[:, -1]

        weights = np.zeros(FEATURES, np.float32)
        if class_counts.all():
            seen = counts.any(axis=0)
            smoothed = counts[:, seen] + smoothing
            weights[seen] = np.diff(
                np.log(smoothed / smoothed.sum(axis=1)[:, None]), axis=0
            )[0]
        return cls(math.log((class_counts[1] + 1) / (class_counts[0] + 1)), weights)

    def log_odds(self) -> Column:
        """Return the log odds of blocking for each row produced by ``parse``."""

        @F.arrow_udf("double")
        def sum_log_odds(features: pa.Array) -> pa.Array:
            row_indices = np.repeat(np.arange(len(features)), features.value_lengths())
            feature_weights = self.weights[features.flatten().to_numpy()]
            return pa.array(
                self.prior + np.bincount(row_indices, feature_weights, len(features))
            )

        return sum_log_odds(_features())


def decide(parsed: DataFrame, rules: Sequence[Rule], model: NaiveBayes) -> DataFrame:
    """Add ``rule``, ``verdict`` and ``log_odds`` to parsed URLs, replacing columns of those names.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If no rule
    matches, ``rule`` is null and the model blocks URLs with positive log odds. A null or empty URL
    has no tokens, so the class prior determines its verdict. URLs are never truncated, duplicate
    rows are preserved, and empty input produces empty output.
    """

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    matched_rule = F.when(F.lit(False), F.lit(["", ""]))
    for rule in sorted(rules, key=precedence, reverse=True):
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        is_match = in_domain & F.col("path").startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    model_verdict = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return parsed.withColumn("log_odds", model.log_odds()).withColumns(
        {"rule": matched_rule[0], "verdict": F.coalesce(matched_rule[1], model_verdict)}
    )


def _features() -> Column:
    """Return a URL's hashed tokens, with separate namespaces for host and path words."""

    def hash_tokens(words: Column, namespace: str) -> Column:
        return F.transform(
            words, lambda word: F.pmod(F.hash(F.lit(namespace), word), F.lit(FEATURES))
        )

    host_words = F.col("host_words")
    path_words = _extract_letter_runs(F.col("path"))
    return F.concat(
        hash_tokens(host_words, "host"), hash_tokens(path_words, "path")
    ).alias("features")


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
