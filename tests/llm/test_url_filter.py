"""URL filter tests. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from daybook.llm import url_filter
from daybook.llm.queries import URL_RULES
from daybook.llm.url_filter import NaiveBayes, Segmenter
from tests.comparison import assert_same_rows
from tests.llm.rows import generate_text, table, with_conflicting_columns

SAFE_WORDS = "garden recipes school travel library science".split()
BLOCKED_WORDS = "casino poker pills jackpot".split()
NEUTRAL_WORDS = "best my top the online".split()
SEGMENTER = Segmenter(
    dict.fromkeys(
        [*SAFE_WORDS, *BLOCKED_WORDS, *NEUTRAL_WORDS, "pot", "jack", "test"], 10
    )
)


@pytest.mark.parametrize("name", ["bestcasino", "myjackpotxq", "zzthepoker", "q"])
def test_segmenter_returns_most_likely_split(name):
    positions = range(1, len(name))
    cut_sets = (
        cuts for size in range(len(name)) for cuts in combinations(positions, size)
    )
    splits = (
        [name[a:b] for a, b in pairwise([0, *cuts, len(name)])] for cuts in cut_sets
    )
    expected = max(splits, key=lambda words: sum(map(SEGMENTER.log_probability, words)))
    assert SEGMENTER.words(name) == expected


def test_segmenter_learns_vocabulary_from_text(spark):
    texts_df = table(spark, "text string", [("Country roads, country inns",), (None,)])
    segmenter = Segmenter.learn(texts_df, known_words=["ads"])
    assert segmenter.words("CountryRoads-24.countryads") == [
        "country",
        "roads",
        "country",
        "ads",
    ]


def test_rarest_word_in_large_vocabulary_is_not_split(spark):
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    common_df = spark.range(250_000).select(F.concat_ws(" ", word, word).alias("text"))
    rare_df = table(spark, "text string", [("zebra wood " * 3 + "zebrawood",)])
    urls_df = table(spark, "url string", [("http://zebrawood/",)])
    parsed_df = url_filter.parse(urls_df, Segmenter.learn(common_df.union(rare_df)))
    assert parsed_df.first().host_words == ["zebrawood"]


def test_join_based_segmentation_matches_in_memory_dictionary(spark, as_if_large):
    text = f"{generate_text(0, 2_000)} {'x' * url_filter.LONGEST_WORD}"
    counts = Counter(text.split())
    counts.update(dict.fromkeys(["ba", "casino"], counts.total() / len(counts)))
    hosts = [generate_text(seed, 4).replace(" ", "") + ".test" for seed in range(40)]
    hosts += ["bacasino.test"] * 30 + ["", "10.0.0.1", "ωω", "İ²zÉ-ba", "x" * 2_000]

    urls_df = table(
        spark, "url string", [(f"http://{host}/",) for host in hosts]
    ).repartition(4)
    segmenter = Segmenter.learn(
        table(spark, "text string", [(text,)]), ["ba", "casino", "ba"]
    )
    parsed_df = url_filter.parse(
        with_conflicting_columns(urls_df, "row", "number", "host_words"), segmenter
    )
    assert segmenter.total == pytest.approx(counts.total())
    actual = parsed_df.select("host", "host_words", "salt", "row", "`a.b`").collect()
    expected = [(host, Segmenter(counts).words(host), *["mine"] * 3) for host in hosts]
    assert sorted(actual) == sorted(expected)


def test_handles_empty_corpus_and_empty_url_table(spark):
    segmenter = Segmenter.learn(table(spark, "text string"))
    assert segmenter.words("some.test") == ["some", "test"]
    assert url_filter.parse(table(spark, "url string"), segmenter).collect() == []


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/en/" + "a/" * 50_000
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
        ("x://org/fr/\ny://net/", "org", "/fr/\ny://net/", "org/fr/", "allow"),
        ("http://É.internet/", "É.internet", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    urls_df = with_conflicting_columns(
        table(spark, "url string", cases), "host", "rule", "features", "blocked"
    )
    parsed_df = url_filter.parse(urls_df, SEGMENTER)
    untrained_model = NaiveBayes.train(parsed_df.limit(0), F.lit(True))
    result_df = url_filter.decide(parsed_df, URL_RULES, untrained_model)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect(), cases
    )
    assert url_filter.decide(parsed_df.limit(0), [], untrained_model).collect() == []


def test_held_out_log_odds_match_reference_naive_bayes(spark):
    rng, rows = random.Random(0), []
    for i in range(300):
        words = [
            rng.choice(NEUTRAL_WORDS),
            *rng.sample(SAFE_WORDS if i % 3 else BLOCKED_WORDS, 2),
        ]
        url = f"http://{''.join(words[:2])}.test/{words[2]}/{i}"
        rows.append((url, i % 3 == 0, i >= 240))
    urls_df = table(spark, "url string, bad boolean, held boolean", rows)
    parsed_df = url_filter.parse(urls_df, SEGMENTER)
    model = NaiveBayes.train(parsed_df, F.when(~F.col("held"), F.col("bad")))
    predictions = url_filter.decide(parsed_df, [], model).collect()

    def tokenize(row):
        return [
            *row.host_words,
            *(f"/{word}" for word in re.findall("[a-z]+", row.path)),
        ]

    counts = [Counter(), Counter()]
    for row in predictions:
        counts[row.bad].update([] if row.held else tokenize(row))
    safe, blocked = (
        class_counts + Counter(set(counts[0] + counts[1])) for class_counts in counts
    )
    for row in predictions:
        odds = math.prod(
            blocked[t] / blocked.total() / (safe[t] / safe.total())
            for t in tokenize(row)
        )
        assert row.log_odds == pytest.approx(math.log(odds * 81 / 161), abs=1e-4)
        assert row.verdict == ("block" if row.bad else "allow")
