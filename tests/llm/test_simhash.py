import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from daybook.llm import components, simhash
from tests.comparison import assert_same_rows
from tests.llm.rows import TEXT_SCHEMA, generate_text, table, with_conflicting_columns

BASE_TEXT = generate_text(1, 1500)
ROWS = [
    *(
        (doc_id, f"{BASE_TEXT} {generate_text(doc_id, doc_id % 9)}")
        for doc_id in range(30)
    ),
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(30, 45)),
    *[
        (50, None),
        (51, ""),
        (52, " \t\x0b\n"),
        (53, "One"),
        (54, "oNE"),
        (55, "two  words"),
    ],
    *[
        (56, "É a b"),
        (57, "é a b"),
        (58, "a\xa0b\x1cc d"),
        (59, "a b c d"),
        (60, generate_text(2, 40_000)),
    ],
    *[(61, "same row"), (61, "same row"), (None, "same row"), (None, "without any id")],
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def plain_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for doc_id, fingerprint in fingerprints:
        visited, frontier = set(), {fingerprint}
        while frontier:
            visited |= frontier
            neighbors = {
                b for _, b in fingerprints for a in frontier if (a ^ b).bit_count() <= 2
            }
            frontier = neighbors - visited
        ids = [
            other_id
            for other_id, bits in fingerprints
            if bits in visited and other_id is not None
        ]
        yield doc_id, fingerprint - (fingerprint >> 63 << 64), min(ids, default=None)


@pytest.fixture(scope="module")
def expected():
    return list(plain_groups(ROWS))


def test_groups_match_brute_force(spark, as_if_large, expected):
    documents_df = with_conflicting_columns(
        table(spark, TEXT_SCHEMA, ROWS), "fingerprint", "node"
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_same_rows(simhash.near_duplicate_groups(documents_df).collect(), expected)


def test_dedup_keeps_min_id_per_group_and_preserves_columns(spark, expected):
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, ROWS), "leader")
    )
    retained_rows = [
        row for row, group in zip(ROWS, expected) if row[0] in (None, group[2])
    ]
    assert_same_rows(
        deduped_df.collect(), [(*row, "mine", "mine", "mine") for row in retained_rows]
    )


@pytest.mark.parametrize(("distance", "segments"), [(2, 32), (3, 16), (1, 8)])
def test_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    unsigned = {
        base
        ^ sum(
            1 << bit for bit in rng.sample([0, 1, 2, 3, 30, 31, 32, 62, 63], num_flips)
        )
        for base in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64))
        for num_flips in rng.choices(range(5), k=25)
    }
    fingerprints = sorted(bits - (bits >> 63 << 64) for bits in unsigned)
    pairs_df = simhash.find_near_duplicate_pairs(
        table(spark, "fingerprint long", zip(fingerprints)), distance, segments
    )
    all_pairs = combinations(fingerprints, 2)
    expected_pairs = {
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(pairs_df.collect()) == expected_pairs


def test_edges_above_merge_limit_use_distributed_contraction(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_MERGE", 5)
    nodes_df = table(
        spark, "node long, first_id long", ((node, 100 - node) for node in range(21))
    )
    edges_df = table(spark, "a long, b long", ((node, node + 2) for node in range(18)))
    result_df = components.with_component_ids(nodes_df, edges_df).select(
        "node", "component_id"
    )
    assert dict(result_df.collect()) == {node: 82 - node % 2 for node in range(20)} | {
        20: 80
    }


def test_long_chain_in_random_order_forms_one_component():
    chain = np.random.default_rng(0).permutation(50_000)
    nodes, roots = components.find_local_components(chain[:-1], chain[1:])
    assert len(nodes) == len(chain) and not roots.any()
