import math

import numpy as np
import pytest

from daybook.llm import cross_polytope, embedding_dedup
from daybook.llm.cross_polytope import Hasher, probes_home_bucket, l2_normalize
from tests.comparison import assert_same_rows
from tests.llm.rows import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def reference_groups(rows, threshold):
    points = [
        (label, None if label is None else normalize_vector(vector))
        for _, vector, label in rows
    ]
    valid = [
        (index, label, vec)
        for index, (label, vec) in enumerate(points)
        if vec is not None
    ]
    neighbors = [set() for _ in rows]
    for a, label, u in valid:
        candidates = (
            (b, v) for b, label_b, v in valid if (label_b, len(v)) == (label, len(u))
        )
        neighbors[a] = {b for b, v in candidates if a != b and u @ v >= threshold}
    for index, (vec_id, *_) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        min_id = min(rows[node][0] for node in visited if rows[node][0] is not None)
        yield vec_id, len(neighbors[index]), min_id, vec_id == min_id


def test_groups_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 16)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 24))
    scattered = [
        (centroids[n % 30] + 0.25 * rng.normal(size=24), n % 4 // 3) for n in range(120)
    ]
    clustered = [(centroids[0] + 0.05 * rng.normal(size=24), 0) for _ in range(60)]
    rows = [
        (n, vector.tolist(), label)
        for n, (vector, label) in enumerate(scattered + clustered)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0],
        [3.0],
    ]
    rows += [
        (200 + n, vector, 0)
        for n, vector in enumerate([*edge_cases, *edge_cases, [1e300, 2e300]])
    ]
    rows += [
        (300, rows[0][1], None),
        (301, rows[0][1], None),
        rows[5],
        (None, *rows[6][1:]),
    ]

    embeddings_df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "node", "keys", "kept"
    )
    groups_df = embedding_dedup.near_duplicate_groups(
        embeddings_df, 0.93, recall=0.99999
    )
    assert_same_rows(groups_df.collect(), list(reference_groups(rows, 0.93)))


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_recall_at_threshold_holds_for_any_corpus_size(vectors):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(500, 48, 2))).Q
    hasher = Hasher.plan(vectors, 64, threshold=0.93, recall=0.99, probes=4, seed=0)
    a, b = (
        hasher.keys(bases @ [math.cos(t), math.sin(t)]) for t in (0, math.acos(0.93))
    )
    tables = zip(a.swapaxes(0, 1), b.swapaxes(0, 1))
    assert (
        np.any(
            [probes_home_bucket(x, y) | probes_home_bucket(y, x) for x, y in tables],
            axis=0,
        ).mean()
        > 0.97
    )
    assert probes_home_bucket(a[1:, 0], a[:-1, 0]).mean() < 0.01


def test_rotation_preserves_angles():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(5, 32)))
    rotated = l2_normalize(
        cross_polytope.rotate(vectors.T, rng.choice([-1, 1], (3, 32, 1))).T
    )
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.near_duplicate_groups(
            table(spark, VECTOR_SCHEMA), 0.93
        ).collect()
        == []
    )
