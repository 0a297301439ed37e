import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import assert_rows_equal, connect_duckdb
from tierforge.llm import embedding_dedup
from tierforge.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tierforge.llm.queries import embedding_groups

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = brute_force_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, int(degree), roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_link_counts_and_groups_match_brute_force(frame, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 24))
    near_threshold = centroids.repeat(8, axis=0) + rng.normal(
        scale=0.27, size=(320, 24)
    )
    dense_cluster = centroids[0] + rng.normal(scale=0.02, size=(150, 24))
    chain = [
        centroids[1] * math.cos(step / 6) + centroids[2] * math.sin(step / 6)
        for step in range(15)
    ]
    vectors = np.vstack(
        [near_threshold, dense_cluster, chain, near_threshold[:30], [centroids[3]] * 40]
    ).astype("float32")
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.15).astype(int).tolist()
    rows = list(zip(ids, vectors.tolist(), labels))
    assert_rows_equal(
        find_near_duplicate_vectors(frame(VECTORS_SCHEMA, rows), tile_rows=tile_rows),
        brute_force_groups(rows),
    )


def test_counts_links_in_large_cluster_without_pairwise_comparison(frame, monkeypatch):
    rng = np.random.default_rng(2)
    captured_dfs = []
    original_tile_pairs = embedding_dedup._tile_pairs
    monkeypatch.setattr(
        embedding_dedup,
        "_tile_pairs",
        lambda *args: captured_dfs.append(original_tile_pairs(*args))
        or captured_dfs[0],
    )
    dense_cluster = rng.normal(size=24) + rng.normal(scale=0.05, size=(1500, 24))
    vectors = np.vstack([dense_cluster, rng.normal(size=(500, 24))]).astype("float32")
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    groups_df = find_near_duplicate_vectors(frame(VECTORS_SCHEMA, rows), tile_rows=32)
    assert_rows_equal(
        groups_df,
        [(n, 1499, 0, n == 0) if n < 1500 else (n, 0, n, True) for n in range(2000)],
    )
    num_tables = Hyperplanes.sized_for(2000, 0.93, 1e-4).tables
    assert (
        captured_dfs[0].agg(F.sum(F.size("members"))).first()[0]
        < 1.5 * num_tables * 2000
    )


def test_stored_embedding_groups_match_brute_force(spark, data_dir):
    assert_rows_equal(
        embedding_groups(spark, data_dir),
        brute_force_groups(
            connect_duckdb(data_dir).execute("FROM embeddings").fetchall()
        ),
    )


def test_invalid_vectors_and_null_labels_have_no_links(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    singleton_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    linked_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    vectors_df = frame(
        "vec_id bigint, embedding array<double>, label int",
        singleton_rows + linked_rows,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]
    expected += [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(vectors_df, "vector node content kept n_links")
        ),
        expected,
    )
    assert find_near_duplicate_vectors(frame(VECTORS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_false_negative_rate_is_bounded_at_every_dataset_size(vectors):
    planes = Hyperplanes.sized_for(vectors, 0.93, 1e-4)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** planes.bits) ** planes.tables <= 1e-4
    assert vectors / 2**planes.bits <= 256
