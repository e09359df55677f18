from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import compute_reference_components, add_decoy_columns
from tests.support import assert_same_rows, rows, run_sql, collect_sorted_tuples
from tillroll.check_sql import load_check_sql
from tillroll.llm import embedding_dedup, queries
from tillroll.llm.embedding_dedup import (
    compute_cosine_upper_bounds,
    find_embedding_duplicates,
    quantise,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def generate_clustered_vectors(
    count: int, dimensions: int = 48
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and labels, with exact duplicates and many cosines just above or below 0.98."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, dimensions))[rng.zipf(1.5, count) % 12]
    vectors = (centroids + 0.165 * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors[::9] = vectors[0]
    return vectors.astype(np.float64), rng.zipf(3, count) % 3


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [sampler(size=(150, dimensions)) for sampler in (rng.normal, rng.laplace)]
    )
    quantised = quantise(vectors)
    slack = compute_cosine_upper_bounds(quantised, quantised) - compute_cosine_matrix(
        vectors
    )
    assert quantised.codes.dtype == np.int8
    assert 0 <= slack.min() and slack.max() < 0.06


def test_matches_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_STRIP_ROWS", 16)
    vectors, labels = generate_clustered_vectors(600)
    adjacency = (
        (compute_cosine_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = compute_reference_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    embeddings_df = spark.createDataFrame(
        zip(range(600), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    actual = collect_sorted_tuples(
        find_embedding_duplicates(embeddings_df, block_bytes=70 * 48)
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]
    assert 30 < len(set(component_ids.values())) < 500


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    input_rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [(30, [3.0, 4.0], None), (31, [3.0, 4.0], None), (32, [3.0, 4.0], 2)]
    input_rows += [(33, [3.0, 4.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in input_rows]
    input_rows += [(None, [3e-300, 4e-300], 1), (1, [3.0, 4.0], 1), (1, [3.0, 4.0], 1)]
    input_rows += [(2, [3e300, 4e300], 1)]
    expected_duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    embeddings_df = add_decoy_columns(
        spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA), "node", "vector", "kept"
    )
    assert (
        collect_sorted_tuples(find_embedding_duplicates(embeddings_df))
        == expected_duplicates + expected_singletons
    )
    assert find_embedding_duplicates(embeddings_df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    vectors, labels = generate_clustered_vectors(200)
    embedding = pa.array([*vectors, None, [0.0] * 48], pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": range(202), "embedding": embedding, "label": [*labels, 1, 1]}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(str(tmp_path), load_check_sql(queries.near_duplicate_embeddings))
    assert_same_rows(
        rows(queries.near_duplicate_embeddings(spark, str(tmp_path))), expected
    )
