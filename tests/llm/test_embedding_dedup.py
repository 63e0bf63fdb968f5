"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from gasday.llm import embedding_dedup, queries
from gasday.llm.embedding_dedup import (
    WINDOW,
    Calibration,
    count_collisions,
    link_embeddings,
)
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import values

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_counts_match_brute_force():
    query_projections, candidate_projections = np.random.default_rng(0).normal(
        size=(2, 9, 300)
    )
    expected = (
        np.abs(query_projections[:, :70, None] - candidate_projections[:, None, :])
        <= 0.3
    ).sum(axis=0)
    assert (
        count_collisions(query_projections[:, :70], candidate_projections, 0.3)
        == expected
    ).all()


def test_collision_threshold_separates_similar_and_dissimilar_pairs():
    rng = np.random.default_rng(0)
    calibration = Calibration(0.98, 0.99, 40, 1)
    vectors = normalize_vectors(rng.normal(size=(1_000, 64)))
    directions = calibration.directions(64)[0]
    projections = (
        directions @ vectors.T,
        directions @ make_vectors_at_cosine(rng, vectors, 0.98).T,
    )
    counts = count_collisions(*projections, WINDOW * calibration.radius)
    is_candidate = counts >= calibration.least_collisions()
    assert (
        is_candidate.diagonal().mean() >= 0.99
        and is_candidate.sum() - is_candidate.trace() < 10
    )


@pytest.mark.parametrize("tile_vectors", [1_000, 25])
def test_links_and_components_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(120, 16)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.988))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[1:2], 90, axis=0), 0.998)
    above_threshold = make_vectors_at_cosine(rng, base[2:30], 0.99)
    below_threshold = make_vectors_at_cosine(rng, base[30:60], 0.9799)
    vectors = np.vstack(
        [
            base,
            *chain,
            cluster,
            above_threshold,
            below_threshold,
            base[:5],
            base[:5],
            1e200 * base[5:8],
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))]
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    unit_vectors = normalize_vectors(
        vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    result_df = link_embeddings(
        make_embeddings_df(spark, rows), tile_vectors=tile_vectors
    )
    assert values(result_df, *COLUMNS) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in components.items()
    ]


def test_near_duplicate_cluster_is_counted_without_pairing_tiles(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(40, 16)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 3_000, axis=0), 0.9995)
    rows = [
        (n, vector, 1) for n, vector in enumerate(np.vstack([base, cluster]).tolist())
    ]
    link_tiles = embedding_dedup._link_tiles
    row_counts = []

    def link_tiles_spy(tiled_df, calibration):
        row_counts.append(tiled_df.count())
        return link_tiles(tiled_df, calibration)

    monkeypatch.setattr(embedding_dedup, "_link_tiles", link_tiles_spy)
    result_df = link_embeddings(make_embeddings_df(spark, rows), tile_vectors=30)
    assert values(result_df, "n_links") == [0] * 39 + [3_000] * 3_001
    assert row_counts[0] < 20 * len(rows)


def test_pairs_at_threshold_meet_target_recall_across_cells(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(600, 32)))
    vectors = np.vstack([base, make_vectors_at_cosine(rng, base, 0.980001)]).tolist()
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)]
    )
    assert (
        np.mean(values(link_embeddings(embeddings_df, tile_vectors=60), "n_links"))
        >= 0.99
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [2.0, 4.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    actual = values(link_embeddings(make_embeddings_df(spark, rows)), *COLUMNS)
    assert actual == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    assert link_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_query_returns_one_row_per_vector(spark, small_dir):
    result_df = queries.embedding_groups(spark, small_dir)
    assert result_df.dtypes == list(
        zip(COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert (
        result_df.count()
        == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    )
