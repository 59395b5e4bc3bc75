import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dewline.llm.neighbours import (
    ForestConfig,
    PrefixForest,
    Vectors,
    measure_recall,
    nearest_neighbours,
)
from dewline.llm.vector_cells import likely_cells
from tests.rows import create_df, collect_sorted

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_clusters(num_clusters, cluster_size):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(num_clusters, 32)), cluster_size, axis=0)
    return centroids + rng.normal(0, 0.2, centroids.shape)


def test_recall_and_scores_against_brute_force_across_shards_and_blocks(spark):
    embeddings = np.random.default_rng(0).normal(size=(3000, 32))
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(embeddings.tolist()))
    queries_df = vectors_df.filter("vec_id < 60")
    config = ForestConfig(shard_vectors=1000, block_queries=30)
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosines = unit_vectors[:60] @ unit_vectors.T
    expected_pairs = {
        (query, neighbour)
        for query in range(60)
        for neighbour in np.argsort(-cosines[query])[1:6]
    }

    results = collect_sorted(nearest_neighbours(queries_df, vectors_df, 5, config))
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(60) for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [cosines[row[0], row[2]] for row in results], abs=1e-14
    )
    recall = len(expected_pairs & {(row[0], row[2]) for row in results}) / len(
        expected_pairs
    )
    assert recall >= 0.95
    assert measure_recall(queries_df, vectors_df, 5, config) == pytest.approx(recall)


def test_forest_search_stops_early_when_neighbours_are_close():
    embeddings = generate_clusters(200, 10)
    index = PrefixForest(
        ForestConfig(),
        Vectors(np.arange(2000), embeddings, np.linalg.norm(embeddings, axis=1)),
    )
    candidates, _ = index(embeddings[0], np.arange(2000) == 0, 5)
    assert len(candidates) >= 5
    assert set(candidates) <= set(range(1, 10))


def test_similarity_floor_prunes_search_in_shard_without_neighbours():
    query, *embeddings = generate_clusters(2001, 1)
    shard = Vectors(
        np.arange(2000), np.array(embeddings), np.linalg.norm(embeddings, axis=1)
    )
    index = PrefixForest(ForestConfig(), shard)
    skip_mask = np.zeros(2000, bool)
    assert (
        len(index(query, skip_mask, 5, floor=0.9)[0])
        < 10
        < 500
        < len(index(query, skip_mask, 5)[0])
    )


def test_likely_cells_meets_target_recall_with_few_probes():
    rng = np.random.default_rng(2)
    queries, noise = rng.normal(size=(2, 1000, 14))
    signs = 0.9 * queries + math.sqrt(1 - 0.9**2) * noise > 0
    neighbour_cells = signs @ 2 ** np.arange(14)[::-1]
    probed_cells = [likely_cells(query, 0.9, 0.95) for query in queries]
    assert (
        np.mean(
            [
                cell in cells
                for cell, cells in zip(neighbour_cells, probed_cells, strict=True)
            ]
        )
        > 0.93
    )
    assert np.mean([len(cells) for cells in probed_cells]) < 2**14 / 20
    assert len(likely_cells(queries[0], 1.0, 0.95)) == 1
    assert len(likely_cells(queries[0], -math.inf, 0.95)) == 2**14


def test_finds_neighbours_across_cell_boundaries(spark, any_scale):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate(generate_clusters(300, 10).tolist())
    )
    assert (
        measure_recall(
            vectors_df.filter("vec_id % 20 = 0"),
            vectors_df,
            5,
            ForestConfig(32, 0.95, 50),
        )
        > 0.95
    )


def test_breaks_ties_by_lowest_id_in_skewed_group(spark):
    rows = [
        (n, [0.1, 0.7, 0.3] if n % 3 == 0 else [-1.0, float(n), -5.0])
        for n in range(300)
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 3"), vectors_df, 4, ForestConfig(shard_vectors=70)
    )
    assert collect_sorted(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (2, [5.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).withColumns(
        {"shard": lit("x"), "score": lit("y")}
    )
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.filter("false")).collect() == []
    assert nearest_neighbours(vectors_df.filter("false"), vectors_df).collect() == []
