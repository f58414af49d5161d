import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.llm import ball_tree, exact_search, jobs, jobs_sql, router, vectors
from holdfast.llm.ball_tree import BallTree
from holdfast.llm.learned_partitions import PartitionIndex, nearest_neighbours
from tests.comparing import assert_matches_sql
from tests.llm.building import make_df, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (None, [1.0, 1.0]),
    (9_000, None),
    (9_001, [1.0, None]),
    (9_002, [math.nan, 1.0]),
    (9_003, [-math.inf, 1.0]),
]


def brute_force_search(embeddings: dict, query_ids, k: int) -> list[tuple]:
    def dot_product(left, right):
        total = 0
        for a, b in zip(left, right):
            total += a * b
        return total

    neighbours = []
    for query_id in sorted(query_ids):
        scores = sorted(
            (-dot_product(embeddings[query_id], v), i)
            for i, v in embeddings.items()
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return neighbours


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def make_clustered_vectors(
    num_vectors: int, num_clusters: int, dim: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(num_clusters, dim))
    return centres[rng.integers(num_clusters, size=num_vectors)] + 0.2 * rng.normal(
        size=(num_vectors, dim)
    )


def test_exact_search_matches_brute_force_across_waves_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 150)
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", 4)
    monkeypatch.setattr(exact_search, "WAVE_GROWTH", 3)
    embeddings = dict(
        enumerate(np.random.default_rng(0).normal(size=(400, 3)).tolist(), -20)
    )
    embeddings |= {i: [2.0, -1.0, 0.5] for i in range(500, 700)} | {
        700: [0.0] * 3,
        702: [],
        704: [1.5],
    }
    df = make_df(
        spark,
        [*embeddings.items(), (4, embeddings[4]), (704, [0.5]), *INVALID_VECTOR_ROWS],
        VECTORS_SCHEMA,
    )
    quantized_df = exact_search.quantize_embeddings(
        add_conflicting_columns(df, "shard", "floor", "score", "rank"), 4
    )

    quantized = {
        i: [math.floor(4 * x) for x in vector] for i, vector in embeddings.items()
    }
    expected = brute_force_search(quantized, [i for i in embeddings if i % 2 == 0], 5)
    assert (
        collect_sorted_rows(
            exact_search.top_k(quantized_df, quantized_df.filter("vec_id % 2 = 0"), 5)
        )
        == expected
    )


def test_exact_search_keeps_large_scores_exact_and_clamps_to_int64(spark):
    rows = [
        (1, [2**31 + 1]),
        (2, [2**30 + 1]),
        (3, [2**62]),
        (4, [-(2**62)]),
        (5, [-(2**61)]),
    ]
    df = make_df(spark, rows, "vec_id long, embedding array<long>")
    assert collect_sorted_rows(exact_search.top_k(df, df.filter("vec_id = 1"), 9)) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, (2**31 + 1) * (2**30 + 1)),
        (1, 3, 4, -(2**63)),
        (1, 4, 5, -(2**63)),
    ]


def test_extreme_floats_can_be_quantized_and_searched(spark):
    df = make_df(
        spark, [(0, [3e38, 1.0]), (1, [-3e38, 0.0]), (2, [0.0, 1.0])], VECTORS_SCHEMA
    )
    quantized_df = exact_search.quantize_embeddings(df, 256)
    result_df = exact_search.top_k(quantized_df, quantized_df.filter("vec_id = 0"), 5)
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 256 * 256), (0, 2, 1, -(2**63))]


def test_ball_tree_prunes_most_leaves_and_all_with_high_min_score(monkeypatch):
    points = (100 * make_clustered_vectors(8_192, 32)).astype(np.int64)
    tree = BallTree.build(np.arange(8_192), points)
    leaf_scans = []
    original_inner_products = ball_tree.inner_products
    monkeypatch.setattr(
        ball_tree,
        "inner_products",
        lambda *args: leaf_scans.append(1) or original_inner_products(*args),
    )

    _, _, scores = tree.search(
        np.array([0]), points[:1], np.array([ball_tree.LOWEST_SCORE]), 5
    )
    assert scores.tolist() == sorted(points[1:] @ points[0], reverse=True)[:5]
    assert 0 < len(leaf_scans) < 32
    leaf_scans.clear()
    assert not tree.search(np.array([0]), points[:1], 10 * scores[:1], 5)[1].size
    assert not leaf_scans


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    result_df = jobs.exact_neighbours(spark, str(sample_dir))
    assert_matches_sql(result_df, jobs_sql.EXACT_NEIGHBOURS_SQL, sample_dir)


@pytest.mark.parametrize("job", [jobs.approximate_neighbours, jobs.exact_neighbours])
def test_neighbours_do_not_depend_on_arrow_batch_size(spark, sample_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4KB")
    assert collect_sorted_rows(job(session, str(sample_dir))) == collect_sorted_rows(
        job(spark, str(sample_dir))
    )


def test_partition_refinement_preserves_balance_and_reduces_edge_cut():
    points = make_clustered_vectors(2_000, 40)
    graph = router.build_knn_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True), 10
    )
    initial = np.arange(2_000) % 8
    refined = router.refine_balanced_partitions(
        graph, initial, np.random.default_rng(0)
    )
    assert np.abs(np.bincount(refined) - 250).max() <= 250 * router.IMBALANCE + 1
    assert (refined[graph] != refined[:, None]).mean() < 0.5 * (
        initial[graph] != initial[:, None]
    ).mean()


def test_few_probes_reach_target_recall_on_clustered_vectors(spark):
    embeddings = dict(enumerate(make_clustered_vectors(3_000, 60).tolist()))
    df = make_df(spark, embeddings.items(), VECTORS_SCHEMA)
    index = PartitionIndex.build(df, sample_rows=2_000)
    queries_df = df.filter("vec_id % 50 = 0")
    assert len(index.sizes) == 27 and index.sizes.sum() == 3_000

    ground_truth = brute_force_search(embeddings, range(0, 3_000, 50), 10)
    actual_recall = recall(
        collect_sorted_rows(index.search(queries_df, 10, probes=4)), ground_truth
    )
    assert actual_recall >= 0.9
    assert index.recall_by_probes(queries_df, 10)[3] == pytest.approx(actual_recall)


def test_regions_are_subdivided_when_sample_is_too_small_for_all_partitions(spark):
    embeddings = dict(enumerate(make_clustered_vectors(6_000, 90).tolist()))
    embeddings |= {i: embeddings[7] for i in range(6_000, 9_000)}
    df = make_df(spark, embeddings.items(), VECTORS_SCHEMA)
    index = PartitionIndex.build(df, sample_rows=512)
    queries_df = df.filter("vec_id % 200 = 0")
    assert index.router.regions.partitions == 8
    assert np.count_nonzero(index.sizes) >= 24 and index.sizes.sum() == 9_000

    ground_truth = brute_force_search(embeddings, range(0, 9_000, 200), 10)
    actual_recall = recall(
        collect_sorted_rows(index.search(queries_df, 10, probes=5)), ground_truth
    )
    assert actual_recall >= 0.9
    assert index.recall_by_probes(queries_df, 10)[4] == pytest.approx(actual_recall)


@pytest.mark.parametrize(("distinct", "partitions"), [(0, 1), (1, 1), (3, 3), (300, 4)])
def test_duplicates_in_sample_do_not_change_router(distinct, partitions):
    points = make_clustered_vectors(distinct, 8)
    with_duplicates = np.vstack([points, points[:1].repeat(200, axis=0)])
    expected, actual = (
        router.Router.fit(sample, 4, seed=0) for sample in (points, with_duplicates)
    )
    assert actual.partitions == partitions
    assert np.array_equal(actual.weights, expected.weights)


def test_probing_all_partitions_matches_brute_force_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 16 * 40)
    embeddings = dict(enumerate(make_clustered_vectors(400, 5).tolist()))
    embeddings |= {i: embeddings[7] for i in range(400, 600)} | {600: [3.0, 1.0]}
    df = make_df(
        spark,
        [
            *embeddings.items(),
            (4, embeddings[4]),
            (604, [0.0]),
            (608, []),
            *INVALID_VECTOR_ROWS,
        ],
        VECTORS_SCHEMA,
    )
    df = add_conflicting_columns(df, "part", "row_block", "score", "rank")
    result_df = PartitionIndex.build(df).search(
        df.filter("vec_id % 4 = 0"), 6, probes=99
    )
    assert collect_sorted_rows(result_df) == brute_force_search(
        embeddings, range(0, 601, 4), 6
    )


def test_search_probes_more_partitions_until_it_has_k_neighbours(spark):
    df = make_df(
        spark, enumerate(make_clustered_vectors(300, 4).tolist()), VECTORS_SCHEMA
    )
    assert (
        PartitionIndex.build(df).search(df.filter("vec_id < 3"), 200, 1).count() == 600
    )


@pytest.mark.parametrize("rows", [{}, {0: [1.0]}, {0: [1.0], 1: [1.0], 2: [-2.0]}])
def test_both_searches_return_all_candidates_when_fewer_than_k(spark, rows):
    df = make_df(
        spark, [*rows.items(), *(INVALID_VECTOR_ROWS if rows else [])], VECTORS_SCHEMA
    )
    assert collect_sorted_rows(nearest_neighbours(df, df, 5)) == brute_force_search(
        rows, rows, 5
    )
    assert collect_sorted_rows(exact_search.top_k(df, df, 5)) == brute_force_search(
        rows, rows, 5
    )


def test_approximate_neighbours_reach_target_recall_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    embeddings = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = brute_force_search(
        embeddings, [i for i in embeddings if i % 20 == 0], len(embeddings)
    )
    actual = collect_sorted_rows(
        jobs.approximate_neighbours(spark, str(data_root / "sf0.1"))
    )
    expected = [row for row in ground_truth if row[1] <= 20]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert {(q, i, score) for q, _, i, score in actual} <= {
        (q, i, s) for q, _, i, s in ground_truth
    }
