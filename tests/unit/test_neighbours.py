import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from tabwright.neighbours import partitioned, placement
from tabwright.neighbours.blocks import Block
from tabwright.neighbours.cells import KDTree
from tabwright.neighbours.index import NeighbourIndex, explode_neighbours
from tabwright.neighbours.probes import DistanceProfile, distance_profile
from tabwright.neighbours.voting import binary_votes, plurality_vote
from tabwright.runtime.storage import freeze
from tests import brute_force
from tests.support import physical_plan, rows, count_shuffled_rows, get_shuffle_schemas

PARTITIONED_SEARCH_OPTIONS = {"broadcast_bytes": 0, "cell_rows": 60}


def vectors(rng, n):
    """Generate vectors with tied distances, one-hot columns, outliers and about 1/3 duplicates."""
    matrix = np.hstack(
        [rng.normal(size=(n, 3)).round(1), 3 * np.eye(4)[rng.choice(4, n)]]
    )
    matrix[rng.random(n) < 0.01, 0] = 500
    matrix[rng.random(n) < 1 / 3] = [0, 0, 0, 3, 0, 0, 0]
    return matrix


@pytest.fixture
def points(table):
    def make_points_df(matrix):
        records = [(i, i % 2, list(vector)) for i, vector in enumerate(matrix)]
        return table("id long, label int, features array<double>", records)

    return make_points_df


@pytest.fixture
def home_plans(monkeypatch):
    """Capture the physical plans of home-region searches, which run before `search` returns."""
    plans = []

    def spy_freeze(df):
        plans.append(physical_plan(df))
        return freeze(df)

    monkeypatch.setattr(partitioned, "freeze", spy_freeze)
    return plans


def assert_exact_neighbours(result_df, queries, train, k, p):
    neighbours_by_id = dict(result_df.select("id", "neighbours").collect())
    assert len(neighbours_by_id) == len(queries)
    for i, query in enumerate(queries):
        ids, distances = brute_force.nearest(query, train, np.arange(len(train)), k, p)
        assert [(n.id, n.label) for n in neighbours_by_id[i]] == [
            (key, key % 2) for key in ids
        ]
        assert [n.distance for n in neighbours_by_id[i]] == approx(list(distances))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    n=st.integers(1, 600),
    k=st.sampled_from([1, 5, 51]),
    p=st.sampled_from([1, 2]),
    scale=st.sampled_from([1e-10, 1e-4, 1, 1e6, 1e20]),
    offset=st.sampled_from([0, 1e8]),
)
def test_candidate_pruning_preserves_nearest_neighbours(seed, n, k, p, scale, offset):
    rng = np.random.default_rng(seed)
    train = vectors(rng, n) * scale + offset
    queries = vectors(rng, 20) * scale + offset
    ids = rng.permutation(n)
    block = Block(train, ids, np.zeros(n, np.int32)).without_surplus_copies(k)
    for query, actual in zip(
        queries, block.nearest(queries, k, p).to_pylist(), strict=True
    ):
        assert [n["id"] for n in actual] == list(
            brute_force.nearest(query, train, ids, k, p)[0]
        )


@pytest.mark.parametrize(
    "layout", [{}, PARTITIONED_SEARCH_OPTIONS], ids=["broadcast", "in cells"]
)
def test_knn_join_is_exact(points, layout):
    rng = np.random.default_rng(1)
    train = vectors(rng, 1200)
    queries = vectors(rng, 300)
    index = NeighbourIndex.build(points(train), "id", "label", 51, **layout)
    for k, p in [(5, 2), (51, 1)]:
        result_df = index.search(points(queries), "id", k, p)
        assert_exact_neighbours(result_df, queries, train, k, p)
        plan = physical_plan(result_df)
        assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("max_cells, sharded", [(1000, False), (4, True)])
def test_oversized_cells_are_split_or_sharded(points, monkeypatch, max_cells, sharded):
    monkeypatch.setattr(placement, "SAMPLE_BYTES", 8 * 7 * 50)
    monkeypatch.setattr(placement, "MAX_CELLS", max_cells)
    monkeypatch.setattr(partitioned, "LANE_ROWS", 40)
    rng = np.random.default_rng(2)
    train = vectors(rng, 1200)
    queries = vectors(rng, 200)
    index = NeighbourIndex.build(
        points(train), "id", "label", 5, **PARTITIONED_SEARCH_OPTIONS
    )
    assert (max(index.points.shards.values()) > 1) == sharded
    for p in (1, 2):
        assert_exact_neighbours(
            index.search(points(queries), "id", 5, p), queries, train, 5, p
        )


def test_search_does_not_shuffle_training_rows(spark, points, home_plans):
    rng = np.random.default_rng(4)
    train = rng.normal(size=(1500, 5))
    queries = rng.normal(size=(100, 5))
    index = NeighbourIndex.build(
        points(train), "id", "label", 5, **PARTITIONED_SEARCH_OPTIONS
    )
    result_df = index.search(points(queries), "id", 5)
    for plan in (home_plans[0], physical_plan(result_df)):
        assert "Exchange hashpartitioning(_part" in plan
        assert "Exchange hashpartitioning(part" not in plan
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_queries_resolved_in_home_region_are_not_reshuffled(points):
    rng = np.random.default_rng(5)
    train = rng.normal(size=(500, 3))
    queries = rng.normal(size=(100, 3))
    index = NeighbourIndex.build(
        points(train), "id", "label", 5, **PARTITIONED_SEARCH_OPTIONS
    )
    result_df = index.search(points(queries), "id", 5)
    assert count_shuffled_rows(result_df) == 0
    assert_exact_neighbours(result_df, queries, train, 5, 2)


def test_hot_region_search_is_repartitioned(points, home_plans, monkeypatch):
    monkeypatch.setattr(placement, "REGION_ROWS", 100)
    monkeypatch.setattr(partitioned, "LANE_ROWS", 10)
    monkeypatch.setattr(partitioned, "_HOME_QUERIES", 30)
    rng = np.random.default_rng(6)
    train = vectors(rng, 900)
    queries = vectors(rng, 600)
    index = NeighbourIndex.build(
        points(train), "id", "label", 51, **PARTITIONED_SEARCH_OPTIONS
    )
    result_df = index.search(points(queries), "id", 51)
    assert index.points.lane_rows == 100
    assert "Exchange hashpartitioning(part" in home_plans[0]
    assert_exact_neighbours(result_df, queries, train, 51, 2)


def test_neighbour_merge_shuffles_primitive_arrays_and_matches_broadcast(points):
    rng = np.random.default_rng(7)
    # On this grid, many Manhattan distances lie halfway between two rounded values.
    train, queries = (rng.integers(0, 40, (n, 5)) * 5e-10 for n in (1500, 100))
    partitioned_df, broadcast_df = (
        NeighbourIndex.build(points(train), "id", "label", 51, **layout)
        .search(points(queries), "id", 51, p=1)
        .select("id", "neighbours")
        for layout in (PARTITIONED_SEARCH_OPTIONS, {})
    )
    shuffle_dtypes = [
        list(schema.values()) for schema in get_shuffle_schemas(partitioned_df)
    ]
    assert ["bigint", "array<bigint>", "array<int>", "array<double>"] in shuffle_dtypes
    assert "struct" not in str(shuffle_dtypes)
    assert rows(partitioned_df) == rows(broadcast_df)


def test_cross_cell_neighbours_are_joined_by_query_key(points, table):
    train_df = points(np.arange(32.0)[:, None])
    index = NeighbourIndex.build(
        train_df, "id", "label", 3, broadcast_bytes=0, cell_rows=16
    )

    def search(*queries):
        queries_df = table(
            "id long, features array<double>", [(key, [x]) for key, x in queries]
        )
        return rows(index.search(queries_df, "id", 3), "id", "neighbours.id")

    assert search((1, 15.4)) == [(1, [15, 16, 14])]
    assert search((None, 15.4), (1, 15.4)) == [(None, [15, 14, 13]), (1, [15, 16, 14])]
    assert search((1, 15.4), (1, 15.4)) == [(1, [15, 16, 16])] * 2


def test_extreme_outlier_does_not_skew_kd_tree_cells():
    sample = np.r_[np.arange(999.0), 1e15][:, None]
    assert np.bincount(KDTree.from_sample(sample, 100).home(sample)).max() <= 100


def test_approximate_search_meets_target_recall(points):
    rng = np.random.default_rng(3)
    train = rng.normal(size=(1500, 5))
    queries = rng.normal(size=(300, 5))
    index = NeighbourIndex.build(
        points(train), "id", "label", 5, **PARTITIONED_SEARCH_OPTIONS
    )
    pairs = explode_neighbours(
        index.search(points(queries), "id", 5, recall=0.9), "id"
    ).collect()
    exact = [
        brute_force.nearest(query, train, np.arange(1500), 5, 2)[0] for query in queries
    ]
    assert len({(pair.query_id, pair.train_id) for pair in pairs}) == 1500
    assert 0.9 <= np.mean([pair.train_id in exact[pair.query_id] for pair in pairs]) < 1


@pytest.mark.parametrize(
    "layout", [{}, PARTITIONED_SEARCH_OPTIONS], ids=["broadcast", "in cells"]
)
def test_search_others_excludes_self_and_handles_fewer_than_k_rows(points, layout):
    df = points(np.array([[0.0], [0.0], [2.0]]))
    index = NeighbourIndex.build(df, "id", "label", 6, **layout)
    result_df = index.search_others(df, "id", 5)
    assert rows(result_df, "id", "neighbours.id") == [
        (0, [1, 2]),
        (1, [0, 2]),
        (2, [0, 1]),
    ]
    assert index.search(df.limit(0), "id", 5).isEmpty()


def test_empty_index_returns_no_votes(points):
    index = NeighbourIndex.build(points([]), "id", "label", 5)
    result_df = index.search(points([[1.0]]), "id", 5)
    assert rows(binary_votes(result_df, [5]), "positive_votes", "predicted") == [(0, 0)]
    assert rows(plurality_vote(result_df), "predicted", "votes") == [(None, 0)]
    with pytest.raises(ValueError, match="k must"):
        index.search(result_df, "id", 6)


def test_voting_breaks_ties_by_smallest_label(spark):
    def make_df(*labels):
        structs = [F.struct(F.lit(label).alias("label")) for label in labels]
        return spark.range(1).select(F.array(*structs).alias("neighbours"))

    assert rows(binary_votes(make_df(1, 0, 1), [1, 2, 9])) == [
        (1, 1, 1),
        (2, 1, 0),
        (9, 2, 1),
    ]
    assert rows(plurality_vote(make_df(7, 3, 7, 3, 1)), "predicted", "votes") == [
        (3, 2)
    ]


def test_distance_profile(points):
    train_df = points([[0.0], [1.0], [3.0], [8.0]])
    assert distance_profile(train_df, [[0.0]]) == (1, 0, 2, 8, 0)
    assert distance_profile(train_df, [[0.0], [8.0]], nearest_rank=2) == (
        2,
        3,
        4,
        8,
        0.375,
    )
    assert distance_profile(train_df.limit(0), [[0.0]]) == DistanceProfile(1)
    assert distance_profile(train_df, []) == DistanceProfile(0)
