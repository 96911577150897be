"""Test the metric-space Jaccard join and its helpers against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm import jaccard_join, voronoi
from funnelkit.llm.components import connected_components
from funnelkit.llm.jaccard_join import jaccard_components, drop_near_duplicates
from funnelkit.llm.shingle_sets import build_shingle_sets
from tests.inspection import get_physical_plan, session_settings
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, Writer, make_documents_df, assign_ids


def generate_overlapping_clusters(seed: int, count: int) -> list[set[int]]:
    """Generate overlapping clusters of sets so that many pairs cross a Voronoi boundary."""
    rng = random.Random(seed)
    starts = [rng.randrange(count) for _ in range(count)]
    return [set(range(start, start + rng.randint(14, 20))) for start in starts]


def to_points_table(sets: list[set[int]]) -> pa.Table:
    atoms = [
        [{"atom": atom, "weight": 1} for atom in sorted(members)] for members in sets
    ]
    constants = {
        "copies": [1] * len(sets),
        "visits": [0] * len(sets),
        "region": ["r"] * len(sets),
    }
    sizes = list(map(len, sets))
    return pa.table(
        {"point": range(len(sets)), "size": sizes, "atoms": atoms, **constants}
    )


def assert_same_components(
    rows: list[dict], sets: list[set[int]], threshold: Fraction
) -> None:
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    degrees = sum((Counter({row["point"]: row["links"]}) for row in rows), Counter())
    assert degrees == Counter(node for pair in pairs for node in pair)
    nodes = range(len(sets))
    forest = [(row["point"], row["root"]) for row in rows]
    assert brute_force.components(nodes, forest) == brute_force.components(nodes, pairs)


@pytest.mark.parametrize("threshold", ["1/2", "3/4", "9/10", "1"])
@pytest.mark.parametrize("seed", range(3))
def test_cluster_region_finds_each_pair_exactly_once(seed, threshold):
    sets = generate_overlapping_clusters(seed, 400)
    actual = voronoi._cluster_region(to_points_table(sets), Fraction(threshold))
    assert_same_components(actual.to_pylist(), sets, Fraction(threshold))


def test_pivots_prune_most_comparisons_and_replicate_only_boundary_points():
    points = voronoi.Points.of(to_points_table(generate_overlapping_clusters(0, 400)))
    home_regions, membership = voronoi.assign_voronoi_regions(
        points, points[np.arange(16)], radius=0.25
    )
    assert membership[np.arange(400), home_regions].all()
    assert 400 < membership.sum() < 800
    assert np.square(membership.sum(axis=0)).sum() < 400**2 / 2


def test_oversized_regions_are_split_by_pivots_or_into_tiles(spark):
    dense_cluster = [
        set(range(1000, 1030)) - {1000 + n % 30} | {2000 + n} for n in range(70)
    ]
    sets = generate_overlapping_clusters(1, 150) + dense_cluster
    members = spark.createDataFrame(to_points_table(sets))
    actual = voronoi.join_regions(members, Fraction(3, 4), capacity=48)
    assert_same_components(actual.toArrow().to_pylist(), sets, Fraction(3, 4))


@pytest.mark.parametrize("count", [2, 3, 5, 9, 21])
def test_small_regions_still_use_pivots(count, monkeypatch):
    calls, original = [], voronoi._regions
    monkeypatch.setattr(
        voronoi, "_regions", lambda *args: calls.append(1) or original(*args)
    )
    sets = generate_overlapping_clusters(count, count)
    actual = voronoi._cluster_region(to_points_table(sets), Fraction(3, 4))
    assert_same_components(actual.to_pylist(), sets, Fraction(3, 4))
    assert calls


def test_core_points_are_counted_and_compared_only_with_border_points(
    spark, monkeypatch
):
    rng, template = random.Random(0), set(range(60))

    def make_variant(num_changes: int, offset: int = 0) -> set[int]:
        retained = rng.sample(sorted(template), len(template) - num_changes)
        return {
            atom + offset
            for atom in retained + rng.sample(range(100, 200), num_changes)
        }

    captured_tiles = []
    original = voronoi._cores_and_tiles

    def capture_tiles(clusters, capacity):
        cores, tiles = original(clusters, capacity)
        captured_tiles.append(tiles)
        return cores, tiles

    monkeypatch.setattr(voronoi, "_cores_and_tiles", capture_tiles)
    sets = [make_variant(rng.randint(0, 4)) for _ in range(300)]
    sets += [make_variant(rng.randint(5, 9)) for _ in range(20)]
    sets += [make_variant(2, offset=1000) for _ in range(150)]
    actual = voronoi.join_regions(
        spark.createDataFrame(to_points_table(sets)), Fraction(3, 4), 48
    )
    assert_same_components(actual.toArrow().to_pylist(), sets, Fraction(3, 4))
    copies_by_point = Counter(row.point for row in captured_tiles[0].collect())
    assert {copies_by_point[point] for point in range(300)} == {1}
    assert max(copies_by_point) < 320


def test_rare_atoms_are_excluded_from_matrix_product(monkeypatch):
    shapes, original = [], voronoi._matrix
    monkeypatch.setattr(
        voronoi, "_matrix", lambda *args: shapes.append(args[0]) or original(*args)
    )
    monkeypatch.setattr(voronoi, "_MATRIX_CELLS", 500)
    sets = [{-1, -2, *range(20 * n, 20 * n + 25)} for n in range(200)]
    points = voronoi.Points.of(to_points_table(sets))
    intersection_sizes, union_sizes = points[np.arange(50)].overlaps(points)
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in sets] for a in sets[:50]
    ]
    assert union_sizes.tolist() == [[len(a | b) for b in sets] for a in sets[:50]]
    assert shapes == [(50, 2), (200, 2)]


def test_incidental_shared_phrases_do_not_merge_groups_into_one_region(
    spark, monkeypatch
):
    regions, original = [], jaccard_join.join_regions

    def capture_regions(members, *args):
        regions.extend(row.region for row in members.select("region").collect())
        return original(members, *args)

    monkeypatch.setattr(jaccard_join, "join_regions", capture_regions)
    writer = Writer(3)
    sources = [writer.prose(120) for _ in range(30)]
    phrases = [writer.prose(6) for _ in range(31)]
    endings = [("", phrases[n], phrases[n + 1]) for n in range(30)]
    corpus = assign_ids(
        [f"{text} {end}" for text, ends in zip(sources, endings) for end in ends]
    )
    actual = jaccard_components(make_documents_df(spark, corpus), capacity=32)
    assert {row[0]: row[1:] for row in actual.collect()} == brute_force.jaccard_groups(
        corpus
    )
    assert list(Counter(regions).values()) == [3] * 30


def test_connected_components_match_union_find(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-50, 50), 20)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(60, 200)],
        (7, 7),
        (60, 99),
    ]
    actual = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    assert dict(actual.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_groups_and_link_counts_match_brute_force(spark):
    writer = Writer(0)
    footer = writer.prose(12)
    words = [f"w{number}" for number in range(8)]
    originals = [writer.prose(120) for _ in range(4)]
    texts = [
        writer.reworded(writer.choice(originals), writer.randint(0, 4))
        for _ in range(160)
    ]
    texts += [f"{writer.prose(writer.randint(1, 30))}\n{footer}" for _ in range(60)]
    texts += [" ".join(words[:count]) for count in (6, 7, 8)] + [
        "ONE\ttwo\x0bthree",
        "É",
        "é",
    ]
    # Templated pages that are linked directly, only through the bare template, or not at all.
    templates = [writer.prose(84) for _ in range(3)]
    texts += [
        f"{page} {writer.prose(num_words)}"
        for page, num_words in [*zip(templates, (5, 20, 20))] * 12
    ]
    texts.append(templates[1])
    long_text = writer.prose(30_000)
    corpus = assign_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            writer.reworded(long_text, 50),
        ]
    )
    actual = {
        row[0]: row[1:]
        for row in jaccard_components(make_documents_df(spark, corpus)).collect()
    }
    assert actual == brute_force.jaccard_groups(corpus)


def test_shuffles_packed_shingles_once_and_never_shuffles_text(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "'a b' AS text")
    nodes = get_physical_plan(build_shingle_sets(docs)).split("\n\n")
    shuffles = [node for node in nodes if ") Exchange\n" in node]
    assert [
        sum(f"{name}#" in node for node in shuffles) for name in ("values", "text")
    ] == [1, 0]


def test_keeps_first_document_per_group_with_all_columns(spark):
    docs = make_documents_df(spark, {3: "a b c", 1: "A  b c", 2: None, 4: None})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 4]


def test_deduplicates_on_earlier_texts_without_shuffling_them(spark, monkeypatch):
    plans, original = [], jaccard_join.stored
    monkeypatch.setattr(
        jaccard_join,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or original(df),
    )
    # Simulate having too many IDs to broadcast.
    monkeypatch.setattr("funnelkit.llm.corpus.broadcast_if_small", lambda df: df)
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(2, "one"), (3, "two"), (4, "three")], schema)
    earlier = spark.createDataFrame(
        [(1, "a b c"), (2, "a b c"), (3, "A b c"), (4, "d")], schema
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs, earlier=earlier)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4]
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    assert not any(") Exchange\n" in node and "text#" in node for node in nodes)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, {})).isEmpty()
