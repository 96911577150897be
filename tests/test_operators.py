"""Test the skew-resistant operators against simple reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.operators import frontier, periods, reachability
from funnelkit.operators.hot_keys import HOT_KEY_ROWS_CONF
from funnelkit.operators.joins import as_of_join, broadcast_if_small, salted_join
from funnelkit.operators.metrics import Measure, evaluate_metrics
from funnelkit.operators.reachability import count_origins, compute_hops_from_origins
from funnelkit.operators.running import number_rows, running
from funnelkit.operators.zone_graph import ZoneGraph
from funnelkit.sources.tables import Tables
from tests.comparison import assert_rows, collect_sorted_rows
from tests.inputs import AUGUST_1W, JULY_5W
from tests.inspection import get_physical_plan, session_settings

CLUSTER_LIKE_CONF = {
    HOT_KEY_ROWS_CONF: "100",
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


@pytest.mark.parametrize("hot_key_rows", ["2", "20", "70", "1000"])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(
    spark, include_current, hot_key_rows
):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2, None]), n, rng.choice([None, -5, n])) for n in range(200)
    ]
    df = make_df(spark, "key place value", rows)
    window = Window.partitionBy("key").orderBy("place")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected_df = df.select(
        "*", F.sum("value").over(window), F.max("value").over(window)
    )
    aggregates = {"sums": {"sum": F.col("value")}, "maxima": {"max": F.col("value")}}
    with session_settings(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        actual_df = running(
            df, ["key"], ["place"], include_current=include_current, **aggregates
        )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, [F.desc("value")], "position")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(0)
    fact_df = make_df(
        spark, "key id", [(rng.choice([1, 1, None, 3, n]), n) for n in range(200)]
    )
    dim_df = make_df(
        spark, "key name", [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (50, "e")]
    )
    joined_df = salted_join(fact_df, dim_df, ["key"], how, spread_by=["id"])
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows(joined_df, collect_sorted_rows(fact_df.join(dim_df, "key", how)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    key = F.when(F.col("id") < 10_000, hot_key).otherwise(F.col("id"))
    fact_df = spark.range(30_000).withColumn("key", key)
    dim_df = spark.range(30_000).toDF("key")
    with session_settings(spark, CLUSTER_LIKE_CONF):
        sizes = get_partition_sizes(
            salted_join(fact_df, dim_df, ["key"], "left", spread_by=["id"])
        )
    assert sum(sizes) == 30_000
    assert max(sizes) < 3_000


@pytest.mark.parametrize("step", ["0 SECOND", "1 MICROSECOND", "1 DAY"])
def test_running_aggregate_distributes_hot_key_at_any_timestamp_density(spark, step):
    time_expr = f"TIMESTAMP_NTZ '2026-03-08 02:30' + INTERVAL {step} * id AS time"
    df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id) AS key", time_expr)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        counts_df = running(df, ["key"], ["time", "id"], sums={"place": F.lit(1)})
        assert max(get_partition_sizes(counts_df.filter("place > 0"))) < 3_000
        assert_rows(
            counts_df.filter("key = 0").select("id", "place"),
            enumerate(range(1, 10_001)),
        )


def test_salted_join_rejects_full_join_to_avoid_duplicating_unmatched_rows(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


def test_only_small_tables_are_broadcast(spark):
    fact_df = spark.range(100)
    dim_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small, large = (
            fact_df.join(broadcast_if_small(dim_df, limit), "id") for limit in (10, 9)
        )
        assert "Broadcast" in get_physical_plan(small)
        assert "Broadcast" not in get_physical_plan(large)
        assert small.count() == large.count() == 10


@pytest.mark.parametrize(
    "hot_key_rows", ["2", "60", "1000"], ids=["all", "one", "none"]
)
def test_as_of_join_matches_brute_force_search(spark, hot_key_rows):
    rng = random.Random(0)

    def generate_rows(count):
        times = [
            None,
            *(datetime(1969, 12, 31) + timedelta(minutes=50 * n) for n in range(60)),
        ]
        return [
            (rng.choice([1, 1, 2, 3, None]), rng.choice(times), n) for n in range(count)
        ]

    probes = generate_rows(150)
    history = generate_rows(100)
    expected = []
    for key, time, probe_id in probes:
        matches = [
            row[1:] for row in history if key and time and row[0] == key and row[1]
        ]
        matches = [row for row in matches if row[0] <= time]
        expected.append((probe_id, max(matches)[1] if matches else None, len(matches)))
    input_dfs = make_df(spark, "key asked probe", probes), make_df(
        spark, "key time id", history
    )
    with session_settings(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        joined_df = as_of_join(*input_dfs, ["key"], "asked", ["time", "id"])
    assert_rows(joined_df.select("probe", "found.id", "found_count"), expected)


@pytest.mark.parametrize(
    ("zone_size", "summary_facts"), [(100, 512), (6, 512), (1, 512), (15, 1)]
)
def test_hops_and_origin_counts_match_breadth_first_search(
    spark, monkeypatch, zone_size, summary_facts
):
    monkeypatch.setattr(reachability, "SUMMARY_FACTS", summary_facts)
    for limit_name in ("_COUNTED_PER_WAVE", "_LISTED_PER_WAVE"):
        monkeypatch.setattr(frontier, limit_name, 2)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(59)] + [(7, 3), (3, 3)]
    edges += [(rng.randrange(60), rng.randrange(25)) for _ in range(12)]
    origins = [0, 1, 5, 40, 41, 77]
    expected = []
    for origin in origins:
        hops, queue = {origin: 0}, [origin]
        for node in queue:
            for target in (b for a, b in edges if a == node and b not in hops):
                hops[target] = hops[node] + 1
                queue.append(target)
        expected += [(node, origin, count) for node, count in hops.items()]

    edge_rows = [
        ("g", a // zone_size, str(a), b // zone_size, str(b), 1) for a, b in edges
    ]
    edge_rows.append(("other", 0, "0", 0, "5", 1))
    graph = (
        make_df(spark, "graph from_zone from_node zone node hops", edge_rows),
        make_df(
            spark,
            "graph zone node",
            [("g", node // zone_size, str(node)) for node in origins],
        ),
        ["graph"],
    )
    assert_rows(
        compute_hops_from_origins(*graph).selectExpr(
            "int(node)", "int(origin)", "hops"
        ),
        expected,
    )
    node_hops = {
        node: [hops for dst, _, hops in expected if dst == node]
        for node, _, _ in expected
    }
    assert_rows(
        count_origins(*graph).selectExpr("int(node)", "hops", "origins"),
        [(node, min(hops), len(hops)) for node, hops in node_hops.items()],
    )


def test_graph_summary_is_compact_unless_many_exit_nodes_are_interdependent():
    chain_edges = [
        (0 if n else 9, f"sum{n}", 0, f"sum{n + 1}", 1, None) for n in range(1000)
    ]
    term_edges = [(0, f"term{n}", 0, f"sum{n + 1}", 1, None) for n in range(1000)]
    rows = (
        chain_edges
        + term_edges
        + [(None, None, 0, f"term{n}", None, 1) for n in range(0, 1000, 2)]
    )

    def summarize(*exit_nodes: int) -> set[tuple]:
        exit_markers = [(None, None, 0, f"sum{n}", None, None) for n in exit_nodes]
        return set(
            reachability._summarize_graph(ZoneGraph(rows + exit_markers), 0, 0, True)
        )

    assert summarize(1000) == {
        (9, "sum0", 0, "sum1000", 1000, None),
        (0, "term0+", 0, "sum1000", 2, None),
        (None, None, 0, "term0+", None, 500),
    }
    assert summarize(*range(1, 1001)) == set(rows)


def test_evaluate_metrics_supports_custom_metrics(spark, tables_with):
    deals = [
        {
            "closed_at": "2026-07-31 23:00",
            "source": "all",
            "points": 10,
            "base_salary": 4,
        },
        {"closed_at": "2026-07-27", "source": "ads", "points": 2},
    ]
    tables = Tables(
        spark, tables_with(deals=deals, report_periods=[JULY_5W, AUGUST_1W])
    )
    measures = {
        "n": Measure(F.count("*")),
        "earned": Measure(F.sum("points")),
        "top_salary": Measure(F.max("base_salary"), when_idle=None),
    }
    ratios = {"mean": ("earned", "n")}
    assert_rows(
        evaluate_metrics(
            tables["deals"],
            "closed_at",
            tables["report_periods"],
            measures,
            ratios,
            "source",
        ),
        [
            ("july5", True, "all", 2, 12, 4, 6.0),
            ("july5", False, "all", 1, 10, 4, 10.0),
            ("july5", False, "ads", 1, 2, None, 2.0),
            ("august1", True, "all", 0, 0, None, None),
        ],
    )


def test_expand_by_period_handles_any_number_of_periods(spark):
    days_df = spark.range(70_000).selectExpr(
        "date_from_unix_date(id) start_date", "id period_id"
    )
    assert (
        periods.expand_by_period(spark.range(2), days_df).distinct().count() == 140_000
    )
    assert periods.expand_by_period(spark.range(2), days_df.limit(0)).isEmpty()
