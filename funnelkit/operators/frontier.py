"""Reachability by label propagation, for graphs whose zones are too interconnected to summarise.

A task holds one zone and the *labels* of its boundary nodes: the minimum hop count from a source so
far, and which of the source's origins reach the node. It traverses its zone and labels the exit
nodes. Joins propagate changed labels across zone boundaries, and only the zones that receive them
are traversed again, until convergence. Labels improve monotonically, so the loop terminates after
as many iterations as a shortest path has boundary crossings.

Origins are processed in fixed-size batches (*waves*), each in separate tasks, which bounds the
labels per task regardless of the number of origins. See :mod:`funnelkit.operators.reachability`
for terminology.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.functions.columns import integer_divide
from funnelkit.operators.records import union_by_name
from funnelkit.operators.zone_graph import (
    FACT_COLUMNS,
    Condensation,
    Node,
    ZoneGraph,
    shortest_distances,
)
from funnelkit.session import add_package_to_worker_path
from funnelkit.sources.store import Store

# When counting, a wave is a single source with one bit per origin. Otherwise each origin is a source.
_COUNTED_PER_WAVE = 4096
_LISTED_PER_WAVE = 64

_LABEL_COLUMNS = ["zone", "node", "source", "hops", "bits"]
_SEARCH_RESULT_SCHEMA = (
    "zone long, node string, source string, hops int, bits binary, origins long"
)


def propagate_labels(
    edges: DataFrame, origins: DataFrame, graph_keys: Sequence[str], merge_origins: bool
) -> DataFrame:
    """Return the minimum ``hops`` and ``origins`` count per node and ``source`` that reaches it.

    A source is an origin's name or, with ``merge_origins``, one of many disjoint sets of origins.
    """
    scratch_store = Store(edges.sparkSession)
    task_keys = [*graph_keys, "task", "wave"]

    def materialize(df: DataFrame) -> DataFrame:
        return scratch_store.write_unfinished(scratch_store.new_folder("graph"), df)

    cross_zone_edges = materialize(
        edges.where("from_zone != zone")
        .selectExpr(
            *graph_keys, "from_zone AS zone", "from_node AS node", "zone AS task"
        )
        .distinct()
    )
    zones = union_by_name(
        [edges, cross_zone_edges.drop("task").distinct()]
    ).withColumns({"task": F.col("zone"), "origins": F.lit(0)})
    zones, seeds = materialize(zones), materialize(
        _build_seed_labels(origins, graph_keys, merge_origins)
    )

    def search_zones(
        labels: DataFrame, tasks: DataFrame, exits_only: bool
    ) -> DataFrame:
        tasks = tasks.select(task_keys).distinct()
        task_inputs = union_by_name(
            [
                labels.join(tasks, task_keys, "left_semi"),
                zones.join(tasks, [*graph_keys, "task"]),
            ]
        )
        return _search(task_inputs, task_keys, merge_origins, exits_only)

    boundary_labels = seeds
    frontier = seeds
    exit_labels = seeds.limit(0)
    previous_dir = None
    while not frontier.isEmpty():
        current_dir = scratch_store.new_folder("labels")
        new_labels = search_zones(boundary_labels, frontier, exits_only=True)
        exit_labels = scratch_store.write_unfinished(
            current_dir, _upsert_labels(exit_labels, new_labels, graph_keys)
        )
        if previous_dir:
            scratch_store.discard(previous_dir)
        propagated = exit_labels.join(cross_zone_edges, [*graph_keys, "zone", "node"])
        boundary_labels = union_by_name([seeds, propagated])
        frontier = propagated.where("is_changed")
        previous_dir = current_dir
    return search_zones(boundary_labels, boundary_labels, exits_only=False).drop(
        "task", "wave", "zone", "bits"
    )


def _build_seed_labels(
    origins: DataFrame, graph_keys: Sequence[str], merge_origins: bool
) -> DataFrame:
    """Build each origin's initial zero-hop label. A window partition holds at most one zone."""
    wave_size = _COUNTED_PER_WAVE if merge_origins else _LISTED_PER_WAVE
    origin_index = (
        F.row_number().over(Window.partitionBy(*graph_keys, "zone").orderBy("node")) - 1
    )
    bit = F.col("number") % (wave_size if merge_origins else 1)
    wave = F.concat_ws(":", "zone", integer_divide("number", wave_size))
    hex_mask = F.concat(
        F.substring(F.lit("1248"), bit % 4 + 1, 1), F.repeat(F.lit("0"), bit / 4)
    )
    return origins.withColumn("number", origin_index).select(
        *graph_keys,
        "zone",
        "node",
        F.col("zone").alias("task"),
        wave.alias("wave"),
        (wave if merge_origins else F.col("node")).alias("source"),
        F.lit(0).alias("hops"),
        F.unhex(hex_mask).alias("bits"),
    )


def _upsert_labels(
    exit_labels: DataFrame, found: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Upsert labels and flag changes. Overwriting is safe: searches use all known boundary labels."""
    keys = [*graph_keys, "wave", "zone", "node", "source"]
    old, new = (
        df.select(*keys, F.struct("hops", "bits").alias(name))
        for name, df in (("old", exit_labels), ("new", found))
    )
    return (
        old.join(new, keys, "full")
        .selectExpr(*keys, "coalesce(new, old) AS label", "old")
        .selectExpr(*keys, "label.*", "NOT label <=> old AS is_changed")
    )


def _search(
    given: DataFrame, task: Sequence[str], with_sets: bool, exits_only: bool
) -> DataFrame:
    add_package_to_worker_path(given.sparkSession)
    result_schema = StructType(
        [*given.select(*task).schema, *StructType.fromDDL(_SEARCH_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def search_zone(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        task_zone = key[-2].as_py()
        facts = table.filter(table["source"].is_null()).select(FACT_COLUMNS)
        graph = ZoneGraph(zip(*facts.to_pydict().values()))
        labels_by_source = defaultdict(dict)
        labels = table.filter(table["source"].is_valid()).select(_LABEL_COLUMNS)
        for zone, name, source, hops, bits in zip(*labels.to_pydict().values()):
            labels_by_source[source][zone, name] = (hops, int.from_bytes(bits))

        exits = set(graph.exits)
        for source, start_labels in labels_by_source.items():
            output_rows = [
                (
                    *node,
                    source,
                    hops,
                    _bitset_to_bytes(bits) if exits_only else None,
                    bits.bit_count(),
                )
                for node, hops, bits in _compute_labels(graph, start_labels, with_sets)
                if (node in exits if exits_only else node[0] == task_zone)
            ]
            if output_rows:
                key_arrays = [pa.repeat(value, len(output_rows)) for value in key]
                yield pa.record_batch(
                    [*key_arrays, *zip(*output_rows)], schema=arrow_schema
                )

    projected = given.select(*task, *FACT_COLUMNS, "source", "bits")
    return projected.groupBy(*task).applyInArrow(search_zone, result_schema)


def _compute_labels(
    graph: ZoneGraph, start_labels: dict[Node, tuple[int, int]], with_sets: bool
) -> Iterator[tuple[Node, int, int]]:
    distances = shortest_distances(
        graph.targets, {node: hops for node, (hops, _) in start_labels.items()}
    )
    if not with_sets:
        return ((node, hops, 1) for node, hops in distances.items())
    condensed = Condensation(graph, distances)
    bitsets = dict(
        condensed.spread({node: bits for node, (_, bits) in start_labels.items()})
    )
    return (
        (node, hops, bitsets[condensed.places[node]])
        for node, hops in distances.items()
    )


def _bitset_to_bytes(bits: int) -> bytes:
    return bits.to_bytes((bits.bit_length() + 7) // 8)
