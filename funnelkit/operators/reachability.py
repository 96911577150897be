"""Compute reachability and hop counts from origin nodes, for graphs with mostly local edges.

Traversing one edge per Spark job would take as many jobs as the longest path has edges. Instead,
the caller partitions the graph into *zones* of bounded size, numbered so that neighbours get close
IDs, and one task processes each zone. The task sees the rest of its graph through *summaries*: a
range of zones reduced to the shortest paths to its *exits*, the nodes that other zones depend on.
Each level merges sixteen summaries into one, so the number of passes is logarithmic in the number
of zones. A single pass is enough when no edge crosses zones.

Summaries are bounded in size. A graph with too many cross-zone edges to fit that limit falls back
to :mod:`funnelkit.operators.frontier`, which gives the same result in more passes.

The ``graph`` columns identify independent graphs. A node is a ``zone`` and a ``node`` name. An edge
leads from ``from_zone`` and ``from_node`` to a node that depends on it, with weight ``hops``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.operators.frontier import propagate_labels
from funnelkit.operators.joins import broadcast_if_small, salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.zone_graph import (
    FACT_SCHEMA,
    FACT_COLUMNS,
    Condensation,
    ZoneGraph,
    shortest_distances,
)
from funnelkit.session import checkpoint, add_package_to_worker_path

# Maximum facts per summary. If any summary overflows, its graph falls back to label propagation.
SUMMARY_FACTS = 512

_OVERFLOW_MARKER = (None,) * len(FACT_COLUMNS)
_BITS_PER_LEVEL = 4
_ORIGINS_PER_PASS = 4096
_OUTPUT_BATCH_ROWS = 50_000
# Work budget for building a summary, as a multiple of the cost of reading its facts.
_SUMMARY_BUDGET_FACTOR = 64


def compute_hops_from_origins(
    edges: DataFrame, origins: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Return one row per node and ``origin`` that reaches it, with the minimum ``hops``.

    An origin reaches itself in 0 hops, and cycles are supported. ``edges`` should be checkpointed.
    """
    facts, propagated = _assign_facts_to_tasks(
        edges, origins, graph, merge_origins=False
    )
    distances = _apply_per_group(
        facts,
        [*graph, "task"],
        _compute_origin_distances,
        "node string, origin string, hops int",
    )
    if propagated is None:
        return distances.drop("task")
    return distances.drop("task").union(
        propagated.select(*graph, "node", "source", "hops")
    )


def count_origins(
    edges: DataFrame, origins: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Return each reachable node's ``hops`` from the nearest origin and its count of ``origins``.

    Node-origin pairs are never materialized. ``edges`` should be checkpointed.
    """
    facts, propagated = _assign_facts_to_tasks(
        edges, origins, graph, merge_origins=True
    )
    counts = _apply_per_group(
        facts,
        [*graph, "task"],
        _compute_origin_counts,
        "node string, hops int, origins long",
    )
    if propagated is None:
        return counts.drop("task")
    fallback_counts = propagated.groupBy(*graph, "node").agg(
        F.min("hops"), F.sum("origins")
    )
    return counts.drop("task").union(fallback_counts)


def _assign_facts_to_tasks(
    edges: DataFrame, origins: DataFrame, graph: Sequence[str], merge_origins: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each zone's ``task`` its local facts, plus summaries covering every other zone once.

    Graphs whose summaries overflow are excluded. The second return value holds their propagated
    labels, or None if there are no such graphs.
    """

    def zone_range_id(zone: str, level: int) -> Column:
        return F.shiftright(zone, min(_BITS_PER_LEVEL * level, 63))

    def build_summaries(facts: DataFrame, level: int) -> DataFrame:
        boundary_edges = edges.where(
            zone_range_id("from_zone", level) != zone_range_id("zone", level)
        )
        exits = boundary_edges.selectExpr(
            *graph, "from_zone AS zone", "from_node AS node"
        ).distinct()
        grouped = union_by_name([facts, exits]).withColumn(
            "part", zone_range_id("zone", level)
        )
        summarize = partial(
            _summarize_with_limit,
            level=level,
            merge_origins=merge_origins,
            most=SUMMARY_FACTS,
        )
        return checkpoint(
            _apply_per_group(grouped, [*graph, "part"], summarize, FACT_SCHEMA)
        )

    local_facts = union_by_name(
        [edges, origins.select(*graph, "zone", "node", F.lit(1).alias("origins"))]
    )
    tasks = local_facts.select(*graph, F.col("zone").alias("task")).distinct()
    # The highest level at which an edge's endpoints are in different zone ranges.
    split_level = F.length(F.hex(F.expr("from_zone ^ zone"))) - 1
    levels = edges.where("from_zone != zone").select(split_level).distinct().collect()
    task_facts = [local_facts.withColumn("task", F.col("zone"))]
    summaries = None
    for (level,) in sorted(levels):
        summaries = build_summaries(local_facts, 0) if summaries is None else summaries
        summaries = build_summaries(summaries, level) if level else summaries
        siblings = salted_join(
            tasks.withColumn("parent", zone_range_id("task", level + 1)),
            summaries.withColumn("parent", zone_range_id("part", 1)),
            [*graph, "parent"],
            spread_by=["task"],
        )
        task_facts.append(siblings.where(F.col("part") != zone_range_id("task", level)))
    if not levels or (overflow_markers := summaries.where(F.isnull("node"))).isEmpty():
        return union_by_name(task_facts), None
    overflow_graphs = broadcast_if_small(overflow_markers.select(*graph).distinct())
    fallback_inputs = (
        df.join(overflow_graphs, list(graph), "left_semi") for df in (edges, origins)
    )
    remaining_facts = union_by_name(task_facts).join(
        overflow_graphs, list(graph), "left_anti"
    )
    return remaining_facts, propagate_labels(*fallback_inputs, graph, merge_origins)


def _apply_per_group(
    facts: DataFrame,
    keys: Sequence[str],
    group_fn: Callable[[ZoneGraph, int], Iterable[tuple]],
    fields: str,
) -> DataFrame:
    """Call ``group_fn`` with each group's graph and last key, and prepend the keys to its rows."""
    add_package_to_worker_path(facts.sparkSession)
    output_schema = StructType(
        [*facts.select(*keys).schema, *StructType.fromDDL(fields)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch.select(FACT_COLUMNS).to_pydict().values() for batch in batches)
        graph = ZoneGraph(fact for values in columns for fact in zip(*values))
        rows = iter(group_fn(graph, key[-1].as_py()))
        while batch_rows := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            key_arrays = [pa.repeat(value, len(batch_rows)) for value in key]
            yield pa.record_batch([*key_arrays, *zip(*batch_rows)], schema=arrow_schema)

    return (
        facts.select(*keys, *FACT_COLUMNS)
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


def _compute_origin_distances(graph: ZoneGraph, zone: int) -> Iterator[tuple]:
    for origin in graph.origins:
        distances = shortest_distances(graph.targets, {origin: 0}).items()
        yield from (
            (name, origin[1], hops)
            for (node_zone, name), hops in distances
            if node_zone == zone
        )


def _compute_origin_counts(graph: ZoneGraph, zone: int) -> Iterator[tuple]:
    """Count origins by propagating bitsets through the condensed graph in topological order."""
    distances = shortest_distances(graph.targets, dict.fromkeys(graph.origins, 0))
    condensed = Condensation(graph, distances)
    counts = Counter()
    remaining = iter(graph.origins.items())
    while batch := list(islice(remaining, _ORIGINS_PER_PASS)):
        bit_planes = defaultdict(int)
        for bit, (_, count) in enumerate(batch):
            for plane in range(count.bit_length()):
                bit_planes[plane] |= (count >> plane & 1) << bit
        for component, bits in condensed.spread(
            {node: 1 << i for i, (node, _) in enumerate(batch)}
        ):
            counts[component] += sum(
                (bits & mask).bit_count() << n for n, mask in bit_planes.items()
            )
    local_nodes = (node for node in distances if node[0] == zone)
    return (
        (node[1], distances[node], counts[condensed.places[node]])
        for node in local_nodes
    )


def _summarize_with_limit(
    graph: ZoneGraph, part: int, level: int, merge_origins: bool, most: int
) -> list[tuple]:
    """Return the summary, or an overflow marker if it or a child summary exceeds ``most`` facts."""
    if (None, None) in graph.exits:
        return [_OVERFLOW_MARKER]
    summary = list(
        islice(_summarize_graph(graph, part, level, merge_origins), most + 1)
    )
    return summary if len(summary) <= most else [_OVERFLOW_MARKER]


def _summarize_graph(
    graph: ZoneGraph, part: int, level: int, merge_origins: bool
) -> Iterable[tuple]:
    """Reduce the graph to direct edges to its exits, from origins and nodes in other zone ranges.

    With ``merge_origins``, origins that reach the same exits are merged into one node for counting.
    If searching from the exits exceeds the work budget, return the original edges and origins.
    """
    budget = _SUMMARY_BUDGET_FACTOR * (
        len(graph.sources) + len(graph.targets) + len(graph.exits)
    )
    edges, exits_by_origin = {}, defaultdict(dict)
    for exit_node in graph.exits:
        distances = shortest_distances(graph.sources, {exit_node: 0})
        if (budget := budget - len(distances)) < 0:
            return graph.facts()
        for node, hops in distances.items():
            if node in graph.origins:
                exits_by_origin[node][exit_node] = hops
            elif node[0] >> _BITS_PER_LEVEL * level != part:
                edges[node, exit_node] = hops

    origins, representatives = defaultdict(int), {}
    for origin, exits in sorted(exits_by_origin.items()):
        merged_node = (origin[0], f"{origin[1]}+")
        node = (
            representatives.setdefault(tuple(exits), merged_node)
            if merge_origins
            else origin
        )
        origins[node] += graph.origins[origin]
        for exit_node, hops in exits.items():
            edges[node, exit_node] = min(hops, edges.get((node, exit_node), hops))
    return [
        *(
            (*source, *node, hops, None)
            for (source, node), hops in edges.items()
            if source != node
        ),
        *((None, None, *node, None, count) for node, count in origins.items()),
    ]
