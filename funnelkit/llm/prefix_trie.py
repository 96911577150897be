"""Build a trie of conversations to find shared prefixes and the tokens saved by reusing them.

A node at depth ``d`` is a distinct prefix of ``d`` turns, each consisting of a role and a text. Its
*members* are the conversations with that prefix. A node is keyed by its members' minimum
``conv_id`` and its ``depth``, which is also the key of its last turn in the turns table.

Turns are compared by SHA-256 digest truncated to 128 bits, so texts of any length are read once
and excluded from the sort. See :mod:`funnelkit.llm.trie_forest` for the algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import fields
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.functions.columns import all_not_null, integer_divide, zero_if_null
from funnelkit.llm.corpus import text_or_empty
from funnelkit.llm.id_digests import EMPTY_DIGEST, digest_ids
from funnelkit.llm.runtime import stored
from funnelkit.llm.trie_forest import TURN_BYTES, Branch, contract
from funnelkit.operators.joins import salted_join
from funnelkit.operators.records import union_by_name
from funnelkit.operators.running import running
from funnelkit.session import add_package_to_worker_path

NODE_KEYS = ["conv_id", "depth"]

_FOREST_SCHEMA = """
    part long, place long, path binary, tokens array<long>, depth long, conv_id long, n_convs long,
    n_children long, n_leaves long, saved_below long, top long, savings array<long>"""
_BRANCH_FIELDS = [field.name for field in fields(Branch)]
# Long single-child chains are expanded in chunks of this size to spread the work across tasks.
_STRETCH = 4096


class Trie(NamedTuple):
    """Trie ``nodes``, plus ``ends``, which maps each conversation (``member_id``) to its last node.

    In addition to its key, a node has ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, and two subtree totals that include the node itself: ``n_leaves`` and
    ``saved_tokens``, the tokens saved by processing each turn once instead of once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based position as ``depth``.

    A null role or text becomes an empty string. Turns are ordered by ``turn`` (nulls first), with
    ties broken by role and text. Duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped, as are all other columns.
    """
    turns = conversations.where(all_not_null("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    numbered = running(
        turns, ["conv_id"], ["turn", "role", "text"], sums={"depth": F.lit(1)}
    )
    return numbered.select(*NODE_KEYS, "role", "text")


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    fan_in: int = 256,
) -> Trie:
    """Build the trie from ``turns``, which must be numbered as in :func:`number_turns`.

    ``conv_ids`` can add conversations with no turns, which end at the root. If there are no
    conversations, the trie is empty and has no root. ``tokens`` is the size of each turn and
    defaults to the text length in code points. Each merge task combines up to ``fan_in`` contracted
    forests.
    """
    if fan_in < 2:
        raise ValueError("at least two forests must be merged at a time")
    paths = stored(
        _paths(turns, conv_ids, F.length("text") if tokens is None else tokens)
    )
    distinct_paths = paths.groupBy("path", "tokens", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    branches = _build_branches(distinct_paths, fan_in)
    node_lookup = branches.select(_key("path"), *NODE_KEYS)
    members = paths.select(_key("path"), F.col("conv_id").alias("member_id"))
    ends = salted_join(members, node_lookup, ["key"], spread_by=["member_id"])
    return Trie(
        _expand_branches(branches, node_lookup), ends.select("member_id", *NODE_KEYS)
    )


def build_trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the :func:`build_trie` nodes with a digest of the conversation ids ending at each."""
    nodes, ends = build_trie(turns, conv_ids)
    digests = digest_ids(stored(ends), NODE_KEYS, "member_id")
    ends_sha256 = F.coalesce("digest", F.lit(EMPTY_DIGEST)).alias("ends_sha256")
    return nodes.join(digests, NODE_KEYS, "left").select(*nodes.columns, ends_sha256)


def _paths(turns: DataFrame, conv_ids: DataFrame | None, tokens: Column) -> DataFrame:
    """Return each conversation's ``path``, per-turn ``tokens``, and turn count as ``depth``.

    A path is truncated after the first turn that is unique at its depth. Later turns cannot affect
    any comparison, so even a very long conversation is only collected up to where it diverges.
    """
    content = F.concat(F.length("role"), F.lit(":"), "role", "text")
    digest = F.unhex(F.substring(F.sha2(content, 256), 1, 2 * TURN_BYTES)).alias(
        "digest"
    )
    hashed_turns = stored(
        turns.select(
            *NODE_KEYS, digest, zero_if_null(tokens).cast("long").alias("tokens")
        )
    )
    unique_turns = (
        hashed_turns.groupBy("depth", "digest")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("uses"))
        .where("uses = 1")
        .selectExpr("conv_id", "depth AS parting")
    )
    extra_ids = (
        [] if conv_ids is None else [conv_ids.select(F.col("conv_id").cast("long"))]
    )
    bounds = stored(
        union_by_name([hashed_turns.select(NODE_KEYS), unique_turns, *extra_ids])
        .where(all_not_null("conv_id"))
        .groupBy("conv_id")
        .agg(
            zero_if_null(F.max("depth")).alias("n_turns"),
            F.min("parting").alias("parting"),
        )
    )
    joined = salted_join(hashed_turns, bounds, ["conv_id"], spread_by=["depth"])
    step = F.when(
        all_not_null("depth"),
        F.struct("depth", F.hex("digest").alias("digest"), "tokens"),
    )
    return (
        union_by_name(
            [joined.where("(depth > parting) IS NOT TRUE"), bounds.where("n_turns = 0")]
        )
        .groupBy("conv_id", "n_turns")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(steps.digest, '')) AS path",
            "steps.tokens",
            "n_turns AS depth",
        )
    )


def _build_branches(paths: DataFrame, fan_in: int) -> DataFrame:
    """Sort the distinct paths, contract each partition, and merge the forests level by level."""
    add_package_to_worker_path(paths.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_FOREST_SCHEMA))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest, partition_id = [], 0
        for batch in batches:
            partition_id = batch["part"][0].as_py()
            completed, forest = contract(
                [*forest, *_rows_to_branches(batch)], is_whole=False
            )
            yield _branches_to_batch(completed, partition_id, schema)
        yield _branches_to_batch(forest, partition_id, schema)

    def merge_forests(forests: DataFrame, is_final: bool) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            sorted_group = group.sort_by(
                [("part", "ascending"), ("place", "ascending")]
            )
            completed, forest = contract(_rows_to_branches(sorted_group), is_final)
            return pa.table(
                _branches_to_batch(
                    [*completed, *forest], group["group"][0].as_py(), schema
                )
            )

        grouped = forests.withColumn("group", integer_divide("part", fan_in)).groupBy(
            "group"
        )
        return grouped.applyInArrow(merge_group, _FOREST_SCHEMA)

    sorted_paths = paths.repartitionByRange("path").sortWithinPartitions("path")
    partitioned = sorted_paths.withColumn("part", F.spark_partition_id())
    levels, is_final = [
        stored(partitioned.mapInArrow(contract_partition, _FOREST_SCHEMA))
    ], False
    while not is_final:
        forests = levels[-1].where(F.isnull("top"))
        is_final = forests.where(F.col("part") >= fan_in).isEmpty()
        levels.append(stored(merge_forests(forests, is_final)))
    return union_by_name(levels).where(all_not_null("top"))


def _rows_to_branches(rows: pa.RecordBatch | pa.Table) -> list[Branch]:
    branch_rows = rows.select(
        [name for name in _BRANCH_FIELDS if name in rows.schema.names]
    )
    return [Branch(**row) for row in branch_rows.to_pylist()]


def _branches_to_batch(
    branches: Iterable[Branch], partition_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    columns = {
        name: [getattr(branch, name) for branch in branches] for name in _BRANCH_FIELDS
    }
    indices = range(len(columns["path"]))
    return pa.record_batch(
        {"part": [partition_id] * len(indices), "place": indices, **columns}, schema
    )


def _key(path: Column | str) -> Column:
    return F.unhex(F.sha2(path, 256)).alias("key")


def _expand_branches(branches: DataFrame, node_lookup: DataFrame) -> DataFrame:
    """Expand each branch into rows for its branching node and the single-child chain above it."""
    chunk_starts = F.sequence(F.col("top") + 1, "depth", F.lit(_STRETCH))
    chunks = branches.withColumn("first", F.explode(chunk_starts)).select(
        _key(F.expr(f"substring(path, 1, top * {TURN_BYTES})")),
        F.slice("savings", F.expr("int(first - top)"), _STRETCH).alias("savings"),
        F.col("depth").alias("bottom"),
        *["conv_id", "top", "first", "n_convs", "n_children", "n_leaves"],
    )
    parents = node_lookup.selectExpr("key", "conv_id AS top_conv_id")
    depths = F.sequence("first", F.least("bottom", F.col("first") + _STRETCH - 1))
    return (
        salted_join(chunks, parents, ["key"], spread_by=["conv_id", "first"])
        .withColumn("depth", F.explode(depths))
        .selectExpr(
            *NODE_KEYS,
            "if(depth > top + 1, conv_id, if(depth > 0, top_conv_id, null)) AS parent_conv_id",
            "n_convs",
            "if(depth < bottom, 1, n_children) AS n_children",
            "n_leaves",
            "coalesce(get(savings, int(depth - first)), 0) AS saved_tokens",
        )
    )
