"""Exact Jaccard similarity self-join using recursive Voronoi partitioning.

A point's *home* region is that of its nearest pivot. If two points are within the radius of each
other, the triangle inequality puts each at most two radii further from the other's pivot than from
its own. Points in that window are *replicated* to the other region, which co-locates the pair
(Jacox and Samet, 2008; Silva and Reed, 2012). Spark splits regions that are too large for one task,
and each task splits them further. A pivot is compared with its entire region, which finds all of
its matches, so the recursion ends when a region has no pairs left.

Pivots cannot split a single dense cluster. Its *core* points, those within half the radius of its
centre, all match by the triangle inequality, so their pairs are only counted. Pairs involving a
*fringe* (non-core) point are partitioned into tiles, each of which is joined like a region.

A point's ``visits`` bitmask records the levels at which it is a replica. Two replicas at the same
level are never compared, and points are replicated only to regions with a lower index than their
home, so each pair is evaluated once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)
from funnelkit.llm.runtime import stored
from funnelkit.llm.skew import join_salted_groups, salted, collect_salt_mask
from funnelkit.operators.records import repartition_by_keys, union_by_name
from funnelkit.session import add_package_to_worker_path

NUM_PIVOTS = 16
_SAMPLE_SIZE = 4 * NUM_PIVOTS
# Approximate cost, in comparisons, of replicating a point to one more region.
_VISIT_COST = 32
_ATOMS_PER_POINT = 512
_MATRIX_CELLS = 1 << 20
# Approximate cost, in matrix product cells, of enumerating one pair of points that share an atom.
_PAIR_COST = 256
# Bit layout of ``visits``: levels split by Spark, the two sides of a tile, levels split by a task.
_SPARK_LEVELS = 16
_TASK_LEVELS = range(_SPARK_LEVELS + 2, 63)
_MEMBER_COLUMNS = ["region", "point", "copies", "size", "atoms", "visits"]


@dataclass(frozen=True)
class Points:
    """Weighted sets in CSR layout: ``offsets`` delimits each point's ``atoms`` and ``weights``."""

    sizes: np.ndarray
    atoms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Points:
        """Build points from a table with a ``size`` column and an ``atoms`` list column."""
        atom_lists = table["atoms"].combine_chunks()
        atoms, weights = (field.to_numpy() for field in atom_lists.flatten().flatten())
        return cls(
            table["size"].to_numpy(),
            atoms,
            weights,
            counts_to_offsets(atom_lists.value_lengths()),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, rows: np.ndarray) -> Points:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], counts)
        return Points(
            self.sizes[rows],
            self.atoms[indices],
            self.weights[indices],
            counts_to_offsets(counts),
        )

    def centre(self) -> Points:
        """Return a single point made of the majority atoms, or the most frequent if none exist."""
        atoms, first_indices, counts = np.unique(
            self.atoms, return_index=True, return_counts=True
        )
        is_common = (2 * counts > len(self)) | (counts == counts.max())
        weights = self.weights[first_indices[is_common]]
        size = weights.sum(keepdims=True)
        return Points(
            size, atoms[is_common], weights, counts_to_offsets([len(weights)])
        )

    def overlaps(self, others: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes for every pair of points.

        Atoms shared by many pairs use a dense matrix product. The rest use an inverted index to
        enumerate pairs directly, so disjoint points cost no more than a scan of their atoms.
        """
        order = np.argsort(self.atoms)
        starts = find_run_starts(self.atoms[order])
        vocab = self.atoms[order[starts]]
        atom_counts = np.diff(starts, append=len(order))
        postings = self._owners()[order]
        weights = self.weights[order]
        vocab_idx = np.searchsorted(vocab, others.atoms).clip(max=len(vocab) - 1)
        in_vocab = vocab[vocab_idx] == others.atoms
        rows = others._owners()[in_vocab]
        vocab_idx = vocab_idx[in_vocab]

        intersection = np.zeros((len(self), len(others)))
        is_common = (
            atom_counts * np.bincount(vocab_idx, minlength=len(vocab)) * _PAIR_COST
            > intersection.size
        )
        dense_idx = np.where(is_common, np.cumsum(is_common) - 1, -1)
        left_columns = np.repeat(dense_idx, atom_counts)
        right_columns = dense_idx[vocab_idx]
        n_common = is_common.sum()
        step = max(1, _MATRIX_CELLS // max(*intersection.shape, 1))
        for offset in range(0, n_common, step):
            width = min(step, n_common - offset)
            left_block = _matrix(
                (len(self), width), postings, left_columns - offset, weights
            )
            intersection += (
                left_block
                @ _matrix((len(others), width), rows, right_columns - offset, 1).T
            )

        rows = rows[right_columns < 0]
        vocab_idx = vocab_idx[right_columns < 0]
        chunk_starts = find_run_starts(
            np.cumsum(atom_counts[vocab_idx]) // _MATRIX_CELLS
        )
        for chunk in starmap(slice, pairwise([*chunk_starts, len(vocab_idx)])):
            counts = atom_counts[vocab_idx[chunk]]
            indices = concat_ranges(starts[vocab_idx[chunk]], counts)
            cells = postings[indices] * len(others) + np.repeat(rows[chunk], counts)
            intersection += np.bincount(
                cells, weights[indices], intersection.size
            ).reshape(intersection.shape)
        return intersection, self.sizes[:, None] + others.sizes - intersection

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def _matrix(
    shape: tuple[int, int],
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | int,
) -> np.ndarray:
    """Build a dense matrix from coordinate entries, skipping out-of-bounds columns."""
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix = np.zeros(shape)
    matrix[rows[in_bounds], columns[in_bounds]] = np.broadcast_to(values, rows.shape)[
        in_bounds
    ]
    return matrix


def assign_voronoi_regions(
    points: Points, pivots: Points, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home region and a point-by-region membership matrix.

    Most sets are disjoint and equidistant from all pivots, which would put them in every window.
    Points are therefore assigned to a pivot only within a distance cutoff. The rest go to the last
    region, which has no pivot.
    """
    return _regions(*pivots.overlaps(points), radius)


def _regions(
    shared: np.ndarray, either: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    n_pivots, n_points = shared.shape
    cutoff = (1 - radius) * 2 / 3
    distances = np.column_stack([1 - (shared / either).T, np.full(n_points, cutoff)])
    home_ids = distances.argmin(axis=1)
    windows = np.minimum(distances.min(axis=1) + 2 * radius, cutoff + radius) + 1e-9
    return home_ids, (distances <= windows[:, None]) & (
        np.arange(n_pivots + 1) <= home_ids[:, None]
    )


def _meets_threshold(
    shared: np.ndarray, either: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return shared * threshold.denominator >= either * threshold.numerator


def _should_split(membership: np.ndarray, replication_cost: int = 0) -> bool:
    """Return whether splitting clearly reduces the pair count. For a dense cluster it adds pairs."""
    sizes = membership.sum(axis=0)
    n_points = len(membership)
    return (
        np.square(sizes).sum() + replication_cost * (sizes.sum() - n_points)
        < 0.9 * n_points**2
    )


def join_regions(
    members: DataFrame, threshold: Fraction, capacity: int = 4096
) -> DataFrame:
    """Match the points in each ``region`` whose Jaccard similarity is at least ``threshold``.

    Each input row has a ``point`` id, ``size``, ``atoms`` and number of ``copies``. Pairs are not
    emitted. Instead, each matched point gets rows whose ``links`` sum to the copies of its matches,
    and whose ``root`` values connect it to them. A task holds at most about ``capacity`` points.
    """
    add_package_to_worker_path(members.sparkSession)
    null_flag = F.lit(None).cast("boolean")
    members = members.withColumns(
        {"visits": F.lit(0).cast("long"), "in_core": null_flag}
    )
    is_dense = F.col("in_core").isNotNull()
    is_leaf = is_dense | (F.col("load") <= capacity)
    leaves = []
    for level in count():
        members = stored(
            _with_region_totals(members, F.sum(point_load()).alias("load"))
        )
        leaves.append(members.filter(is_leaf))
        if members.filter(~is_leaf).isEmpty():
            break
        members = _split_regions(members.filter(~is_leaf), level, threshold, capacity)

    def join_leaf(region: pa.Table) -> pa.Table:
        return _cluster_region(region.sort_by("point"), threshold)

    def join_leaves(regions: DataFrame) -> DataFrame:
        by_region = regions.select(_MEMBER_COLUMNS).groupBy("region")
        return by_region.applyInArrow(join_leaf, "point long, root long, links long")

    if level == 0:
        return join_leaves(members)
    cores, tiles = _cores_and_tiles(union_by_name(leaves).filter(is_dense), capacity)
    regions = union_by_name(
        df.select(_MEMBER_COLUMNS)
        for df in (union_by_name(leaves).filter(~is_dense), tiles)
    )
    # Tiles compress well but are slow to process, so Spark must not coalesce partitions by size.
    return union_by_name([join_leaves(repartition_by_keys(regions, "region")), cores])


def point_load() -> Column:
    """Return the units of task ``capacity`` that a point consumes."""
    return F.ceil(F.size("atoms") / _ATOMS_PER_POINT)


def _with_region_totals(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    salted_df = salted(members, "point")
    return join_salted_groups(
        salted_df,
        salted_df.groupBy("region").agg(*agg_exprs, collect_salt_mask()),
        ["region"],
    )


def _split_regions(
    members: DataFrame, level: int, threshold: Fraction, capacity: int
) -> DataFrame:
    """Route each point to its Voronoi regions.

    If a sample shows that splitting would not help, keep the region intact and set ``in_core``.
    """
    n_blocks = F.ceil(F.col("load") / capacity)
    radius = float(1 - threshold)
    point_hash = F.xxhash64("point", F.lit(level))
    sample = (
        members.groupBy(
            "region", "load", F.pmod(point_hash, F.lit(_SAMPLE_SIZE)).alias("slot")
        )
        .agg(F.min_by(F.struct("size", "atoms", "visits"), point_hash).alias("drawn"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("region", "block", "slot", "drawn.*")
    )

    def route_points(rows: pa.Table) -> pa.Table:
        sample_rows = rows.filter(rows["slot"].is_valid()).sort_by("slot")
        block = rows.filter(rows["slot"].is_null())
        sampled = Points.of(sample_rows)
        points = Points.of(block)
        candidates, held_out = np.split(
            np.arange(len(sampled)), [-(-len(sampled) * NUM_PIVOTS // _SAMPLE_SIZE)]
        )
        pivots = _drop_similar_pivots(sampled[candidates], threshold)
        if level < _SPARK_LEVELS and _should_split(
            assign_voronoi_regions(sampled[held_out], pivots, radius)[1]
        ):
            home_ids, membership = assign_voronoi_regions(points, pivots, radius)
            in_core = pa.nulls(len(block), pa.bool_())
        else:
            home_ids = np.zeros(len(block), np.int64)
            membership = np.ones((len(block), 1), bool)
            # Core points share one bitmask, so this region owns either all of their pairs or none.
            masks, counts = np.unique(
                sample_rows["visits"].to_numpy(), return_counts=True
            )
            is_central = _meets_threshold(
                *sampled.centre().overlaps(points), (1 + threshold) / 2
            )[0]
            in_core = pa.array(
                is_central & (block["visits"].to_numpy() == masks[counts.argmax()])
            )
        point_indices, children = np.nonzero(membership)
        replica_bits = (children != home_ids[point_indices]).astype(np.int64) << level
        routes = pa.ListArray.from_arrays(
            counts_to_offsets(membership.sum(axis=1)).astype(np.int32),
            pa.StructArray.from_arrays([children, replica_bits], ["child", "bit"]),
        )
        routed = block.select(_MEMBER_COLUMNS).append_column("in_core", in_core)
        return routed.append_column("routes", routes)

    def route_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if rows["slot"].null_count:
            yield from route_points(rows).to_batches()

    null_routes = F.lit(None).cast("array<struct<child:long,bit:long>>").alias("routes")
    return (
        union_by_name(
            [members.withColumn("block", F.pmod(F.xxhash64("point"), n_blocks)), sample]
        )
        .groupBy("region", "block")
        .applyInArrow(
            route_block, members.select(*_MEMBER_COLUMNS, "in_core", null_routes).schema
        )
        .select(*_MEMBER_COLUMNS, "in_core", F.inline("routes"))
        .withColumn("region", F.concat_ws("/", "region", "child"))
        .withColumn("visits", F.expr("visits | bit"))
        .drop("child", "bit")
    )


def _drop_similar_pivots(pivots: Points, threshold: Fraction) -> Points:
    """Drop pivots that match an earlier one, since two in a dense cluster would split its core."""
    is_similar = _meets_threshold(*pivots.overlaps(pivots), threshold)
    return pivots[np.flatnonzero(~np.tril(is_similar, -1).any(axis=1))]


def _cores_and_tiles(clusters: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Return the link counts within each cluster's core, and tiles covering its remaining pairs.

    Fringe and core points are hashed into separate bands, with fringe bands numbered first. Each
    tile compares one pair of bands. Pairs of core bands need no tile.
    """
    in_core, fringe_bands, core_bands = map(
        F.col, ("in_core", "fringe_bands", "core_bands")
    )

    def count_bands(condition: Column) -> Column:
        return F.ceil(
            2 * F.sum(F.when(condition, point_load()).otherwise(0)) / capacity
        )

    with_totals = stored(
        _with_region_totals(
            clusters.select(*_MEMBER_COLUMNS, "in_core"),
            count_bands(~in_core).alias("fringe_bands"),
            count_bands(in_core).alias("core_bands"),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
            F.min(F.when(in_core, F.col("point"))).alias("root"),
        )
    )
    cores = with_totals.filter("in_core AND visits = 0 AND core_copies > copies")
    point_hash = F.xxhash64("point")
    other_band = F.col("other")
    core_band = fringe_bands + F.pmod(point_hash, core_bands)
    band = F.when(in_core, core_band).otherwise(F.pmod(point_hash, fringe_bands))
    n_tiles = F.when(in_core, fringe_bands).otherwise(fringe_bands + core_bands)
    side = F.when(band < other_band, 1).when(band > other_band, 2).otherwise(0)
    tile_id = F.concat_ws(
        "/", "region", F.least(band, other_band), F.greatest(band, other_band)
    )
    visits = F.col("visits").bitwiseOR(F.shiftleft(side, _SPARK_LEVELS))
    tiles = (
        with_totals.filter(fringe_bands > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns({"region": tile_id, "visits": visits})
    )
    return cores.selectExpr("point", "root", "core_copies - copies AS links"), tiles


def _cluster_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    ids, copies, visits = (
        region[name].to_numpy() for name in ("point", "copies", "visits")
    )
    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for left, right in _find_linked_pairs(
        Points.of(region), visits, _TASK_LEVELS.start, threshold
    ):
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        _union_sets(roots, left, right)
    return pa.table({"point": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )


def _find_linked_pairs(
    points: Points, visits: np.ndarray, level: int, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching pairs in a region as batches of row indices.

    Each round emits the pivots' matches, removes the pivots and partitions the remaining points
    among their regions. If that would save no work, the points stay in one region and the next
    round samples twice as many pivots.
    """
    rows = np.argsort(mix64(np.arange(len(points)) + (level << 32)))
    n_pivots = min(NUM_PIVOTS, math.isqrt(len(rows)))
    while len(rows) > 1 and not np.bitwise_and.reduce(visits[rows]):
        pivots = rows[:n_pivots]
        remaining = rows[n_pivots:]
        intersection, union = points[pivots].overlaps(points[rows])
        owns_pair = visits[pivots, None] & visits[rows] == 0
        left, right = np.nonzero(
            np.triu(owns_pair & _meets_threshold(intersection, union, threshold), 1)
        )
        yield pivots[left], rows[right]
        home_ids, membership = _regions(
            intersection[:, n_pivots:], union[:, n_pivots:], float(1 - threshold)
        )
        if level in _TASK_LEVELS and _should_split(membership, _VISIT_COST):
            for child in np.flatnonzero(membership.sum(axis=0) > 1):
                child_rows = remaining[membership[:, child]]
                is_replica = home_ids[membership[:, child]] != child
                child_visits = visits[child_rows] | is_replica.astype(np.int64) << level
                for left, right in _find_linked_pairs(
                    points[child_rows], child_visits, level + 1, threshold
                ):
                    yield child_rows[left], child_rows[right]
            return
        rows, n_pivots = remaining, max(
            1, min(2 * n_pivots, _MATRIX_CELLS // len(rows))
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so ``roots`` maps every element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
