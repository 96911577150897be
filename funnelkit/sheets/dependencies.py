"""Build the cell dependency graph by parsing formulas, without evaluating them.

Instead of linking a range to each of its cells, the graph splits it into *tiles*: aligned blocks
with power-of-two dimensions, shared by all formulas in a tab. This keeps the number of edges per
formula and per cell logarithmic. The smallest tile is a single cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import a1
from funnelkit.functions.columns import all_not_null
from funnelkit.functions.formulas import own_tab_ranges
from funnelkit.operators.hot_keys import HotKeys
from funnelkit.operators.joins import salted_join
from funnelkit.operators.reachability import count_origins, compute_hops_from_origins
from funnelkit.session import checkpoint
from funnelkit.sheets.grid import CELL_KEY, TAB_KEY

# The graph is partitioned into zones of 2 ** 11 rows by 2 ** 6 columns, each traversed by one task.
ZONE_ROW_BITS = 11
ZONE_COLUMN_BITS = 6

_CELL_NODE_PREFIX = "0:0:"


def extract_referenced_ranges(cells: DataFrame) -> DataFrame:
    """Return one row per formula cell and same-tab range it references, with the range's bounds."""
    corners = [F.substring_index("range", ":", end) for end in (1, -1)]
    row_bounds, col_bounds = (
        F.array(*map(parse_coordinate, corners))
        for parse_coordinate in (a1.row_of, a1.column_of)
    )
    return (
        cells.filter(all_not_null("formula"))
        .select(*CELL_KEY, F.explode(own_tab_ranges("formula")).alias("range"))
        .withColumns({"rows": row_bounds, "columns": col_bounds})
        .select(
            *CELL_KEY,
            F.array_min("rows").alias("top"),
            F.array_max("rows").alias("bottom"),
            F.array_min("columns").alias("left"),
            F.array_max("columns").alias("right"),
        )
    )


def build_dependency_edges(cells: DataFrame) -> DataFrame:
    """Build the dependency edge list for ``cells``, for use with :mod:`.reachability`.

    Tile-to-formula edges count as one hop and cell-to-tile edges as zero. A formula has an
    incoming edge only if it references a cell in ``cells`` other than itself.
    """
    hot_tabs = HotKeys(cells, TAB_KEY)
    extents = cells.groupBy(*TAB_KEY).agg(
        F.max("row_no").alias("rows"), F.max("col_no").alias("cols")
    )
    tile_refs = checkpoint(
        salted_join(
            extract_referenced_ranges(cells),
            extents,
            TAB_KEY,
            spread_by=CELL_KEY,
            hot=hot_tabs,
        )
        .withColumns(
            {"bottom": F.least("bottom", "rows"), "right": F.least("right", "cols")}
        )
        .filter("top <= bottom AND `left` <= `right`")
        .select(
            "*",
            _split_into_aligned_intervals("top", "bottom").alias(
                "row_bits", "first_row"
            ),
        )
        .select(
            "*",
            _split_into_aligned_intervals("`left`", "`right`").alias(
                "col_bits", "first_col"
            ),
        )
        .select(
            *TAB_KEY,
            "row_bits",
            "col_bits",
            *_node_columns(),
            *_tile_columns("first_row", "first_col"),
        )
    )
    tile_key = [*TAB_KEY, "tile_zone", "tile"]
    tile_sizes = tile_refs.select(*TAB_KEY, "row_bits", "col_bits").distinct()
    tile_corner = [
        f"shiftleft(shiftright({axis}_no - 1, {axis}_bits), {axis}_bits) + 1"
        for axis in ("row", "col")
    ]
    cell_tiles = salted_join(
        cells.select(*CELL_KEY), tile_sizes, TAB_KEY, spread_by=CELL_KEY, hot=hot_tabs
    ).select(*TAB_KEY, *_node_columns(), *_tile_columns(*tile_corner))
    tile_members = checkpoint(
        salted_join(
            cell_tiles,
            tile_refs.select(tile_key).distinct(),
            tile_key,
            spread_by=["node"],
            hot=hot_tabs and HotKeys(cell_tiles, tile_key),
        )
    )
    nonempty_tiles = tile_members.groupBy(tile_key).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    formula_edges = (
        salted_join(
            tile_refs,
            nonempty_tiles,
            tile_key,
            spread_by=["node"],
            hot=hot_tabs and HotKeys(tile_refs, tile_key),
        )
        .filter("first != node OR last != node")
        .select(*TAB_KEY, "tile_zone", "tile", "zone", "node", F.lit(1))
    )
    # A tile that spans multiple zones is reached through a proxy node with the same ID in each zone.
    tile_edges = tile_members.filter("node != tile").select(
        *TAB_KEY, "zone", "node", "zone", "tile", F.lit(0)
    )
    cross_zone_edges = (
        tile_members.filter("zone != tile_zone").select(*tile_key, "zone").distinct()
    )
    cross_zone_edges = cross_zone_edges.select(
        *TAB_KEY, "zone", "tile", "tile_zone", "tile", F.lit(0)
    )
    edges = formula_edges.union(tile_edges).union(cross_zone_edges)
    return checkpoint(
        edges.toDF(*TAB_KEY, "from_zone", "from_node", "zone", "node", "hops")
    )


def trace_origins(cells: DataFrame) -> DataFrame:
    """Pair each cell with its upstream origins, the cells with no dependencies within ``cells``.

    Each row has ``origin_row``, ``origin_col`` and the shortest path length in ``hops``.
    """
    edges = build_dependency_edges(cells)
    origins = cells.select(*TAB_KEY, *_node_columns()).join(
        edges, [*TAB_KEY, "node"], "left_anti"
    )
    return _filter_cell_nodes(
        compute_hops_from_origins(edges, origins, TAB_KEY)
    ).select(
        *CELL_KEY, *_parse_coordinates("origin", "origin_row", "origin_col"), "hops"
    )


def find_downstream_cells(cells: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the cells downstream of ``origins``, with their origin count and minimum ``hops``."""
    reachable = count_origins(
        build_dependency_edges(cells),
        origins.select(*TAB_KEY, *_node_columns()),
        TAB_KEY,
    )
    return _filter_cell_nodes(reachable).select(*CELL_KEY, "hops", "origins")


def _split_into_aligned_intervals(low: str, high: str) -> Column:
    """Explode a range into the fewest aligned power-of-two intervals, as ``bits`` and ``start``.

    Intervals are aligned to row or column 1, where most long ranges begin.
    """
    start = f"shiftright({low} - 2, bits) + 1"
    end = f"shiftright({high}, bits)"
    return F.expr(f"""inline(flatten(transform(
        sequence(0, length(bin({high} - {low} + 1)) - 1),
        bits -> transform(
            filter(array({start}, {end} - 1), (n, side) -> {start} < {end} AND (n & 1) != side),
            n -> struct(bits AS bits, shiftleft(n, bits) + 1 AS start)))))""")


def _zone_id(row_no: str, col_no: str) -> Column:
    """Compute the row-major zone ID. Columns from 16,320 onward share one zone per row band."""
    row_offset = (
        f"shiftleft(least(shiftright(bigint({row_no}), {ZONE_ROW_BITS}), {1 << 54}), 8)"
    )
    return F.expr(
        f"{row_offset} + least(shiftright({col_no}, {ZONE_COLUMN_BITS}), 255)"
    )


def _node_columns() -> list[Column]:
    node_id = F.concat(F.lit(_CELL_NODE_PREFIX), "row_no", F.lit(":"), "col_no")
    return [_zone_id("row_no", "col_no").alias("zone"), node_id.alias("node")]


def _tile_columns(first_row: str, first_col: str) -> list[Column]:
    tile_id = F.expr(f"concat_ws(':', row_bits, col_bits, {first_row}, {first_col})")
    return [_zone_id(first_row, first_col).alias("tile_zone"), tile_id.alias("tile")]


def _filter_cell_nodes(nodes: DataFrame) -> DataFrame:
    cells = nodes.filter(F.col("node").startswith(_CELL_NODE_PREFIX))
    return cells.select("*", *_parse_coordinates("node", "row_no", "col_no"))


def _parse_coordinates(node_col: str, row_alias: str, col_alias: str) -> list[Column]:
    parts = F.split(node_col, ":")
    return [
        parts[2].cast("long").alias(row_alias),
        parts[3].cast("int").alias(col_alias),
    ]
