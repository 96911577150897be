"""Represent a DataFrame of vectors as a tall MLlib ``BlockMatrix`` of centred rows.

MLlib partitions the blocks of a matrix product over a square grid of tasks. With a naive layout,
the scatter matrix would be a single block computed by one task from all rows, and a projection
would use only sqrt(n) of n available tasks. Blocks are therefore remapped onto a square grid, with
zero (absent) blocks in between, so both products run fully in parallel with no extra arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from funnelkit.functions.columns import typed_literal
from funnelkit.llm.runtime import stored
from funnelkit.session import add_package_to_worker_path

# Target bytes per operand for each multiplication task, which holds its blocks in memory.
_TASK_BYTES = 64 << 20


class RowBlocks:
    """The vectors in ``column`` minus ``centre``, materialised in blocks of ``block_rows`` rows.

    All vectors must have the same length as ``centre`` and contain no nulls. Blocks are built per
    input partition, so indexing needs no shuffle. Each partition's last block is zero-padded, which
    does not affect any product. MLlib collects block indices to the driver, so increase
    ``block_rows`` if there are more than about a million blocks.
    """

    def __init__(
        self, rows: DataFrame, column: str, centre: np.ndarray, block_rows: int
    ) -> None:
        self._spark = rows.sparkSession
        self._block_rows = block_rows
        self._width = len(centre)
        add_package_to_worker_path(self._spark)
        raw_blocks = _group_into_blocks(rows, column, centre, block_rows)
        blocks = _store_blocks(raw_blocks, block_rows, self._width)
        n_blocks, partitions, max_blocks = blocks.agg(
            F.count("*"), F.max("part"), F.max("number")
        ).first()
        partitions = (partitions or 0) + 1
        max_blocks = (max_blocks or 0) + 1
        self._blocks = blocks.withColumn(
            "block", F.col("number") * partitions + F.col("part")
        )
        self._column = column
        self._slots = partitions * max_blocks
        n_tasks = max(
            n_blocks * block_rows * self._width * 8 / _TASK_BYTES,
            min(n_blocks, self._spark.sparkContext.defaultParallelism),
        )
        self._side = max(math.ceil(math.sqrt(n_tasks)), 1)

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` by adding up one partial sum per grid cell."""
        grid_size, width = self._side, self._width
        left = self._matrix(
            "block", f"block div {grid_size} % {grid_size}", self._slots
        )
        right = self._matrix("block", f"block % {grid_size}", self._slots)
        partial_sums = _from_block_matrix(left.transpose().multiply(right))
        entries = partial_sums.select(F.posexplode("values").alias("place", "share"))
        sums = entries.groupBy("place").agg(F.sum("share").alias("total")).toArrow()
        return sums.sort_by("place")["total"].to_numpy().reshape(width, width)

    def times(self, factor: np.ndarray) -> DataFrame:
        """Return the input rows with each vector centred and multiplied by ``factor``."""
        grid_size, (height, width) = self._side, factor.shape
        left = self._matrix(
            f"block div {grid_size}",
            f"block % {grid_size}",
            -(-self._slots // grid_size),
        )
        values = typed_literal(factor.ravel().tolist(), "array<double>")
        replicas = _store_blocks(
            self._spark.range(grid_size).withColumn("values", values), height, width
        )
        block_diagonal = _to_block_matrix(
            replicas, "id", "id", factor.shape, (grid_size, grid_size)
        )
        products = _from_block_matrix(left.multiply(block_diagonal))

        def set_projected_vector(row: Column, row_index: Column) -> Column:
            """Set the row's vector from the product block, whose values are column-major."""
            col_indices = F.sequence(F.lit(0), F.lit(width - 1))
            values = F.col("values")
            vector = F.transform(
                col_indices, lambda j: values[j * self._block_rows + row_index]
            )
            return row.withField(self._column, vector)

        return (
            self._blocks.select("block", "members")
            .join(
                products.selectExpr(f"down * {grid_size} + across AS block", "values"),
                "block",
            )
            .select(F.inline(F.transform("members", set_projected_vector)))
        )

    def _matrix(self, row_expr: str, col_expr: str, grid_rows: int) -> BlockMatrix:
        blocks = self._blocks.select("block", "matrix")
        n_tasks = self._side**2
        # A multiplication's task count is the larger of its two operands' partition counts.
        if blocks.rdd.getNumPartitions() < n_tasks:
            blocks = blocks.repartition(n_tasks, "block")
        shape = (self._block_rows, self._width)
        return _to_block_matrix(
            blocks, row_expr, col_expr, shape, (grid_rows, self._side)
        )


def _store_blocks(blocks: DataFrame, height: int, width: int) -> DataFrame:
    """Materialise row-major ``values`` in MLlib's layout and read them back as a ``matrix``."""
    matrix_type = MatrixUDT.sqlType().simpleString()
    dense = F.expr(f"struct(1, {height}, {width}, null, null, values, true)").cast(
        matrix_type
    )
    df = blocks.withColumn("matrix", dense).drop("values")
    return stored(df, StructType([*df.schema[:-1], StructField("matrix", MatrixUDT())]))


def _to_block_matrix(
    blocks: DataFrame,
    row_expr: str,
    col_expr: str,
    shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    """Build a ``BlockMatrix``, placing each block in ``grid`` by row and column SQL expressions.

    This function and :func:`_from_block_matrix` exchange DataFrames with MLlib directly, in the
    format ``BlockMatrix`` converts its Python RDDs to and from. Using those RDDs would pickle and
    box every value on each pass.
    """
    indexed_blocks = blocks.selectExpr(
        f"struct({row_expr} AS down, {col_expr} AS across)", "matrix"
    )
    size = (grid[0] * shape[0], grid[1] * shape[1])
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *shape, *size), *shape
    )


def _from_block_matrix(matrix: BlockMatrix) -> DataFrame:
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model)
    flattened = blocks.toDF("cell", "matrix").select(
        "cell.*", F.unwrap_udt("matrix")["values"]
    )
    return flattened.toDF("down", "across", "values")


def _group_into_blocks(
    rows: DataFrame, column: str, centre: np.ndarray, block_rows: int
) -> DataFrame:
    """Group each partition's rows into blocks of centred vectors.

    Each block has a partition id (``part``), an index within that partition (``number``), its
    flattened ``values``, and its source rows (``members``).
    """
    row_struct = F.struct("*").withField(column, F.lit(True)).alias("member")
    prepared = rows.select(
        F.spark_partition_id().alias("part"),
        F.col(column).cast("array<double>").alias("vector"),
        row_struct,
    )
    schema = StructType.fromDDL("part long, number long, values array<double>")
    schema.add("members", ArrayType(prepared.schema["member"].dataType))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_rebatch(batches, block_rows)):
            values = np.zeros((block_rows, len(centre)))
            vectors = (
                batch["vector"].flatten().to_numpy().reshape(len(batch), len(centre))
            )
            values[: len(batch)] = vectors - centre
            members = pa.ListArray.from_arrays([0, len(batch)], batch["member"])
            flat_values = pa.ListArray.from_arrays([0, values.size], values.ravel())
            arrays = [[batch["part"][0].as_py()], [block_index], flat_values, members]
            yield pa.record_batch(arrays, schema.names)

    return prepared.mapInArrow(build_blocks, schema)


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer
