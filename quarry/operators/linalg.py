"""Distributed linear algebra on sparse long tables.

Matrices are stored as long tables ``(row, col, value)`` or as one row per matrix
row holding parallel ``idx``/``val`` arrays. Products that are bounded by a column
count (Gram matrices over a bounded vocabulary, products with a thin factor matrix)
are formed per partition with NumPy inside ``mapInPandas`` and then summed by
Spark's partial aggregation, so each task sends one small partial result instead
of one row per pair of entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer

from quarry.session import ship_package

# Rows folded into one dense block at a time when forming a Gram matrix.
GRAM_CHUNK_ROWS = 2048
# Values per emitted row when a task sends its partial product, and rows sent at a time.
BLOCK_VALUES = 65536
BLOCKS_SENT = 16
# Values that a sparse product holds at a time, beside its factors and its result.
PRODUCT_VALUES = 4_000_000
# Groups of tasks whose partial products are summed first, before the groups are.
SUM_GROUPS = 32


def pack_rows(entries: DataFrame, row_col: str, col_col: str, value_col: str | None = None) -> DataFrame:
    """Gather a long table into one row per matrix row: ``(row, idx ARRAY<INT>, val ARRAY<DOUBLE>)``.

    Each matrix row holds at most as many entries as there are columns, which the
    callers bound (a vocabulary, a top-n list), so no group is unbounded.
    """
    value = F.col(value_col).cast("double") if value_col else F.lit(1.0)
    pairs = F.sort_array(F.collect_list(F.struct(F.col(col_col).cast("int").alias("i"), value.alias("v"))))
    return entries.groupBy(row_col).agg(pairs.alias("_e")).select(
        F.col(row_col).alias("row"), F.col("_e.i").alias("idx"), F.col("_e.v").alias("val")
    )


def _dense_block(idx_lists, val_lists, n_cols: int) -> np.ndarray:
    lengths = np.fromiter((len(x) for x in idx_lists), dtype=np.int64, count=len(idx_lists))
    block = np.zeros((len(idx_lists), n_cols))
    if lengths.sum():
        rows = np.repeat(np.arange(len(idx_lists)), lengths)
        cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in idx_lists if len(x)])
        vals = np.concatenate([np.asarray(x, dtype=np.float64) for x in val_lists if len(x)])
        np.add.at(block, (rows, cols), vals)
    return block


def fold_input(packed: DataFrame, fold_tasks: int | None = None) -> DataFrame:
    """Limit a per-partition fold to ``fold_tasks`` tasks (default: the cluster's cores).

    Each fold task emits one partial result of fixed size, so the shuffle that sums them
    grows with the number of tasks, not with the data; merging partitions first (a
    narrow coalesce) keeps that count at the number of cores.
    """
    return packed.coalesce(fold_tasks or packed.sparkSession.sparkContext.defaultParallelism)


def gram_entries(packed: DataFrame, n_cols: int, fold_tasks: int | None = None) -> DataFrame:
    """Nonzero upper-triangle entries (``i <= j``) of ``XᵀX`` for packed rows X: ``(i, j, value)``.

    Each task folds its rows into one dense ``n_cols × n_cols`` partial product and emits
    it in blocks of rows, which Spark sums. Memory per task is ``8 · n_cols²`` bytes, so
    ``n_cols`` must stay bounded (a vocabulary, a top-n list). ``symmetric`` restores the
    lower triangle.
    """
    block_rows = max(1, BLOCK_VALUES // n_cols)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            idx, val = batch["idx"].tolist(), batch["val"].tolist()
            for start in range(0, len(idx), GRAM_CHUNK_ROWS):
                block = _dense_block(idx[start : start + GRAM_CHUNK_ROWS], val[start : start + GRAM_CHUNK_ROWS], n_cols)
                gram += block.T @ block
        starts = [b for b in range(0, n_cols, block_rows) if gram[b : b + block_rows].any()]
        yield from _sent(gram, starts, block_rows)

    ship_package(packed.sparkSession)
    partial = fold_input(packed.select("idx", "val"), fold_tasks).mapInPandas(fold, "block int, vec array<double>")
    cells = sum_blocks(partial).select("block", F.posexplode("vec").alias("cell", "value"))
    i = F.col("block") * block_rows + F.floor(F.col("cell") / n_cols)
    entries = cells.select(i.cast("int").alias("i"), (F.col("cell") % n_cols).cast("int").alias("j"), "value")
    return entries.where("i <= j and value <> 0")


def _sent(matrix: np.ndarray, starts: list[int], size: int) -> Iterator[pd.DataFrame]:
    """Blocks of ``size`` rows of a partial product as ``(block, vec)``, few at a time; none for a task without rows."""
    for first in range(0, len(starts), BLOCKS_SENT):
        some = starts[first : first + BLOCKS_SENT]
        yield pd.DataFrame({"block": [b // size for b in some], "vec": [matrix[b : b + size].ravel() for b in some]})


def sum_blocks(partial: DataFrame) -> DataFrame:
    """Sum the ``(block, vec)`` partial products of all tasks, first within groups of tasks.

    So no task has to add up the partial products of the whole cluster.
    """
    total = vector_to_array(Summarizer.sum(array_to_vector("vec"))).alias("vec")
    grouped = partial.withColumn("tasks", F.spark_partition_id() % SUM_GROUPS).groupBy("block", "tasks").agg(total)
    return grouped.groupBy("block").agg(total)


def symmetric(upper: DataFrame) -> DataFrame:
    """Both triangles of a symmetric matrix given by its upper-triangle entries."""
    mirrored = upper.where(F.col("i") < F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "value")
    return upper.unionByName(mirrored)


def collect_square(entries: DataFrame, n: int) -> np.ndarray:
    """Bring a bounded symmetric ``n × n`` matrix, given by one triangle, to the driver."""
    out = np.zeros((n, n))
    table = entries.toArrow()
    i, j, v = table.column("i").to_numpy(), table.column("j").to_numpy(), table.column("value").to_numpy()
    out[i, j] = v
    out[j, i] = v
    return out


def _coo(idx_lists, val_lists) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, column indexes and values of packed rows, plus each row's entry count."""
    lengths = np.fromiter((len(x) for x in idx_lists), dtype=np.int64, count=len(idx_lists))
    if not lengths.sum():
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0), lengths
    rows = np.repeat(np.arange(len(idx_lists)), lengths)
    cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in idx_lists if len(x)])
    vals = np.concatenate([np.asarray(x, dtype=np.float64) for x in val_lists if len(x)])
    return rows, cols, vals, lengths


def _row_blocks(batch: pd.DataFrame, width: int) -> Iterator[tuple[slice, tuple]]:
    """Consecutive rows of a batch as sparse blocks whose products with ``width`` columns stay small."""
    idx, val = batch["idx"].tolist(), batch["val"].tolist()
    entries = np.cumsum([len(x) for x in idx])
    start = done = 0
    while start < len(idx):
        end = max(start + 1, int(np.searchsorted(entries, done + PRODUCT_VALUES // width, "right")))
        yield slice(start, end), _coo(idx[start:end], val[start:end])
        start, done = end, entries[end - 1]


def _sparse_times(rows, cols, vals, lengths, f: np.ndarray) -> np.ndarray:
    """``X F`` for a sparse row block X given in row order; memory grows with its entries only."""
    out = np.zeros((len(lengths), f.shape[1]))
    if len(vals):
        contrib = vals[:, None] * f[cols]
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        nonempty = lengths > 0
        out[nonempty] = np.add.reduceat(contrib, starts[nonempty], axis=0)
    return out


def _sparse_transpose_times(rows, cols, vals, y: np.ndarray, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """``Xᵀ Y`` restricted to the columns X touches: (column ids, their rows)."""
    if not len(vals):
        return np.zeros(0, dtype=np.int64), np.zeros((0, y.shape[1]))
    order = np.argsort(cols, kind="stable")
    sorted_cols = cols[order]
    contrib = vals[order, None] * y[rows[order]]
    starts = np.concatenate([[0], np.nonzero(np.diff(sorted_cols))[0] + 1])
    return sorted_cols[starts], np.add.reduceat(contrib, starts, axis=0)


def project_rows(packed: DataFrame, factors: np.ndarray, spark: SparkSession, then_transpose: bool = False, fold_tasks: int | None = None) -> DataFrame:
    """Multiply packed rows X by a thin factor matrix F (``n_cols × l``), broadcast to tasks.

    Without ``then_transpose`` the result is ``X F`` as ``(row, vec)``. With it, each task
    also folds ``Xᵀ (X F)`` for its rows and emits it in blocks of consecutive columns
    (about ``BLOCK_VALUES`` values per row), which are summed into ``(block, vec)``; that
    is one step of subspace iteration on ``XᵀX``. ``collect_blocks`` rebuilds the matrix.
    Rows are handled as sparse entries, some at a time, so a task needs memory for
    ``PRODUCT_VALUES`` or one row's entries times ``l``, and one ``n_cols × l`` accumulator. The broadcast holds ``8 · n_cols · l``
    bytes, bounded by the caller's vocabulary size and subspace width.
    """
    n_cols, width = factors.shape
    ship_package(spark)
    shared = spark.sparkContext.broadcast(factors)

    if not then_transpose:
        def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            f = shared.value
            for batch in batches:
                for part, (rows, cols, vals, lengths) in _row_blocks(batch, max(1, width)):
                    y = _sparse_times(rows, cols, vals, lengths, f)
                    yield pd.DataFrame({"row": batch["row"].iloc[part].to_numpy(), "vec": list(y)})

        return packed.mapInPandas(apply, f"row {packed.schema['row'].dataType.simpleString()}, vec array<double>")

    block_cols = max(1, BLOCK_VALUES // width)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = shared.value
        z = np.zeros((n_cols, width))
        touched = np.zeros(n_cols, dtype=bool)
        for batch in batches:
            for _, (rows, cols, vals, lengths) in _row_blocks(batch, width):
                y = _sparse_times(rows, cols, vals, lengths, f)
                ids, part = _sparse_transpose_times(rows, cols, vals, y, n_cols)
                z[ids] += part
                touched[ids] = True
        starts = [b for b in range(0, n_cols, block_cols) if touched[b : b + block_cols].any()]
        yield from _sent(z, starts, block_cols)

    partial = fold_input(packed.select("idx", "val"), fold_tasks).mapInPandas(fold, "block int, vec array<double>")
    return sum_blocks(partial)


def collect_blocks(df: DataFrame, n: int, width: int) -> np.ndarray:
    """Bring a bounded ``n × width`` matrix stored as ``(block, vec)`` column blocks to the driver."""
    block_cols = max(1, BLOCK_VALUES // width)
    out = np.zeros((n, width))
    table = df.select("block", "vec").toArrow()
    blocks = table.column("block").to_numpy()
    values = table.column("vec").combine_chunks()
    for pos, block in enumerate(blocks):
        start = int(block) * block_cols
        rows = min(block_cols, n - start)
        out[start : start + rows] = values[pos].values.to_numpy().reshape(rows, width)
    return out


def collect_rows(df: DataFrame, index_col: str, vec_col: str, n: int, width: int) -> np.ndarray:
    """Bring a bounded ``n × width`` matrix stored as ``(index, vec)`` rows to the driver."""
    out = np.zeros((n, width))
    table = df.select(index_col, vec_col).toArrow()
    if table.num_rows:
        index = table.column(index_col).to_numpy()
        values = table.column(vec_col).combine_chunks().flatten().to_numpy().reshape(table.num_rows, width)
        out[index] = values
    return out


def symmetric_eigen_top(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest ``k`` eigenpairs of a symmetric matrix, eigenvalues descending."""
    values, vectors = np.linalg.eigh(gram)
    order = np.argsort(values)[::-1][:k]
    return values[order], vectors[:, order]


def sign_by_largest_entry(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, c])))
        if out[j, c] < 0:
            out[:, c] = -out[:, c]
    return out


def matrix_to_long(spark: SparkSession, matrix: np.ndarray, row_name: str, col_name: str, value_name: str) -> DataFrame:
    """A small driver-side matrix (bounded by its caller) as a long table."""
    rows, cols = np.indices(matrix.shape)
    pdf = pd.DataFrame({row_name: rows.ravel().astype(np.int32), col_name: cols.ravel().astype(np.int32), value_name: matrix.ravel()})
    return spark.createDataFrame(pdf)


def normalize_rows(long: DataFrame, row_col: str, value_col: str = "value") -> DataFrame:
    """Divide each row of a long matrix by its Euclidean norm; all-zero rows are dropped."""
    norm = F.sqrt(F.sum(F.col(value_col) * F.col(value_col)).over(Window.partitionBy(row_col)))
    return long.withColumn("_norm", norm).where(F.col("_norm") > 0).withColumn(value_col, F.col(value_col) / F.col("_norm")).drop("_norm")
