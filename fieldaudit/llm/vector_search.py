"""Exact search for the vectors with the largest inner products, by elimination with a pivot table.

The distances of every vector to a few pivots are worked out once. By the triangle inequality they bound how near a
query and a candidate can be, and with both lengths how large their product can be. Candidates are evaluated by falling
bound until no bound is left that could change the result. Queries and candidates meet in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.llm.storage import stored

PIVOTS = 32
# Vectors a side of one cell: at most so many bytes, and not fewer vectors than are worth a task.
CELL_BYTES = 32 << 20
CELL_LEAST = 256
# Candidates that are evaluated together, and entries of a table of bounds.
RUN = 128
BOUNDS = 1 << 19
LEAST = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; short ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), lists.type.value_type.to_pandas_dtype())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _with_distances(table: DataFrame, pivots: list[list[int]], width: int) -> DataFrame:
    """The vectors with their distance to every pivot."""
    centres = np.zeros((len(pivots), width))
    for centre, pivot in zip(centres, pivots, strict=True):
        centre[:len(pivot)] = pivot

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(float)
            far = np.stack([np.sqrt(((x - centre) ** 2).sum(1)) for centre in centres], 1).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float32()))], ["id", "v", "far"])

    return table.mapInArrow(measured, "id bigint, v array<bigint>, far array<float>")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in floating point, and so much faster, where that is exact."""
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a @ b.T


def best_matches(q_id: np.ndarray, q: np.ndarray, q_far: np.ndarray, x_id: np.ndarray, x: np.ndarray, x_far: np.ndarray, k: int):
    """The ``k`` best candidates of each query: ids and scores, with ``LEAST`` as the score where there are fewer."""
    near = np.lexsort((x_id, x_far.argmin(1)))  # candidates of one pivot side by side have similar bounds
    x_id, x, x_far = x_id[near], x[near], np.ascontiguousarray(x_far[near].T)
    starts = np.arange(0, len(x), RUN)
    q_norm, x_norm = (q.astype(float) ** 2).sum(1), (x.astype(float) ** 2).sum(1)
    # Bounds are kept in single precision; the slack is more than its rounding.
    slack = 1 + 1e-6 * max(q_norm.max(), x_norm.max(), float(q_far.max()) ** 2, float(x_far.max()) ** 2)
    ids, scores = np.full((len(q), k), np.iinfo(np.int64).max), np.full((len(q), k), LEAST)
    step = max(1, BOUNDS // len(x))
    by_pivot = np.argsort(q_far.argmin(1), kind="stable")
    for at in range(0, len(q), step):
        some = by_pivot[at:at + step]
        apart = np.zeros((len(some), len(x)), np.float32)
        for p in range(len(x_far)):
            np.maximum(apart, np.abs(q_far[some, p, None] - x_far[p]), out=apart)
        most = np.maximum.reduceat((x_norm - apart**2) / 2, starts, axis=1) + q_norm[some, None] / 2 + slack
        order = np.argsort(-most.max(0))
        for run in order:
            live = np.flatnonzero(most[:, run] >= scores[some, -1])
            if not len(live):
                if most[:, run].max() < scores[some, -1].min():
                    break
                continue
            rows, part = some[live], slice(starts[run], starts[run] + RUN)
            found = _products(q[rows], x[part])
            found[q_id[rows, None] == x_id[part]] = LEAST
            r, c = np.nonzero((found >= scores[rows, -1, None]) & (found > LEAST))
            _merge(ids, scores, rows[r], x_id[part][c], found[r, c])
    return ids, scores


def _merge(ids: np.ndarray, scores: np.ndarray, rows: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray) -> None:
    """Put new candidates in their places among the best of their rows; ties go to the smaller id."""
    k, touched = ids.shape[1], np.unique(rows)
    rows = np.concatenate([np.repeat(touched, k), rows])
    new_ids, new_scores = np.concatenate([ids[touched].ravel(), new_ids]), np.concatenate([scores[touched].ravel(), new_scores])
    order = np.lexsort((new_ids, ~new_scores, rows))
    rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    order, rank = order[rank < k], rank[rank < k]
    ids[rows[order], rank], scores[rows[order], rank] = new_ids[order], new_scores[order]


def top_products(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For each vector that ``queries`` selects, the ``k`` others with the largest inner products.

    ``vectors`` has ``id`` (bigint) and ``v`` (array of bigint); ``queries`` is a condition on ``id``. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id, and a query with fewer than ``k``
    others gets them all. Rows without an id, a vector or one of its components take no part. Of rows that share an
    id the smallest vector counts. A shorter vector is taken as if zeros followed. Scores must fit a bigint.

    Every query is held against every vector, so the work grows with both. A cell holds at most ``CELL_BYTES`` of either.
    """
    spark = vectors.sparkSession
    given = vectors.select("id", "v").filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", F.isnull))
    table = stored(given.groupBy("id").agg(F.min("v").alias("v")))
    n, asked, width = table.agg(F.count(F.lit(1)), F.count_if(queries), F.max(F.size("v"))).first()
    width = max(width or 0, 1)
    # One vector for each remainder of the ids' hashes: spread over the table, and the same on every run.
    mixed = F.xxhash64("id")
    pivots = table.groupBy(F.pmod(mixed, F.lit(PIVOTS))).agg(F.min_by("v", mixed).alias("v"))
    table = stored(_with_distances(table, [r.v for r in pivots.collect()], width))
    most = max(CELL_BYTES // (8 * width), 1)
    size = min(max(n // (4 * spark.sparkContext.defaultParallelism), CELL_LEAST), most)
    cells, blocks = -(-n // size) or 1, -(-asked // most) or 1
    mixed = F.xxhash64(F.lit(1), "id")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    ask = table.filter(queries).withColumn("block", F.pmod(mixed, F.lit(blocks)).cast("int")).withColumn("cell", each(cells))
    offer = table.withColumn("cell", F.pmod(mixed, F.lit(cells)).cast("int")).withColumn("block", each(blocks))

    def met(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, scores, asking = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        if len(left) and len(right):
            sides = [(t["id"].to_numpy(), _matrix(t["v"], width), _matrix(t["far"], len(t["far"][0]))) for t in (left, right)]
            ids, scores = best_matches(*sides[0], *sides[1], k)
            asking = np.repeat(sides[0][0], k)[scores.ravel() > LEAST]
            ids, scores = ids[scores > LEAST], scores[scores > LEAST]
        return pa.table({"query_id": asking, "id": ids, "score": scores})

    found = ask.groupBy("cell", "block").cogroup(offer.groupBy("cell", "block")).applyInArrow(met, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
