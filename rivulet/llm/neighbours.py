"""Nearest neighbours of a query set by a block matrix join.

Queries and candidates are packed into blocks, and each pair of blocks is one
tile.  A product of 8-bit integers gives all distances of a tile up to a known
quantisation error; only pairs that this error leaves in the running are
computed in double precision.  Heaps merge the tiles' answers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import matrix, usable_vectors

BLOCK = "block int, size int, ids binary, data binary"
FOUND = "query_id long, vec_id long, score double"


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """Rows of ids and vectors as binary matrices, one for each block and vector length."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [rows.block.iloc[0]], "size": [len(rows.embedding.iloc[0])],
                             "ids": [rows.vec_id.to_numpy("<i8").tobytes()],
                             "data": [matrix(rows.embedding).tobytes()]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .groupBy("block", F.size("embedding").alias("size")).applyInPandas(pack, BLOCK))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, their scale, and the lengths of the rounded vector and of the error."""
    scale = np.abs(x).max(1, keepdims=True) / 127
    small = np.rint(x / scale).astype(np.int8)
    rounded = small * scale
    return small, scale[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(x - rounded, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query by Euclidean distance, ties to the
    smaller id and never the query's own id: places of queries and rows, distances."""
    a, sa, la, ea = _quantised(queries)
    b, sb, lb, eb = _quantised(rows)
    # Sums of products of 8-bit integers are exact in single precision up to this length.
    kind = np.float32 if a.shape[1] <= 1024 else np.float64
    dots = (a.astype(kind) @ b.astype(kind).T).astype(float) * sa[:, None] * sb
    norms = (queries ** 2).sum(1)[:, None] + (rows ** 2).sum(1)
    off = la[:, None] * eb + ea[:, None] * (lb + eb)
    off += 1e-12 * norms
    low = norms - 2 * (dots + off)
    high = low + 4 * off
    own = query_ids[:, None] == ids
    low[own] = high[own] = np.inf
    most = np.partition(high, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    q, r = np.nonzero((low <= most[:, None]) & ~own)
    exact = np.sqrt(((queries[q] - rows[r]) ** 2).sum(1))
    order = np.lexsort((ids[r], exact, q))
    q, r, exact = q[order], r[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = rank < k
    return q[keep], r[keep], exact[keep]


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 1024,
                       row_block: int = 8192) -> DataFrame:
    """The ``k`` rows of ``table`` nearest to each row of ``queries`` (both
    ``vec_id``, ``embedding``) by Euclidean distance in double precision.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    distance); ties go to the smaller id, a query's own id is left out, and
    fewer rows come back where there are fewer candidates.  Rows with a null id
    or a null, zero or non-finite vector take no part, rows with one id count
    once, vectors of different length aren't compared, other columns are
    ignored.
    """
    table, queries = usable_vectors(table), usable_vectors(queries)
    n_rows, n_queries = table.count(), queries.count()
    blocks = max(1, -(-n_queries // query_block))
    left = _packed(queries, blocks).select("block", "size", F.col("ids").alias("query_ids"),
                                           F.col("data").alias("queries"))
    right = (_packed(table, max(1, -(-n_rows // row_block)))
             .select("size", "ids", "data", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                query_ids, ids = np.frombuffer(t.query_ids, "<i8"), np.frombuffer(t.ids, "<i8")
                x = np.frombuffer(t.queries).reshape(len(query_ids), -1)
                y = np.frombuffer(t.data).reshape(len(ids), -1)
                q, r, score = nearest_in_tile(query_ids, x, ids, y, k)
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": score})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(rows.score, rows.vec_id, strict=True))
        return pd.DataFrame({"query_id": rows.query_id.iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [v for _, v in best], "score": [s for s, _ in best]})

    tiles = right.join(left, ["block", "size"]).repartition(max(1, blocks * -(-n_rows // row_block)))
    return (tiles.select("query_ids", "queries", "ids", "data").mapInPandas(search, FOUND)
            .groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double"))
