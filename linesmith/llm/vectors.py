"""Exact top-k inner-product search with blocks that are skipped by their bounds.

Vectors are dealt into chunks, and each chunk into small blocks of similar vectors.  A
block keeps the largest and smallest value of every component.  The sum of what these can
contribute to a query bounds every score in the block.  Each query visits the blocks of a
chunk in falling order of bound and stops when the next bound is below its k-th best score, so no vector that belongs in
the result is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 16_384
QUERIES = 512
BLOCK = 64
#: Up to here sums of doubles are exact integers.
EXACT = 2.0**53


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own vectors (queries x vectors x components), as exact integers."""
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if reach < EXACT:
        return np.einsum("qd,qvd->qv", queries, vectors)
    whole = np.vectorize(int, otypes=[object])
    exact = (whole(queries)[:, None, :] * whole(vectors)).sum(-1)
    return np.clip(exact, -(2**63), 2**63 - 1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def search_chunk(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best (scores, ids) among ``vectors``, ties to smaller ids; missing ones score -inf."""
    # Neighbours in a block make its bounds tight: group by the most similar of a few vectors.
    pivots = vectors[:: max(1, len(vectors) // 64)][:64]
    order = np.argsort((vectors @ pivots.T).argmax(1), kind="stable")
    gap = -len(order) % BLOCK
    order = np.append(order, np.full(gap, order[-1]))
    blocks = vectors[order].reshape(-1, BLOCK, vectors.shape[1])
    block_ids = ids[order].reshape(-1, BLOCK)
    real = np.ones(len(order), bool)
    real[len(order) - gap :] = False
    real = real.reshape(-1, BLOCK)
    bounds = np.maximum(queries, 0) @ blocks.max(1).T + np.minimum(queries, 0) @ blocks.min(1).T
    # Rounding may not hide a score that only just belongs to the result.
    bounds += np.abs(bounds) * 1e-9
    visit = np.argsort(-bounds, axis=1, kind="stable")
    whole = object if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] >= EXACT else float
    top = np.full((len(queries), k), -np.inf, dtype=whole)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(blocks)):
        block = visit[:, turn]
        open_rows = np.flatnonzero(bounds[np.arange(len(queries)), block] >= top[:, -1].astype(float))
        if not len(open_rows):
            break
        block = block[open_rows]
        scores = _scores(queries[open_rows], blocks[block]).astype(whole)
        found = block_ids[block]
        scores[~real[block] | (found == query_ids[open_rows, None])] = -np.inf
        both = np.concatenate([top[open_rows], scores], 1), np.concatenate([top_ids[open_rows], found], 1)
        top[open_rows], top_ids[open_rows] = _best(*both, k)
    return top, top_ids


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows (name_ids, name_values) that hold up to ``rows`` vectors each."""

    def pack(batches):
        held = []
        for batch in batches:
            held.append(batch)
            while (total := sum(b.num_rows for b in held)) >= rows:
                table = pa.Table.from_batches(held).combine_chunks()
                yield one(table.slice(0, rows))
                held = table.slice(rows).to_batches() if total > rows else []
        if held:
            yield one(pa.Table.from_batches(held).combine_chunks())

    def one(table: pa.Table) -> pa.RecordBatch:
        ids = table.column(0).to_numpy().astype(np.int64).tobytes()
        values = table.column(1).combine_chunks()
        values = values.flatten().to_numpy().astype(np.float64).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([ids]), pa.array([values])], names=[f"{name}_ids", f"{name}_values"])

    return vectors.mapInArrow(pack, f"{name}_ids binary, {name}_values binary")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of ``vectors`` for each of ``queries`` (vec_id, components).

    Components are whole numbers as doubles.  A query never finds its own id; fewer than k
    vectors give fewer rows; equal scores go to the smaller vec_id.  Rows whose id or
    components are null, or hold a null or non-finite one, take no part.  Scores beyond 64 bits
    are cut to that range.  All vectors must have the same number of components.
    """
    finite = "vec_id is not null and components is not null and forall(components, x -> x is not null and abs(x) < double('inf'))"
    vectors, queries = vectors.where(finite), queries.where(finite)

    def search(batches):
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                names, ids = np.frombuffer(row[0], np.int64), np.frombuffer(row[2], np.int64)
                asked = np.frombuffer(row[1], np.float64).reshape(len(names), -1)
                scores, found = search_chunk(names, asked, ids, np.frombuffer(row[3], np.float64).reshape(len(ids), -1), k)
                some = scores.astype(float) > -np.inf
                columns = [np.repeat(names, k).reshape(-1, k)[some], found[some], scores[some].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    # Every block of queries meets every chunk: the search is over all vectors.
    pairs = _packed(queries, QUERIES, "query").crossJoin(_packed(vectors, CHUNK, "vector"))
    pairs = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism * 4)
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
