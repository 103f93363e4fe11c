"""Hard negatives for contrastive training, searched with trees of split points.

An anchor's positives are its most similar vectors of the same label.  Its hard negatives are
the most similar vectors of other labels whose inner product lies in a window below a positive's:
close enough to teach something, and not so close that the label may be wrong.

Vectors are kept in chunks.  A task builds a multiway tree over a chunk: every vector belongs to its nearest of a few split
points, and each split point stores how near and how far the vectors of every sibling are.  For a given anchor a window of
inner products is a ring of distances.  A subtree is skipped if, seen from any split point, its stored range misses that ring.
Leaves are compared exactly, so no vector that belongs in the result is missed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.storage import stored

CHUNK = 8192
QUERIES = 512
LEAF = 256
SPLITS = 16
#: Up to here sums of doubles are exact integers.
EXACT = 2.0**53
LONGEST = 2**63 - 1


@dataclass
class Subtree:
    """Vectors of a chunk: a leaf's ``rows``, or split points with a child each."""

    rows: np.ndarray
    norms: tuple[float, float]
    points: np.ndarray | None = None
    children: list[Subtree] = field(default_factory=list)
    #: Least and greatest distance from a split point (row) to the vectors of a child (column).
    near: np.ndarray | None = None
    far: np.ndarray | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _split_points(vectors: np.ndarray) -> np.ndarray:
    """Vectors far from each other, out of evenly spaced ones."""
    candidates = vectors[:: max(1, len(vectors) // (4 * SPLITS))]
    chosen = [0]
    gap = _distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < SPLITS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(candidates, candidates[chosen[-1:]])[:, 0])
    return candidates[chosen]


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Subtree:
    """A tree over ``vectors``; equal vectors stay in one leaf, whatever their number."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    squares = (own * own).sum(1)
    tree = Subtree(rows, (squares.min(initial=np.inf), squares.max(initial=0)))
    if len(rows) <= LEAF:
        return tree
    points = _split_points(own)
    distances = _distances(own, points)
    home = distances.argmin(1)
    filled = np.unique(home)
    if len(filled) == 1:
        return tree
    members = [home == j for j in filled]
    tree.points, distances = points[filled], distances[:, filled]
    tree.near = np.stack([distances[m].min(0) for m in members], 1)
    tree.far = np.stack([distances[m].max(0) for m in members], 1)
    tree.children = [build_tree(vectors, rows[m]) for m in members]
    return tree


class TreeSearch:
    """The ``k`` best vectors of each query within its window of scores, by falling score, then id."""

    def __init__(self, ids, labels, vectors, k: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.k, self.same_label = k, same_label
        self.tree = build_tree(vectors)

    def search(self, ids, labels, queries, low, high) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of all finds; ``low`` and ``high`` bound the scores, both included."""
        reach = np.abs(queries).max(initial=0) * np.abs(self.vectors).max(initial=0) * max(1, queries.shape[1])
        kind = float if reach < EXACT else object
        self.asked = ids, labels, queries, (queries * queries).sum(1)
        self.low, self.high = low.astype(kind), high.astype(kind)
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind)
        self._visit(self.tree, np.arange(len(ids)))
        return self.found

    def _visit(self, tree: Subtree, active: np.ndarray) -> None:
        if tree.points is None:
            self._compare(tree.rows, active)
            return
        distances = _distances(self.asked[2][active], tree.points)
        # Near children first: their finds raise the least score that still counts.
        for j in np.argsort(np.median(distances, 0)):
            child = tree.children[j]
            # Rounding may not hide a vector at the rim.
            square = self.asked[3][active]
            slack = 1e-9 * (square + child.norms[1]) + 1e-9
            outer = square + child.norms[1] - 2 * self.low[active].astype(float) + slack
            inner = square + child.norms[0] - 2 * self.high[active].astype(float) - slack
            rim = np.sqrt(np.maximum(outer, 0))[:, None] + 1e-4
            hole = np.sqrt(np.maximum(inner, 0))[:, None] - 1e-4
            missed = tree.near[:, j] > distances + rim
            missed |= tree.far[:, j] < np.maximum(distances - rim, hole - distances)
            still = active[(outer >= 0) & ~missed.any(1)]
            if len(still):
                self._visit(child, still)

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        ids, labels, queries, _ = self.asked
        if self.low.dtype == object:
            whole = np.vectorize(int, otypes=[object])
            scores = whole(queries[active]) @ whole(self.vectors[rows]).T
        else:
            scores = queries[active] @ self.vectors[rows].T
        fits = (scores >= self.low[active, None]) & (scores <= self.high[active, None])
        fits &= (labels[active, None] == self.labels[rows]) == self.same_label
        fits &= ids[active, None] != self.ids[rows]
        query, row = np.nonzero(fits.astype(bool))
        if not len(query):
            return
        held = np.isin(self.found[0], active[query])
        new = active[query], rows[row], scores[query, row]
        query, row, score = (np.concatenate([old[held], x]) for old, x in zip(self.found, new))
        if score.dtype == object:
            order = np.array(sorted(range(len(query)), key=lambda i: (query[i], -score[i], self.ids[row[i]])))
        else:
            order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.k - 1
        self.low[query[full]] = score[full]
        best = place < self.k
        self.found = tuple(np.concatenate([old[~held], x[best]]) for old, x in zip(self.found, (query, row, score)))


def _packed(rows: DataFrame, numbers: list[str], size: int, name: str) -> DataFrame:
    """Rows (width, numbers, values) of up to ``size`` vectors of equal width, named after ``name``."""
    names = [f"{name}_{x}" for x in ("width", "numbers", "values")]

    def pack(batches):
        for batch in batches:
            widths = pc.list_value_length(batch.column(len(numbers)))
            for width in pc.unique(widths).to_pylist():
                alike = batch.filter(pc.equal(widths, width))
                for done in range(0, alike.num_rows, size):
                    part = alike.slice(done, size)
                    longs = np.stack([part.column(i).to_numpy() for i in range(len(numbers))])
                    values = part.column(len(numbers)).flatten().to_numpy()
                    columns = [pa.array([width], pa.int32()), pa.array([longs.tobytes()]), pa.array([values.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    longs = [F.col(x).cast("long").alias(x) for x in numbers]
    schema = f"{names[0]} int, {names[1]} binary, {names[2]} binary"
    return rows.select(*longs, F.col("components").cast("array<double>")).mapInArrow(pack, schema)


def _best(index: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(query_id, positive_id, vec_id, score): the k best vectors for each query (query_id, positive_id, label, low, high, components)."""

    def search(batches):
        held = searcher = None
        for batch in batches:
            for width, numbers, values, q_width, q_numbers, q_values in zip(*(c.to_pylist() for c in batch.columns)):
                if width != q_width:
                    continue
                if held != numbers:
                    ids, labels = np.frombuffer(numbers, np.int64).reshape(2, -1)
                    searcher = TreeSearch(ids, labels, np.frombuffer(values).reshape(len(ids), width), k, same_label)
                    held = numbers
                asked, positives, labels, low, high = np.frombuffer(q_numbers, np.int64).reshape(5, -1)
                query, row, score = searcher.search(asked, labels, np.frombuffer(q_values).reshape(len(asked), width), low, high)
                score = np.clip(score, -LONGEST, LONGEST).astype(np.int64)
                columns = [asked[query], positives[query], searcher.ids[row], score]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "positive_id", "vec_id", "score"])

    asked = stored(_packed(queries, ["query_id", "positive_id", "label", "low", "high"], QUERIES, "query"), "queries")
    # Every block of queries meets every chunk; Spark sends the queries to the chunks while they are few.
    found = index.crossJoin(asked).mapInArrow(search, "query_id long, positive_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``anchors`` among ``vectors``.

    Both hold (vec_id, label, components), the components as whole numbers; scores are inner products, cut to 64 bits.
    Each anchor has up to ``positives`` positives.  For each of them come up to ``negatives`` vectors of other
    labels that score ``least`` to ``most`` percent of the positive's score.  Higher scores come first, then smaller ids.
    A row without id, label or components, or with a null or non-finite component, takes no part.  Vectors of different width do not meet.
    An anchor id that is there twice counts once.
    """
    usable = "vec_id is not null and label is not null and coalesce(forall(components, x -> x is not null and abs(x) < double('inf')), false)"
    vectors = vectors.where(usable)
    anchors = anchors.where(usable).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "label", "components")
    index = stored(_packed(vectors, ["vec_id", "label"], CHUNK, "vector"), "vector-chunks")

    anything = anchors.select("*", F.lit(0).alias("positive_id"), F.lit(-LONGEST).alias("low"), F.lit(LONGEST).alias("high"))
    liked = _best(index, anything, positives, same_label=True)
    liked = stored(liked.select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole percentages of long scores, without leaving 64 bits.
    exact = F.col("positive_score").cast("decimal(20,0)")
    windows = liked.select(
        "query_id", "positive_id",
        F.ceil(exact * least / 100).cast("long").alias("low"), F.floor(exact * most / 100).cast("long").alias("high"),
    ).where("low <= high")
    found = _best(index, windows.join(anchors, "query_id"), negatives, same_label=False)
    return found.join(liked, ["query_id", "positive_id"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank",
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
