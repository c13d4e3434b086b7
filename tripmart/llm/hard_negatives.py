"""Hard negatives for contrastive training, mined exactly with cover trees.

An anchor's positives are the rows of its own label that score highest with it.
Its hard negatives are the best rows of other labels whose score lies within a
window below the positive's score: close enough to teach something, and not so
close that the label is in doubt. A score is the inner product of two vectors of
whole numbers, so it is exact.

Every candidate gets one more component, so that all have the length of the
longest; they then lie on a sphere, where a large inner product means a small
angle. Candidates are split by label and by the nearest of a few pivots, and
each part is stored as a cover tree: a node covers its rows within an angle, and
its children cover them within half of that. From a node's centre and angle
follow bounds on the scores of all rows below it.

A search descends from the nodes with the highest bounds. It skips nodes whose
bounds lie outside all windows or below what was found already, and computes the
exact scores of the rows in the leaves that remain.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import Shared, checkpointed

SCALE = 256
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 10
# Percent of the positive's score that a negative's score has at least and at most.
WINDOW = (30, 90)
# Scaled components are held within this bound, so that 100 times the score of up to 8,192 components fits 64 bits.
LARGEST = 1 << 21
TREE_ROWS = 4096
MOST_PIVOTS = 1024
LEAF_ROWS = 64
# A node is not split if its children would hold fewer rows than this on average.
CHILD_ROWS = 8
# Rows whose exact scores are worked out at once.
VERIFIED_ROWS = 512
# Components of the anchors sent to all tasks at once, 8 bytes each, and anchors that descend a tree together.
PASS_COMPONENTS = 4 << 20
GROUP_ANCHORS = 1024

_NONE = np.iinfo(np.int64).min


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components as whole numbers; one row for each id."""
    usable = "label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    whole = f"transform(embedding, x -> bigint(greatest(-{LARGEST}D, least({LARGEST}D, floor({scale} * double(x))))))"
    rows = embeddings.where(usable).selectExpr("vec_id AS id", f"struct(label, {whole} AS vector) AS row")
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _multiplied(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = max(1, np.abs(a).max(initial=0)) * max(1, np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Node(NamedTuple):
    """Rows within ``angle`` of a centre row, in the node itself or in its children."""

    centre: int
    angle: float
    rows: np.ndarray
    children: list


class CoverTree:
    """Rows of one label; ``length`` is that of the longest vector of all trees."""

    def __init__(self, ids: np.ndarray, label: int, vectors: np.ndarray, length: float):
        self.ids, self.label, self.vectors, self.length = ids, label, vectors, length
        plain = vectors / length
        added = np.sqrt(np.maximum(0, 1 - (plain**2).sum(axis=1)))
        self._points = np.hstack([plain, added[:, None]])
        everything = np.arange(len(ids))
        self.root = self._grown(0, everything, self._angles(0, everything).max())
        del self._points

    def _angles(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(self._points[rows] @ self._points[centre], -1, 1))

    def _grown(self, centre: int, rows: np.ndarray, angle: float) -> Node:
        leaf, own = Node(centre, float(angle), rows, []), centre
        parts, left = [], rows if len(rows) > LEAF_ROWS else rows[:0]
        while len(left):
            if (len(parts) + 1) * CHILD_ROWS > len(rows):
                return leaf
            angles = self._angles(centre, left)
            near = (angles <= angle / 2) | (left == centre)
            parts.append((centre, left[near], angles[near].max()))
            left = left[~near]
            centre = left[0] if len(left) else centre
        return Node(own, float(angle), rows[:0], [self._grown(*part) for part in parts]) if len(parts) > 1 else leaf

    def to_bytes(self) -> bytes:
        def plain(node):
            return node.centre, node.angle, node.rows.astype(np.int32), [plain(child) for child in node.children]

        return pickle.dumps((self.ids, self.label, self.vectors.astype(np.int32), self.length, plain(self.root)))

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        def node(centre, angle, rows, children):
            return Node(centre, angle, rows, [node(*child) for child in children])

        self = cls.__new__(cls)
        self.ids, self.label, vectors, self.length, root = pickle.loads(data)
        self.vectors, self.root = vectors.astype(np.int64), node(*root)
        return self


class Searches:
    """Searches for the best candidates with scores in [low, high], and what they have found.

    ``anchor`` gives each search's row in ``vectors``. Equal scores go by the smaller id.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        self.ids, self.vectors, self.anchor, self.low, self.high = ids, vectors, anchor, low, high
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((len(anchor), most), _NONE)
        self.found = np.zeros((len(anchor), most), np.int64)

    def descend(self, tree: CoverTree, searches: np.ndarray) -> None:
        """Best-first descent of one tree by some of the searches."""
        waiting, order, nodes = [], count(), [tree.root]
        while nodes or waiting:
            for node in nodes:
                least, most = self._bounds(tree, node, searches)
                open_ = (most >= self._floor(searches)) & (least <= self.high[searches])
                if open_.any():
                    heapq.heappush(waiting, (-most[open_].max(), next(order), node, searches[open_], most[open_]))
            if not waiting:
                return
            _, _, node, searches, most = heapq.heappop(waiting)
            # More may have been found since the node was put off.
            searches = searches[most >= self._floor(searches)]
            nodes = node.children if len(searches) else []
            for start in range(0, len(node.rows) if len(searches) else 0, VERIFIED_ROWS):
                self._verify(tree, searches, node.rows[start : start + VERIFIED_ROWS])

    def _floor(self, searches: np.ndarray) -> np.ndarray:
        return np.maximum(self.low[searches], self.scores[searches, -1])

    def _bounds(self, tree: CoverTree, node: Node, searches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchors, own = np.unique(self.anchor[searches], return_inverse=True)
        reach = self.lengths[anchors] * tree.length
        score = self.vectors[anchors].astype(float) @ tree.vectors[node.centre]
        angle = np.arccos(np.clip(score / np.maximum(reach, 1), -1, 1))
        # The margin covers rounding; angles near zero are known to about 1e-8.
        margin = 1 + 1e-6 * reach
        least = reach * np.cos(np.minimum(np.pi, angle + node.angle)) - margin
        most = reach * np.cos(np.maximum(0, angle - node.angle)) + margin
        return least[own], most[own]

    def _verify(self, tree: CoverTree, searches: np.ndarray, rows: np.ndarray) -> None:
        anchors, own = np.unique(self.anchor[searches], return_inverse=True)
        scores = _multiplied(self.vectors[anchors], tree.vectors[rows])
        scores[self.ids[anchors][:, None] == tree.ids[rows]] = _NONE
        scores = scores[own]
        search, row = np.nonzero((scores >= self._floor(searches)[:, None]) & (scores <= self.high[searches][:, None]))
        changed = np.unique(search)
        if not len(changed):
            return
        width = self.scores.shape[1]
        of = np.concatenate([np.repeat(changed, width), search])
        score = np.concatenate([self.scores[searches[changed]].ravel(), scores[search, row]])
        found = np.concatenate([self.found[searches[changed]].ravel(), tree.ids[rows][row]])
        best = np.lexsort((found, -np.maximum(score, _NONE + 1), of))
        starts = np.searchsorted(of[best], changed)
        best = best[starts[:, None] + np.arange(width)]
        self.scores[searches[changed]], self.found[searches[changed]] = score[best], found[best]


def cover_trees(vectors: DataFrame, tree_rows: int = TREE_ROWS) -> tuple[DataFrame, int]:
    """Cover trees over all rows (label, tree), and the number of components of the longest vector.

    Rows go to the nearest of at most ``MOST_PIVOTS`` pivots. Where more than
    ``tree_rows`` rows of a label share a pivot, they are split over several trees.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, width, square = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    width, length = max(1, width or 0), max(1.0, float(np.sqrt(square or 0)) * (1 + 1e-12))
    pivots = vectors.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, 1 + rows // (8 * tree_rows))).select("vector").toArrow()
    places = Shared(spark, _matrix(pivots.column(0), width).astype(float) if rows else None)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Longer pivots would attract more rows; half their square evens that out.
            nearness = _matrix(batch.column("vector"), width) @ places.value.T - (places.value**2).sum(axis=1) / 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearness.argmax(axis=1))], names=[*batch.schema.names, "pivot"])

    near = vectors.mapInArrow(placed, "id long, label int, vector array<long>, pivot long")
    parts = near.groupBy("label", "pivot").agg(F.ceil(F.count("*") / tree_rows).alias("parts"))
    split = near.join(parts, ["label", "pivot"]).withColumn("part", F.expr("pmod(xxhash64(id), parts)"))

    def plant(table: pa.Table) -> pa.Table:
        label = table.column("label")[0].as_py()
        tree = CoverTree(table.column("id").to_numpy(), label, _matrix(table.column("vector"), width), length)
        return pa.table({"label": pa.array([label], pa.int32()), "tree": [tree.to_bytes()]})

    key = ["label", "pivot", "part"]
    dealt = split.select(*key, "id", "vector").repartition(1 + rows // tree_rows, *key)
    return checkpointed(dealt.groupBy(*key).applyInArrow(plant, "label int, tree binary")), width


def _searched(trees: DataFrame, width: int, anchors: DataFrame, most: int, same_label: bool, pass_components: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score, rank): the best ``most`` rows for each anchor and window.

    ``anchors`` has (id, label, vector, windows), windows being an array of
    (positive_id, positive_score, low, high). Anchors are sent to the trees in
    passes of bounded size, and each pass is stored before the next starts.
    """
    spark = trees.sparkSession
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    schema = ", ".join(f"{n} long" for n in names)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    stored = spark.createDataFrame([], f"{schema}, rank int")
    arriving = ((r.id, r.label, np.array(r.vector, np.int64), r.windows) for r in anchors.toLocalIterator())
    while part := list(islice(arriving, max(1, pass_components // width))):
        sent = Shared(spark, [part[i : i + GROUP_ANCHORS] for i in range(0, len(part), GROUP_ANCHORS)])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = []
            for group in sent.value:
                ids, labels = (np.array([r[i] for r in group], np.int64) for i in (0, 1))
                windows = np.array([(i, *w) for i, r in enumerate(group) for w in r[3]], np.int64).reshape(-1, 5)
                vectors = _matrix(pa.array([r[2] for r in group], pa.list_(pa.int64())), width)
                groups.append((labels, windows, Searches(ids, vectors, windows[:, 0], windows[:, 3], windows[:, 4], most)))
            for batch in batches:
                for data in batch.column("tree"):
                    tree = CoverTree.from_bytes(data.as_py())
                    for labels, windows, searches in groups:
                        searches.descend(tree, np.flatnonzero((labels[windows[:, 0]] == tree.label) == same_label))
            for _, windows, searches in groups:
                of, place = np.nonzero(searches.scores != _NONE)
                columns = [searches.ids[windows[of, 0]], windows[of, 1], windows[of, 2], searches.found[of, place], searches.scores[of, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        found = trees.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        stored = stored.union(checkpointed(found))
    return stored


def hard_negatives(
    embeddings: DataFrame,
    anchor_step: int = ANCHOR_STEP,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
    tree_rows: int = TREE_ROWS,
    pass_components: int = PASS_COMPONENTS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negatives first.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Anchors are the rows whose id is divisible by ``anchor_step``. Equal
    scores go by the smaller id.

    Rows without a label or vector, or with a null or non-finite component, take
    no part. Shorter vectors count as filled up with zeros. Of rows that share an
    id, the one with the smallest label and vector counts. An anchor without
    positives has no rows, nor has a positive with a negative score. An empty
    table gives an empty table.
    """
    vectors = checkpointed(scaled_vectors(embeddings, scale))
    trees, width = cover_trees(vectors, tree_rows)
    anchors = vectors.where(F.col("id") % anchor_step == 0)
    anywhere = F.expr(f"array(struct(0L AS positive_id, 0L AS positive_score, {_NONE + 1}L AS low, {-(_NONE + 1)}L AS high)) AS windows")
    near = _searched(trees, width, anchors.select("*", anywhere), positives, True, pass_components)
    low, high = window
    bounds = f"struct(id AS positive_id, score AS positive_score, ({low} * score + 99) div 100 AS low, {high} * score div 100 AS high) AS w"
    windows = near.where("score >= 0").selectExpr("anchor_id AS id", bounds)
    anchors = anchors.join(windows.groupBy("id").agg(F.collect_list("w").alias("windows")), "id")
    found = _searched(trees, width, anchors, negatives, False, pass_components)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
