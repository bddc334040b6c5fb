"""Hard negatives: for an anchor and a positive, the rows of another label that score almost as high as the positive.

Rows are dealt to trees of neighbouring vectors. Each tree is packed by
sort-tile-recursive order (label, then the two coordinates that vary most)
into leaves with minimum bounding boxes, and these into larger boxes. A box
gives an interval for the inner product of its rows with an anchor, summed
over the coordinates. A best-first queue opens boxes from the highest possible
score down, and skips those outside the score windows asked for, strictly
below the k-th best score found so far, or without a wanted label.

Every anchor is searched for in every tree, in blocks of anchors; the best of
each tree are merged by Spark. Search is exact: scores are inner products of
whole-number vectors, and equal scores are ordered by id.

Defined results: rows without id, label or vector, or with a missing or
non-finite component, take no part; of rows with one id the least by label and
vector counts; vectors of different lengths are never compared; an anchor
without another row of its label gives no rows.
"""

from __future__ import annotations

import heapq
from math import ceil, inf, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import written

TREE_ROWS, ANCHOR_ROWS, LEAF_ROWS, FANOUT = 8_192, 512, 128, 8
TREE = "tree int, dims int, ids array<long>, labels array<long>, vectors array<double>, leaves array<int>"
SCORED = "anchor_id long, slot int, other_id long, score long"


def str_order(labels, vectors):
    """Rows in sort-tile-recursive order, and where each leaf begins; a leaf holds one label."""
    import numpy as np

    spread = vectors if vectors.shape[1] else np.zeros((len(vectors), 1))
    axes = np.argsort(-spread.var(axis=0), kind="stable")
    first, second = spread[:, axes[0]], spread[:, axes[:2][-1]]
    order, starts, done = [], [], 0
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        rows = rows[np.argsort(first[rows], kind="stable")]
        for slab in np.array_split(rows, max(1, isqrt(len(rows) // LEAF_ROWS))):
            order.append(slab[np.argsort(second[slab], kind="stable")])
            starts += range(done, done + len(slab), LEAF_ROWS)
            done += len(slab)
    return np.concatenate(order), np.array(starts, np.int32)


def _plant(scale: int):
    """One tree for the rows of a partition, or one for each length of vector."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        sizes = rows.column("dims").to_numpy()
        for dims in np.unique(sizes):
            part = rows.filter(pa.array(sizes == dims)).combine_chunks()
            flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in part.column("vector").chunks])
            vectors = np.floor(scale * flat.astype(float)).reshape(len(part), dims)
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            order, starts = str_order(labels, vectors)
            columns = [TaskContext.get().partitionId(), int(dims), ids[order], labels[order], vectors[order].ravel(), starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], type=t) for c, t in zip(columns, (pa.int32(), pa.int32(), *map(pa.list_, (pa.int64(), pa.int64(), pa.float64(), pa.int32()))))],
                ["tree", "dims", "ids", "labels", "vectors", "leaves"],
            )

    return run


class BoxTree:
    """Levels of bounding boxes over packed rows, from the leaves to a top level of few boxes."""

    def __init__(self, ids, labels, vectors, leaves):
        import numpy as np

        self.ids, self.labels, self.vectors = ids, labels, vectors
        level = (leaves, np.minimum.reduceat(vectors, leaves), np.maximum.reduceat(vectors, leaves), labels[leaves], labels[leaves])
        self.levels, below = [], len(ids)
        while True:
            starts, low, high, first, last = level
            self.levels.append((np.append(starts, below), low, high, first, last))
            if len(starts) <= FANOUT:
                break
            below = len(starts)
            above = np.arange(0, below, FANOUT)
            level = (above, np.minimum.reduceat(low, above), np.maximum.reduceat(high, above), np.minimum.reduceat(first, above), np.maximum.reduceat(last, above))

    def search(self, own_id: int, label: int, vector, windows: list[tuple[float, float]], same_label: bool, k: int) -> list[list[tuple[float, int]]]:
        """For each window of scores its ``k`` best ``(score, id)`` among the rows of the same label, or of the others."""
        import numpy as np

        plus, minus = np.maximum(vector, 0), np.minimum(vector, 0)
        best: list[list[tuple[float, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]  # rises to the k-th best score
        queue: list[tuple[float, float, int, int]] = []

        def enter(level: int, start: int, end: int) -> None:
            _, low, high, first, last = (part[start:end] for part in self.levels[level])
            wanted = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            highest, lowest = high @ plus + low @ minus, low @ plus + high @ minus
            for i in np.flatnonzero(wanted).tolist():
                heapq.heappush(queue, (-float(highest[i]), float(lowest[i]), level, start + i))

        enter(len(self.levels) - 1, 0, len(self.levels[-1][1]))
        while queue:
            highest, lowest, level, box = heapq.heappop(queue)
            if -highest < min(least):
                break
            if not any(-highest >= a and lowest <= high for a, (_, high) in zip(least, windows)):
                continue
            start, end = self.levels[level][0][box : box + 2].tolist()
            if level:
                enter(level - 1, start, end)
                continue
            scores, ids = self.vectors[start:end] @ vector, self.ids[start:end]
            for i, (_, high) in enumerate(windows):
                found = np.flatnonzero((scores >= least[i]) & (scores <= high) & (ids != own_id))
                if len(found):
                    best[i] = heapq.nsmallest(k, best[i] + [(-s, n) for s, n in zip(scores[found].tolist(), ids[found].tolist())])
                    if len(best[i]) == k:
                        least[i] = max(least[i], -best[i][-1][0])
        return [[(-s, n) for s, n in rows] for rows in best]


def _searched(scale: int, same_label: bool, k: int, least_percent: int):
    """Search one block of anchors in one tree."""

    def windows(anchor: dict) -> list[tuple[float, float]]:
        if same_label:
            return [(-inf, inf)]
        lows = [-(-least_percent * score // 100) for score in anchor["scores"]]
        return [(low if low <= score else inf, score) for low, score in zip(lows, anchor["scores"])]

    def run(trees, anchors):
        import numpy as np
        import pyarrow as pa

        out = []
        for row in (batch.slice(i, 1) for batch in trees.to_batches() for i in range(batch.num_rows)):
            dims = row.column("dims")[0].as_py()
            ids, labels, flat, leaves = (row.column(name)[0].values.to_numpy() for name in ("ids", "labels", "vectors", "leaves"))
            tree = BoxTree(ids, labels, flat.reshape(len(ids), dims), leaves)
            for anchor in anchors.to_pylist():
                if len(anchor["vector"]) == dims:
                    vector = np.floor(scale * np.array(anchor["vector"], float))
                    found = tree.search(anchor["anchor_id"], anchor["label"], vector, windows(anchor), same_label, k)
                    out += [(anchor["anchor_id"], slot, other, int(score)) for slot, rows in enumerate(found) for score, other in rows]
        columns = zip(*out) if out else [[]] * 4
        types = {"anchor_id": pa.int64(), "slot": pa.int32(), "other_id": pa.int64(), "score": pa.int64()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types.items(), columns)})

    return run


def _best_rows(trees: DataFrame, anchors: DataFrame, search, k: int) -> DataFrame:
    """The ``k`` best rows of all trees for each anchor and slot, with their ``place`` from 1."""
    last = trees.agg(F.max("tree")).first()[0] or 0
    parts = ceil(anchors.count() / ANCHOR_ROWS) or 1
    blocks = anchors.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("tree"))
    planted = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = planted.groupBy("tree", "part").cogroup(blocks.groupBy("tree", "part")).applyInArrow(search, SCORED)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Components are
    compared as floor(``scale`` * x). A negative scores at most as high as the
    positive, and at least ``least_percent`` of that.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row"))
    rows = written(one_each.select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("dims")), "vectors")
    dealt = rows.repartitionByRange(ceil(rows.count() / TREE_ROWS) or 1, "dims", "label", F.get("vector", F.lit(0)), "vec_id")
    trees = written(dealt.mapInArrow(_plant(scale), TREE), "trees")

    anchors = written(rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector"), "anchors")
    nearest = _best_rows(trees, anchors, _searched(scale, True, positives, least_percent), positives)
    found = written(
        nearest.select("anchor_id", (F.col("place") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives"
    )
    scores = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    asked = written(anchors.join(scores.select("anchor_id", F.col("found.positive_score").alias("scores")), "anchor_id"), "asked")
    hard = _best_rows(trees, asked, _searched(scale, False, negatives, least_percent), negatives)
    return hard.join(found, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


ship_by_value(__name__)
