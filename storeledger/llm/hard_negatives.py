"""Hard negatives for contrastive training, found with the threshold algorithm.

For an anchor and one of its nearest rows of the same label (a positive), hard negatives
are the nearest rows of another label whose score lies in a window below the positive's.
Scores are inner products of integer vectors, so they are exact and ties are real.

Rows are dealt into blocks by id. A block sorts its rows once along every dimension. An
anchor reads these lists from the end that its sign favours, scores each row it meets in
full, and stops when no unread row can reach the best rows of any window. Each block returns
a few rows for each window, and the best of all blocks are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Most rows and anchors that one task compares at a time, and the least worth a block of their own.
BLOCK_ROWS, BLOCK_ANCHORS, LEAST_ROWS = 200_000, 20_000, 2_000


class SortedLists:
    """Rows (by ascending id) with one sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.argsort(vectors, axis=0, kind="stable")

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the first ``k`` allowed rows in each window (lowest, highest score)."""
        n = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scored = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        score = np.zeros(n, dtype=anchor.dtype)
        depth, more = 0, n // 64 + 1
        while True:
            last = min(n, depth + more)
            met[self.order[n - last:n - depth, up]] = True
            met[self.order[depth:last, down]] = True
            if last == n:
                met[:] = True
            fresh = np.flatnonzero(met & ~scored)
            score[fresh] = self.vectors[fresh] @ anchor
            scored[fresh] = True
            rows = np.flatnonzero(scored & allowed)
            found = [best(rows, score[rows], low, high, k) for low, high in windows]
            if scored.all():
                return found
            # no row beyond this depth scores more
            threshold = (self.vectors[self.order[n - last, up], up] @ anchor[up] + self.vectors[self.order[last - 1, down], down] @ anchor[down])
            if all(threshold < low or (len(own) == k and threshold < scores[-1]) for (low, _), (own, scores) in zip(windows, found)):
                return found
            depth, more = last, 2 * more


def best(rows: np.ndarray, score: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores from ``low`` to ``high``, ties by place."""
    inside = (score >= low) & (score <= high)
    rows, score = rows[inside], score[inside]
    if len(rows) > k:
        near = score >= np.partition(score, len(score) - k)[len(score) - k]
        rows, score = rows[near], score[near]
    order = np.argsort(-score, kind="stable")[:k]
    return rows[order], score[order]


def _vectors(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0), dtype=np.int64)


def _block(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block by ascending id, and the anchors' vectors, as numbers that stay exact."""
    rows = rows.sort_by("id")
    vectors, queries = _vectors(rows), _vectors(anchors)
    largest = [int(np.abs(v).max(initial=0)) for v in (vectors, queries)]
    kind = np.float64 if largest[0] * largest[1] * vectors.shape[1] < 2**53 else np.int64
    return rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(kind), queries.astype(kind)


def find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block: the nearest ``k`` rows of each anchor's label."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list = []
        if rows.num_rows and anchors.num_rows:
            ids, labels, vectors, queries = _block(rows, anchors)
            own, anchor_ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
            for label in np.unique(own):
                same = np.flatnonzero(labels == label)
                if len(same):
                    lists = SortedLists(vectors[same])
                    for a in np.flatnonzero(own == label):
                        ((at, score),) = lists.search(queries[a], ids[same] != anchor_ids[a], np.array([[-np.inf, np.inf]]), k)
                        found.append((np.full(len(at), anchor_ids[a]), ids[same[at]], score))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])
    return search


def find_negatives(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block: the nearest ``k`` rows of other labels in the window below each positive."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list = []
        if rows.num_rows and anchors.num_rows:
            ids, labels, vectors, queries = _block(rows, anchors)
            lists = SortedLists(vectors)
            for query, anchor, label, positives in zip(queries, anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist()):
                score = np.array([p["positive_score"] for p in positives])
                windows = np.stack([-(-low * score // 100), high * score // 100], axis=1)
                for p, (at, own) in zip(positives, lists.search(query, labels != label, windows, k)):
                    found.append((np.full(len(at), anchor), np.full(len(at), p["positive_id"]), ids[at], np.full(len(at), p["positive_score"]), own))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else ([np.zeros(0)] for _ in names)
    return pa.table({name: np.concatenate(own).astype(np.int64) for name, own in zip(names, columns)})


def integer_rows(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and integer ``vector`` of every usable row, one for each id."""
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
                .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.transform(numbers, lambda x: F.floor(x * scale).cast("long")).alias("vector"))
                .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """The first ``negatives`` hard negatives for every anchor and each of its ``positives`` nearest rows.

    ``is_anchor`` is a condition on the id. A vector's components become
    ``floor(scale * x)``. A negative scores from ``low`` to ``high`` percent of its positive.
    Higher scores come first, ties by smaller id. Rows with a NULL id, label or vector, or
    with a component that is NULL or not finite, take no part. Of rows that share an id, the one
    with the smallest label and vector counts. Vectors of different length never meet.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without a negative have no row.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/hard-negatives-{uuid.uuid4().hex}"
    usable = integer_rows(rows, key, vector, label, scale)
    usable.write.parquet(folder)
    schema = usable.schema

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(folder).withColumn("size", F.size("vector"))

    anchors = stored().where(is_anchor(F.col("id")))
    n, queries = stored().agg(F.count("*"), F.count_if(is_anchor(F.col("id")))).first()
    # small inputs are dealt over the session's tasks, large ones into blocks that fit in memory
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK_ROWS), min(width, -(-n // LEAST_ROWS)), 1)
    groups = max(-(-queries // BLOCK_ANCHORS), 1)
    meet = ["size", "block", "group"]

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, F.explode(every))

    def compare(side: DataFrame, search: Callable, columns: str) -> DataFrame:
        return (dealt(stored(), "block", blocks, "group", groups).groupBy(*meet)
                .cogroup(dealt(side, "group", groups, "block", blocks).groupBy(*meet)).applyInArrow(search, columns))

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = (compare(anchors, find_positives(positives), "anchor_id long, positive_id long, positive_score long")
             .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= positives)
             .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (compare(anchors.join(first, "id"), find_negatives(negatives, low, high),
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
