"""Hard negatives for contrastive training, by threshold joins over an inverted index.

Anchors and rows meet in blocks. A block indexes its rows by dimension, the weightiest first, and
leaves out the last dimensions of a row where their norm is too small to matter. Products are
summed over the index, and what the left out dimensions can add at most bounds a row's score.
Rows are then scored exactly in order of that bound, under a threshold that is lowered until
every window of wanted scores is filled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.session import fresh_dir
from courier.sources.store import write_table

# Rows and anchors in a block, and anchors whose products are summed at a time.
ROWS, ANCHORS, TOGETHER = 16_384, 4_096, 128
# Dimensions that share an inverted list.
SEGMENT = 8
# A row's last dimensions are not indexed where their norm is below this share of its own.
COVERED = 0.25
# Rows scored exactly at first; each lower threshold takes four times as many.
FIRST = 64
FOUND = "anchor long, of long, id long, score double"


class InvertedIndex:
    """Rows by segments of dimensions, with the norms of what is not indexed."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = rows = rows[:, self.order]
        cuts = range(0, rows.shape[1], SEGMENT)
        rest = np.stack([np.linalg.norm(rows[:, at:], axis=1) for at in cuts] + [np.zeros(len(rows))], axis=1)
        # The first segment that is left out; the rest of a row is covered by its norm.
        self.stop = np.argmax((rest[:, 1:] < COVERED * rest[:, :1]) | (rest[:, 1:] == 0), axis=1) + 1
        self.rest = rest[np.arange(len(rows)), self.stop]
        self.lists = []
        for k, at in enumerate(cuts):
            held = np.flatnonzero(self.stop > k)
            if len(held):
                self.lists.append((slice(at, at + SEGMENT), held if len(held) < len(rows) else slice(None), rows[held, at : at + SEGMENT].T))

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """The highest score that each row can have with each anchor."""
        total = np.zeros((len(anchors), len(self.rows)))
        for dimensions, held, values in self.lists:
            total[:, held] += anchors[:, dimensions] @ values
        rest = np.stack([np.linalg.norm(anchors[:, at:], axis=1) for at in range(0, anchors.shape[1] + SEGMENT, SEGMENT)], axis=1)
        return total + rest[:, self.stop] * self.rest * (1 + 1e-9)


def fill_windows(bound: np.ndarray, score, windows: list[dict], allowed: np.ndarray, ids: np.ndarray, most: int) -> list[tuple]:
    """(of, id, score) of the ``most`` best allowed rows in each window of scores; ties to the smallest id."""
    bound = np.where(allowed, bound, -np.inf)
    wanted, n, found = windows, FIRST, []
    while wanted:
        if n < len(bound):
            near = np.argpartition(-bound, n)[: n + 1]
            # Rows beyond these ones score no more than this.
            threshold, near = bound[near].min(), near[allowed[near]]
        else:
            threshold, near = -np.inf, np.flatnonzero(allowed)
        scores, open_windows = score(near), []
        for window in wanted:
            hit = np.flatnonzero((scores >= window["low"]) & (scores <= window["high"]))
            if n < len(bound) and threshold >= window["low"] and np.count_nonzero(scores[hit] > threshold) < most:
                open_windows.append(window)
                continue
            best = hit[np.lexsort((ids[near[hit]], -scores[hit]))[:most]]
            found += [(window["of"], i, s) for i, s in zip(ids[near[best]].tolist(), scores[best].tolist(), strict=True)]
        wanted, n = open_windows, 4 * n
    return found


def search_block(anchors: pd.DataFrame, rows: pd.DataFrame, same: bool, most: int) -> pd.DataFrame:
    """The best rows of a block for each window of each anchor, of the anchor's label or of others."""
    found = []
    # Vectors of different lengths have no product.
    for width, own in rows.groupby(rows["vector"].map(len)):
        asked = anchors[anchors["vector"].map(len) == width]
        if asked.empty or not width:
            continue
        index, ids, labels = InvertedIndex(np.stack(own["vector"])), own["id"].to_numpy(), own["label"].to_numpy()
        for at in range(0, len(asked), TOGETHER):
            part = asked.iloc[at : at + TOGETHER]
            vectors = np.stack(part["vector"])[:, index.order]
            for anchor, label, windows, vector, bound in zip(part["id"], part["label"], part["windows"], vectors, index.bounds(vectors), strict=True):
                allowed = ((labels == label) == same) & (ids != anchor)
                best = fill_windows(bound, lambda near, v=vector: index.rows[near] @ v, list(windows), allowed, ids, most)
                found += [(anchor, *b) for b in best]
    return pd.DataFrame(found, columns=["anchor", "of", "id", "score"]).astype({"anchor": "int64", "of": "int64", "id": "int64", "score": "float64"})


def best_rows(anchors: DataFrame, rows: DataFrame, same: bool, most: int) -> DataFrame:
    """(anchor, of, id, score, rank): the ``most`` best rows for each window ``of`` an anchor.

    Both sides are dealt into blocks, and each block of anchors meets each block of rows once.
    """
    count = lambda side, size: max(1, -(-side.count() // size))
    n_rows, n_anchors = count(rows, ROWS), count(anchors, ANCHORS)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    label = F.col("label") if same else F.lit(0)
    dealt = rows.select("*", label.alias("part"), block(n_rows).alias("row_block"), every(n_anchors).alias("anchor_block"))
    asked = anchors.select("*", label.alias("part"), block(n_anchors).alias("anchor_block"), every(n_rows).alias("row_block"))
    keys = ["part", "row_block", "anchor_block"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(lambda a, r: search_block(a, r, same, most), FOUND)
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down, so that scores, their inner products,
    are exact. An anchor's positives are its ``n_positives`` best rows of the same label; for each,
    the ``n_negatives`` best rows of other labels follow whose score lies within ``percent`` of the
    positive's. Ties go to the smallest id; fewer rows are returned where there are no more. Rows
    with a null id, label or vector, or null or non-finite components, take no part. Vectors of
    different lengths, and rows of the anchor's own id, are not compared.
    """
    folder = fresh_dir(vectors.sparkSession, "hard-negatives")
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = write_table(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), is_anchor.alias("is_anchor")), f"{folder}/rows")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    window = lambda of, low, high: F.struct(of.cast("long").alias("of"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    any_score = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    positives = best_rows(anchors.withColumn("windows", any_score), rows, True, n_positives)
    positives = write_table(positives.select("anchor", F.col("id").alias("positive"), F.col("score").cast("long").alias("positive_score")), f"{folder}/positives")

    low, high = (F.col("positive_score") * p / 100 for p in percent)
    wanted = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window(F.col("positive"), F.ceil(low), F.floor(high))).alias("windows"))
    asked = write_table(anchors.join(wanted, "id"), f"{folder}/anchors")
    negatives = best_rows(asked, rows, False, n_negatives).withColumnRenamed("of", "positive")
    return negatives.join(positives, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"),
    )
