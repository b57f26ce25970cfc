"""Groups of rows that share a key, and connected components of links, at any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.session import fresh_dir
from courier.sources.store import write_table

# Members of a group that one task compares at a time.
BLOCK = 4096


def in_blocks(rows: DataFrame, key: str, member: str, block: int = BLOCK) -> DataFrame:
    """The ``rows`` that share their key, with a column ``pair``: rows of equal (key, pair) fit one task.

    A group of more than ``block`` rows is split into blocks; each of its rows is repeated
    for every other block, so that every two members still meet.
    """
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select(key, F.ceil(F.col("n") / block).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    return rows.join(shared, key).withColumn("pair", F.explode(meets)).drop("blocks")


def linked_members(rows: DataFrame, key: str, member: str, payload: list[str], neighbours: Callable) -> DataFrame:
    """(a, b): for each group of rows with equal ``key``, each member linked to the smallest it is connected with.

    ``neighbours(columns)`` prepares the payload columns of one group and returns a function that
    says, for one row and an array of others, which of them are linked to it. Rows that are
    reached once are not compared again, so a group that hangs together takes linear time.
    """

    def compare(ids: np.ndarray, columns: list) -> list[tuple[int, int]]:
        near, out = neighbours(columns), []
        left = np.arange(len(ids))
        while len(left) > 1:
            waiting, left, group = [left[0]], left[1:], [left[0]]
            while waiting and len(left):
                hit = near(waiting.pop(), left)
                reached, left = left[hit], left[~hit]
                waiting.extend(reached)
                group.extend(reached)
            smallest = min(ids[group].tolist())
            out += [(i, smallest) for i in ids[group].tolist() if i != smallest]
        return out

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def finish(table: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = [table.column(k).to_numpy() for k in (0, 1)]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)]))
            sizes = np.diff(np.append(new, table.num_rows))
            ids, found = table.column(2).to_numpy(), []
            payloads = [c.combine_chunks() for c in table.columns[3:]]
            for at, n in zip(new[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                found += compare(ids[at : at + n], [p.slice(at, n) for p in payloads])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in (0, 1)]
            # Groups can continue in the next batch: what follows the last change of key waits.
            last = [waiting[-1].column(k)[-1].as_py() for k in (0, 1)] if waiting else [keys[0][0], keys[1][0]]
            changes = np.flatnonzero((np.diff(keys[0], prepend=last[0]) != 0) | (np.diff(keys[1], prepend=last[1]) != 0))
            if len(changes):
                cut = int(changes[-1])
                if waiting or cut:
                    yield from finish(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
                batch = batch.slice(cut)
            waiting.append(batch)
        if waiting:
            yield from finish(pa.Table.from_batches(waiting))

    grouped = in_blocks(rows.select(key, member, *payload), key, member).select(key, "pair", member, *payload)
    return grouped.repartition(key, "pair").sortWithinPartitions(key, "pair", member).mapInArrow(links, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the ends of links (a, b); the component is the smallest node reachable.

    Every round first hangs the larger neighbours of each node on its smallest neighbour, then
    the smaller ones; the number of rounds grows with the logarithm of the longest path. Each
    round is stored in the shared folder, so a lost executor costs no more than one round.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    state = F.struct(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    edges = write_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before, k = edges.select(state).first(), 0
    while True:
        both = edges.union(edges.select("b", "a"))
        # Stored minima leave the join free to split a node with very many links.
        lowest = write_table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), f"{folder}/{k}-lowest")
        larger = write_table(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), f"{folder}/{k}-larger")
        lowest = write_table(larger.groupBy("a").agg(F.min("b").alias("low")), f"{folder}/{k}-larger-lowest")
        moved = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        k += 1
        edges = write_table(moved.union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/{k}")
        after = edges.select(state).first()
        if after == before:
            break
        before = after
    # Every node now has one link, to the smallest node of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
