"""Near-duplicate vectors by a robust-pruned neighbour graph.

Vectors of a label are dealt to overlapping shards around sampled centres, which are spaced
so that a dense group stays in one shard. Each shard builds a graph in which a neighbour is
pruned when a kept one is much nearer to it. A vector's neighbour lists from all of its
shards are united, and every vector is then looked up in all of them: a greedy walk
through each connected part of the graph that can hold a link, followed by an expansion over
everything in range. A shard too large for one task is split into blocks, and its vectors
are looked up in each of them. Similarities are verified in double precision. The links of a
sample are compared with brute force, and where too many are missing, the search is repeated
with more shards for each vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.components import connected_components
from courier.session import fresh_dir
from courier.sources.store import write_table

LEAST = 0.98
# Vectors per shard that centres are sampled for, centres at most, and shards per vector.
SHARD, MAX_CENTRES, OVERLAP = 1000, 2048, 4
# Vectors whose links are audited, and the share of these links that has to be found.
AUDITED, LEAST_RECALL = 1000, 0.98
# Largest shard that one task takes whole; a larger one is dealt out again.
LARGEST = 8192
DEGREE, PRUNE, BEAM = 24, 1.2, 16
# Similarity down to which the walk goes on from what it has found.
RANGE = 0.9
# A vector with more links than this is compared with its whole block, which is then faster than the walk.
CROWD = 256
# One node in so many is an entry; a walk starts from the nearest one.
SPREAD = 16


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Robust-pruned neighbours of each unit vector, the nearest first."""
    out = []
    for at in range(0, len(vectors), 512):
        near = vectors[at : at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        top = min(3 * DEGREE, len(vectors) - 1)
        candidates = np.argpartition(-near, top - 1, axis=1)[:, :top] if top else np.empty((len(near), 0), int)
        for row, pool in zip(near, candidates, strict=True):
            pool = pool[np.argsort(-row[pool], kind="stable")]
            distance = np.sqrt(np.maximum(0, 2 - 2 * row[pool]))
            between = np.sqrt(np.maximum(0, 2 - 2 * vectors[pool] @ vectors[pool].T))
            kept, alive = [], np.ones(len(pool), bool)
            while alive.any() and len(kept) < DEGREE:
                nearest = int(np.argmax(alive))
                kept.append(pool[nearest])
                alive &= PRUNE * between[nearest] > distance
                alive[nearest] = False
            out.append(np.array(kept, dtype=int))
    return out


def parts_of(vectors: np.ndarray, graph: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Connected parts of the graph: each node's part, and for each part its entries and its reach.

    The first entry is the part's medoid, the others are spread over the part. The reach is
    the largest angle between the medoid and a node.
    """
    part, entries, reach = np.full(len(vectors), -1), [], []
    for first in range(len(vectors)):
        if part[first] >= 0:
            continue
        part[first], nodes = len(entries), [first]
        for node in nodes:
            fresh = graph[node][part[graph[node]] < 0]
            part[fresh] = len(entries)
            nodes.extend(fresh.tolist())
        own = vectors[nodes]
        medoid = int(np.argmax(own @ own.mean(axis=0)))
        entries.append(np.array([nodes[medoid], *nodes[::SPREAD]]))
        reach.append(np.arccos(np.clip(own @ own[medoid], -1, 1).min()))
    return part, entries, np.array(reach)


def in_range(vectors: np.ndarray, graph: list[np.ndarray], start: int, target: np.ndarray) -> np.ndarray:
    """Nodes with a similarity of ``LEAST`` or more to ``target``, found over the graph from ``start``."""
    seen = np.zeros(len(vectors), bool)
    seen[start] = True
    first = float(vectors[start] @ target)
    waiting, best = [(-first, start)], [first]
    found = [start] if first >= LEAST - 1e-9 else []
    while waiting:
        similar, node = heapq.heappop(waiting)
        if -similar < best[0] and len(best) == BEAM and -similar < RANGE:
            break
        near = graph[node]
        near = near[~seen[near]]
        seen[near] = True
        for s, n in zip((vectors[near] @ target).tolist(), near.tolist(), strict=True):
            if len(best) < BEAM:
                heapq.heappush(best, s)
            elif s > best[0]:
                heapq.heapreplace(best, s)
            elif s < RANGE:
                continue
            heapq.heappush(waiting, (-s, n))
            if s >= LEAST - 1e-9:
                found.append(n)
        if len(found) > CROWD:
            return np.flatnonzero(vectors @ target >= LEAST - 1e-9)
    return np.array(found, dtype=int)


def unit(vectors) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    # Scaled first, so that neither tiny nor huge components leave the range of squares.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spaced(centres: np.ndarray) -> np.ndarray:
    """The centres that are not within twice the link angle of one before them."""
    least, left, kept = 2 * LEAST**2 - 1, np.arange(len(centres)), []
    while len(left):
        kept.append(left[0])
        left = left[1:][centres[left[1:]] @ centres[left[0]] < least]
    return centres[kept]


def build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    return pd.DataFrame({"id": ids, "near": [ids[n] for n in pruned_neighbours(unit(shard["vector"]))]})


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """(id, other, n): copies that are linked to each vector asked for here, and links that connect them.

    A pair that shares several shards is counted in the first of them.
    """
    shard = shard.sort_values("id", ignore_index=True)
    asked, shard = shard[shard["asked"]], shard[shard["member"]].reset_index(drop=True)
    if asked.empty or shard.empty:
        return pd.DataFrame({"id": [], "other": [], "n": []}, dtype="int64")
    here, shards = shard["shard"].iloc[0], np.stack(shard["shards"])
    ids, copies, vectors = shard["id"].to_numpy(), shard["copies"].to_numpy(), unit(shard["vector"])
    place = {i: k for k, i in enumerate(ids.tolist())}
    graph = [{place[n] for n in near if n in place} for near in shard["near"]]
    for node, near in enumerate(list(map(tuple, graph))):
        for other in near:
            graph[other].add(node)
    graph = [np.array(sorted(g), dtype=int) for g in graph]
    part, entries, reach = parts_of(vectors, graph)
    medoids = vectors[[e[0] for e in entries]]
    # Smallest known id that each vector is connected with, by its place among all ids here.
    known = np.union1d(ids, asked["id"])
    places, top, rows = np.searchsorted(known, ids), np.arange(len(known)), []

    for query, target, dealt in zip(asked["id"].tolist(), unit(asked["vector"]), asked["shards"], strict=True):
        # No node of a part is nearer than its medoid by more than the part's reach.
        angles = np.arccos(np.clip(medoids @ target, -1, 1))
        wanted, own = np.flatnonzero(angles <= reach + np.arccos(LEAST) + 1e-6).tolist(), place.get(query)
        # A vector of this block is its own entry.
        starts = [own if own is not None and part[own] == k else int(entries[k][np.argmax(vectors[entries[k]] @ target)]) for k in wanted]
        found = np.concatenate([np.empty(0, int), *(in_range(vectors, graph, start, target) for start in starts)])
        found = found[((vectors[found] * target).sum(axis=1) >= LEAST) & (ids[found] != query)]
        if not len(found):
            continue
        # Both lists are in ascending order.
        first = np.isin(shards[found], dealt).argmax(axis=1)
        rows.append((query, query, copies[found][shards[found, first] == here].sum()))
        nodes = np.append(places[found], np.searchsorted(known, query))
        roots = top[nodes]
        while (above := top[roots]).tolist() != roots.tolist():
            roots = above
        roots = np.unique(roots)
        rows += [(other, known[roots[0]], 0) for other in known[roots[1:]].tolist()]
        top[roots] = top[nodes] = roots[0]
    return pd.DataFrame(rows, columns=["id", "other", "n"]).astype("int64")


def find_links(classes: DataFrame, centres: np.ndarray, overlap: int, folder: str) -> DataFrame:
    """(id, other, n) as of ``search_shard``, with each vector in the shards of its ``overlap`` nearest centres."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Vectors of another length than the centres' are repeated or cut for dealing only.
            near = np.stack([np.resize(v, centres.shape[1]) for v in batch["vector"]]) @ centres.T
            shards = np.sort(np.argsort(-near, axis=1, kind="stable")[:, :overlap], axis=1)
            yield batch.assign(shards=list(shards), width=batch["vector"].map(len))

    fields = "label int, vector array<double>, id long, copies long"
    dealt = classes.select(F.col("label").cast("int"), "vector", "id", "copies").mapInPandas(deal, f"{fields}, shards array<int>, width int")
    dealt = write_table(dealt.withColumn("shard", F.explode("shards")), f"{folder}/dealt")
    # A shard above the limit is split into blocks by id.
    sizes = dealt.groupBy("label", "shard", "width").agg(F.ceil(F.count(F.lit(1)) / LARGEST).cast("int").alias("blocks"))
    keys = ["label", "shard", "width", "block"]
    placed = dealt.join(sizes, keys[:3]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    lists = placed.groupBy(*keys).applyInPandas(build_shard, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    # The vectors of each block are looked up in every block of their shard.
    own = F.col("block")
    role = lambda block, of, member, asked: F.struct(block.alias("block"), of.alias("of"), member.alias("member"), asked.alias("asked"))
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_member = F.transform(blocks, lambda k: role(own, k, F.lit(True), k == own))
    as_asked = F.transform(F.filter(blocks, lambda k: k != own), lambda k: role(k, own, F.lit(False), F.lit(True)))
    roles = placed.join(united, "id").withColumn("role", F.explode(F.concat(as_member, as_asked)))
    roles = roles.select(*keys[:3], "role.*", "id", "vector", "copies", "shards", "near")
    return write_table(roles.groupBy(*keys, "of").applyInPandas(search_shard, "id long, other long, n long"), f"{folder}/found")


def audit_recall(classes: DataFrame, found: DataFrame, most: int = AUDITED) -> DataFrame:
    """(links, found, recall) of at most ``most`` vectors, drawn evenly and compared with all others of their label."""
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(most).select("id", F.col("label").cast("int"), "vector").toPandas()
    kinds = [(key, own["id"].to_numpy(), unit(own["vector"])) for key, own in sample.groupby(["label", sample["vector"].map(len)])]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len)
            for (label, length), ids, vectors in kinds:
                others = batch[(batch["label"] == label) & (lengths == length)]
                if len(others):
                    linked = (vectors @ unit(others["vector"]).T >= LEAST) & (ids[:, None] != others["id"].to_numpy())
                    yield pd.DataFrame({"id": ids, "links": linked @ others["copies"].to_numpy()})

    true = classes.select(F.col("label").cast("int"), "vector", "id", "copies").mapInPandas(count, "id long, links long")
    true = true.groupBy("id").agg(F.sum("links").alias("links")).where("links > 0")
    both = true.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
    sums = both.agg(F.coalesce(F.sum("links"), F.lit(0)).alias("links"), F.coalesce(F.sum("n"), F.lit(0)).alias("found"))
    return sums.withColumn("recall", F.when(F.col("links") > 0, F.col("found") / F.col("links")).otherwise(1.0))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Vectors of equal label are linked when their cosine is 0.98 or more. A null label, and a
    vector that is null, empty, zero or has null or non-finite components, links with nothing.
    The component is the smallest id reachable over links. Equal vectors are compared once
    and count as often as they occur. Rows that repeat an id count as vectors of their own.
    The audited recall is stored beside the links, in the shared folder.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    folder = fresh_dir(spark, "near-vectors")
    classes = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = write_table(classes, f"{folder}/classes")

    n = classes.count()
    wanted = min(MAX_CENTRES, -(-n // SHARD))
    drawn = classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toPandas()
    width = drawn["vector"].map(len).max() if len(drawn) else 0
    # A dense group would draw many centres, and links between vectors dealt to different ones would be lost.
    centres = spaced(unit([np.resize(v, width) for v in drawn["vector"]])) if len(drawn) else np.empty((0, 0))

    overlap = OVERLAP
    while True:
        found = find_links(classes, centres, overlap, f"{folder}/{overlap}")
        recall = write_table(audit_recall(classes, found), f"{folder}/{overlap}/recall").first().recall
        if recall >= LEAST_RECALL or overlap >= len(centres):
            break
        overlap *= 2

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("others"))
    known = classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
