"""Exact top-k inner-product search through M-trees stored as pages.

The rows are spread over many trees of bounded size. Inner products are no
metric, so every vector gets one more coordinate that lifts it to the tree's
greatest norm; seen from a query with 0 there, nearer means a higher product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage

#: Entries of a page at most.
PAGE = 64
_PAGES = "tree int, page int, leaf boolean, greatest double, targets binary, vectors binary, radii binary, to_parent binary"


def integer_vector(vector: str, factor: int = 1024) -> Column:
    """floor(factor * x) of each component; null for a vector that is null or has a null or non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double")).cast("long")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal width; missing last components count as 0."""
    width = max(1, *map(len, vectors))
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def _lift(vectors: np.ndarray, greatest: float) -> np.ndarray:
    """Points on the sphere of the greatest norm: the vectors with one more coordinate."""
    plain = vectors.astype(np.float64)
    return np.column_stack([plain, np.sqrt(np.maximum(0.0, greatest**2 - (plain**2).sum(axis=1)))])


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def build_tree(ids: np.ndarray, vectors: np.ndarray, seed: int = 7) -> Iterator[dict]:
    """Pages of one tree, root first: leaves hold rows, inner pages hold routing vectors with covering radii.

    Rows go to the nearest of some randomly chosen rows, level by level. Rows
    that no choice separates, such as copies, are cut into even parts.
    """
    rng = np.random.default_rng(seed)
    greatest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()))
    points = _lift(vectors, greatest)
    waiting, pages = [(np.arange(len(ids)), None)], 1
    page = 0
    while waiting:
        rows, parent = waiting.pop(0)
        leaf = len(rows) <= PAGE
        if leaf:
            chosen, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            seeds = rng.choice(rows, min(PAGE // 2, -(-len(rows) // PAGE) + 1), replace=False)
            away = np.stack([_distances(points[rows], points[s]) for s in seeds])
            nearest = away.argmin(axis=0)
            if len(np.unique(nearest)) == 1:
                nearest = np.arange(len(rows)) * len(seeds) // len(rows)
            parts = np.unique(nearest)
            chosen, targets = seeds[parts], np.arange(pages, pages + len(parts))
            radii = np.array([away[p, nearest == p].max() for p in parts])
            waiting += [(rows[nearest == p], seeds[p]) for p in parts]
            pages += len(parts)
        to_parent = np.zeros(len(chosen)) if parent is None else _distances(points[chosen], points[parent])
        yield {"page": page, "leaf": leaf, "greatest": greatest, "targets": targets.astype(np.int64).tobytes(),
               "vectors": vectors[chosen].tobytes(), "radii": radii.tobytes(), "to_parent": to_parent.tobytes()}
        page += 1


class MetricTree:
    """A tree read from its pages, searched best first."""

    def __init__(self, pages: pd.DataFrame):
        self.greatest = float(pages["greatest"].iloc[0])
        self.pages = {}
        for p in pages.itertuples():
            targets = np.frombuffer(p.targets, np.int64)
            vectors = np.frombuffer(p.vectors, np.int64).reshape(len(targets), -1)
            self.pages[p.page] = (p.leaf, targets, vectors, None if p.leaf else _lift(vectors, self.greatest),
                                  np.frombuffer(p.radii), np.frombuffer(p.to_parent))
        self.width = vectors.shape[1]

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest (score, vec_id), ties to the smaller id, without the query's own id."""
        inner = np.zeros(self.width, np.int64)
        inner[:len(query)] = query[:self.width]
        point = np.append(inner.astype(np.float64), 0.0)
        reach = (point**2).sum() + self.greatest**2
        # Close to 0, a distance is off by the root of its square's rounding error.
        slack = 1e-6 * (np.sqrt(reach) + 1)
        best: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
        within = np.inf
        waiting = [(0.0, 0, None)]
        while waiting:
            bound, page, from_parent = heapq.heappop(waiting)
            if bound > within:
                break
            leaf, targets, vectors, points, radii, to_parent = self.pages[page]
            if from_parent is None:
                near = np.arange(len(targets))
            else:  # the stored distances rule entries out before their own distance is computed
                near = np.flatnonzero(np.abs(from_parent - to_parent) - radii <= within)
            if leaf:
                scores = vectors[near] @ inner
                for score, name in zip(scores.tolist(), targets[near].tolist()):
                    if name != query_id and (len(best) < k or (score, -name) > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -name))
                if len(best) == k:
                    within = np.sqrt(max(0.0, reach - 2 * best[0][0])) + slack
            else:
                away = _distances(points[near], point)
                for at, far in zip(near, away):
                    if (lower := max(0.0, far - radii[at] - slack)) <= within:
                        heapq.heappush(waiting, (lower, int(targets[at]), far))
        return [(score, -name) for score, name in sorted(best, reverse=True)]


def build_index(vectors: DataFrame, tree_rows: int = 20_000) -> DataFrame:
    """Pages of the M-trees over columns ``vec_id`` and ``vector`` (integers); about ``tree_rows`` rows a tree."""
    trees = max(1, -(-vectors.count() // tree_rows))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        pages = build_tree(rows["vec_id"].to_numpy(np.int64), _matrix(rows["vector"]))
        return pd.DataFrame(pages).assign(tree=rows["tree"].iloc[0])[[c.split()[0] for c in _PAGES.split(", ")]]

    placed = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(trees)).cast("int"))
    return cut_lineage(placed.groupBy("tree").applyInPandas(build, _PAGES))


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 2_000) -> DataFrame:
    """Exact ``k`` best rows for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every block of queries meets every tree once, and only its best ``k`` leave
    the tree. Equal scores rank by the smaller id; with fewer candidates all
    are returned. A query's own id is no candidate.
    """
    blocks = max(1, -(-queries.count() // block_rows))
    last_tree = index.agg(F.coalesce(F.max("tree"), F.lit(0))).first()[0]
    asked = (queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(last_tree))).alias("tree")))
    paged = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(pages: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pages) and len(block):
            tree = MetricTree(pages)
            found = [(q.query_id, name, score) for q in block.itertuples()
                     for score, name in tree.search(q.query_id, np.asarray(q.query, np.int64), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = paged.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
