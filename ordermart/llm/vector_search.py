"""Exact nearest vectors by inner product, by best-first search in M-trees.

An inner product is no distance, but becomes one with an extra component: give each
stored vector ``x`` the component ``sqrt(m - |x|^2)``, with ``m`` the largest squared
length, and a query the component 0. Then ``distance^2 = |q|^2 + m - 2 q.x``, so
the nearest vectors are those with the largest products.

The vectors are dealt over trees of bounded size, stored as a table of pages. A page
has a routing object, a covering radius, and the distances of its entries to the
routing object. A search opens pages in the order of the least distance possible in
them and stops when none can hold a better vector; stored distances and the triangle
inequality spare it most of the computations in the pages it opens. Queries are
searched in blocks, each block in every tree.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import reach_workers, read_table, settle

NEIGHBOURS = 20
QUERY_EVERY = 20
SCALE = 64
TREE_VECTORS = 16_384
QUERY_BLOCK = 2_048
PAGE_ENTRIES = 1_024
#: Entries that a page is aimed to have when a larger one is split, and the most parts of a split.
PAGE_FILL, FANOUT = 512, 64
#: Distances are compared with this relative allowance for rounding.
SLACK = 1e-9

PAGE_SCHEMA = ("tree int, dimension int, page int, parent int, parent_distance double, center array<double>, "
               "radius double, ids array<bigint>, points array<bigint>, distances array<double>")


def grid_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, point)`` with integer components ``floor(scale * x)``.

    Null vectors, empty ones and those with a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    point = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), point.alias("point"))


def build_pages(ids: np.ndarray, points: np.ndarray) -> list[dict]:
    """Pages of an M-tree over integer points, parents before children."""
    squares = (points ** 2).sum(axis=1)
    lifted = np.column_stack([points, np.sqrt((squares.max() - squares).astype(np.float64))])
    draw = np.random.default_rng(len(ids))
    pages: list[dict] = []
    waiting = [(np.arange(len(ids)), -1)]
    while waiting:
        rows, parent = waiting.pop()
        center = lifted[rows].mean(axis=0)
        center = lifted[rows[np.linalg.norm(lifted[rows] - center, axis=1).argmin()]]  # the member nearest to the middle
        distances = np.linalg.norm(lifted[rows] - center, axis=1)
        leaf = len(rows) <= PAGE_ENTRIES
        up = np.linalg.norm(center - pages[parent]["center"]) if parent >= 0 else 0.0
        pages.append({
            "page": len(pages), "parent": parent, "parent_distance": up, "center": center, "radius": distances.max(),
            "ids": ids[rows] if leaf else [], "points": points[rows].ravel() if leaf else [], "distances": distances if leaf else []})
        if not leaf:
            parts = min(FANOUT, -(-len(rows) // PAGE_FILL))
            seeds = lifted[draw.choice(rows, parts, replace=False)]
            nearest = ((lifted[rows][:, None] - seeds[None]) ** 2).sum(axis=2).argmin(axis=1)
            if np.bincount(nearest).max() > len(rows) * 0.9:  # mostly one point: any even split is as good
                nearest = np.arange(len(rows)) * parts // len(rows)
            waiting += [(rows[nearest == i], len(pages) - 1) for i in np.unique(nearest)]
    return pages


@dataclass
class Tree:
    """Pages of one tree, read for searching."""

    pages: pd.DataFrame

    def __post_init__(self) -> None:
        p = self.pages.sort_values("page", ignore_index=True)
        self.centers = np.stack(p["center"].to_list())
        self.radii, self.parent_distances = p["radius"].to_numpy(), p["parent_distance"].to_numpy()
        self.children = {k: v.to_numpy() for k, v in p.groupby("parent")["page"]}
        self.ids, self.distances = p["ids"].to_list(), p["distances"].to_list()
        width = self.centers.shape[1] - 1
        # Products of small integers are exact in doubles, and much faster there.
        self.points = [np.asarray(x, dtype=np.float64).reshape(-1, width) for x in p["points"]]
        root = self.centers[0]
        self.most = float((root ** 2).sum())  # every lifted vector has this squared length

    def nearest(self, queries: np.ndarray, own_ids: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and products of the ``count`` best vectors but the own one; ties go to smaller ids.

        Every query opens its pages in its own best order. Queries that open the same
        page at the same time share the products with its entries.
        """
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        base = (queries ** 2).sum(axis=1) + self.most
        allowance = SLACK * np.sqrt(base) + 1e-9
        limit = np.full(len(queries), np.inf)  # no vector farther than this is among the best
        floor = np.full(len(queries), -np.inf)  # nor one with a smaller product
        best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        first = np.linalg.norm(lifted - self.centers[0], axis=1)
        heaps = [[(max(0.0, d - self.radii[0]), 0, d)] for d in first.tolist()]
        active = range(len(queries))
        while active:
            opened = defaultdict(list)
            for q in active:
                if heaps[q] and heaps[q][0][0] <= limit[q]:
                    _, page, distance = heapq.heappop(heaps[q])
                    opened[page].append((q, distance))
            active = [q for asking in opened.values() for q, _ in asking]
            for page, asking in opened.items():
                rows, distance = np.array([q for q, _ in asking]), np.array([d for _, d in asking])[:, None]
                if page in self.children:
                    below = self.children[page]
                    near = np.abs(distance - self.parent_distances[below]) - self.radii[below] <= limit[rows][:, None]
                    below, near = below[near.any(axis=0)], near[:, near.any(axis=0)]
                    away = np.sqrt(np.maximum(0, base[rows][:, None] - 2 * lifted[rows] @ self.centers[below].T))
                    for i, j in np.argwhere(near).tolist():
                        least = max(0.0, away[i, j] - self.radii[below[j]] - allowance[rows[i]])
                        heapq.heappush(heaps[rows[i]], (least, int(below[j]), away[i, j]))
                    continue
                possible = (np.abs(distance - self.distances[page]) <= limit[rows][:, None]).any(axis=0)
                ids, points = self.ids[page], self.points[page]
                if possible.mean() < 0.5:  # copying the others out pays only if they are few
                    ids, points = ids[possible], points[possible]
                scores = queries[rows] @ points.T
                wanted = (scores >= floor[rows][:, None]) & (ids != own_ids[rows][:, None])
                for i in np.flatnonzero(wanted.any(axis=1)):
                    q, new = rows[i], wanted[i]
                    all_ids, all_scores = np.r_[best[q][0], ids[new]], np.r_[best[q][1], scores[i, new]]
                    top = np.lexsort((all_ids, -all_scores))[:count]
                    best[q] = all_ids[top], all_scores[top]
                    if len(top) == count:
                        floor[q] = all_scores[top[-1]]
                        limit[q] = np.sqrt(max(0.0, base[q] - 2 * floor[q])) + allowance[q]
        return best


def index_vectors(points: DataFrame, trees: int) -> DataFrame:
    """Pages of ``trees`` M-trees over all ``points``; vectors of different lengths lie in different trees."""
    reach_workers(points.sparkSession)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        pages = build_pages(rows["vec_id"].to_numpy(), np.stack(rows["point"].to_list()).astype(np.int64))
        return pd.DataFrame(pages).assign(tree=key[0], dimension=key[1])[[f.split()[0] for f in PAGE_SCHEMA.split(", ")]]

    tree: Column = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")
    return points.groupBy(tree.alias("tree"), F.size("point").alias("dimension")).applyInPandas(run, PAGE_SCHEMA)


def nearest_vectors(points: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``count`` vectors with the largest inner products.

    A vector is not its own neighbour. Only vectors of the query's length are compared.
    With fewer than ``count`` others, all are returned. Queries that share an id are
    one query, the one with the smallest vector; stored vectors that share an id each count.
    """
    queries = queries.groupBy("vec_id").agg(F.min("point").alias("point"))
    trees = -(-points.count() // TREE_VECTORS) or 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    pages = settle(index_vectors(points, trees), "tree-pages")
    every_block = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every_tree = queries.select(
        "vec_id", "point", F.size("point").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))

    def run(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(pages) and len(asked):
            tree = Tree(pages)
            own_ids = asked["vec_id"].to_numpy()
            nearest = tree.nearest(np.stack(asked["point"].to_list()).astype(np.float64), own_ids, count)
            for query, (ids, scores) in zip(own_ids, nearest):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    key = ["tree", "dimension", "block"]
    found = every_block.groupBy(*key).cogroup(every_tree.groupBy(*key)).applyInPandas(run, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    points = settle(grid_vectors(read_table(spark, source_dir, "embeddings")), "grid-vectors")
    return nearest_vectors(points, points.where(F.col("vec_id") % QUERY_EVERY == 0))
