"""Exact nearest neighbours by inner product, joined over Voronoi cells.

Pivots divide space into cells.  For a vector v in the cell of pivot p, the
Cauchy-Schwarz inequality bounds its score with a query q:

    q.p - |q| |v - p|  <=  q.v  <=  q.p + |q| |v - p|

Each cell is summed up by its size, its largest distance to the pivot and its k
smallest ones.  The lower bounds of these give each query a score that k vectors
are sure to reach; only cells whose upper bound reaches it can hold an answer, so
the query is copied to those alone.  Large cells are cut into blocks, and the queries
of a block into parts.  Each part is searched for in its block with integer
arithmetic, and the best rows of all blocks are merged.

Defined cases: vectors that are null, empty or hold a null or non-finite component
take no part.  Shorter vectors count as padded with zeros.  Rows that share a
vec_id count once, with the smallest vector.  Ties go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import stored

PIVOTS = 24
BLOCK_ROWS = 8192
QUERY_ROWS = 8192
# Queries scored at once; where all scores tie, each is held several times.
SEARCH_ROWS = 250
EXACT_IN_DOUBLE = 1 << 53
FOUND = "query_id long, vec_id long, score long"


def as_matrix(vectors: list, width: int, kind: type = np.int64) -> np.ndarray:
    """Integer vectors as rows, padded with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(list(vectors), kind).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), kind)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in doubles where these hold every partial sum."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < EXACT_IN_DOUBLE else a @ b.T


def best_columns(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest scores in each row, highest first.
    Earlier columns win ties.  Only scores that reach the last place are sorted."""
    count = min(count, scores.shape[1])
    least = np.partition(scores, -count, axis=1)[:, [-count]]
    row, column = np.nonzero(scores >= least)
    order = np.lexsort((-scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[best], column[best]


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v) with v the floor of ``scale`` times each component."""
    wide = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(usable, F.lit(False)))
                   .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(wide).alias("v")))


def top_scores(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest(vectors: DataFrame, is_query: Column, folder: str, k: int = 20, scale: int = 64,
            pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` best other vectors of each query: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, scale), f"{folder}/vectors")
    chosen = [r.v for r in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = whole.agg(F.max(F.size("v"))).first()[0]
    centres = as_matrix(chosen, width, float)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = as_matrix(batch.column("v").to_pylist(), width, float)
            squares = (v * v).sum(axis=1)[:, None] - 2 * v @ centres.T + (centres * centres).sum(axis=1)
            cell = squares.argmin(axis=1)
            away = np.sqrt(((v - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)],
                                             names=["vec_id", "v", "cell", "away"])

    placed = stored(whole.mapInArrow(assign, "vec_id long, v array<long>, cell int, away double"), f"{folder}/placed")
    # One row for each cell, with k + 1 distances: a query may be one of them.
    near = Window.partitionBy("cell").orderBy("away", "vec_id")
    closest = (placed.select("cell", "away", "vec_id").withColumn("n", F.row_number().over(near))
                     .filter(F.col("n") <= k + 1).groupBy("cell").agg(F.sort_array(F.collect_list("away")).alias("closest")))
    cells = (placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("away").alias("radius"))
                   .join(closest, "cell").orderBy("cell").collect())
    blocks = np.array([-(-c.rows // block_rows) for c in cells])
    first_block = np.append(0, np.cumsum(blocks)[:-1])
    own, radius = np.array([c.cell for c in cells]), np.array([c.radius for c in cells])
    reach = np.concatenate([c.closest for c in cells])
    reach_cell = np.repeat(np.arange(len(cells)), [len(c.closest) for c in cells])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copy each query to the blocks of the cells that may hold answers."""
        for batch in batches:
            v = as_matrix(batch.column("v").to_pylist(), width, float)
            length, at_pivot = np.sqrt((v * v).sum(axis=1))[:, None], v @ centres[own].T
            sure = at_pivot[:, reach_cell] - length * reach
            enough = -np.sort(-sure, axis=1)[:, k] if sure.shape[1] > k else np.full(len(v), -np.inf)
            # One unit of slack covers rounding; scores are integers.
            query, cell = np.nonzero(at_pivot + length * radius >= enough[:, None] - 1)
            copies = blocks[cell]
            row = np.repeat(query, copies)
            block = np.repeat(first_block[cell] - np.append(0, np.cumsum(copies)[:-1]), copies) + np.arange(len(row))
            took = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([took.column("vec_id"), took.column("v"), pa.array(block, pa.int64())],
                                             names=["vec_id", "v", "block"])

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        data, out = data.sort_values("vec_id"), []
        ids, v = data["vec_id"].to_numpy(), as_matrix(data["v"], width)
        for at in range(0, len(queries), SEARCH_ROWS):
            part = queries.iloc[at:at + SEARCH_ROWS]
            scores = inner_products(as_matrix(part["v"], width), v)
            asked = part["vec_id"].to_numpy()
            # Columns are in the order of ids, so smaller ids win ties.
            row, column = best_columns(scores, k + 1)
            out.append(pd.DataFrame({"query_id": asked[row], "vec_id": ids[column], "score": scores[row, column]}))
        found = pd.concat(out)
        return found[found["query_id"] != found["vec_id"]]

    spread = spark.createDataFrame([(int(c), int(f), int(b)) for c, f, b in zip(own, first_block, blocks)],
                                   "cell int, first_block long, blocks long")
    data = placed.join(spread, "cell").select(
        "vec_id", "v", (F.col("first_block") + F.pmod(F.xxhash64("vec_id"), "blocks")).alias("block"))
    queries = (placed.filter(is_query).select("vec_id", "v").repartition(F.xxhash64("vec_id"))
                     .mapInArrow(route, "vec_id long, v array<long>, block long"))
    # The block is copied to each part of its queries; blocks without queries drop out.
    asked = stored(queries.groupBy("block").agg(F.ceil(F.count("*") / query_rows).alias("parts")), f"{folder}/asked")
    queries = queries.join(asked, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    data = data.join(asked, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = queries.groupBy("block", "part").cogroup(data.groupBy("block", "part")).applyInPandas(search, FOUND)
    return top_scores(found, k)
