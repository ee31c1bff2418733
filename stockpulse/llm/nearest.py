"""Exact top-k search by inner product: a Voronoi join of queries and data.

Vectors belong to the cell of their nearest pivot. Cell summaries (size, radius, norms, the smallest distances to the
pivot) bound every score between a group of queries and a cell from above and each query's k-th best score from below,
so a cell is sent only to the groups that may need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockpulse.llm.storage import stored, table

TOP = 20
PIVOTS = 64
#: Queries per group and vectors per piece of a cell: the size of one local search.
GROUP_QUERIES = 4096
PIECE_ROWS = 16384
_SLICE = 256
_EXACT = 2.0**53


def _matrix(column) -> np.ndarray:
    return np.array([np.frombuffer(v, dtype=np.int64) for v in column])


def scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): floor(64 x) of each component; rows with null or non-finite components go, equal vec_ids become one."""
    rows = vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0")
    rows = rows.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = rows.selectExpr("cast(vec_id as long) vec_id", "transform(embedding, x -> cast(floor(64 * double(x)) as long)) v")
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its cell, its distance to the pivot and its norm."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            found = flat.astype(float)
            square = (found**2).sum(axis=1)
            apart = square[:, None] + (pivots**2).sum(axis=1) - 2 * found @ pivots.T
            cell = apart.argmin(axis=1)
            near = np.linalg.norm(found - pivots[cell], axis=1)
            yield pa.record_batch(
                [batch.column(0), pa.array([v.tobytes() for v in flat], pa.binary()), pa.array(cell, pa.int32()), pa.array(near), pa.array(np.sqrt(square))],
                names=["vec_id", "v", "cell", "apart", "norm"],
            )

    return rows.mapInArrow(place, "vec_id long, v binary, cell int, apart double, norm double")


def _groups(queries: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First group and number of groups of each cell, from its number of queries.

    Small cells share a group; a cell of more than ``GROUP_QUERIES`` queries is dealt over several of its own.
    """
    groups, number, held = {}, 0, 0
    for cell, n in sorted(queries.items()):
        if held and held + n > GROUP_QUERIES:
            number, held = number + 1, 0
        parts = -(-n // GROUP_QUERIES)
        groups[cell] = (number, parts)
        held += n
        if parts > 1:
            number, held = number + parts, 0
    return groups


def _needed(cells: list, queries: dict[int, dict], groups: dict[int, tuple[int, int]], pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(group, cell, pieces) for every group of query cells and every data cell that may hold one of its k best.

    Uses 2 <q, x> = |q|² + |x|² - |q - x|²: the distance of q and x lies between |p - p'| - r - r' and |p - p'| + r + d.
    """
    needs = set()
    for i, (first, parts) in groups.items():
        radius, low, high = (queries[i][x] for x in ("radius", "low", "high"))
        floors = []
        for c in cells:
            between = np.linalg.norm(pivots[i] - pivots[c.cell])
            floors += [(low**2 + c.low**2 - (between + radius + d) ** 2) / 2 for d in c.nearest]
        floors = sorted(floors, reverse=True)
        least = floors[k] if len(floors) > k else -np.inf
        for c in cells:
            between = max(0.0, np.linalg.norm(pivots[i] - pivots[c.cell]) - radius - c.radius)
            bound = min(high * c.high, (high**2 + c.high**2 - between**2) / 2)
            if bound >= least - 1e-6 * (1 + abs(least)):
                needs.update((first + part, c.cell, -(-c.n // PIECE_ROWS)) for part in range(parts))
    return sorted(needs)


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best of ``data`` for each query, by score and then vec_id."""
    data = data.sort_values("vec_id")
    ids, found = data["vec_id"].to_numpy(), _matrix(data["v"])
    exact = float(queries["q_norm"].max()) * float(data["norm"].max()) < _EXACT
    found = (found.astype(float) if exact else found).T
    for first in range(0, len(queries), _SLICE):
        part = queries.iloc[first : first + _SLICE]
        own = _matrix(part["q"])
        scores = ((own.astype(float) if exact else own) @ found).astype(np.int64)
        for query, line in zip(part["q_id"], scores, strict=True):
            place = np.flatnonzero(ids != query)
            if len(place) > k:
                least = np.partition(line[place], len(place) - k)[len(place) - k]
                above = place[line[place] > least]
                place = np.concatenate((above, place[line[place] == least][: k - len(above)]))
            yield pd.DataFrame({"query_id": query, "vec_id": ids[place], "score": line[place]})


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest inner products of each query with every other row.

    ``vectors`` has vec_id and embedding; ``is_query`` chooses the queries by vec_id. Scores are exact integers over
    floor(64 x) and must fit 64 bits; ties go to the smaller vec_id. Rows with a null vec_id, a null or empty vector or a
    null or non-finite component take no part, and of rows with equal vec_id the least vector counts. All vectors must
    have the same number of components. With fewer than ``k`` other rows all are returned.
    """
    rows = stored(scaled(vectors))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r.v for r in sample], dtype=float), axis=0) if sample else np.zeros((1, 1))
    placed = stored(_in_cells(rows, pivots).withColumn("is_query", is_query))
    summary = [F.count("*").alias("n"), F.max("apart").alias("radius"), F.min("norm").alias("low"), F.max("norm").alias("high")]
    near = placed.withColumn("place", F.row_number().over(Window.partitionBy("cell", F.pmod("vec_id", F.lit(64))).orderBy("apart")))
    nearest = F.slice(F.sort_array(F.collect_list(F.when(F.col("place") <= k + 1, F.col("apart")))), 1, k + 1)
    cells = near.groupBy("cell").agg(*summary, nearest.alias("nearest")).collect()
    queries = {r.cell: r.asDict() for r in placed.where("is_query").groupBy("cell").agg(*summary).collect()}
    groups = _groups({cell: q["n"] for cell, q in queries.items()})
    needs = _needed(cells, queries, groups, pivots, k)
    spark = vectors.sparkSession
    need = spark.createDataFrame(needs, "team int, cell int, pieces int")
    teams = spark.createDataFrame([(cell, *group) for cell, group in groups.items()], "cell int, first int, parts int")
    team = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("team")
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")
    data = placed.join(need, "cell").select("team", "cell", piece.alias("piece"), "vec_id", "v", "norm")
    asked = placed.where("is_query").join(teams, "cell").select(team, "vec_id", "v", "norm")
    asked = asked.join(need.select("team", "cell", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")), "team")
    asked = asked.toDF("q_team", "q_id", "q", "q_norm", "q_cell", "q_piece")

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = list(_best(queries, data, k)) if len(queries) and len(data) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pieces = data.groupBy("team", "cell", "piece")
    found = asked.groupBy("q_team", "q_cell", "q_piece").cogroup(pieces).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every twentieth vector of the ``embeddings`` table."""
    return top_inner_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
