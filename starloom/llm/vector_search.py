"""Exact top-k inner-product search by columnar branch and bound.

Vectors are dealt to blocks and each group of queries meets each block once.
Within a block the components lie in vertical slices.  Scores accumulate slice
by slice; a candidate stays only while its score so far plus the largest
possible rest (the product of both remaining lengths) can still reach the
query's k-th best score, and the survivors are compacted before the next slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

SLICE = 16
QUERIES_PER_GROUP = 4096
VECTORS_PER_BLOCK = 8192


def grid_components(vector: Column, steps: int) -> Column:
    """floor(steps * x) of each component; null for a vector with a null or non-finite one."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                           & (F.abs(x) != F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _slices(vectors: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Components as (slice, vector, component) and the length of what follows each slice."""
    rows = vectors.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    flat = np.zeros((len(rows), -(-width // SLICE) * SLICE))
    at = np.arange(flat.shape[1]) < lengths[:, None]
    flat[at] = rows.flatten().to_numpy(zero_copy_only=False)
    slices = np.ascontiguousarray(flat.reshape(len(rows), -1, SLICE).transpose(1, 0, 2))
    mass = np.cumsum((slices ** 2).sum(2)[::-1], axis=0)[::-1]
    return slices, np.sqrt(np.vstack([mass[1:], np.zeros(len(rows))]))


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    ids = vectors["vec_id"].to_numpy()
    width = max([1, *(pc.max(pc.list_value_length(t["components"])).as_py() or 1
                      for t in (queries, vectors) if len(t))])
    (asked, asked_rest), (held, held_rest) = (
        _slices(t["components"], width) for t in (queries, vectors))
    found: list[tuple[np.ndarray, ...]] = []
    query_rows = queries["query_row"].to_numpy()
    for row, query_id in enumerate(queries["query_id"].to_numpy()):
        alive = np.flatnonzero(ids != query_id)
        score = held[0][alive] @ asked[0, row]
        if len(alive) > k:
            likely = alive[np.argpartition(-score, k)[:k]]
            least = np.einsum("snc,sc->n", held[:, likely], asked[:, row]).min()
        else:
            least = -np.inf
        for part in range(len(held)):
            if part:
                score = score + held[part][alive] @ asked[part, row]
            most = score + asked_rest[part, row] * held_rest[part][alive]
            keep = most * (1 + 1e-12 * np.sign(most)) + 1e-6 >= least
            alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), query_rows[row]), np.full(len(best), query_id), ids[alive][best], score[best].astype(np.int64)))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in
                     zip(("query_row", "query_id", "vec_id", "score"), columns, strict=True)})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20,
                    steps: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among its rows.  Components are compared as floor(``steps`` * x).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query never finds its own id.  Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an id;
    a shorter vector counts as zero where it ends.  Repeated rows are found
    repeatedly, and each row of a repeated query gets its own ``k`` vectors.
    All of the search is exact.
    """
    usable = stored(vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
        F.monotonically_increasing_id().alias("query_row"),
        grid_components(F.col("embedding"), steps).alias("components"))
        .where("components is not null"), "vectors")
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-total // VECTORS_PER_BLOCK) or 1, -(-asking // QUERIES_PER_GROUP) or 1
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    group_of = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # The alias keeps both sides' columns apart; Spark would drop one as unused by a count.
    held = usable.select("vec_id", F.col("components").alias("components"), block_of.alias("block"),
                         every(groups).alias("group"))
    asked = usable.where("asks").select("query_row", F.col("vec_id").alias("query_id"), "components",
                                        every(blocks).alias("block"), group_of.alias("group"))
    local = asked.groupBy("group", "block").cogroup(held.groupBy("group", "block")).applyInArrow(
        lambda queries, others: _search(queries, others, k),
        "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
