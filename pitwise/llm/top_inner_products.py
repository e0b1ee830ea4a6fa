"""Exact top-k search by inner product over norm-sorted vectors.

Candidates form blocks of bounded size by descending length. All queries meet the
block of the longest candidates first. The k-th best score found there shows how
short a candidate may be and still matter to a query (Cauchy-Schwarz), so a query is
copied only to the blocks above that length, and a block only to queries that reach it.

Each pair of a query block and a candidate block is one unit of work. Within it
candidates go in order of descending length, a slab at a time. All vectors are rotated
to the axes of the candidates' singular value decomposition, so the first coordinates
hold most of every inner product. Their partial sum plus the product of the remaining
lengths bounds a score from above; a candidate is scored in full only where that bound
reaches a query's k-th best score so far, and a slab whose longest vector cannot reach
any ends the block. The results of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwise.llm.storage import broadcast_if_small, saved

QUERY_BLOCK, CANDIDATE_BLOCK, SLAB = 2048, 16384, 1024
#: Share of the candidates' squared length that the leading axes hold.
LEADING_SHARE = 0.6
#: Lengths that reach the driver to tell how far a query must look; each stands for a run of blocks.
LENGTH_STEPS = 1000


def quantised(vector: Column, scale: int = 64) -> Column:
    """Whole components ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Rows padded with zeros to ``dims`` components."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def rotation(vectors: DataFrame, dims: int) -> tuple[np.ndarray, int]:
    """The right singular vectors of all ``vectors(v)`` and the number of leading ones.

    Tasks add up products of components; only ``dims`` squared sums reach the driver.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            m = _matrix(batch["v"], dims)
            total += m.T @ m
        yield pd.DataFrame({"cell": np.arange(dims * dims), "s": total.ravel()})

    gram = np.zeros(dims * dims)
    for cell, s in vectors.mapInPandas(products, "cell long, s double").groupBy("cell").agg(F.sum("s")).collect():
        gram[cell] = s
    strength, axes = np.linalg.eigh(gram.reshape(dims, dims))
    strength, axes = np.maximum(strength[::-1], 0), axes[:, ::-1]
    leading = 1 + int(np.searchsorted(np.cumsum(strength), LEADING_SHARE * strength.sum()))
    return np.ascontiguousarray(axes), min(leading, dims)


def best_in_block(q: np.ndarray, q_ids: np.ndarray, c: np.ndarray, c_ids: np.ndarray, axes: np.ndarray, leading: int, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, candidate row, score)`` of each query's ``k`` best; equal scores by smaller id.

    Scores under a query's ``least`` are not wanted and may be missing.
    """
    length = np.sqrt((c * c).sum(1))
    order = np.lexsort((c_ids, -length))
    c, c_ids, length = c[order], c_ids[order], length[order]
    turned_q, turned_c = q @ axes, c @ axes
    head_q, head_c = turned_q[:, :leading], turned_c[:, :leading]
    rest = lambda m: np.sqrt((m[:, leading:] ** 2).sum(1))
    rest_q, rest_c, length_q = rest(turned_q), rest(turned_c), np.sqrt((q * q).sum(1))
    score = np.full((len(q), k), -np.inf)
    at = np.full((len(q), k), -1)
    for lo in range(0, len(c), SLAB):
        own = slice(lo, min(lo + SLAB, len(c)))
        floor = np.maximum(score[:, -1], least)
        slack = 1e-9 * (1 + length_q * length[lo])
        active = np.flatnonzero(length_q * length[lo] + slack >= floor)
        if not len(active):
            break
        bound = head_q[active] @ head_c[own].T + rest_q[active, None] * rest_c[None, own] + slack[active, None]
        open_pairs = bound >= floor[active, None]
        wanted = np.flatnonzero(open_pairs.any(0))
        if not len(wanted):
            continue
        full = q[active] @ c[own][wanted].T
        full[~open_pairs[:, wanted] | (q_ids[active, None] == c_ids[own][wanted][None, :])] = -np.inf
        all_scores = np.hstack([score[active], full])
        all_at = np.hstack([at[active], np.broadcast_to(wanted + lo, full.shape)])
        # Only scores from the k-th best on can stay; ties there are settled by id.
        kth = -np.partition(-all_scores, k - 1, axis=1)[:, k - 1 : k]
        keep = np.flatnonzero((all_scores >= kth).ravel() & np.isfinite(all_scores.ravel()))
        row, s, a = keep // all_scores.shape[1], all_scores.ravel()[keep], all_at.ravel()[keep]
        by = np.lexsort((c_ids[a], -s, row))
        row, s, a = row[by], s[by], a[by]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, s, a, place = (x[place < k] for x in (row, s, a, place))
        score[active], at[active] = -np.inf, -1
        score[active[row], place], at[active[row], place] = s, a
    row, place = np.nonzero(at >= 0)
    return row, order[at[row, place]], score[row, place]


def _search(queries: DataFrame, candidates: DataFrame, dims: int, axes: np.ndarray, leading: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` best of each query in every pair of blocks ``qb, cb``."""

    def search(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        q_ids, c_ids = own["id"].to_numpy(np.int64), block["id"].to_numpy(np.int64)
        if not len(q_ids) or not len(c_ids):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        least = own["least"].fillna(-np.inf).to_numpy(float)
        row, at, score = best_in_block(_matrix(own["v"], dims), q_ids, _matrix(block["v"], dims), c_ids, axes, leading, k, least)
        return pd.DataFrame({"query_id": q_ids[row], "vec_id": c_ids[at], "score": score.astype(np.int64)})

    pairs = queries.select("qb", "cb", "id", "v", "least").groupBy("qb", "cb").cogroup(candidates.select("qb", "cb", "id", "v").groupBy("qb", "cb"))
    return pairs.applyInPandas(search, "query_id long, vec_id long, score long")


def _blocks_in_reach(candidates: DataFrame, blocks: int) -> Column:
    """How many blocks, the longest candidates first, can hold a score of at least ``least`` for a query of ``length``."""
    run = -(-blocks // LENGTH_STEPS)
    found = dict(candidates.groupBy(F.floor(F.col("cb") / run)).agg(F.max("length")).collect())
    tops = [max([x for at, x in found.items() if at >= step], default=0.0) for step in range(-(-blocks // run))]
    highest = lambda top: F.col("length") * top * (1 + 1e-9) + 1e-9
    reached = F.size(F.filter(F.array(*[F.lit(float(t)) for t in tops]), lambda top: highest(top) >= F.col("least")))
    return F.when(F.col("least").isNull(), blocks).otherwise(F.least(reached * run, F.lit(blocks)))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    Both inputs have ``id long, v array<double>`` of whole numbers; sums below 2**53
    are exact. A candidate with the query's id is left out, ties go to the smaller
    id, and a query with fewer candidates gets all. Rows with a null id or vector
    take no part, rows that repeat an id and its vector count once, different vectors
    under one id all count, and a shorter vector counts as filled up with zeros.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    clean = lambda df: df.select("id", "v").where("id IS NOT NULL AND v IS NOT NULL")
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_c, dims_c = size(clean(candidates))
    blocks = max(1, -(-n_c // CANDIDATE_BLOCK))
    by_length = clean(candidates).distinct().withColumn("length", length).repartitionByRange(blocks, F.desc("length"), "id")
    candidates = saved(by_length.withColumn("cb", F.spark_partition_id()), "candidates")
    queries = saved(clean(queries).distinct().withColumn("length", length), "queries")
    n_q, dims_q = size(queries)
    dims = max(dims_c, dims_q, 1)
    axes, leading = rotation(candidates.select("v"), dims)

    dealt = lambda n: F.pmod(F.xxhash64("id", "v"), n)
    q_blocks = max(1, -(-n_q // QUERY_BLOCK))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_blocks - 1).cast("long")))
    everyone = queries.select("*", dealt(F.lit(q_blocks)).alias("qb"), F.lit(0).alias("cb"), F.lit(None).cast("double").alias("least"))
    found = _search(everyone, candidates.where("cb = 0").withColumn("qb", every), dims, axes, leading, k)
    if blocks > 1:
        found = saved(found, "longest")
        least = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
        reach = queries.join(least, "id", "left").withColumn("reach", _blocks_in_reach(candidates, blocks)).where("reach > 1")
        # Queries that look about equally far share their blocks.
        looking = saved(reach.withColumn("level", F.ceil(F.log2("reach")).cast("int")), "looking")
        if levels := looking.groupBy("level").count().collect():
            parts = F.create_map(*[F.lit(x) for level, n in levels for x in (level, -(-n // QUERY_BLOCK))])[F.col("level")]
            looking = looking.withColumn("qb", F.col("level") * F.lit(1 << 40) + dealt(parts))
            others = F.explode(F.sequence(F.lit(1), F.col("reach").cast("int") - 1)).alias("cb")
            pairs = looking.groupBy("qb").agg(F.max("reach").alias("reach")).select(F.col("qb").alias("qb"), others)
            copies = candidates.join(broadcast_if_small(pairs, 32), "cb")
            found = found.unionByName(_search(looking.select("*", others), copies, dims, axes, leading, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
