"""Scoring every item for every user, in blocks, without materialising all pairs.

Ranking metrics and recommendations need each user's score against every item.
The work is laid out as a block matrix product: users fall into ``U`` blocks and
items into ``I`` blocks (``idx mod`` the block count, so blocks stay balanced
whatever the id distribution). Each user row is copied once per item block, each
item row once per user block, and the pair of blocks meets in one
``cogroup().applyInPandas`` task. The task multiplies the two factor blocks with
numpy in bounded chunks of users and emits only what the metric needs: the best
``k`` items per user, or per-positive counts of lower and equal scores. No task
ever emits one row per (user, item) pair.

The items a user must not be offered (cells already seen) travel as one array per
(user, item block), so even a user with a huge history only ships, per block, the
part of it that falls in that block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.operators.indexing import global_row_index

USERS_PER_BLOCK = 2048
ITEMS_PER_BLOCK = 4096
CHUNK_USERS = 256
# scores closer than this count as equal when comparing a positive with a negative
SCORE_TOLERANCE = 1e-9

TOPK_SCHEMA = T.StructType([T.StructField("user_idx", T.LongType()),
                             T.StructField("item_idx", T.LongType()),
                             T.StructField("score", T.DoubleType())])
_AUC_SCHEMA = T.StructType([T.StructField("user_idx", T.LongType()),
                            T.StructField("item_idx", T.LongType()),
                            T.StructField("lower", T.LongType()),
                            T.StructField("equal", T.LongType())])


# factor tables ----------------------------------------------------------------------------
def to_double_vector(col: str) -> F.Column:
    return F.transform(F.col(col), lambda x: x.cast("double"))


def dot(a: str | F.Column, b: str | F.Column) -> F.Column:
    """Dot product of two equal-length double arrays, JVM-side."""
    left = F.col(a) if isinstance(a, str) else a
    right = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)


def stand_in_factors(embeddings: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deterministic factors borrowed from a vector table, for testing the scoring path.

    With the vectors ordered by ``vec_id`` and N of them, item ``i`` takes the vector at
    position ``i mod N`` and user ``u`` the one at ``(7u + 3) mod N``; biases are 0.
    Returns (user_factors(user_idx, factors), item_factors(item_idx, factors)).
    """
    positioned = global_row_index(embeddings.select("vec_id", "embedding"), ["vec_id"], "pos")
    n = positioned.count()
    if n == 0:
        raise ValueError("the vector table is empty")
    vectors = positioned.select("pos", to_double_vector("embedding").alias("factors"))
    users = (index.where(F.col("axis") == "user")
             .select(F.col("idx").alias("user_idx"),
                     F.pmod(F.col("idx") * 7 + 3, F.lit(n)).alias("pos")))
    items = (index.where(F.col("axis") == "item")
             .select(F.col("idx").alias("item_idx"), F.pmod(F.col("idx"), F.lit(n)).alias("pos")))
    return (users.join(vectors, "pos").select("user_idx", "factors"),
            items.join(vectors, "pos").select("item_idx", "factors"))


# block layout -----------------------------------------------------------------------------
def block_counts(n_users: int, n_items: int, users_per_block: int | None = None,
                 items_per_block: int | None = None) -> tuple[int, int]:
    """How many user and item blocks keep each block within the configured size."""
    return (max(1, math.ceil(n_users / (users_per_block or USERS_PER_BLOCK))),
            max(1, math.ceil(n_items / (items_per_block or ITEMS_PER_BLOCK))))


def _user_blocks(users: DataFrame, n_ub: int, n_ib: int) -> DataFrame:
    return (users.withColumn("ub", F.pmod(F.col("user_idx"), F.lit(n_ub)))
            .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1)))))


def _item_blocks(items: DataFrame, n_ub: int, n_ib: int) -> DataFrame:
    # fresh column identities, so users and items may come from one source table
    items = items.select(F.col("item_idx").alias("item_idx"), F.col("factors").alias("factors"))
    return (items.withColumn("ib", F.pmod(F.col("item_idx"), F.lit(n_ib)))
            .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(n_ub - 1)))))


def _excluded_per_block(excluded: DataFrame | None, users: DataFrame, n_ib: int) -> DataFrame:
    """users + ``skip``: array of the user's excluded items that fall in each item block."""
    if excluded is None:
        return users.withColumn("skip", F.lit(None).cast("array<bigint>"))
    per_block = (excluded.select("user_idx", "item_idx")
                 .withColumn("ib", F.pmod(F.col("item_idx"), F.lit(n_ib)))
                 .groupBy("user_idx", "ib").agg(F.collect_list("item_idx").alias("skip")))
    return users.join(per_block, ["user_idx", "ib"], "left")


def _block_matrix(pdf: pd.DataFrame, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.sort_values(id_col, kind="stable")
    ids = pdf[id_col].to_numpy(dtype=np.int64)
    if len(ids) == 0:
        return ids, np.zeros((0, 0))
    return ids, np.vstack(pdf["factors"].to_numpy()).astype(np.float64, copy=False)


def _masked_scores(u_mat: np.ndarray, i_mat: np.ndarray, i_ids: np.ndarray,
                   skips: pd.Series) -> np.ndarray:
    """Scores of a chunk of users against a block of items; skipped cells become -inf."""
    scores = u_mat @ i_mat.T
    for row, skip in enumerate(skips):
        if skip is None or len(skip) == 0:
            continue
        wanted = np.asarray(skip, dtype=np.int64)
        cols = np.minimum(np.searchsorted(i_ids, wanted), len(i_ids) - 1)
        scores[row, cols[i_ids[cols] == wanted]] = -np.inf
    return scores


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, col) of each row's best k finite scores, ties to the lower column."""
    n_rows, n_cols = scores.shape
    if n_cols > k:
        kth = np.partition(scores, n_cols - k, axis=1)[:, n_cols - k]
        rows, cols = np.nonzero(scores >= kth[:, None])
    else:
        rows, cols = np.nonzero(np.ones_like(scores, dtype=bool))
    vals = scores[rows, cols]
    keep = np.isfinite(vals)
    rows, cols, vals = rows[keep], cols[keep], vals[keep]
    order = np.lexsort((cols, -vals, rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    rank = np.arange(len(rows)) - starts[rows]
    keep = rank < k
    return rows[keep], cols[keep]


def top_k_kernel(k: int):
    def kernel(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_idx": [], "item_idx": [], "score": []})
        i_ids, i_mat = _block_matrix(items, "item_idx")
        out = []
        for start in range(0, len(users), CHUNK_USERS):
            chunk = users.iloc[start:start + CHUNK_USERS]
            u_mat = np.vstack(chunk["factors"].to_numpy()).astype(np.float64, copy=False)
            scores = _masked_scores(u_mat, i_mat, i_ids, chunk["skip"])
            rows, cols = best_columns(scores, k)
            out.append(pd.DataFrame({
                "user_idx": chunk["user_idx"].to_numpy(dtype=np.int64)[rows],
                "item_idx": i_ids[cols],
                "score": scores[rows, cols]}))
        return pd.concat(out, ignore_index=True)
    return kernel


def _auc_kernel(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    empty = pd.DataFrame({"user_idx": [], "item_idx": [], "lower": [], "equal": []})
    if users.empty or items.empty:
        return empty
    i_ids, i_mat = _block_matrix(items, "item_idx")
    out_u, out_i, out_lo, out_eq = [], [], [], []
    for start in range(0, len(users), CHUNK_USERS):
        chunk = users.iloc[start:start + CHUNK_USERS]
        u_mat = np.vstack(chunk["factors"].to_numpy()).astype(np.float64, copy=False)
        scores = _masked_scores(u_mat, i_mat, i_ids, chunk["skip"])
        for row, (uid, pos_items, pos_scores) in enumerate(
                zip(chunk["user_idx"], chunk["pos_items"], chunk["pos_scores"])):
            valid = np.sort(scores[row][np.isfinite(scores[row])])
            p = np.asarray(pos_scores, dtype=np.float64)
            tol = SCORE_TOLERANCE * np.maximum(1.0, np.abs(p))
            lo = np.searchsorted(valid, p - tol, side="left")
            hi = np.searchsorted(valid, p + tol, side="right")
            out_u.append(np.full(len(p), uid, dtype=np.int64))
            out_i.append(np.asarray(pos_items, dtype=np.int64))
            out_lo.append(lo.astype(np.int64))
            out_eq.append((hi - lo).astype(np.int64))
    if not out_u:
        return empty
    return pd.DataFrame({"user_idx": np.concatenate(out_u), "item_idx": np.concatenate(out_i),
                         "lower": np.concatenate(out_lo), "equal": np.concatenate(out_eq)})


# public operators -------------------------------------------------------------------------
def top_k_items(user_factors: DataFrame, item_factors: DataFrame, k: int,
                excluded: DataFrame | None = None, *, n_users: int | None = None,
                n_items: int | None = None) -> DataFrame:
    """Each user's best ``k`` items by dot product, skipping ``excluded`` (user_idx, item_idx).

    Ties go to the lower item_idx. Returns (user_idx, item_idx, score, rank), rank from 1;
    a user gets fewer than ``k`` rows only when fewer items remain.
    """
    n_users = n_users if n_users is not None else user_factors.count()
    n_items = n_items if n_items is not None else item_factors.count()
    n_ub, n_ib = block_counts(n_users, n_items)
    users = _excluded_per_block(excluded, _user_blocks(user_factors, n_ub, n_ib), n_ib)
    items = _item_blocks(item_factors, n_ub, n_ib)
    candidates = (users.select("ub", "ib", "user_idx", "factors", "skip").groupBy("ub", "ib")
                  .cogroup(items.select("ub", "ib", "item_idx", "factors").groupBy("ub", "ib"))
                  .applyInPandas(top_k_kernel(k), TOPK_SCHEMA))
    by_user = Window.partitionBy("user_idx").orderBy(F.col("score").desc(), "item_idx")
    return (candidates.withColumn("rank", F.row_number().over(by_user))
            .where(F.col("rank") <= k))


def positive_rank_counts(user_factors: DataFrame, item_factors: DataFrame,
                         positives: DataFrame, excluded: DataFrame, *,
                         n_users: int | None = None, n_items: int | None = None) -> DataFrame:
    """For each (user, positive item): how many candidate items score lower, and how many tie.

    Candidates are all items except ``excluded`` (which must contain the positives).
    Returns (user_idx, item_idx, lower, equal, n_candidates).
    """
    n_users = n_users if n_users is not None else user_factors.count()
    n_items = n_items if n_items is not None else item_factors.count()
    n_ub, n_ib = block_counts(n_users, n_items)
    pos = (positives.select("user_idx", "item_idx").distinct()
           .join(item_factors.withColumnRenamed("factors", "ifac"), "item_idx")
           .join(user_factors, "user_idx")
           .select("user_idx", "item_idx", dot("factors", "ifac").alias("score"))
           .groupBy("user_idx").agg(F.collect_list("item_idx").alias("pos_items"),
                                     F.collect_list("score").alias("pos_scores")))
    users = user_factors.join(pos, "user_idx")
    users = _excluded_per_block(excluded, _user_blocks(users, n_ub, n_ib), n_ib)
    items = _item_blocks(item_factors, n_ub, n_ib)
    counts = (users.select("ub", "ib", "user_idx", "factors", "skip", "pos_items", "pos_scores")
              .groupBy("ub", "ib")
              .cogroup(items.select("ub", "ib", "item_idx", "factors").groupBy("ub", "ib"))
              .applyInPandas(_auc_kernel, _AUC_SCHEMA))
    n_excluded = (excluded.select("user_idx", "item_idx").distinct()
                  .groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_excluded")))
    return (counts.groupBy("user_idx", "item_idx")
            .agg(F.sum("lower").alias("lower"), F.sum("equal").alias("equal"))
            .join(n_excluded, "user_idx")
            .withColumn("n_candidates", F.lit(n_items) - F.col("n_excluded"))
            .drop("n_excluded"))
