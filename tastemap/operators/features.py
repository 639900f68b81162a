"""Kid attributes and the side features of the hybrid model.

Each kid and each item gets one gender-and-size token; tokens are numbered per side
in code point order. The identity block puts each entity's own feature before the
token block, so an entity's vector is its own vector plus its token's vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import tops_size_fields
from tastemap.operators.indexing import dense_ids, item_ids, user_ids

UNKNOWN = "unknown"


def user_attributes(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct (uid, gender, size) of box history for kids that survive pruning."""
    return (history.select("uid", "gender", "size").distinct()
            .join(pairs.select("uid").distinct(), "uid", "left_semi"))


def _token(gender, size) -> F.Column:
    return F.concat(F.coalesce(gender, F.lit(UNKNOWN)), F.lit("_"),
                    F.coalesce(size.cast("string"), F.lit(UNKNOWN)))


def profile_tokens(kid_profiles: DataFrame) -> DataFrame:
    """(uid, token) of every kid with a profile, whether it ever bought anything or not."""
    _, size, _ = tops_size_fields("preferences")
    return kid_profiles.select(F.col("id").alias("uid"), _token(F.col("gender"), size).alias("token"))


def onehot_features(attributes: DataFrame, index: DataFrame, pruned_rows: DataFrame,
                    variant_sizes: DataFrame, variant_genders: DataFrame) -> DataFrame:
    """(side, entity_idx, token, feature_idx, value): one token row per user and per item.

    A user's token is gender_size from the profile. An item's token comes from the
    smallest variant id among its pruned rows: the least gender and the least size
    label of that variant. Missing parts read 'unknown'; an empty gender stays empty.
    """
    users = (user_ids(index).join(attributes, "uid", "left")
             .select(F.lit("user").alias("side"), F.col("user_idx").alias("entity_idx"),
                     _token(F.col("gender"), F.col("size")).alias("token")))
    first_variant = pruned_rows.groupBy("mid").agg(F.min("id").alias("variant_id"))
    genders = variant_genders.groupBy("variant_id").agg(F.min("gender").alias("gender"))
    sizes = variant_sizes.groupBy("variant_id").agg(F.min("presentation").alias("size"))
    items = (item_ids(index).join(first_variant, "mid", "left")
             .join(genders, "variant_id", "left").join(sizes, "variant_id", "left")
             .select(F.lit("item").alias("side"), F.col("item_idx").alias("entity_idx"),
                     _token(F.col("gender"), F.col("size")).alias("token")))
    tokens = users.unionByName(items)
    out = []
    for side in ("user", "item"):
        part = tokens.where(F.col("side") == side)
        vocab = dense_ids(part, "token", "feature_idx")
        out.append(part.join(vocab, "token"))
    return (out[0].unionByName(out[1])
            .select("side", "entity_idx", "token", "feature_idx",
                    F.lit(1.0).cast("float").alias("value")))


def identity_features(onehot: DataFrame, index: DataFrame) -> DataFrame:
    """Identity block then token block: (i, i, 1.0) and (i, n + token index, 1.0) per entity."""
    sizes = index.groupBy(F.col("axis").alias("side")).agg(F.count(F.lit(1)).alias("n"))
    base = onehot.join(F.broadcast(sizes), "side")  # two rows
    identity = base.select("side", "entity_idx", F.col("entity_idx").alias("feature_idx"))
    token = base.select("side", "entity_idx", (F.col("n") + F.col("feature_idx")).alias("feature_idx"))
    return (identity.unionByName(token)
            .select("side", "entity_idx", F.col("feature_idx").cast("long"),
                    F.lit(1.0).cast("float").alias("value")))
