"""Extraction of box history and kept purchases from the source tables.

The kept-purchase log is a bag: every matching row of the line, unit, return, size
and gender tables gives its own output row. Internally the bag is carried in
weighted form, one row per order line with a multiplicity ``n``; the unit/return
and size/gender fan-outs are pre-aggregated per key before they meet the line
items, so no join multiplies fact rows before a shuffle. ``expand_bag`` turns the
weighted form back into one row per match, locally and without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions import item_code, tops_size_fields

DEFAULT_START = "2017-01-01"
DEFAULT_LAG_DAYS = 14
# SKU of the gift-card placeholder line, which is not a product a kid keeps.
DEFAULT_EXCLUDED_SKUS = ("Z00000-K00-A",)
KEPT_COLUMNS = ["uid", "id", "sku", "mid"]


def kid_size_preference(kid_profiles: DataFrame) -> DataFrame:
    """Each kid's tops size from the JSON preferences, with the reason when it is missing."""
    raw, size, status = tops_size_fields("preferences")
    return kid_profiles.select(F.col("id").alias("uid"), raw.alias("tops_raw"),
                               size.alias("size"), status.alias("status"))


def box_history(kid_profiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """One row per final box of a known kid, numbered among the kid's final boxes.

    box_number is ``rank`` by approved_at ascending with NULL times last, so boxes
    approved at the same instant share a number and the next number skips.
    """
    raw, size, _ = tops_size_fields("preferences")
    kids = kid_profiles.select(F.col("id").alias("uid"), "gender", size.alias("size"))
    final = boxes.where(F.col("state") == "final").select(
        F.col("kid_profile_id").alias("uid"), F.col("id").alias("box_id"), "approved_at")
    order = Window.partitionBy("uid").orderBy(F.col("approved_at").asc_nulls_last())
    return (kids.join(final, "uid")
            .select("uid", "gender", "box_id", "approved_at",
                    F.rank().over(order).cast("int").alias("box_number"), "size"))


def repeat_kids(kid_profiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Kids of known profile whose final boxes carry two or more distinct approval times.

    This equals "a box_history row with box_number above 1" (a NULL time is a value
    of its own and sorts last), but it is a plain aggregate, so a kid with very many
    boxes is combined map-side instead of sorted in one task.
    """
    final = boxes.where(F.col("state") == "final").select(
        F.col("kid_profile_id").alias("uid"), "approved_at")
    per_kid = final.groupBy("uid").agg(
        F.min("approved_at").alias("first_at"), F.max("approved_at").alias("last_at"),
        F.max(F.col("approved_at").isNull().cast("int")).alias("has_null"))
    qualifies = ((F.col("first_at") < F.col("last_at"))
                 | (F.col("first_at").isNotNull() & (F.col("has_null") == 1)))
    known = kid_profiles.select(F.col("id").alias("uid"))
    return per_kid.where(qualifies).select("uid").join(known, "uid", "left_semi")


def cutoff_timestamp(as_of: str | dt.date | None, lag_days: int) -> Column:
    """Midnight of ``as_of`` minus ``lag_days`` days; ``as_of`` defaults to today."""
    day = F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)))
    return F.date_sub(day, lag_days).cast("timestamp_ntz")


def usable_variants(product_variants: DataFrame, variant_sizes: DataFrame,
                    variant_genders: DataFrame, excluded_skus: Sequence[str]) -> DataFrame:
    """One row per usable variant with its size and gender row counts (at least 1 each)."""
    sizes = variant_sizes.groupBy("variant_id").agg(F.count(F.lit(1)).alias("n_sizes"))
    genders = variant_genders.groupBy("variant_id").agg(F.count(F.lit(1)).alias("n_genders"))
    variants = product_variants.where(F.col("sku").isNotNull())
    if excluded_skus:
        variants = variants.where(~F.col("sku").isin(list(excluded_skus)))
    return (variants.select(F.col("id").alias("variant_id"), "sku")
            .join(sizes, "variant_id", "left").join(genders, "variant_id", "left")
            .select("variant_id", "sku",
                    (F.greatest(F.coalesce("n_sizes", F.lit(0)), F.lit(1))
                     * F.greatest(F.coalesce("n_genders", F.lit(0)), F.lit(1))).alias("n_variant")))


def kept_units_per_line(inventory_units: DataFrame, return_items: DataFrame) -> DataFrame:
    """Per line: its unit count and how many unit/return matches survive the kept rule.

    A unit with no return gives one kept match; a unit with returns gives one per
    'expired' return (every other return, NULL status included, drops its match).
    """
    returns = return_items.groupBy("inventory_unit_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.count(F.when(F.col("reception_status") == "expired", 1)).alias("n_expired"))
    units = (inventory_units.select(F.col("id").alias("inventory_unit_id"), "line_item_id")
             .join(returns, "inventory_unit_id", "left")
             .select("line_item_id",
                     F.when(F.col("n_returns").isNull(), F.lit(1))
                     .otherwise(F.col("n_expired")).alias("kept")))
    return units.groupBy("line_item_id").agg(F.count(F.lit(1)).alias("n_units"),
                                             F.sum("kept").alias("n_kept"))


def kept_interactions_weighted(boxes: DataFrame, shop_orders: DataFrame, line_items: DataFrame,
                               inventory_units: DataFrame, return_items: DataFrame,
                               product_variants: DataFrame, variant_sizes: DataFrame,
                               variant_genders: DataFrame, *, start: str = DEFAULT_START,
                               as_of: str | dt.date | None = None,
                               lag_days: int = DEFAULT_LAG_DAYS,
                               excluded_skus: Sequence[str] = DEFAULT_EXCLUDED_SKUS,
                               box_columns: Sequence[str] = ()) -> DataFrame:
    """Kept purchases as (uid, id, sku, mid, n): one row per order line, n its match count.

    Columns of the box named in ``box_columns`` come after these.

    n equals the number of rows the full eight-table join gives for that line after the
    kept and SKU filters; lines with n = 0 are dropped.
    """
    ts = F.col("approved_at")
    window = (ts > F.lit(start).cast("timestamp_ntz")) & (ts < cutoff_timestamp(as_of, lag_days))
    chosen = (boxes.where((F.col("state") == "final") & window)
              .select(F.col("kid_profile_id").alias("uid"), "order_id", *box_columns)
              .join(shop_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    lines = line_items.select(F.col("id").alias("line_item_id"), "order_id", "variant_id")
    per_line = kept_units_per_line(inventory_units, return_items)
    variants = usable_variants(product_variants, variant_sizes, variant_genders, excluded_skus)
    line_mult = F.when(F.col("n_units").isNull(), F.lit(1)).otherwise(F.col("n_kept"))
    return (chosen.join(lines, "order_id")
            .join(per_line, "line_item_id", "left")
            .join(variants, "variant_id")
            .select("uid", F.col("variant_id").alias("id"), "sku", item_code("sku").alias("mid"),
                    (line_mult * F.col("n_variant")).alias("n"), *box_columns)
            .where(F.col("n") > 0))


def expand_bag(weighted: DataFrame, columns: Sequence[str] = KEPT_COLUMNS) -> DataFrame:
    """One row per unit of multiplicity ``n``; a narrow transformation, no shuffle."""
    return (weighted.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))
                            .alias("_copy")).drop("_copy"))


def kept_interactions(*tables: DataFrame, **params) -> DataFrame:
    """Every kept piece from final boxes approved in the window, one row per joined match."""
    return expand_bag(kept_interactions_weighted(*tables, **params))


def repeat_cohort_weighted(kept_weighted: DataFrame, kid_profiles: DataFrame,
                           boxes: DataFrame) -> DataFrame:
    """The weighted kept rows of kids with more than one distinct final-box time."""
    return kept_weighted.join(repeat_kids(kid_profiles, boxes), "uid", "left_semi")
