"""How many pieces that count as kept after a waiting time are returned later all the same.

A piece is kept as long as it has no return, and again once one of its returns has expired. So
two moments tell all about a unit: its first return and its first expired one. They are found
before units meet their boxes, and every waiting time is counted in the same pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators import extract

WEEKS = 12


def return_lag_report(boxes: DataFrame, shop_orders: DataFrame, line_items: DataFrame, inventory_units: DataFrame,
                      return_items: DataFrame, product_variants: DataFrame, *, as_of: str | dt.date,
                      start: str = extract.DEFAULT_START, weeks: int = WEEKS,
                      excluded_skus: Sequence[str] = extract.DEFAULT_EXCLUDED_SKUS) -> DataFrame:
    """(lag_weeks, n_pieces, n_kept, n_wrong, wrong_share) for each waiting time of 1 to ``weeks`` weeks.

    Pieces are the units of final boxes approved after ``start`` and at least ``weeks`` weeks
    before ``as_of``, so that all waiting times see the same ones. ``n_wrong`` counts those of
    ``n_kept`` that are not kept in the end.
    """
    approved = F.col("approved_at")
    window = (approved > F.lit(start).cast("timestamp_ntz")) & (approved < extract.cutoff_timestamp(as_of, 7 * weeks))
    chosen = (boxes.where((F.col("state") == "final") & window).select("order_id", F.to_date("approved_at").alias("day"))
              .join(shop_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    sold = product_variants.where(F.col("sku").isNotNull() & ~F.col("sku").isin(list(excluded_skus))).select(F.col("id").alias("variant_id"))
    lines = line_items.select(F.col("id").alias("line_item_id"), "order_id", "variant_id").join(sold, "variant_id", "left_semi")
    moments = return_items.groupBy(F.col("inventory_unit_id").alias("unit_id")).agg(
        F.min("created_at").alias("returned"), F.min(F.when(F.col("reception_status") == "expired", F.col("created_at"))).alias("expired"))
    units = inventory_units.select(F.col("id").alias("unit_id"), "line_item_id").join(moments, "unit_id", "left")
    pieces = chosen.join(lines, "order_id").join(units, "line_item_id")

    ends = F.col("returned").isNull() | F.col("expired").isNotNull()
    counts = []
    for week in range(1, weeks + 1):
        seen = F.date_add("day", 7 * week + 1).cast("timestamp_ntz")
        kept = F.col("returned").isNull() | (F.col("returned") >= seen) | F.coalesce(F.col("expired") < seen, F.lit(False))
        counts += [F.count(F.when(kept, 1)).alias(f"kept_{week}"), F.count(F.when(kept & ~ends, 1)).alias(f"wrong_{week}")]
    total = pieces.agg(F.count(F.lit(1)).alias("n_pieces"), *counts)
    rows = F.inline(F.array(*[F.struct(F.lit(w).alias("lag_weeks"), F.col("n_pieces"), F.col(f"kept_{w}").alias("n_kept"), F.col(f"wrong_{w}").alias("n_wrong"))
                              for w in range(1, weeks + 1)]))
    return total.select(rows).withColumn("wrong_share", F.when(F.col("n_kept") > 0, F.col("n_wrong") / F.col("n_kept")))
