"""Foreign-key integrity report over the source tables.

Children are first reduced to one row per reference value with its row count
(a map-side combined aggregate, so a hot reference costs one partial row per
task), and only those counts meet the distinct parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.sources import SourceTables

# The foreign keys checked, as (child table.column, parent table.column).
FOREIGN_KEYS = [
    ("boxes.kid_profile_id", "kid_profiles.id"),
    ("boxes.order_id", "shop_orders.id"),
    ("line_items.order_id", "shop_orders.id"),
    ("line_items.variant_id", "product_variants.id"),
    ("inventory_units.line_item_id", "line_items.id"),
    ("inventory_units.variant_id", "product_variants.id"),
    ("return_items.inventory_unit_id", "inventory_units.id"),
    ("variant_sizes.variant_id", "product_variants.id"),
    ("variant_genders.variant_id", "product_variants.id"),
    ("shots.variant_id", "product_variants.id"),
    ("product_properties.product_id", "product_variants.product_id"),
    ("product_properties.property_id", "property_names.id"),
]


def key_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row (n_rows, n_null, n_orphan) for one reference column."""
    refs = child.groupBy(F.col(child_col).alias("ref")).agg(F.count(F.lit(1)).alias("c"))
    keys = (parent.select(F.col(parent_col).alias("ref")).where(F.col("ref").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    joined = refs.join(keys, "ref", "left")
    return joined.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("c"))), F.lit(0)).cast("long")
        .alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("_hit").isNull(), F.col("c"))),
                   F.lit(0)).cast("long").alias("n_orphan"))


def reference_integrity_report(tables: SourceTables) -> DataFrame:
    """One row per foreign key: child, parent, n_rows, n_null, n_orphan."""
    parts = []
    for child, parent in FOREIGN_KEYS:
        c_table, c_col = child.split(".")
        p_table, p_col = parent.split(".")
        check = key_check(getattr(tables, c_table), c_col, getattr(tables, p_table), p_col)
        parts.append(check.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"),
                                  "n_rows", "n_null", "n_orphan"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
