"""Loading the raw source exports into clean tables.

Each export is read with its declared schema (a missing or mistyped column fails
the load). Rows whose first column is NULL go unchanged to a quarantine table for
that source. In tables keyed by an id, rows repeating an id keep one copy: the
smallest row of the id, so the choice does not depend on file order and a reload
gives the same tables. Link tables keep every row. Values are never altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.sources.tables import LINK_TABLES, SOURCE_SCHEMAS, read_source

REPORT_SCHEMA = ("table_name string, rows_read bigint, rows_null_key bigint, "
                 "rows_duplicate bigint, rows_written bigint")


def one_copy_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest of the rows sharing it (all columns compared)."""
    columns = df.columns
    return (df.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in columns]))


def ingest_table(spark: SparkSession, root: str, name: str, out: str) -> tuple:
    """Validate, quarantine and deduplicate one export; returns its report row."""
    raw = read_source(spark, root, name, validate=True)
    key = raw.columns[0]
    counts = raw.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col(key).isNull(), 1)).alias("null"),
                     F.count_distinct(key).alias("keys")).first()
    raw.where(F.col(key).isNull()).write.mode("overwrite").parquet(
        f"{out}/quarantine/{name}")
    keyed = raw.where(F.col(key).isNotNull())
    clean = keyed if name in LINK_TABLES else one_copy_per_key(keyed, key)
    path = f"{out}/clean/{name}"
    clean.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).count()
    n, null = int(counts["n"]), int(counts["null"])
    duplicate = 0 if name in LINK_TABLES else n - null - int(counts["keys"])
    if n != null + duplicate + written:
        raise ValueError(f"{name}: {n} rows read, but {null} without a key, {duplicate} repeated "
                         f"and {written} written")
    return name, n, null, duplicate, written


def ingest_sources(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load every declared source under ``root`` into ``out``; one report row per table."""
    out = out.rstrip("/")
    rows = [ingest_table(spark, root, name, out) for name in SOURCE_SCHEMAS]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
