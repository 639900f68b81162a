"""Declared schemas of the twelve source exports and a reader over a folder of them.

Each export is one Parquet dataset named ``<table>.parquet`` under a root folder.
Reads always use the declared schema, so column pruning and filter pushdown reach
the scan and a renamed or retyped column is caught by ``check_schema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "kid_profiles": _schema(("id", _ID), ("gender", _STR), ("preferences", _STR),
                            ("created_at", _TS)),
    "boxes": _schema(("id", _ID), ("kid_profile_id", _ID), ("order_id", _ID), ("state", _STR),
                     ("approved_at", _TS), ("created_at", _TS), ("updated_at", _TS)),
    "shop_orders": _schema(("id", _ID), ("number", _STR), ("state", _STR),
                           ("completed_at", _TS), ("item_total", T.DoubleType())),
    "line_items": _schema(("id", _ID), ("order_id", _ID), ("variant_id", _ID),
                          ("quantity", T.IntegerType()), ("price", T.DoubleType()),
                          ("created_at", _TS)),
    "inventory_units": _schema(("id", _ID), ("line_item_id", _ID), ("variant_id", _ID),
                               ("state", _STR), ("created_at", _TS)),
    "return_items": _schema(("id", _ID), ("inventory_unit_id", _ID), ("reception_status", _STR),
                            ("acceptance_status", _STR), ("created_at", _TS)),
    "product_variants": _schema(("id", _ID), ("product_id", _ID), ("sku", _STR),
                                ("is_master", T.BooleanType()), ("deleted_at", _TS)),
    "variant_sizes": _schema(("variant_id", _ID), ("presentation", _STR)),
    "variant_genders": _schema(("variant_id", _ID), ("gender", _STR)),
    "shots": _schema(("id", _ID), ("variant_id", _ID), ("public_id", _STR), ("shot_type", _STR),
                     ("position", T.IntegerType())),
    "property_names": _schema(("id", _ID), ("name", _STR)),
    "product_properties": _schema(("id", _ID), ("product_id", _ID), ("property_id", _ID),
                                  ("value", _STR)),
}

# Link tables have no id of their own; every other table is keyed by its first column.
LINK_TABLES = ("variant_sizes", "variant_genders")

# The shared vector table that stands in for learned factors in scoring checks.
EMBEDDINGS_SCHEMA = _schema(("vec_id", _ID), ("embedding", T.ArrayType(T.FloatType())),
                            ("label", T.IntegerType()))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``ValueError`` when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one export with its declared schema; ``validate`` checks the file schema first."""
    declared = SOURCE_SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(table_path(root, "embeddings"))


class SourceTables:
    """Lazy access to the source exports under one root folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def embeddings(self) -> DataFrame:
        return read_embeddings(self.spark, self.root)
