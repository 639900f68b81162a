"""Column expressions shared by the jobs. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_code(sku: Column | str) -> Column:
    """The item (product) code of a SKU: the text before its first hyphen, or all of it."""
    return F.substring_index(F.col(sku) if isinstance(sku, str) else sku, "-", 1)


def seeded_hash(seed: int, tag: str, *keys: Column | str) -> Column:
    """A reproducible 60-bit draw: the first 15 hex digits of md5('seed:tag:key1:key2...').

    The value depends only on the seed and the row's keys, never on partitioning,
    so every engine that can compute md5 reproduces the same order.
    """
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k).cast("string") if isinstance(k, str)
                                               else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) from xxhash64 of the seed and keys (partition-independent)."""
    cols = [F.lit(seed)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    # keep 53 bits so the quotient is exact in double precision
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def tops_size_fields(preferences: Column | str) -> tuple[Column, Column, Column]:
    """(tops_raw, size, status) of the tops size in a JSON preferences document.

    tops_raw is the value at size_preferences.tops as text (strings unquoted, numbers as
    written), NULL for NULL or invalid JSON or an absent or null path. size is tops_raw
    as an int when it is an optional minus sign and digits only. status says why the
    size is missing: no_preferences, invalid_json, missing, not_numeric, or ok.
    """
    prefs = F.col(preferences) if isinstance(preferences, str) else preferences
    parsed = F.get_json_object(prefs, "$")
    raw = F.when(parsed.isNotNull(), F.get_json_object(prefs, "$.size_preferences.tops"))
    size = F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast("int"))
    status = (F.when(prefs.isNull(), F.lit("no_preferences"))
              .when(parsed.isNull(), F.lit("invalid_json"))
              .when(raw.isNull(), F.lit("missing"))
              .when(size.isNull(), F.lit("not_numeric"))
              .otherwise(F.lit("ok")))
    return raw, size, status
