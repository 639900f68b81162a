"""Column expressions shared by the jobs."""

from tastemap.functions.columns import item_code, seeded_hash, tops_size_fields, uniform_draw

__all__ = ["item_code", "seeded_hash", "tops_size_fields", "uniform_draw"]
