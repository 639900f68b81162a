"""Operators that prepare documents as training data for language models.

Each module holds one operator with a general interface; `jobs.py` applies them to a
folder of source tables. Nothing outside this package imports it.
"""
