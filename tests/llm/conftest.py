import pytest

COLUMNS = "doc_id long, text string, source string"


@pytest.fixture
def documents(spark):
    """Builds a table of documents from their texts, numbered from 0, or from whole rows."""
    def build(texts, schema=COLUMNS):
        rows = [t if isinstance(t, tuple) else (i, t, f"s{i % 3}") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, schema).repartition(3)
    return build


@pytest.fixture
def prose():
    """Texts of made-up words; the same seed gives the same text."""
    import numpy as np

    def text(seed, words=60, kinds=500):
        numbers = np.random.default_rng(seed).integers(0, kinds, words)
        return " ".join("".join("bcdfglmnprst"[n // 5 ** k % 12] + "aeiou"[n // 3 ** k % 5] for k in range(3)) for n in numbers)
    return text
