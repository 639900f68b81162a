"""tastemap: recommendations and product embeddings from kept purchases, on Spark.

The package turns the order history of a subscription-box shop into a pruned
kid-by-item interaction graph, trains ranking models over it, evaluates them and
lays the learned product vectors out as a two-dimensional product map.

Subpackages
-----------
sources     declared schemas, readers, ingestion and table sinks
functions   column expressions shared by the jobs (hashing, JSON, SKU codes)
operators   DataFrame-to-DataFrame jobs: extraction, pruning, indexing, split,
            features, scoring, training, neighbours and layouts
plans       end-to-end runs built from the operators
"""

__all__ = ["session"]
