"""Spark session defaults and reliable lineage cutting.

Iterative jobs (pruning, training, layouts) cut their lineage every round with
``DataFrame.checkpoint``, which writes to the shared folder the cluster names in
``spark.checkpoint.dir``. A session that names none gets a private folder only
when it runs in local mode; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tastemap",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only if none is set.

    The folder comes from the SparkContext, then from ``spark.checkpoint.dir``.
    When neither is set, a local-mode session gets a fresh private folder; any
    other master raises, since a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        try:
            named = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            named = None
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
                "on the cluster to cut their lineage")
        named = tempfile.mkdtemp(prefix="tastemap-checkpoint-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return the new plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
