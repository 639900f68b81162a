"""The repeat cohort while boxes stream in: kids whose final boxes have two or more approval times.

All that has to be remembered of a kid are its two earliest different approval times and whether
a box has none, so the state of a kid has a fixed size. Boxes may come in any order. When an
older box arrives late, the kid's qualifying time is corrected: the job appends a row with the
next revision to its log, and the row of the highest revision counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastemap.sinks import tables
from tastemap.sources import SourceTables
from tastemap.streaming.purchases import read_stream

#: Times are text here, which sorts alike and knows no time zone. A kid that qualified by a box without a time has none.
LOG_SCHEMA = "uid bigint, qualifying string, revision int"
STATE_SCHEMA = "first string, second string, untimed boolean, revision int"


def qualify(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in more boxes of one kid, and report it if it qualifies now or its time has changed."""
    first, second, untimed, revision = state.get if state.exists else (None, None, False, 0)
    before = None if revision == 0 else (second,)
    for frame in frames:
        times = set(frame["approved"])
        untimed = untimed or None in times
        first, second, *_ = [*sorted((times | {first, second}) - {None}), None, None]
    now = (second,) if second is not None or (untimed and first is not None) else None
    if now != before:
        revision += 1
        yield pd.DataFrame({"uid": [key[0]], "qualifying": [second], "revision": [revision]})
    state.update((first, second, untimed, revision))


def follow_boxes(spark: SparkSession, root: str, folder: str, files_at_once: int | None = None, **trigger):
    """Start the stream that logs kids as they qualify, in ``folder/log``, from ``folder/checkpoint`` on.

    ``trigger`` is that of a stream writer; by default the query handles the boxes that have
    arrived since it last ran, and ends.
    """
    boxes = (read_stream(spark, root, "boxes", files_at_once).where((F.col("state") == "final") & F.col("kid_profile_id").isNotNull())
             .select(F.col("kid_profile_id").alias("uid"), F.col("approved_at").cast("string").alias("approved")))
    changes = boxes.groupBy("uid").applyInPandasWithState(qualify, LOG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (changes.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/log")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start())


def current_cohort(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """(uid, qualifying_at) of each kid with a profile that has qualified so far."""
    log = (spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log") if tables.exists(spark, f"{folder}/log/_spark_metadata")
           else spark.createDataFrame([], LOG_SCHEMA))
    latest = log.groupBy("uid").agg(F.max(F.struct("revision", "qualifying"))["qualifying"].alias("qualifying"))
    known = SourceTables(spark, root).kid_profiles.select(F.col("id").alias("uid"))
    return (latest.join(known, "uid", "left_semi")
            .select("uid", F.col("qualifying").cast("timestamp_ntz").alias("qualifying_at")))
