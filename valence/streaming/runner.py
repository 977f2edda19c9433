"""Running streaming queries: bounded runs, graceful stops and count history.

The count history keeps each micro-batch's counts in its own ``batch_id``
partition and overwrites that partition when the batch is replayed after a
failure, so merging the history by window never counts a record twice. The
source offsets of every batch are recorded in the checkpoint, so a replayed
batch reads exactly the same records.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valence.sources.tables import find_paths

HISTORY_SCHEMA = "window_start timestamp, window_end timestamp, polarity string, n bigint, batch_id bigint"


def _last_batch(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return -1 if progress is None else int(progress["batchId"])


def stop_gracefully(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop once the batch in flight completes, however long it takes.

    Later batches are not waited for; one that is interrupted replays on restart.
    """
    noted = _last_batch(query)
    while query.isActive and query.status.get("isTriggerActive") and _last_batch(query) == noted:
        time.sleep(poll_seconds)
    query.stop()


def run_bounded(query: StreamingQuery, duration: float | None) -> None:
    """Wait until the query ends by itself or ``duration`` seconds pass, then stop it gracefully.

    A run over the input present at start has to finish, so it gets no duration.
    """
    if duration is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout=float(duration))
    if query.isActive:
        stop_gracefully(query)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def request_stop(spark: SparkSession, work: str) -> None:
    """Ask the stream that runs with the work folder ``work`` to stop; works from any session that reaches the folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/stop-requests/{uuid.uuid4().hex}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()


def run_until_stopped(spark: SparkSession, start: Callable[[], StreamingQuery], work: str, poll_seconds: float = 1.0) -> None:
    """Start a query and keep it running until :func:`request_stop` is called, then finish its batch in flight.

    Requests made before the start belong to earlier runs and are ignored.
    """
    def requests() -> int:
        return len(find_paths(spark, f"{work}/stop-requests/*"))

    earlier = requests()
    query = start()
    while not query.awaitTermination(poll_seconds) and requests() == earlier:
        pass
    run_bounded(query, 0.001)


def trigger_options(run_once: bool, interval_seconds: float) -> dict:
    return {"availableNow": True} if run_once else {"processingTime": f"{interval_seconds} seconds"}


def write_batch_partition(counts: DataFrame, batch_id: int, history_dir: str) -> None:
    """Write one batch's rows as partition ``batch_id``, replacing any earlier write of it."""
    (counts.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(history_dir))


def read_written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What batches have written to ``folder``; empty when none has. Other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All batches' rows (empty when no batch has run)."""
    return read_written(spark, history_dir, HISTORY_SCHEMA)


def merged_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """window_start, window_end, polarity, n summed over batches."""
    return (read_history(spark, history_dir)
            .groupBy("window_start", "window_end", "polarity")
            .agg(F.sum("n").cast("long").alias("n")))


def console_totals(counts: DataFrame, batch_id: int) -> None:
    """Print one line per batch with its positive and negative totals."""
    totals = {r["polarity"]: r["n"] for r in
              counts.groupBy("polarity").agg(F.sum("n").alias("n")).collect()}
    print(f"batch {batch_id}: positive={totals.get('positive', 0)} negative={totals.get('negative', 0)}",
          flush=True)
