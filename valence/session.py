"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sinks put them under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "valence",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are interpreted in UTC, AQE re-plans joins and partition counts
    from runtime sizes, and skewed joins are split automatically.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Raises when neither is set: writing work tables to a machine-local folder
    would lose them when an executor goes away.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise ValueError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs keep their work tables and stream checkpoints there")


def work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root (or ``base``)."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/valence/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` in the shared checkpoint folder, surviving executor loss."""
    spark = spark or df.sparkSession
    shared_root(spark)
    return df.checkpoint(eager=True)


def map_concurrently(fn, items, max_workers: int = 4) -> list:
    """``[fn(x) for x in items]`` with the calls submitted from several threads.

    Each call launches its own Spark jobs; running independent fits (one per
    corpus) side by side lets small ones share the cluster instead of queueing.
    Results keep the order of ``items``.
    """
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
