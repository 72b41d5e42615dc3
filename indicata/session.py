"""Session settings and shared storage locations.

Jobs never invent storage locations on their own: anything a job writes as
scratch (materialised intermediates, stream checkpoints, stand-in outputs)
goes under the cluster's shared checkpoint folder, which the deployment names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are written for: adaptive execution re-plans joins and
# shuffle sizes at runtime, skewed join partitions are split, and time zones
# are pinned so that day boundaries are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "indicata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext. A local
    session without either gets a local folder (one machine shares it); on a
    cluster the setting is required, because a machine-local folder would
    silently break there.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, where a local folder is shared
        # by every task; it is created once per session.
        import tempfile

        root = tempfile.mkdtemp(prefix="indicata-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that materialise data need a "
            "shared folder for it")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder once."""
    root = checkpoint_root(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and stateful stream functions defined here are pickled with
    their code, so executors run them without the package being installed
    there.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if not getattr(package, "_shipped_by_value", False):
        cloudpickle.register_pickle_by_value(package)
        package._shipped_by_value = True
