"""Session helpers: recommended configuration and the shared work folder."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins at run time
# (broadcasting sides that turn out small, splitting skewed partitions such as
# the onboarding title's ratings) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reelstat",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint directory already set on the SparkContext.
    Jobs that must survive executor loss write intermediate tables and
    checkpoints below this folder, never to a machine-local temp folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder plays that part.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstat-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and ALS checkpointing use the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def drop_unused_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results and models that are no longer in use.

    It does so once Python and then the JVM have collected the objects that
    stand for them, which can take half an hour; a job that makes many large
    ones asks for it.  Those dropped last may stay until the next call.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/reelstat-work/{name}/{uuid.uuid4().hex}"
