"""Session helpers: the shared working folder and a local session for tools.

Jobs that cut lineage, keep streaming progress or write tables need a folder
that every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private folder of its own, so a laptop run works out of the box while a
cluster run never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a new private folder is created and registered; on a cluster an unset
    value is an error."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="postscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new working folder and read back: it runs once, and
    what follows starts from the files."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "postscope", cores: int = 8) -> SparkSession:
    """A local session tuned like the tests: small shuffle fan-out, AQE on,
    UTC session zone, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
