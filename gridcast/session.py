"""Where jobs keep intermediate and stored tables.

Stored tables, checkpoints and streaming state live under the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders made for local sessions that name none, by application.
_LOCAL_ROOTS: dict[str, str] = {}

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and stored tables, setting it only for local runs."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        master = context.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="gridcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job's stored tables."""
    return f"{shared_root(spark)}/gridcast/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    With ``drop_shuffles``, the shuffle files that this took are removed at once. Else they stay until
    Spark's driver collects garbage, which may be after the application's largest step.
    """
    spark = df.sparkSession
    shared_root(spark)
    if not drop_shuffles:
        return df.checkpoint(eager=True)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df = df.select("*")  # a frame keeps the setting that it was made with
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return df.checkpoint(eager=True)
