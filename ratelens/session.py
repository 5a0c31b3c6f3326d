"""Where jobs put what they write.

Jobs never delete or overwrite: every write goes to a path that does not exist yet.
Intermediate tables go under the cluster's checkpoint folder. A job whose rerun must
replace its output writes each run to a new ``run=<stamp>`` folder under its output
folder and marks the run once all of it is written. Readers take the newest marked run;
earlier runs stay until their owner removes them.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Write mode of every library write: fail rather than replace existing data.
NEW_ONLY = "errorifexists"

_FINISHED = "_finished"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs never pick a local one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run's output, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ratelens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the checkpoint folder and reads it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = work_folder(df.sparkSession, name)
    df.write.mode(NEW_ONLY).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run() -> str:
    """A fresh run name; names sort in time order."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"run={stamp}-{uuid.uuid4().hex[:8]}"


def new_run_folder(base: str) -> str:
    """A fresh ``run=<stamp>`` folder under ``base``."""
    return f"{base.rstrip('/')}/{new_run()}"


def mark_finished(spark: SparkSession, base: str, run: str) -> None:
    """Lets ``latest_run`` find the run; called when everything it writes is there."""
    marker = spark.createDataFrame([(run,)], "run string")
    marker.coalesce(1).write.mode(NEW_ONLY).json(f"{base.rstrip('/')}/{_FINISHED}/{run}")


def latest_run(spark: SparkSession, base: str) -> str:
    """Name of the newest finished run under ``base``."""
    marks = spark.read.schema("run string").json(f"{base.rstrip('/')}/{_FINISHED}/*")
    return marks.agg(F.max("run")).first()[0]
