"""Results that later steps read more than once, written to the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Spark's settings while a table is written. Shuffle files are removed at the end of the query. Python tasks get their
#: rows in batches of about so many bytes, since the executor and its Python workers each hold one or two of them.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 21),
}

#: The tables stored so far by each job under way, the innermost last.
_steps: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir; only a session without one gets a temporary folder of its own."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="spark-stages-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table in the shared folder: lost executors don't cost the work before it.

    Once the table is written nothing needs the shuffled rows behind it, so Spark removes them then.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in WRITING}
    for name, value in WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if _steps:
        _steps[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """What `job` returns, stored. The tables that `job` stored on its way are deleted then."""
    _steps.append([])
    try:
        result = stored(job())
        *before, last = _steps[-1]
    finally:
        _steps.pop()
    if _steps:
        _steps[-1].append(last)
    for path in before:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result
