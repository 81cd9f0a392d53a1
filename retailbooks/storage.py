"""Where jobs keep tables they write and state they resume from.

Jobs write under the shared folder named by the session setting
``spark.checkpoint.dir`` (the same folder `DataFrame.checkpoint` uses), so
every executor sees them and a job restarted on another machine resumes.
The library never chooses a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def work_dir(spark: SparkSession) -> str:
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and state")
    return path.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), "retailbooks", *parts])


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been stored yet. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def source_key(tables_dir: str) -> str:
    """Short stable name for a source folder, so state kept for different sources never mixes."""
    norm = tables_dir.rstrip("/")
    base = norm.rsplit("/", 1)[-1] or "root"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, written once to the shared folder for several readers; removed when the block ends."""
    spark = df.sparkSession
    path = job_path(spark, "staged", uuid.uuid4().hex)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
