"""Reading source tables with their declared schemas.

A `Tables` object maps table names to lazily read DataFrames.  Each table
lives at ``<root>/<name>.parquet`` (a file or a directory of part files).
The object can also be built from already-loaded DataFrames, which is how
tests feed small hand-made tables through the same report code.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.utils import AnalysisException

from .schemas import LOOKUPS, SCHEMAS


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A source file whose columns or types differ from the declared schema."""


def read_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the file's own schema is compared first (names and
    types), so a drifting file fails loudly instead of yielding nulls.
    Reading a naive timestamp column as ``timestamp`` keeps the wall-clock
    value in a UTC session.
    """
    schema = SCHEMAS[name]
    if strict:
        check_file_schema(spark, path, name)
    return spark.read.schema(schema).parquet(path)


def check_file_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise `SchemaMismatch` when the stored schema of any file differs from the declared one."""
    want = [(f.name, _norm(f.dataType.simpleString())) for f in SCHEMAS[name].fields]

    def columns(file: str) -> list[tuple[str, str]]:
        return [(f.name, _norm(f.dataType.simpleString())) for f in spark.read.parquet(file).schema.fields]

    # Only the footers are read, of several files at a time.
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, got in zip(files, pool.map(columns, files)):
            if want != got:
                raise SchemaMismatch(f"{file}: expected columns {want}, found {got}")


def _norm(type_name: str) -> str:
    # A naive timestamp stored by a writer without time zone is the same column.
    return "timestamp" if type_name == "timestamp_ntz" else type_name


class Tables:
    """Name -> DataFrame mapping, read on first use from a folder of parquet tables."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._small: dict[str, bool] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path(name), name)
        return self._frames[name]

    def is_small(self, name: str) -> bool:
        """Whether table ``name`` is within the broadcast row limit (checked once, then remembered).

        The first call checks every code list at hand in one job.
        """
        if name not in self._small:
            from ..operators.joins import rows_within
            names = [n for n in dict.fromkeys([name, *LOOKUPS]) if n not in self._small and self.has(n)]
            self._small.update(rows_within({n: self[n] for n in names}))
        return self._small[name]

    def has(self, name: str) -> bool:
        if name in self._frames:
            return True
        if self.root is None:
            return False
        try:
            self[name]
            return True
        except AnalysisException:
            return False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where some tables are replaced, e.g. by a filtered version."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, self.root, merged)
        out._small = {k: v for k, v in self._small.items() if k not in frames}
        return out


def from_rows(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a table from Python rows with its declared schema (for tests and examples)."""
    return spark.createDataFrame(rows, SCHEMAS[name])
