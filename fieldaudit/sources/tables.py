"""Lazy access to one export folder: ``Tables(spark, root).sessions`` reads ``<root>/sessions.parquet``.

Each table is read once per ``Tables`` object with its declared schema, so Catalyst sees one scan
per table and prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.sources.schemas import SCHEMAS


class Tables:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def replaced(self, **frames: DataFrame) -> "Tables":
        """The same export with some of its tables replaced."""
        t = Tables(self.spark, self.root, self.fmt)
        t._cache = self._cache | frames
        return t

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Wrap DataFrames already in hand (for instance test inputs) as a ``Tables``."""
        t = cls(spark, "")
        t._cache.update(frames)
        return t
