"""Persistence for models and settings that span multiple files."""

from abc import ABC, abstractmethod
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playweave.session import run_concurrently
from playweave.sources.tables import VersionedFolder


class Persistable(ABC):
    """Base class for objects saved atomically: an interrupted save keeps the previous version."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> None:
        """Write this object's files into a new folder."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load an instance from the files produced by :meth:`write`."""

    def save(self, spark: SparkSession, path: str) -> Self:
        """Commit a new version at ``path`` and return the reloaded instance."""
        with VersionedFolder(spark, path).commit() as folder:
            self.write(spark, folder)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.read(spark, VersionedFolder(spark, path).current())


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Write the tables concurrently as Parquet, each to a subfolder named after it."""
    writes = [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
