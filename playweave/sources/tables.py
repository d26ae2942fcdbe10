"""Versioned output folders with atomic commits, so that readers never see a partial write.

Each write goes to a new ``commit=N`` subfolder and becomes visible only once its empty marker file
exists in ``_commits``. An interrupted write leaves no marker and is ignored. Nothing is overwritten
or deleted. Each folder supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from playweave.session import TABLE_BUCKETS
from playweave.sources import files

MARKERS = "_commits"
SCHEMA_FILE = "_schema.json"
COMMITS_PER_MERGE = 16
MERGED = "merged-"
BUCKET = "bucket"
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write, which supersedes earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    label: str
    folder: str

    @property
    def merges(self) -> int:
        """The compaction level: how many times this commit's rows have been rewritten."""
        return (
            int(self.label.removeprefix(MERGED)) if self.label.startswith(MERGED) else 0
        )


class VersionedFolder:
    """A folder whose commits can hold arbitrary files, such as the tables that make up a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @contextmanager
    def commit(self, label: str = "", since: int | None = 0) -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without error.

        By default the commit supersedes all earlier ones; with ``since=None`` it supersedes none.
        """
        names = files.list_names(self.spark, self.path)
        used_numbers = [
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        ]
        number = max(used_numbers, default=0) + 1
        yield self._folder(number)
        marker = f"{number}_{number if since is None else since}_{label}"
        files.write_text(self.spark, f"{self.path}/{MARKERS}/{marker}", "")

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/{MARKERS}")
        markers = (name.split("_", 2) for name in names if name[0].isdigit())
        return sorted(
            Commit(int(number), int(since), label, self._folder(int(number)))
            for number, since, label in markers
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Raise ``FileNotFoundError`` if none exist."""
        live: list[Commit] = []
        for commit in self.commits():
            while live and live[-1].number >= commit.since:
                live.pop()
            live.append(commit)
        if not live:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return live

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    def current(self) -> str:
        """Return the folder of the latest commit."""
        return self.live_commits()[-1].folder

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number}"


class Table(VersionedFolder):
    """A versioned table that supports full overwrites and appends.

    Files are sorted by ``order_by``, so that lookups on those columns skip most of each file.
    With ``bucket_by`` they are also partitioned by a hash of that column, which lets
    :meth:`read_near` prune buckets. The bucket count comes from the session configuration when the
    table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order_by: Sequence[str] = (),
        file_format: str = "parquet",
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.bucket_by = bucket_by
        self.order_by = list(order_by)
        self.file_format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._scan([self._write(df, since=0)]).drop("commit")

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. An already committed label is skipped, which makes retries idempotent."""
        if not (label and self.has(label)):
            self._write(df, since=None, label=label)

    def read(self) -> DataFrame:
        return self._current(self.live_commits())

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read only the buckets that the ``bucket_by`` values in ``lookup_df`` hash to."""
        return self._current(self.live_commits(), lookup_df)

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        commits = [commit for commit in self.commits() if commit.label == label]
        if not commits:
            raise FileNotFoundError(f"{self.path} has no commit labelled {label}")
        return self._current(commits)

    def compact(self) -> None:
        """Run tiered compaction, merging recent commits once enough accumulate at a level.

        Each row is rewritten a logarithmic number of times, and the base commit is never rewritten.
        A merge writes only the buckets present in the commits being merged.
        """
        for level in count(1):
            delta_commits = self.live_commits()[1:][-COMMITS_PER_MERGE:]
            if (
                len(delta_commits) < COMMITS_PER_MERGE
                or delta_commits[0].merges >= level
            ):
                return
            self._write(
                self._current(delta_commits),
                delta_commits[0].number,
                f"{MERGED}{level}",
            )

    def _write(self, df: DataFrame, since: int | None, label: str = "") -> str:
        partition_cols = []
        if self.bucket_by:
            num_buckets = TABLE_BUCKETS.of(self.spark)
            partition_cols = [BUCKET]
            if since != 0 and self.exists():
                num_buckets = self._schema(self.current())[BUCKET].metadata["buckets"]
            bucket = _bucket(col(self.bucket_by), num_buckets)
            df = df.select("*", bucket.alias(BUCKET, metadata={"buckets": num_buckets}))
            df = df.hint("rebalance", BUCKET)
        sort_cols = partition_cols + self.order_by
        sorted_df = df.sortWithinPartitions(sort_cols) if sort_cols else df
        with self.commit(label, since) as folder:
            sorted_df.write.save(
                folder, self.file_format, partitionBy=partition_cols, **self._options
            )
            files.write_json(
                self.spark, f"{folder}/{SCHEMA_FILE}", df.schema.jsonValue()
            )
        return folder

    def _current(
        self, commits: list[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        return self._all_rows(commits, near).drop("commit")

    def _all_rows(
        self, commits: list[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        return self._scan([commit.folder for commit in commits], near)

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(
            files.read_json(self.spark, f"{folder}/{SCHEMA_FILE}")
        )

    def _scan(self, folders: list[str], near: DataFrame | None = None) -> DataFrame:
        schema = self._schema(folders[-1]).add("commit", "integer")
        df = self.spark.read.load(
            folders, self.file_format, schema, basePath=self.path, **self._options
        )
        # Partition discovery adds a column per extra folder level, e.g. a clustered table's cells.
        df = df.drop(*(name for name in df.columns if name not in schema.names))
        num_buckets = BUCKET in schema.names and schema[BUCKET].metadata.get("buckets")
        if not num_buckets:
            return df
        if near is not None and self.bucket_by:
            key = col(self.bucket_by).cast(schema[self.bucket_by].dataType)
            matching_buckets = (
                near.select(_bucket(key, num_buckets)).distinct().collect()
            )
            df = df.filter(col(BUCKET).isin([bucket for (bucket,) in matching_buckets]))
        return df.drop(BUCKET)


class KeyedTable(Table):
    """A merge-on-read table in which an upsert replaces all rows of the keys it contains.

    An upsert writes only the changed rows. Reads select the latest version of each key, ordered by
    the ``newest`` columns and then by commit number. Key filters are pushed down to the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, order_by=keys, bucket_by=bucket_by)
        self.keys = list(keys)
        self.newest = list(newest)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        self.append(df, label)
        self.compact()

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``lookup_df``."""
        keys_df = lookup_df.select(self.keys).distinct()
        df = self._all_rows(self.live_commits(), near=lookup_df)
        return self._latest(df.join(keys_df, self.keys, "left_semi"))

    def _current(
        self, commits: list[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        if len(commits) == 1:
            return super()._current(commits, near)
        if self.newest or near is not None:
            return self._latest(self._all_rows(commits, near))
        # The base commit is usually by far the largest, and an anti join can avoid shuffling it.
        base_df = super()._current(commits[:1])
        delta_df = self._all_rows(commits[1:])
        unchanged_df = base_df.join(delta_df, self.keys, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(self._latest(delta_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_first = [desc(name) for name in (*self.newest, "commit")]
        version_rank = rank().over(Window.partitionBy(self.keys).orderBy(latest_first))
        return (
            df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "commit")
        )


class AggregateTable(Table):
    """A table of per-key aggregates, maintained by appending partial aggregates.

    Writes do not read existing rows; the partial aggregates are merged on read and on compaction.
    ``totals`` maps each non-key column to ``sum``, ``min`` or ``max``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, order_by=keys, bucket_by=bucket_by)
        self._merges = [agg_func(name).alias(name) for name, agg_func in totals.items()]

    def add(self, df: DataFrame, label: str = "") -> None:
        self.append(self._merged(df), label)
        self.compact()

    def _current(
        self, commits: list[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        df = super()._current(commits, near)
        return df if len(commits) == 1 else self._merged(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.order_by).agg(*self._merges)


def _bucket(key: Column, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int")
