"""Parquet tables with atomic commits, for jobs that must recover from interruptions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from wardline.errors import StorageError
from wardline.functions.frames import union_all
from wardline.functions.joins import bloom_filter_capacity, build_bloom_filter
from wardline.functions.sizing import (
    PARQUET_COMPRESSION,
    fits_broadcast,
    partitions_for_growth,
)
from wardline.storage import files
from wardline.storage.scratch import materialized

SNAPSHOT = "snapshot"
APPEND = "append"
BUNDLE = "bundle"
UPSERT = "upsert"


@dataclass(frozen=True)
class Commit:
    """A completed write, with its metadata encoded in the name of an empty marker file."""

    number: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def from_marker(cls, filename: str) -> Commit:
        """Parse a commit from its marker filename."""
        number, kind, attempt, label = filename.split(".", 3)
        return cls(int(number), kind, attempt, unquote(label))

    @property
    def marker(self) -> str:
        """The marker filename. Filenames sort in commit order."""
        return f"{self.number:010d}.{self.kind}.{self.attempt}.{quote(self.label, safe='')}"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as immutable directories of Parquet files.

    Writes are atomic: each one populates a new directory and then creates a commit marker.
    A write's label, such as a load name, is an idempotency key: already applied labels are
    skipped. Upserts are merge-on-read: only changed rows are written, and reads select the latest
    rows for each key. After `compact_after` upserts, the table is compacted into a snapshot. At
    the same threshold, appends are compacted into a bundle without rewriting older rows, and
    bundles are compacted into a snapshot.

    Keys must be non-null. `partition_by`, if given, is a low-cardinality column determined by the
    key. `fold`, if given, merges appended partial results on read and during compaction.
    `ranged_upserts` declares that upserts are already evenly range-partitioned, avoiding a shuffle.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    compact_after: int = 64
    fold: Callable[[DataFrame], DataFrame] | None = None
    ranged_upserts: bool = False

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/commits")
        return [Commit.from_marker(name) for name in names if name[0].isdigit()]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        active_commits = self._live()
        base_df = self._united(
            [commit for commit in active_commits if commit.kind != UPSERT]
        )
        upserts = [commit for commit in active_commits if commit.kind == UPSERT]
        if not upserts:
            return base_df
        versions_df = self._scan(upserts)
        candidates_df, unaffected_df = self._split(base_df, versions_df)
        unmatched_df = candidates_df.join(
            self._keys_of(versions_df), [*self.key], "left_anti"
        )
        return union_all(
            [unaffected_df, unmatched_df, self._newest(versions_df, upserts)]
        )

    def rows_for(self, changes_df: DataFrame) -> DataFrame:
        """Return current rows matching the keys in `changes_df`, scanning only their partitions."""
        active_commits = self._live()
        versions_df, _ = self._split(self._scan(active_commits), changes_df)
        keys_df = self._keys_of(changes_df)
        return self._newest(
            versions_df.join(keys_df, [*self.key], "left_semi"), active_commits
        )

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table, unless the latest commit has the same label."""
        commits = self.commits()
        if not commits or commits[-1].label != label:
            self._commit(df, SNAPSHOT, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to the table. The write is idempotent only if a label is given."""
        if label is not None and self.has_applied(label):
            return
        self._commit(df, APPEND, label or "unlabelled")
        active_commits = self._live()
        appends = list(
            takewhile(lambda commit: commit.kind == APPEND, reversed(active_commits))
        )
        if len(appends) < self.compact_after:
            return
        if (
            sum(commit.kind == BUNDLE for commit in active_commits) + 1
            >= self.compact_after
        ):
            self.compact()
        else:
            self._commit(self._united(appends), BUNDLE, appends[0].label)

    def upsert(
        self,
        df: DataFrame,
        label: str,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert rows, replacing all existing rows with matching keys.

        `before_commit` is called with the written rows before they become visible to readers. If
        it raises, the table is left unchanged.
        """
        if self.has_applied(label):
            return
        self._commit(df, UPSERT, label, before_commit)
        if sum(commit.kind == UPSERT for commit in self._live()) >= self.compact_after:
            self.compact()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Apply `merge_fn` to the changes and existing rows with matching keys, then upsert."""
        if self.has_applied(label):
            return
        if not self.exists():
            self.upsert(changes_df, label)
            return
        with materialized(changes_df) as staged_df:
            self.upsert(
                merge_fn(self.rows_for(staged_df).unionByName(staged_df)), label
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot that can be read without a join."""
        self._commit(self.read(), SNAPSHOT, self.commits()[-1].label)

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded commits, for the site's retention job to delete."""
        active_commits = set(self._live())
        return [
            self._folder(commit)
            for commit in self.commits()
            if commit not in active_commits
        ]

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        commit_no = len(self.commits())
        writer = df.write
        if self.partition_by:
            # Rebalancing evens out file sizes by splitting skewed partitions across tasks.
            is_range_partitioned = self.ranged_upserts and kind == UPSERT
            balanced_df = (
                df if is_range_partitioned else df.hint("rebalance", self.partition_by)
            )
            writer = balanced_df.write.partitionBy(self.partition_by)
        with files.attempt_folder(
            self.spark, f"{self.path}/data/commit_no={commit_no}"
        ) as path:
            writer.parquet(path)
            files.write_text(self.spark, f"{path}/_schema.json", df.schema.json())
            if before_commit:
                before_commit(self.spark.read.schema(df.schema).parquet(path))
            if len(self.commits()) != commit_no:
                raise StorageError(
                    f"another job has written to {self.path} in the meantime"
                )
        commit = Commit(
            commit_no, kind if commit_no else SNAPSHOT, path.rpartition("=")[2], label
        )
        files.write_text(self.spark, f"{self.path}/commits/{commit.marker}")

    def _live(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise StorageError(f"nothing has been stored in {self.path} yet")
        active_commits: list[Commit] = []
        for commit in commits:
            if commit.kind == SNAPSHOT:
                active_commits.clear()
            while commit.kind == BUNDLE and active_commits[-1].kind == APPEND:
                active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def _united(self, commits: list[Commit]) -> DataFrame:
        df = self._scan(commits).drop("commit_no")
        return self.fold(df) if self.fold and len(commits) > 1 else df

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/data/commit_no={commit.number}/attempt={commit.attempt}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Read all rows written by the given commits, with a `commit_no` column."""
        schema_json = files.read_text(
            self.spark, f"{self._folder(commits[0])}/_schema.json"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.schema(
            schema.add("commit_no", "long").add("attempt", "string")
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *map(self._folder, commits)
        )
        return df.select(schema.fieldNames()).drop("attempt")

    def _split(
        self, df: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into possible key matches for `changes_df` and rows that need no join.

        Late-arriving changes affect nearly every partition but only a few rows in each. For large
        tables, a Bloom filter is therefore applied to as many partitions as its capacity allows,
        starting with those that have the fewest changes.
        """
        if not self.partition_by:
            return df, df.limit(0)
        key_cols = [*self.key]
        in_partitions = col(self.partition_by).isin
        counts = dict(changes_df.groupBy(self.partition_by).count().collect())
        partitions = sorted(counts, key=counts.get)
        capacity = (
            0 if fits_broadcast(df) else bloom_filter_capacity(df, changes_df, key_cols)
        )
        n_filtered = sum(
            total <= capacity for total in accumulate(map(counts.get, partitions))
        )
        affected_df = df.where(in_partitions(partitions))
        unaffected_df = df.where(~in_partitions(partitions))
        if not n_filtered:
            return affected_df, unaffected_df
        in_filtered_partition = in_partitions(partitions[:n_filtered])
        bloom_df, may_match = build_bloom_filter(
            changes_df.where(in_filtered_partition), key_cols
        )
        # Use a left join: Spark would reorder the caller's join ahead of a semi or inner join.
        joined_df = affected_df.join(bloom_df, may_match, "left")
        is_candidate = isnotnull(bloom_df[0]) | ~in_filtered_partition.eqNullSafe(True)
        unmatched_df = joined_df.where(~is_candidate)[df.columns]
        return joined_df.where(is_candidate)[df.columns], unaffected_df.unionByName(
            unmatched_df
        )

    def _keys_of(self, changes_df: DataFrame) -> DataFrame:
        """Select the join keys, repartitioning large key sets to limit the sort size per task."""
        keys_df = changes_df.select(*self.key)
        if fits_broadcast(keys_df):
            return keys_df
        return keys_df.repartition(
            partitions_for_growth(keys_df, PARQUET_COMPRESSION), *self.key
        )

    def _newest(self, df: DataFrame, commits: list[Commit]) -> DataFrame:
        if any(commit.kind == UPSERT for commit in commits[1:]):
            latest_commit_no = F.max("commit_no").over(Window.partitionBy(*self.key))
            df = df.withColumn("newest", latest_commit_no).where("commit_no = newest")
        return df.drop("commit_no", "newest")
