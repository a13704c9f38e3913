"""Output tables with atomic commits on plain Parquet.

Every write goes to a new directory under ``<root>/<table>/`` and becomes visible only once its commit
record appears in ``<root>/<table>/_receipts/``. An interrupted job therefore leaves the previous version
readable, a job can read the table it is replacing, and no file is ever overwritten or deleted.

A write can carry a label, such as a load ID, that acts as an idempotency key. Jobs look it up to skip
committed work, which makes restarts and replays safe. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstally.errors import Refused
from crosstally.functions.text import exact_column
from crosstally.plans.names import validate_identifier
from crosstally.sources.files import Folder
from crosstally.sources.scratch import new_scratch_path, write_and_count

# Each upsert adds a join at read time, so the table is fully rewritten after this many.
MAX_UPSERTS = 8
# Compact this many consecutive appends of the same level into one, so that readers open few directories.
MERGED_APPENDS = 16


@dataclass(frozen=True)
class _CommitRecord:
    """Metadata for a committed write: an overwrite (``replaces``), an upsert on ``keys``, or an append.

    A compaction supersedes the previous ``covers`` commits; its rows have been compacted ``level`` times.
    """

    folder: str
    label: str
    rows: int
    schema: dict
    replaces: bool
    keys: list[str]
    level: int = 0
    covers: int = 0


def _hash_label(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:32]


def _commit_log_dir(table: str) -> str:
    return f"{validate_identifier(table, 'table')}/_receipts"


class Warehouse:
    """A directory of tables that jobs write and read back."""

    def __init__(self, spark: SparkSession, root: str, job_label: str = ""):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._attempt_of = job_label

    def attempting(self, label: str) -> Warehouse:
        """Return a view of this warehouse for a retryable job, where ``publish`` is idempotent for ``label``."""
        return Warehouse(self.spark, self._folder.root, label)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def path(self, table: str, *parts: str) -> str:
        """Return the table's directory, or a path within it."""
        return self._folder.path(validate_identifier(table, "table"), *parts)

    def exists(self, table: str) -> bool:
        """Return whether the table has any commits."""
        return self._folder.count(_commit_log_dir(table)) > 0

    def has(self, table: str, label: str) -> bool:
        """Return whether the table has a commit with this label."""
        return self._labelled(table, label) is not None

    def rows_written(self, table: str, label: str) -> int | None:
        """Return the row count of the commit with this label, even if superseded, or None if there is none."""
        commit = self._labelled(table, label)
        return commit and commit.rows

    def latest_folder(self, table: str) -> str:
        """Return the data directory of the table's latest commit."""
        return self.path(table, self._in_force(table)[-1].folder)

    def read(self, table: str) -> DataFrame:
        """Read the last published version of the table with all later appends and upserts applied."""
        commits = self._in_force(validate_identifier(table, "table", "unknown_table"))
        if not commits:
            raise Refused(
                "unknown_table", f"There is no table {table!r} in {self._folder.root}."
            )
        result_df = None
        # Consecutive commits without keys share one scan; each upsert is applied separately.
        for _, group in groupby(
            commits, key=lambda commit: commit.folder if commit.keys else None
        ):
            group_commits = list(group)
            changes_df = self._scan(table, group_commits)
            if result_df is not None and group_commits[0].keys:
                result_df = result_df.join(
                    changes_df, group_commits[0].keys, "anti"
                ).select(*map(exact_column, changes_df.columns))
            result_df = changes_df if result_df is None else result_df.union(changes_df)
        return result_df

    def read_labelled(self, table: str, label: str) -> DataFrame:
        """Read only the rows written by the commit with this label."""
        commit = self._labelled(table, label)
        if commit is None:
            raise Refused(
                "unknown_table", f"Nothing was written to {table} as {label!r}."
            )
        return self._scan(table, [commit])

    def publish(
        self,
        table: str,
        df: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        if self._attempt_of:
            return self.publish_once(table, self._attempt_of, lambda: df, partition_by)
        return self._write(
            table, df, label, replaces=True, partition_by=partition_by
        ).rows

    def publish_once(
        self,
        table: str,
        label: str,
        build_df: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> int:
        """Publish the result of ``build_df``, unless the table's only active commit has this label.

        The write is repeated if the table has since been overwritten or modified.
        """
        active_commits = self._in_force(table)
        if [commit.label for commit in active_commits] == [label]:
            return active_commits[0].rows
        return self._write(
            table, build_df(), label, replaces=True, partition_by=partition_by
        ).rows

    def append(self, table: str, df: DataFrame, label: str = "") -> int:
        """Append to an unpartitioned table and return the number of rows appended. Idempotent if given a label."""
        if existing_commit := label and self._labelled(table, label):
            return existing_commit.rows
        self._merge_appends(table)
        return self._write(table, df, label).rows

    def upsert_once(
        self,
        table: str,
        label: str,
        keys: Sequence[str],
        build_changes: Callable[[DataFrame | None], DataFrame],
    ) -> int:
        """Upsert rows by their non-null ``keys``, once per label, and return the number of rows upserted.

        ``build_changes`` receives the current table, or None if it does not exist yet, and returns the
        new and updated rows. Only those rows are written.
        """
        if existing_commit := self._labelled(table, label):
            return existing_commit.rows
        n_commits = len(self._in_force(table))
        if n_commits > MAX_UPSERTS:
            self.publish(table, self.read(table))
        return self._write(
            table,
            build_changes(self.read(table) if n_commits else None),
            label,
            keys=keys,
        ).rows

    def _merge_appends(self, table: str) -> None:
        while (
            len(recent_commits := self._in_force(table)[-MERGED_APPENDS:])
            == MERGED_APPENDS
        ):
            if any(
                commit.replaces
                or commit.keys
                or commit.level != recent_commits[0].level
                for commit in recent_commits
            ):
                return
            n_superseded = sum(1 + commit.covers for commit in recent_commits)
            self._write(
                table,
                self._scan(table, recent_commits),
                "",
                level=recent_commits[0].level + 1,
                covers=n_superseded,
            )

    def _write(
        self,
        table: str,
        df: DataFrame,
        label: str,
        replaces: bool = False,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        level: int = 0,
        covers: int = 0,
    ) -> _CommitRecord:
        version = f"{self._folder.count(_commit_log_dir(table)) + 1:09d}"
        data_dir = f"{version}-{uuid.uuid4().hex[:12]}"
        row_count = write_and_count(
            df, self.path(table, data_dir), partition_by=partition_by
        )
        commit = _CommitRecord(
            data_dir,
            label,
            row_count,
            df.schema.jsonValue(),
            replaces,
            list(keys),
            level,
            covers,
        )
        self._folder.write_text(
            f"{_commit_log_dir(table)}/{version}-{_hash_label(label)}.json",
            json.dumps(asdict(commit)),
        )
        return commit

    def _scan(self, table: str, commits: Sequence[_CommitRecord]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commits[-1].schema))
        return reader.parquet(*[self.path(table, commit.folder) for commit in commits])

    def _labelled(self, table: str, label: str) -> _CommitRecord | None:
        filenames = self._folder.names(
            _commit_log_dir(table), f"*-{_hash_label(label)}.json"
        )
        return self._receipt(table, filenames[-1]) if filenames else None

    def _in_force(self, table: str) -> list[_CommitRecord]:
        """Return the active commits: the latest overwrite and all later commits not superseded by compaction."""
        filenames = self._folder.names(_commit_log_dir(table), "*.json")
        commits = []
        index = len(filenames) - 1
        while index >= 0 and not (commits and commits[-1].replaces):
            commits.append(self._receipt(table, filenames[index]))
            index -= 1 + commits[-1].covers
        return commits[::-1]

    def _receipt(self, table: str, filename: str) -> _CommitRecord:
        return _CommitRecord(
            **json.loads(self._folder.read_text(f"{_commit_log_dir(table)}/{filename}"))
        )
