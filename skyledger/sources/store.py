"""Versioned output directories with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a directory deletes the old table before the new one
exists. Each run therefore writes to its own directory and then commits a small manifest that references it:

    <output>/00000002-<run>/<table>/part-*.parquet
    <output>/_versions/00000002.json

Readers use the latest manifest. An interrupted run commits no manifest, leaving the previous tables
intact. This module never deletes files and assumes a single writer per output directory.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.frames import empty_frame
from skyledger.plans.scratch import new_output_folder
from skyledger.schema import TABLES, get_schema_ddl

RowFilter = Callable[[DataFrame], DataFrame]

# Tiered compaction: once a level has this many deltas, the next one is compacted with them into a single delta one
# level up. This keeps the directory count low and rewrites each row only a logarithmic number of times.
MAX_ADDITIONS = 15

# A page is the smallest unit Parquet can skip, so sorted tables use small pages.
_SORTED_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class SourceSnapshot(NamedTuple):
    """The location and version of a job's source database. An unversioned directory of tables has version 0."""

    location: str
    version: int


@dataclass(frozen=True)
class _ManifestEntry:
    """Paths of a table's full snapshot (`whole`) and later deltas (`additions`), which are upserts if `key` is set.

    A table with `extends_base` has no snapshot of its own and starts from the same table in the base database.
    """

    ddl: str
    whole: Sequence[str] = ()
    additions: Sequence[str] = ()
    key: Sequence[str] = ()
    levels: Sequence[int] = ()
    sorted_by: str | None = None
    extends_base: bool = False


class Store:
    """A published `version` of an output directory, the latest by default. Uses a new directory without `root`."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_folder(spark)
        version_glob = "*" if version is None else f"{version:08d}"
        manifest_path = (
            filesystem.last_glob_match(
                spark, f"{self.root}/_versions/{version_glob}.json"
            )
            if root
            else None
        )
        if version and not manifest_path:
            raise FileNotFoundError(f"{self.root} has no version {version}.")
        manifest = (
            json.loads(filesystem.read_text(spark, manifest_path))
            if manifest_path
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.listings = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.listings

    def folder(self, name: str) -> str:
        """Return a table's directory for external readers. The table must be a full snapshot with no deltas."""
        entry = self.listings[name]
        if entry.additions or not entry.whole:
            raise ValueError(
                f"No single folder holds all of {name}. Use read(), and write a copy if you need one."
            )
        return f"{self.root}/{entry.whole[0]}"

    def read(self, name: str, narrow: RowFilter = lambda df: df) -> DataFrame:
        """Return a table's current rows. `narrow` filters by key before deltas are merged, to avoid a shuffle."""
        entry = self.listings[name]
        if not entry.ddl:
            raise ValueError(f"{self.folder(name)} is not a Parquet table.")
        snapshot_df = narrow(
            self._base_table(name)
            if entry.extends_base
            else self._scan(entry.ddl, entry.whole)
        )
        if not entry.additions:
            return snapshot_df
        changes_df = self.additions(name, narrow=narrow)
        if not entry.key:
            return snapshot_df.unionByName(changes_df)
        unchanged_df = snapshot_df.join(changes_df, list(entry.key), "left_anti")
        return unchanged_df.unionByName(
            changes_df.where("NOT _deleted").drop("_deleted", "_version")
        ).selectExpr(*snapshot_df.columns)

    def database_table(self, name: str) -> DataFrame:
        """Read a table or feed with its declared schema, falling back to the base database, then to plain Parquet."""
        if name in self:
            return self.read(name).select(TABLES[name].columns)
        if "base" in self.notes:
            return self._base_table(name)
        return self.spark.read.schema(get_schema_ddl(name)).parquet(
            f"{self.root}/{name}.parquet"
        )

    def additions(
        self, name: str, start_index: int = 0, narrow: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read a table's deltas from `start_index` onward. For keyed tables, return the latest change per key."""
        entry = self.listings[name]
        folders = entry.additions[start_index:]
        if not entry.key:
            return narrow(self._scan(entry.ddl, folders))
        changes_df = narrow(
            self._scan(f"{entry.ddl}, _deleted boolean, _version bigint", folders)
        )
        return (
            changes_df
            if len(folders) == 1
            else _get_latest_per_key(changes_df, entry.key)
        )

    @contextmanager
    def new_version(
        self, *, keep: bool = False, base: SourceSnapshot | None = None
    ) -> Iterator["Version"]:
        """Stage writes, run them concurrently on exit, and commit them as a new version.

        With `keep`, existing tables and notes carry over. `base` is the database that supplies tables missing
        from this store. It is pinned to the version that was read, so later commits to it have no effect.
        """
        version = (
            Version(self, dict(self.listings), dict(self.notes))
            if keep
            else Version(self, {}, {})
        )
        if base:
            version.notes["base"] = filesystem.qualify_path(self.spark, base.location)
            version.notes["base_version"] = base.version
            if version.notes["base"] == filesystem.qualify_path(self.spark, self.root):
                raise ValueError("A job's output must differ from its source.")
        yield version
        version.flush()
        tables = {name: asdict(entry) for name, entry in version.listings.items()}
        manifest_json = json.dumps(
            {"version": version.number, "notes": version.notes, "tables": tables},
            indent=1,
        )
        filesystem.create_text_atomically(
            self.spark,
            f"{self.root}/_versions/{version.number:08d}.json",
            manifest_json,
        )
        self.version, self.notes, self.listings = (
            version.number,
            version.notes,
            version.listings,
        )

    def publish(
        self,
        *,
        base: SourceSnapshot | None = None,
        added: Mapping[str, DataFrame] | None = None,
        **tables: DataFrame,
    ) -> "Store":
        """Replace the store's contents with `tables`, plus the base tables extended with the rows in `added`."""
        with self.new_version(base=base) as version:
            for name, df in tables.items():
                version.write(name, df)
            for name, df in (added or {}).items():
                version.extend_base(name, df)
        return self

    def _base_table(self, name: str) -> DataFrame:
        return Store(
            self.spark, self.notes["base"], self.notes.get("base_version")
        ).database_table(name)

    def _scan(self, ddl: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, ddl)
        return self.spark.read.schema(ddl).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


class Version:
    """The staged writes and small JSON metadata (`notes`) for the next version of a `Store`."""

    def __init__(
        self, store: Store, entries: dict[str, _ManifestEntry], notes: dict[str, Any]
    ):
        self.store = store
        self.number = store.version + 1
        self.listings = entries
        self.notes = notes
        self.writes: list[Callable[[], None]] = []
        self._folder = f"{self.number:08d}-{uuid4().hex[:8]}"

    def flush(self) -> Store:
        """Run the pending writes without committing, and return a view of the store that includes them."""
        pending_writes, self.writes = self.writes, []
        run_concurrently(self.store.spark, pending_writes)
        staged_store = copy(self.store)
        staged_store.listings = dict(self.listings)
        return staged_store

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write a full snapshot of a table as Parquet."""
        folder = self._schedule(
            name, lambda path: df.write.parquet(path, partitionBy=partition_by)
        )
        self.listings[name] = _ManifestEntry(_get_columns_ddl(df), [folder])

    def write_sorted(self, name: str, df: DataFrame, column: str) -> None:
        """Write a full snapshot sorted by `column` to enable data skipping. Later deltas use the same sort order."""
        folder = self._schedule(
            name, _sorted_writer(_repartition_by_range(df, column), column)
        )
        self.listings[name] = _ManifestEntry(
            _get_columns_ddl(df), [folder], sorted_by=column
        )

    def write_files(self, name: str, writer: Callable[[str], None]) -> None:
        """Write files in a custom format by calling `writer` with the output directory."""
        self.listings[name] = _ManifestEntry("", [self._schedule(name, writer)])

    def declare(self, name: str, ddl: str, sorted_by: str | None = None) -> None:
        """Create an empty table."""
        self.listings[name] = _ManifestEntry(ddl, sorted_by=sorted_by)

    def extend_base(self, name: str, df: DataFrame) -> None:
        """Publish a base table with rows appended. Only the new rows are written."""
        self.listings[name] = _ManifestEntry(TABLES[name].ddl, extends_base=True)
        self.append(name, df.to(StructType.fromDDL(TABLES[name].ddl)))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._add(name, df, ())

    def merge(
        self, name: str, df: DataFrame, key: Sequence[str], deleted: str | None = None
    ) -> None:
        """Upsert rows by `key`. Rows where the boolean column named by `deleted` is true delete their key."""
        columns = [column for column in df.columns if column != deleted]
        changes_df = df.selectExpr(
            *columns, f"{deleted or 'false'} AS _deleted", f"{self.number}L AS _version"
        )
        self._add(name, changes_df, key)

    def _add(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        entry = self.listings[name]
        n_retained, level = len(entry.additions), 0
        levels = list(entry.levels) or [0] * n_retained
        while levels[:n_retained].count(level) >= MAX_ADDITIONS:
            n_retained, level = levels.index(level), level + 1
        if level:
            df = df.unionByName(self.store.additions(name, n_retained))
            df = _repartition_by_range(
                _get_latest_per_key(df, key) if key else df, entry.sorted_by
            )
        folder = self._schedule(name, _sorted_writer(df, entry.sorted_by))
        delta_folders = [*entry.additions[:n_retained], folder]
        levels = [*levels[:n_retained], level]
        self.listings[name] = replace(
            entry, additions=delta_folders, key=key, levels=levels
        )

    def _schedule(self, name: str, writer: Callable[[str], None]) -> str:
        folder = f"{self._folder}/{name}"
        self.writes.append(lambda: writer(f"{self.store.root}/{folder}"))
        return folder


def _get_columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


def _repartition_by_range(df: DataFrame, column: str | None) -> DataFrame:
    """Range-partition by `column`, if given, salting with a row hash to spread hot keys across tasks."""
    return df.repartitionByRange(column, xxhash64(*df.columns)) if column else df


def _sorted_writer(df: DataFrame, column: str | None) -> Callable[[str], None]:
    return (
        df.sortWithinPartitions(column).write.options(**_SORTED_OPTIONS)
        if column
        else df.write
    ).parquet


def _get_latest_per_key(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_row = expr(
        f"max_by(struct({', '.join(changes_df.columns)}), _version) AS last"
    )
    return changes_df.groupBy(*key).agg(latest_row).select("last.*")
