"""File-based output tables.

A table is a directory of numbered parts. Each write goes to a new subdirectory and is committed only
once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so a failed
write leaves the table unchanged, even on object stores, and retrying the last write is a no-op.
Concurrent writers are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fillbook.operators.joins import join_skewed, join_null_safe, materialize_lookup
from fillbook.operators.rows import first_per_key, empty_df
from fillbook.runtime import resolve_hadoop_path, matching_paths
from fillbook.sources.landing import JSON_WRITE_OPTIONS

log = logging.getLogger(__name__)

TableFilter = Callable[[DataFrame], DataFrame]

# Layout options for keyed tables where each batch reads only the accounts it contains.
ACCOUNT_CLUSTERING_OPTIONS = {"cluster_by": "account_id", "merge_after": 48}

_PART_NAME_PATTERN = re.compile(r"part=(?P<number>\d+)-(?P<kind>[a-z]+)-[0-9a-f]+$")
# A compacted part's kind is the kind of the parts it replaces, plus this suffix.
_COMPACTED = "compacted"
# Maximum number of accounts in an IN predicate, which lets Parquet skip the files of other accounts.
_MAX_FILTER_ACCOUNTS = 1000

_listing_cache: ContextVar[dict[str, list["Part"]] | None] = ContextVar(
    "listings", default=None
)


class TableOutOfSyncError(RuntimeError):
    """Raised when a table has commits unknown to its writer, e.g. after a checkpoint or state was lost or replaced."""


class Part(NamedTuple):
    """A single write to a table. ``kind`` separates the sequence numbers of different writers."""

    number: int
    kind: str
    path: str


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache each table's directory listing for the duration of the block, such as one micro-batch."""
    token = _listing_cache.set(
        {} if _listing_cache.get() is None else _listing_cache.get()
    )
    try:
        yield
    finally:
        _listing_cache.reset(token)


def build_account_filter(rows: DataFrame) -> TableFilter:
    """Build a filter that restricts a table to the accounts in ``rows``. Best for tables clustered by account."""
    accounts = rows.select("account_id").dropna().distinct()
    account_ids = [
        row.account_id
        for row in accounts.orderBy("account_id").take(_MAX_FILTER_ACCOUNTS + 1)
    ]
    if len(account_ids) <= _MAX_FILTER_ACCOUNTS:
        return lambda df: df.filter(
            f"account_id IN ({', '.join(map(str, account_ids)) or 'NULL'})"
        )
    accounts = materialize_lookup(accounts)
    return lambda df: join_skewed(df, accounts, ["account_id"], "left_semi")


class MultipartTable:
    """Base class that lists, reads and writes the parts of a table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        """``schema`` is required to read a table that has no files yet, or whose files do not store a schema.

        ``compression`` overrides the session's compression codec for writes.
        """
        self.spark = spark
        self.path = path
        self._schema = schema
        self._format = file_format
        self._partition_by = partition_by
        self._compression = {"compression": compression} if compression else {}

    def parts(
        self, kind: str | None = None, at_most: int | None = None
    ) -> Iterator[Part]:
        """Yield the committed parts, newest first. Commit markers are checked lazily."""
        for part in self._attempts():
            if (
                kind in (None, part.kind)
                and (at_most is None or part.number <= at_most)
                and self._is_finished(part)
            ):
                yield part

    def obsolete_parts(self, keep: int = 2) -> list[Part]:
        """Return the parts that reads no longer need, newest first. The caller can safely delete them.

        These are failed writes superseded by a commit, parts that have been compacted, and parts
        older than the ``keep`` latest full snapshots. A stream that retries a micro-batch reads the
        second-latest snapshot, so ``keep`` must be at least 2.
        """
        if keep < 2:
            raise ValueError("keep at least 2 whole parts")
        all_parts = self._attempts()
        committed_parts = set(filter(self._is_finished, all_parts))
        snapshot_numbers = sorted(
            (
                part.number
                for part in committed_parts
                if part.kind in ("version", "full")
            ),
            reverse=True,
        )
        retention_cutoff = (
            snapshot_numbers[keep - 1] if len(snapshot_numbers) >= keep else 0
        )
        latest_by_kind = {part.kind: part.number for part in sorted(committed_parts)}

        def is_obsolete(part: Part) -> bool:
            if part not in committed_parts:
                return part.number <= latest_by_kind.get(part.kind, -1)
            return part.number < retention_cutoff or part.number <= latest_by_kind.get(
                part.kind + _COMPACTED, -1
            )

        return list(filter(is_obsolete, all_parts))

    def next_number(self, kind: str | None = None) -> int:
        """Return the latest committed part number plus one, or 0 for a new table."""
        latest_part = next(self.parts(kind), None)
        return latest_part.number + 1 if latest_part else 0

    def find(self, part_number: int, kind: str | None = None) -> Part | None:
        """Return the committed part with the given number, or None if there is none."""
        part = next(self.parts(kind, part_number), None)
        return part if part and part.number == part_number else None

    def read_parts(self, *parts: Part) -> DataFrame:
        """Read the given parts into one DataFrame."""
        return self._load(parts).drop("part")

    def _done(self, part_number: int, kind: str | None = None) -> Part | None:
        """Return the part if already committed. Only the last write can be retried; skipping an earlier one would lose rows."""
        latest_part = next(self.parts(kind), None)
        if latest_part and latest_part.number > part_number:
            raise TableOutOfSyncError(
                f"cannot write part {part_number} to {self.path}, which has part {latest_part.number} already"
            )
        return (
            latest_part if latest_part and latest_part.number == part_number else None
        )

    def _attempts(self) -> list[Part]:
        """List all parts, including uncommitted ones, newest first."""
        listings = {} if _listing_cache.get() is None else _listing_cache.get()
        if self.path not in listings:
            matches = filter(
                None,
                map(
                    _PART_NAME_PATTERN.search,
                    matching_paths(self.spark, f"{self.path}/part=*"),
                ),
            )
            parts = (
                Part(int(match["number"]), match["kind"], f"{self.path}/{match[0]}")
                for match in matches
            )
            listings[self.path] = sorted(parts, reverse=True)
        return listings[self.path]

    def _is_finished(self, part: Part) -> bool:
        fs, success_marker = resolve_hadoop_path(self.spark, f"{part.path}/_SUCCESS")
        return fs.exists(success_marker)

    def _load(self, parts: Sequence[Part]) -> DataFrame:
        """Load the given parts with a ``part`` column that sorts in write order."""
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return empty_df(self.spark, self._schema)
        return self.spark.read.load(
            [part.path for part in parts],
            self._format,
            self._schema,
            basePath=self.path,
        )

    def _write(self, rows: DataFrame, part_number: int, kind: str) -> Part:
        part = Part(
            part_number,
            kind,
            f"{self.path}/part={part_number:010d}-{kind}-{uuid.uuid4().hex[:12]}",
        )
        options = (
            JSON_WRITE_OPTIONS if self._format == "json" else {}
        ) | self._compression
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        observation = Observation() if log.isEnabledFor(logging.INFO) else None
        if observation:
            rows = rows.observe(observation, F.count("*").alias("rows"))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            part.path,
            self._format,
            partitionBy=list(self._partition_by) or None,
            **options,
        )
        if observation:
            log.info("wrote %d rows to %s", observation.get.get("rows", 0), part.path)
        self._schema = self._schema or rows.schema
        if self.path in (listings := _listing_cache.get() or {}):
            listings[self.path] = sorted({part, *listings[self.path]}, reverse=True)
        return part


class AppendTable(MultipartTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> Part:
        """Append ``rows`` as the given batch, unless that batch is already committed."""
        return self._done(batch_id, "batch") or self._write(rows, batch_id, "batch")

    def append_new(
        self, rows: DataFrame, key: Sequence[str], predicate: Column | None = None
    ) -> Part:
        """Append the rows whose ``key`` is not in the table yet. ``predicate`` limits which existing rows are checked."""
        if parts := self._live_parts():
            existing_df = self.read_parts(*parts).filter(
                F.lit(True) if predicate is None else predicate
            )
            rows = join_null_safe(rows, existing_df.select(*key), key, "left_anti")
        return self._write(rows, self.next_number("new"), "new")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it has not been committed."""
        part = self.find(batch_id, "batch")
        return self.read_parts(part) if part else self.read_parts()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only the parts numbered below ``before``, provided they have not been deleted."""
        return self.read_parts(
            *self._live_parts(None if before is None else before - 1)
        )

    def compact(self) -> None:
        """Compact the parts added since the last compaction into one with well-sized files, making them obsolete.

        The latest part is excluded because a stream may retry that batch.
        """
        live_parts = self._live_parts()
        for kind in ("batch", "new"):
            parts_to_compact = [part for part in live_parts if part.kind == kind][1:]
            if len(parts_to_compact) > 1:
                self._write(
                    self.read_parts(*parts_to_compact).hint("rebalance"),
                    parts_to_compact[0].number,
                    kind + _COMPACTED,
                )

    def _live_parts(self, at_most: int | None = None) -> list[Part]:
        """Return the committed parts that have not been superseded by a compacted part."""
        parts = list(self.parts(at_most=at_most))
        latest_by_kind = {part.kind: part.number for part in reversed(parts)}
        return [
            part
            for part in parts
            if part.number > latest_by_kind.get(part.kind + _COMPACTED, -1)
        ]


class VersionedTable(MultipartTable):
    """A table where each write is a full snapshot. Earlier versions remain readable."""

    def publish(self, rows: DataFrame, version: int | None = None) -> Part:
        """Publish ``rows`` as the next version, or as the given ``version`` unless it already exists."""
        if version is None:
            return self._write(rows, self.next_number(), "version")
        return self._done(version) or self._write(rows, version, "version")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        part = next(self.parts(), None) if version is None else self.find(version)
        if part is None:
            raise FileNotFoundError(f"{self.path} has no such version")
        return self.read_parts(part)


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable(MultipartTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, as a delta part. After ``merge_after`` deltas, the next
    upsert writes a full snapshot, which bounds the number of parts a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        *,
        initial: DataFrame | None = None,
        merge_after: int = 12,
        cluster_by: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """``key`` columns must not be null. ``initial`` is the table's content before the first upsert.

        Full snapshots are clustered by ``cluster_by``, so that filters on that column skip most files.
        """
        super().__init__(spark, path, schema, partition_by=partition_by)
        self._key = list(key)
        self._initial = initial
        self._merge_after = merge_after
        self._cluster_by = cluster_by

    def upsert(self, changes: DataFrame, part_number: int | None = None) -> Part:
        """Upsert ``changes``, which must be unique by key, unless ``part_number`` is already committed."""
        part_number = self.next_number() if part_number is None else part_number
        if committed_part := self._done(part_number):
            return committed_part
        live_parts = self._live_parts(part_number)
        if 0 < len(live_parts) <= self._merge_after:
            return self._write(changes, part_number, "changes")
        if live_parts or self._initial is not None:
            changes = self._overlay(self._assemble(live_parts), changes)
        if self._cluster_by and live_parts:
            changes = changes.repartitionByRange(self._cluster_by, *self._key)
        if self._cluster_by:
            changes = changes.sortWithinPartitions(self._cluster_by)
        return self._write(changes, part_number, "full")

    def read(
        self, before: int | None = None, narrow: TableFilter = _no_filter
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before upsert number ``before``.

        ``narrow`` filters each part before the parts are merged, to avoid shuffling unneeded rows.
        It must either keep or drop all versions of a row.
        """
        return self._assemble(
            self._live_parts(None if before is None else before - 1), narrow
        )

    def _live_parts(self, at_most: int | None) -> list[Part]:
        """Return the latest full snapshot and the deltas written after it, newest first."""
        live_parts = []
        for part in self.parts(at_most=at_most):
            live_parts.append(part)
            if part.kind == "full":
                break
        return live_parts

    def _assemble(
        self, live_parts: list[Part], narrow: TableFilter = _no_filter
    ) -> DataFrame:
        if not live_parts and self._initial is not None:
            return narrow(self._initial)
        if len(live_parts) <= 1:
            return narrow(self.read_parts(*live_parts))
        *delta_parts, snapshot_part = live_parts
        latest_changes = first_per_key(
            narrow(self._load(delta_parts)), self._key, [F.desc("part")]
        ).drop("part")
        return self._overlay(narrow(self.read_parts(snapshot_part)), latest_changes)

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return changes.unionByName(
            rows.join(changes.select(*self._key), self._key, "left_anti")
        )
