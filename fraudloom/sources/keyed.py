"""Merge-on-read upserts on plain Parquet: each upsert appends a batch, and reads resolve the current row per key.

Any SQL engine can run the equivalent query on the latest ``version=`` directory::

    SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY key ORDER BY batch DESC, withdrawn) = 1
                              AND NOT withdrawn
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import filesystem
from fraudloom.operators.joins import semi_join, semi_join_if_small
from fraudloom.operators.relational import union_by_name
from fraudloom.operators.sieve import bloom_semi_join, bloom_left_join, deduplicate
from fraudloom.operators.skew import get_first_per_key
from fraudloom.scratch import Scratch
from fraudloom.sources.tables import BATCH_COLUMN, BatchTable

TOMBSTONE_COLUMN = "withdrawn"

_DEFINITION_FILE = "_definition.json"
_VERSION_PREFIX = "version="


class MergeResult(NamedTuple):
    """The result of ``KeyedTable.merge``: the rows written and the existing rows they replaced."""

    stored: DataFrame
    replaced: DataFrame


class KeyedTable:
    """A table with one current row per key. Null is treated as a regular key value.

    By default the row from the latest batch wins. With ``latest_by``, the row with the highest values in those columns
    wins regardless of batching, ordering or replays, and ties go to the row written first.

    With ``dated_by``, files are sorted by that column and date filters are pushed down to the scan. To allow this, rows
    are deduplicated per date, so changing a row's date also requires a tombstone for its previous date.
    The same applies to the ``owned_by`` column, such as the user ID.

    An upsert is a single write that becomes visible once complete. Retrying it with the same batch ID is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *key: str,
        latest_by: Sequence[str] = (),
        dated_by: str | None = None,
        owned_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.latest_by = list(latest_by)
        self.dated_by = dated_by
        self.owned_by = owned_by
        self._identity = [*key, *filter(None, [dated_by, owned_by])]
        self._opened: dict[str, BatchTable] = {}
        self._created: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Open the table at ``path`` from its stored definition, or return None if there is no keyed table there."""
        if (
            not filesystem.exists(
                spark, definition_path := filesystem.join(path, _DEFINITION_FILE)
            )
            or not cls(spark, path).exists()
        ):
            return None
        definition = json.loads(filesystem.read_text(spark, definition_path))
        return cls(spark, path, *definition.pop("key"), **definition)

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has a committed batch, optionally considering only batch IDs below ``before``."""
        return bool(self._batches().batches(before))

    def next_number(self) -> int:
        """Return the default batch ID for the next upsert."""
        return max(self._batches().batches(), default=-1) + 1

    def read(
        self, before: int | None = None, owners: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or a snapshot of the table prior to batch ``before``.

        If ``owners`` is given, rows of other owners may be filtered out to avoid shuffling them.
        """
        batch_table = self._batches()
        df = batch_table.read(batch_ids := batch_table.batches(before))
        if len(batch_ids) == 1:
            return df.drop(TOMBSTONE_COLUMN, BATCH_COLUMN)
        return self._current(
            df
            if owners is None
            else semi_join_if_small(df, owners.select(self.owned_by).distinct())
        )

    def read_whole(self, scratch: Scratch, before: int | None = None) -> DataFrame:
        """Like ``read``, but optimized for full-table reads: scan all keys and shuffle only the duplicates."""
        batch_table = self._batches()
        df = batch_table.read(batch_ids := batch_table.batches(before))
        if len(batch_ids) > 1:
            df = deduplicate(
                df, self._identity, self._precedence(), scratch.keep
            ).filter(~F.col(TOMBSTONE_COLUMN))
        return df.drop(TOMBSTONE_COLUMN, BATCH_COLUMN)

    def look_up(
        self,
        keys_df: DataFrame,
        columns: Sequence[str] = (),
        before: int | None = None,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        """Return the key, date, owner and requested ``columns`` of the rows matching ``keys_df``.

        ``keys_df`` should be materialized or cheap to recompute, and may contain a subset of the key columns.
        Only the required columns are scanned, and only matching rows are deduplicated.
        With ``scratch``, key sets too large to broadcast go through a Bloom filter first, which helps if few match.
        """
        output_columns = list(dict.fromkeys([*self._identity, *columns]))
        stored_df, keys_df = self._stored(before), keys_df.select(
            *(name for name in self.key if name in keys_df.columns)
        )
        matched_df = (
            bloom_semi_join(stored_df, keys_df, scratch.keep)
            if scratch
            else semi_join(stored_df, keys_df)
        )
        return self._current(matched_df).select(*output_columns)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Append ``df`` as a batch and return it as read from storage. Duplicate keys require ``latest_by``.

        In tables without ``latest_by``, keys in ``withdrawn`` are deleted unless they also appear in ``df``.
        Only deletes need to read existing data.
        """
        batch_id = self.next_number() if batch_id is None else batch_id
        if self.latest_by:
            if withdrawn is not None:
                raise ValueError(
                    f"the rows of {self.path} are ordered by their values, so none can be withdrawn"
                )
            df = get_first_per_key(
                df, self.key, [F.desc(name) for name in self.latest_by]
            )
        should_delete = withdrawn is not None and self.exists(before=batch_id)
        batch_df = self._append(
            df, self._rows_of(withdrawn, batch_id) if should_delete else None, batch_id
        )
        return batch_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def merge(
        self,
        source_df: DataFrame,
        order_by: Sequence[str],
        scratch: Scratch,
        batch_id: int | None = None,
    ) -> MergeResult:
        """Keep the row with the lowest ``order_by`` values per non-null key, and return the written and replaced rows.

        Existing rows win ties, so the result does not depend on how source rows are batched, ordered or replayed.
        """
        batch_id = self.next_number() if batch_id is None else batch_id
        deduped_df = deduplicate(source_df, self.key, order_by, scratch.keep)
        if not self.exists(before=batch_id):
            written_df = self.upsert(deduped_df, batch_id)
            return MergeResult(written_df, written_df.limit(0))
        deduped_df = scratch.keep(deduped_df)
        existing_df = scratch.keep(
            self.look_up(deduped_df, order_by, batch_id, scratch)
        )
        sort_key = F.struct(*order_by)
        other_sort_key = F.col("_rival")
        joined_df = bloom_left_join(
            deduped_df,
            existing_df.select(*self.key, sort_key.alias("_rival")),
            self.key,
            scratch.keep,
        )
        upserts_df = joined_df.filter(
            other_sort_key.isNull() | (sort_key < other_sort_key)
        ).select(*deduped_df.columns)
        updated_keys_df = joined_df.filter(sort_key < other_sort_key).select(
            *self.key, sort_key.alias("_rival")
        )
        superseded_df = existing_df.join(updated_keys_df, self.key).filter(
            other_sort_key < sort_key
        )
        batch_df = self._append(upserts_df, superseded_df, batch_id)
        written_df = batch_df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        replaced_df = self._rows_of(batch_df.filter(TOMBSTONE_COLUMN), batch_id)
        return MergeResult(
            written_df,
            written_df.limit(0) if replaced_df is None else scratch.keep(replaced_df),
        )

    def rewrite(self) -> None:
        """Compact the table into a new version with large files and no stale rows. Concurrent writes are not allowed.

        The last batch is kept separate so a stream can still replay it. The previous version is deleted only if this
        instance created it. This is a no-op if there have been no upserts since the first write or last compaction.
        """
        source = self._batches()
        *earlier_ids, last_id = source.batches()
        if (
            not earlier_ids
            or len(earlier_ids) == 1
            and filesystem.is_complete(self.spark, source.path)
        ):
            return
        target = self._for_writing(self._version(self._versions()[-1] + 1))
        with Scratch(self.spark) as scratch:
            compacted_df = self.read_whole(scratch, before=last_id).withColumn(
                TOMBSTONE_COLUMN, F.lit(False)
            )
            for batch_id, df in (
                (earlier_ids[-1], compacted_df),
                (last_id, source.read([last_id]).drop(BATCH_COLUMN)),
            ):
                target.append(
                    df.hint("rebalance", *filter(None, [self.dated_by])), batch_id
                )
        filesystem.mark_complete(self.spark, target.path)
        if source.path in self._created:
            fs, hadoop_path = filesystem.resolve(self.spark, source.path)
            fs.delete(hadoop_path, True)

    def superseded(self) -> list[str]:
        """Return the unused directories left by previous versions and interrupted compactions."""
        active_path = self._batches().path
        return [
            version_path
            for version in self._versions()
            if (version_path := self._version(version).path) != active_path
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        return (
            get_first_per_key(df, self._identity, self._precedence())
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN, BATCH_COLUMN)
        )

    def _precedence(self) -> list[Column | str]:
        return (
            [*map(F.desc, self.latest_by), BATCH_COLUMN]
            if self.latest_by
            else [F.desc(BATCH_COLUMN), TOMBSTONE_COLUMN]
        )

    def _stored(self, before: int | None) -> DataFrame:
        batch_table = self._batches()
        return batch_table.read(batch_table.batches(before))

    def _rows_of(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Return the current rows matching ``keys_df``, scanning only its date range, or None if it is empty."""
        keys_df = keys_df.select(*self._identity)
        date_columns = filter(None, [self.dated_by])
        key_count, *date_range = keys_df.agg(
            F.count("*"),
            *(agg_fn(name) for name in date_columns for agg_fn in (F.min, F.max)),
        ).first()
        if not key_count:
            return None
        df = self._stored(before)
        return self._current(
            semi_join(
                (
                    df.filter(F.col(self.dated_by).between(*date_range))
                    if date_range
                    else df
                ),
                keys_df,
                key_count,
            )
        )

    def _append(
        self, df: DataFrame, withdrawn: DataFrame | None, batch_id: int
    ) -> DataFrame:
        batch_table = self._for_writing(self._batches())
        if not batch_table.batches(before=batch_id):
            definition = {
                name: getattr(self, name)
                for name in ("key", "latest_by", "dated_by", "owned_by")
            }
            filesystem.write_text(
                self.spark,
                filesystem.join(self.path, _DEFINITION_FILE),
                json.dumps(definition),
            )
        df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if withdrawn is not None:
            df = union_by_name(
                [
                    df,
                    withdrawn.select(
                        *self._identity, F.lit(True).alias(TOMBSTONE_COLUMN)
                    ),
                ]
            )
        return batch_table.append(df, batch_id)

    def _batches(self) -> BatchTable:
        """Return the latest successfully compacted version, falling back to version 0."""
        compacted_tables = (
            self._version(version) for version in reversed(self._versions()) if version
        )
        return next(
            (
                table
                for table in compacted_tables
                if filesystem.is_complete(self.spark, table.path)
            ),
            self._version(0),
        )

    def _versions(self) -> list[int]:
        subdirs = filesystem.list_subdirectories(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in subdirs
            if name.startswith(_VERSION_PREFIX)
        )

    def _version(self, version: int) -> BatchTable:
        version_path = filesystem.join(self.path, f"{_VERSION_PREFIX}{version}")
        return self._opened.setdefault(
            version_path, BatchTable(self.spark, version_path, self.dated_by)
        )

    def _for_writing(self, batch_table: BatchTable) -> BatchTable:
        if not filesystem.exists(self.spark, batch_table.path):
            self._created.add(batch_table.path)
        return batch_table
