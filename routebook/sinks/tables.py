"""Partitioned Parquet tables with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routebook.folders import Folder, Journal
from routebook.operators.keyed import lookup
from routebook.operators.skew import KeyFilter, filter_to_batch_bounds
from routebook.workspace import materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH_PREFIX = "micro-batch "
_MAX_FOLDERS_PER_PARTITION = 64

# Number of appends after which a partition of a merge-on-read table is compacted.
COMPACTION_INTERVAL = 16


def hash_bucket(key: str, num_buckets: int = 16) -> Column:
    """Return a hash bucket for tables with no natural partition key. It must stay stable for the table's lifetime."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def batch_label(number: int) -> str:
    """Return the commit label for a streaming micro-batch."""
    return f"{_BATCH_PREFIX}{number}"


def _is_batch_label(label: str) -> bool:
    return label.startswith(_BATCH_PREFIX)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return its new contents."""
    table = StoredTable(df.sparkSession, path, df.schema, *partition_by)
    table.commit(df, replacing=table.partitions)
    return table.read()


class StoredTable:
    """A partitioned Parquet table with atomic commits. Supports one writer at a time.

    Each commit writes only the affected partitions to a new directory, then publishes a manifest of
    the directories that make up each partition. Data files are immutable, so readers always see
    a consistent snapshot, and an interrupted commit leaves the table unchanged.

    A commit may have a ``label``, such as a load name, that acts as an idempotency key: each label is
    committed only once, so a failed step can be retried safely. A stream only ever replays its latest
    micro-batch, so only the latest ``batch_label`` label is retained.

    The ``partition_by`` column must contain dates, integers or simple strings, and each partition is named
    after its value cast to string. ``subpartition_by`` adds nested partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str,
        *subpartition_by: str,
    ) -> None:
        self._spark = spark
        self._folder = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._folder_levels = (partition_by, *subpartition_by)
        self._journal = Journal(spark, f"{path}/_commits")
        self._number, manifest = self._journal.latest()
        self._labels: dict[str, str] = manifest["labels"] if manifest else {}
        self._partitions: dict[str, list[str]] = (
            manifest["partitions"] if manifest else {}
        )
        self._written: set[str] = set()

    @property
    def partitions(self) -> set[str]:
        """The names of all committed partitions, including empty ones."""
        return set(self._partitions)

    @property
    def labels(self) -> set[str]:
        """The labels that have been committed."""
        return set(self._labels)

    @property
    def depth(self) -> int:
        """The maximum number of commits that any partition's data spans; 0 for an empty table."""
        return max(map(len, self._partitions.values()), default=0)

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions affected by ``df``. If the table is empty, ``df`` is not evaluated."""
        if self.depth == 0:
            return set()
        name = F.coalesce(
            F.col(self._partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        return {
            row[0]
            for row in df.select(self._partition_by).distinct().select(name).collect()
        } & self.partitions

    def folders(
        self, partitions: Iterable[str] | None = None, label: str | None = None
    ) -> list[str]:
        """List the current snapshot's data directories. Cleanup may delete any unreferenced data directory."""
        return [
            self._folder_of(commit_id, partition)
            for partition in (self._partitions if partitions is None else partitions)
            for commit_id in self._partitions.get(partition, [])
            if label is None or commit_id == self._labels[label]
        ]

    def read(
        self, partitions: Iterable[str] | None = None, label: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or to rows added by the latest label."""
        paths = self.folders(partitions, label)
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(*null_columns).where(F.lit(False))
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*paths).select(*self._schema.names)

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        label: str | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Atomically append ``df`` and delete the existing rows of the partitions in ``replacing``.

        Partitions fragmented by many small commits are compacted first. Set ``clustered`` to skip the
        shuffle when ``df`` is already clustered by partition into appropriately sized tasks.
        """
        if label in self._labels:
            return
        fragmented = [
            name
            for name, commits in self._partitions.items()
            if len(commits) >= _MAX_FOLDERS_PER_PARTITION
        ]
        if fragmented:
            self._commit(self.read(fragmented), fragmented, None)
        self._commit(df, replacing, label, clustered)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table, using a null-safe anti join.

        The keys must determine the partition. To reduce the shuffle, existing rows are prefiltered to the
        bounds of ``df`` and, unless ``df`` is very large, to its values of the first key column.
        """
        affected_partitions = self.touched_by(df)
        if not affected_partitions:
            return df
        existing_keys = filter_to_batch_bounds(
            self.read(affected_partitions).select(*keys), df
        )
        if existing_keys.isEmpty():
            return df
        return lookup(
            df, KeyFilter(df, keys[0]).narrow(existing_keys), keys, "left_anti"
        )

    def add_unseen(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows not already in the table, comparing all columns. Skip the commit if there are none."""
        new_rows = self.unseen(df, self._schema.names)
        if new_rows is not df:
            new_rows = materialize(new_rows)
        if not new_rows.isEmpty():
            self.commit(new_rows, label=label)

    def accumulate(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
        rewrite_every: int = COMPACTION_INTERVAL,
    ) -> None:
        """Append ``df`` to a merge-on-read table. Readers apply ``merge_fn``, so a batch writes only its own rows.

        Partitions that have reached ``rewrite_every`` appends are first compacted with ``merge_fn``.
        """
        if label not in self._labels:
            if fragmented := [
                name
                for name, commits in self._partitions.items()
                if len(commits) >= rewrite_every
            ]:
                self._commit(merge_fn(self.read(fragmented)), fragmented, None)
            self.commit(df, label=label)

    def drop(self, partitions: Collection[str]) -> None:
        """Remove the given partitions from the manifest."""
        self._publish(
            self._labels,
            {
                name: commits
                for name, commits in self._partitions.items()
                if name not in partitions
            },
        )

    def expire(self) -> None:
        """Delete superseded directories written by this instance. Readers of older snapshots may then fail."""
        for path in self._written - set(self.folders()):
            Folder(self._spark, path).remove()
            self._written.remove(path)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``changes``, applying ``merge_fn`` to their existing and new rows.

        ``merge_fn`` must not move rows between partitions. Set ``clustered`` if its output is already
        clustered (see ``commit``). ``changes`` may be evaluated twice.
        """
        if label not in self._labels:
            affected_partitions = self.touched_by(changes)
            combined_rows = self.read(affected_partitions).unionByName(
                changes.select(*self._schema.names)
            )
            self.commit(
                merge_fn(combined_rows), affected_partitions, label, clustered=clustered
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality.

        The keys must determine the partition. ``df`` may be evaluated more than once.
        """
        if label not in self._labels:
            self._exchange(df, df.select(*keys), self.touched_by(df), label)

    def reload(self, df: DataFrame, delete_keys: DataFrame) -> None:
        """Replace all existing rows that match ``delete_keys``, in any partition, with ``df``."""
        stale_rows = lookup(self.read(), delete_keys, delete_keys.columns, "left_semi")
        self._exchange(df, delete_keys, self.touched_by(stale_rows), None)

    def _folder_of(self, commit_id: str, partition: str) -> str:
        return f"{self._folder}/commit={commit_id}/{self._partition_by}={partition}"

    def _exchange(
        self,
        df: DataFrame,
        delete_keys: DataFrame,
        partitions: set[str],
        label: str | None,
    ) -> None:
        retained_rows = lookup(
            self.read(partitions), delete_keys, delete_keys.columns, "left_anti"
        )
        self.commit(
            retained_rows.unionByName(df.select(*self._schema.names)), partitions, label
        )

    def _commit(
        self,
        df: DataFrame,
        replacing: Collection[str],
        label: str | None,
        clustered: bool = False,
    ) -> None:
        commit_id = f"{self._number + 1}-{uuid.uuid4().hex[:8]}"
        partitions = self._partitions | {partition: [] for partition in replacing}
        for partition in self._write(
            df, f"{self._folder}/commit={commit_id}", clustered
        ):
            partitions[partition] = [*partitions.get(partition, []), commit_id]
            self._written.add(self._folder_of(commit_id, partition))

        labels = self._labels
        if label:
            labels = {
                name: prior_id
                for name, prior_id in labels.items()
                if not (_is_batch_label(name) and _is_batch_label(label))
            }
            labels[label] = commit_id
        self._publish(labels, partitions)

    def _publish(
        self, labels: dict[str, str], partitions: dict[str, list[str]]
    ) -> None:
        self._journal.publish(
            self._number + 1, {"labels": labels, "partitions": partitions}
        )
        self._number, self._labels, self._partitions = (
            self._number + 1,
            labels,
            partitions,
        )

    def _write(self, df: DataFrame, path: str, clustered: bool) -> list[str]:
        """Write ``df`` to a new directory and return the names of the partitions written.

        The rebalance hint produces one file per small partition and splits large partitions across tasks.
        """
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        clustered_df = (
            typed_df if clustered else typed_df.hint("rebalance", *self._folder_levels)
        )
        clustered_df.write.partitionBy(*self._folder_levels).parquet(path)
        prefix = f"{self._partition_by}="
        return [
            name.removeprefix(prefix)
            for name in Folder(self._spark, path).names()
            if name.startswith(prefix)
        ]
