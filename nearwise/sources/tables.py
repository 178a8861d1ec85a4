"""Versioned output tables with atomic commits.

Every write puts Parquet files in a new subfolder and then commits a numbered JSON manifest that lists
the active folders. Readers load the latest manifest and read those folders as plain Parquet, so they
never see a partial write. An update to a partitioned table rewrites only the affected partitions.
Files are never overwritten or deleted; ``unused_folders`` lists what a retention job can remove.
Only one application may write to a table at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from nearwise.columns import quote
from nearwise.plans.grid import hash_sql
from nearwise.plans.lookups import semi_join
from nearwise.plans.sizing import (
    PARTITION_BYTES,
    estimated_bytes,
    prepare_lookup,
    get_int_setting,
)
from nearwise.plans.workspace import cached, new_checkpoint_path, run_concurrently
from nearwise.sources.files import Folder

_PARTITION_COLUMN = "partition_no"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` is keyed by partition number, or by append order."""

    schema: Mapping = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    properties: Mapping = field(default_factory=dict)
    last_batch: int = -1


def hash_partitions(
    spark: SparkSession, columns: Sequence[str], table_bytes: int
) -> str:
    """Return a SQL expression that hashes a table into partitions of about ``spark.nearwise.partitionBytes``."""
    return f"pmod({hash_sql(columns)}, {table_bytes // get_int_setting(spark, PARTITION_BYTES) + 1})"


class Table:
    """A versioned table at ``path``. Writes that pass a streaming ``batch`` ID are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._manifests: dict[int, _Manifest] = {}

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def version(self) -> int:
        """The number of committed writes."""
        version, step = max(self._manifests, default=0), 1
        while step:
            if self._folder.is_file(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    @property
    def properties(self) -> Mapping:
        return self._manifest().properties

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._latest().last_batch

    def exists(self) -> bool:
        return self.version > 0

    def read(
        self, version: int | None = None, *, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given ``version`` (the latest by default), optionally pruned to ``partitions``."""
        manifest = self._manifest(version)
        folder_keys = (
            manifest.folders
            if partitions is None
            else manifest.folders.keys() & map(str, partitions)
        )
        paths = sorted(f"{self.path}/{manifest.folders[key]}" for key in folder_keys)
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition numbers that ``rows`` map to."""
        return (
            rows.selectExpr(self._manifest().partition_by)
            .distinct()
            .toArrow()
            .column(0)
            .to_pylist()
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which must include the table's partitioning columns."""
        lookup_df = prepare_lookup(keys_df.distinct())
        if lookup_df is None:
            return self.read(partitions=())
        partitions = (
            self.partitions_of(lookup_df) if self._manifest().partition_by else None
        )
        return semi_join(self.read(partitions=partitions), lookup_df)

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        properties: Mapping | None = None,
        batch: int | None = None,
    ) -> Table:
        """Replace the table contents with ``rows``. ``partition_by`` is a non-null integer SQL expression."""
        if not self._has_batch(batch):
            folders = self._write(rows, partition_by)
            self._publish(
                rows.schema,
                batch,
                folders=folders,
                partition_by=partition_by,
                properties=properties or {},
            )
        return self

    def append(self, rows: DataFrame, *, batch: int | None = None) -> Table:
        """Append rows to an unpartitioned table."""
        manifest = self._latest()
        if manifest.partition_by:
            raise ValueError(
                f"The table at {self.path} is partitioned, so it cannot take appends."
            )
        if not self._has_batch(batch):
            self._publish(
                rows.schema,
                batch,
                folders={**manifest.folders, **self._write(rows, None)},
            )
        return self

    def rewrite(
        self, rows: DataFrame, partitions: Collection[int], *, batch: int | None = None
    ) -> Table:
        """Replace the given partitions with ``rows``, leaving all other partitions unchanged."""
        if not self._has_batch(batch):
            manifest = self._manifest()
            replaced_keys = set(map(str, partitions))
            unchanged_folders = {
                key: folder
                for key, folder in manifest.folders.items()
                if key not in replaced_keys
            }
            schema = StructType.fromJson(manifest.schema)
            new_folders = self._write(
                rows.select(*map(quote, schema.names)), manifest.partition_by
            )
            self._publish(schema, batch, folders=unchanged_folders | new_folders)
        return self

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        *,
        remove: str = "false",
        cluster_by: Sequence[str] | None = None,
        batch: int | None = None,
    ) -> Table:
        """Upsert one row per non-null key, deleting keys whose row matches the SQL predicate ``remove``.

        The table is hash-partitioned by the key columns, or by their subset ``cluster_by``. A full rewrite
        happens only for the initial partitioning and whenever partitions have doubled in size.
        """
        if self._has_batch(batch):
            return self
        manifest = self._latest()
        build_partition_expr = partial(
            hash_partitions, self.spark, cluster_by or key_columns
        )
        upserts_df = rows.filter(f"({remove}) IS NOT TRUE")
        if not self.exists():
            return self.replace(upserts_df, batch=batch)

        def merge_into(df: DataFrame) -> DataFrame:
            return (
                df.join(rows, list(key_columns), "left_anti")
                .unionByName(upserts_df)
                .select(*map(quote, df.columns))
            )

        with cached(rows):
            if manifest.partition_by:
                affected_partitions = self.partitions_of(rows)
                target_df = self.read(partitions=affected_partitions)
                if estimated_bytes(target_df) <= 2 * get_int_setting(
                    self.spark, PARTITION_BYTES
                ) * len(affected_partitions):
                    return self.rewrite(
                        merge_into(target_df), affected_partitions, batch=batch
                    )
            target_df = self.read()
            partition_by = build_partition_expr(estimated_bytes(target_df))
            return self.replace(
                merge_into(target_df),
                partition_by=partition_by,
                properties=manifest.properties,
                batch=batch,
            )

    def compact(self) -> Table:
        """Compact the small files left by repeated appends."""
        manifest = self._manifest()
        rows = self.read() if manifest.partition_by else self.read().hint("rebalance")
        return self.replace(
            rows, partition_by=manifest.partition_by, properties=manifest.properties
        )

    def unused_folders(self) -> list[str]:
        """List folders the latest version does not reference, left by earlier versions or uncommitted writes."""
        referenced = {
            "_versions",
            *(folder.partition("/")[0] for folder in self._manifest().folders.values()),
        }
        return [
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name not in referenced
        ]

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        if version not in self._manifests:
            self._manifests[version] = _Manifest(
                **json.loads(self._folder.read_text(_manifest_path(version)))
            )
        return self._manifests[version]

    def _latest(self) -> _Manifest:
        version = self.version
        return self._manifest(version) if version else _Manifest()

    def _has_batch(self, batch: int | None) -> bool:
        return batch is not None and self.last_batch >= batch

    def _write(self, rows: DataFrame, partition_by: str | None) -> dict[str, str]:
        name = f"data-{uuid.uuid4().hex}"
        if not partition_by:
            rows.write.parquet(f"{self.path}/{name}")
            return {str(self.version): name}
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, expr(partition_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.parquet(
            f"{self.path}/{name}", partitionBy=_PARTITION_COLUMN
        )
        folders = (
            entry
            for entry in Folder(self.spark, f"{self.path}/{name}").names()
            if entry.startswith(_PARTITION_COLUMN)
        )
        return {entry.partition("=")[2]: f"{name}/{entry}" for entry in folders}

    def _publish(self, schema: StructType, batch: int | None, **changes) -> None:
        if batch is not None:
            changes["last_batch"] = batch
        manifest = dataclasses.replace(
            self._latest(), schema=schema.jsonValue(), **changes
        )
        version = self.version + 1
        self._folder.publish_text(
            _manifest_path(version), json.dumps(dataclasses.asdict(manifest))
        )
        self._manifests = {version: manifest}
        _LOG.info("Published version %d of %s", version, self.path)


class Output:
    """A job's output folder. Defaults to a new folder in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_checkpoint_path(spark, "output")).rstrip("/")

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job's streaming query."""
        return self.folder("checkpoint")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named table with ``rows`` and read it back."""
        return self.table(name).replace(rows).read()

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.write, name, rows) for name, rows in tables.items()),
        )


def _manifest_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
