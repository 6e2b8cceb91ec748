"""A Parquet table with atomic, idempotent writes."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.files import Folder
from tillstar.sinks.loads import CommitCallback, Load, nothing_to_commit

# Size-tiered compaction merges a tier once it has this many folders. Folders below the minimum size all fall in
# the lowest tier, and those above the maximum are skipped unless compaction also removes superseded rows.
MERGE_WIDTH = 16
MIN_FOLDER_BYTES = 1 << 20
MAX_FOLDER_BYTES = 1 << 30
_MANIFEST_PATH_TEMPLATE = "manifests/{:012d}.json"


@dataclass
class Manifest:
    """Metadata for one table version: its data folders, their sizes in bytes, and each writer's last batch.

    `schema` is set by schema evolution and then overrides the schema that the table is opened with.
    """

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    schema: str | None = None

    def holds(self, load: Load | None) -> bool:
        return (
            load is not None
            and load.writer in self.batches
            and load.batch <= self.batches[load.writer]
        )


class ParquetTable:
    """A table made of immutable Parquet folders and a versioned manifest that lists the active ones.

    A write becomes visible only when a new manifest references it, so a crash leaves the table unchanged and
    readers see a consistent snapshot. This class never deletes files. Concurrent writers are not supported.

    `merge` reduces rows to one per key, for tables that are upserted or aggregated. It is applied across
    folders at read time (merge-on-read), so write cost scales with the batch rather than the table. The rows
    within a single write must already be merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge = merge

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtering by `keys` first so that only matching rows are merged."""
        manifest = self._manifest()
        return self._read(manifest.folders, manifest.schema or self._schema, keys)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read and merge the given folders, whether or not they are committed."""
        return self._read(folders, self._manifest().schema or self._schema, None)

    def path_of(self, folder: str) -> str:
        return f"{self._folder.path}/{folder}"

    def folders(self) -> list[str]:
        """Return the active data folders, relative to the table's path."""
        return list(self._manifest().folders)

    def last_batch(self, writer: str) -> int | None:
        """Return the writer's last committed batch, if any."""
        return self._manifest().batches.get(writer)

    def last_load(self) -> Load | None:
        """Return the last load of the writer most recently added to the manifest, if any."""
        return next(
            (Load(*entry) for entry in reversed(self._manifest().batches.items())), None
        )

    def holds(self, load: Load) -> bool:
        """Return whether the load has been committed."""
        return self._manifest().holds(load)

    def append(self, df: DataFrame, load: Load) -> None:
        """Append the rows, unless the load is already committed."""
        self.stage(df, load)()

    def stage(self, df: DataFrame, load: Load) -> CommitCallback:
        """Write the rows to an uncommitted folder, and return a callback that commits it."""
        if self.holds(load):
            return nothing_to_commit
        self._merge_small_folders()
        folder = self.write(df)
        return lambda: self.commit(load, add=[folder])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the DataFrame, which may be derived from the table itself."""
        self.commit(None, drop=self.folders(), add=[self.write(df)])

    def evolve(self, schema: str, migrated_df: DataFrame | None = None) -> None:
        """Evolve the schema. Added columns read as null in older files; type changes need all rows in `migrated_df`."""
        manifest = self._manifest()
        if migrated_df is not None:
            folder = self.write(migrated_df)
            manifest.folders = {folder: self._folder.size(folder)}
        if migrated_df is not None or manifest.schema != schema:
            self._publish(
                replace(manifest, version=manifest.version + 1, schema=schema)
            )

    def compact(self) -> None:
        """Rewrite the table as a single folder to avoid merging on read."""
        if len(self.folders()) > 1:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted folders. They can be deleted once no job uses the table."""
        active = {folder.split("/")[1] for folder in self.folders()}
        return [
            f"{self._folder.path}/data/{name}"
            for name in self._folder.names("data")
            if name not in active
        ]

    def clear(self) -> None:
        """Truncate the table and clear its load history."""
        manifest = self._manifest()
        if manifest.folders or manifest.batches or manifest.schema:
            self._publish(Manifest(manifest.version + 1))

    def forget_loads(self) -> None:
        """Clear the load history but keep the data, so previously committed batches are accepted again."""
        manifest = self._manifest()
        if manifest.batches:
            self._publish(replace(manifest, version=manifest.version + 1, batches={}))

    def write(self, df: DataFrame, *partition_by: str) -> str:
        """Write the rows to a new folder, which is not part of the table until it is committed."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self._folder.path}/{folder}")
        return folder

    def commit(
        self, load: Load | None, add: Iterable[str] = (), drop: Iterable[str] = ()
    ) -> None:
        """Atomically add and drop folders and record the load, unless it is already committed."""
        manifest = self._manifest()
        if manifest.holds(load):
            return
        for folder in drop:
            del manifest.folders[folder]
        manifest.folders |= {folder: self._folder.size(folder) for folder in add}
        if load:
            manifest.batches[load.writer] = load.batch
        manifest.version += 1
        self._publish(manifest)

    def _read(
        self, folders: Iterable[str], schema: str, keys: DataFrame | None
    ) -> DataFrame:
        paths = [self.path_of(folder) for folder in folders]
        if not paths:
            return self._spark.sql(
                f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) LIMIT 0"
            )
        df = self._spark.read.schema(schema).parquet(*paths)
        df = df if keys is None else df.join(keys, keys.columns, "left_semi")
        return self._merge(df) if self._merge and len(paths) > 1 else df

    def _merge_small_folders(self) -> None:
        """Run size-tiered compaction, which limits the buildup of small folders without rewriting large ones."""
        tiers = defaultdict(list)
        for folder, size in self._manifest().folders.items():
            if self._merge or size < MAX_FOLDER_BYTES:
                tiers[
                    int(math.log(max(1, size / MIN_FOLDER_BYTES), MERGE_WIDTH))
                ].append(folder)
        for folders in tiers.values():
            if len(folders) >= MERGE_WIDTH:
                self.commit(
                    None,
                    drop=folders,
                    add=[self.write(self.read_folders(folders).hint("rebalance"))],
                )

    def _manifest(self) -> Manifest:
        version = self._folder.last_number(_MANIFEST_PATH_TEMPLATE)
        return (
            Manifest(
                **json.loads(
                    self._folder.read_text(_MANIFEST_PATH_TEMPLATE.format(version))
                )
            )
            if version
            else Manifest()
        )

    def _publish(self, manifest: Manifest) -> None:
        self._folder.write_text(
            _MANIFEST_PATH_TEMPLATE.format(manifest.version),
            json.dumps(asdict(manifest)),
        )
