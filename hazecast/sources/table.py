"""Merge-on-read Parquet tables that support streaming appends and upserts.

Each batch writes only its own rows to a new folder, then commits a small manifest listing the
table's folders. Incomplete writes never appear in a manifest. When rows share a key, the one in the
newer folder takes precedence. A partition with too many folders has its newest ones compacted to
keep the count low. Concurrent writers are not supported.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.operators.cleaning import latest
from hazecast.operators.skew import repartition_by_range, estimate_duplicate_keys
from hazecast.sources.files import Folder, ScratchFolder
from hazecast.sources.scratch import pin

MAX_FOLDERS_PER_PARTITION = 4

_FULL_FOLDER_BYTES = 64 << 30
_EMPTY_MANIFEST = {"version": 0, "parts": {}, "properties": {}}

# Paths written by this application, per table. Only these are ever deleted.
_owned_paths: dict[str, dict[str, ScratchFolder]] = defaultdict(dict)


def day_partition(timestamp: Column | str) -> Column:
    """Return the daily partition value for a timestamp."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp.cast("date").cast("string")


def with_offset_days(days: Iterable[str], offset: int) -> list[str]:
    """Return the sorted union of ``days`` and the same dates shifted by ``offset`` days."""
    days = set(days)
    return sorted(days | {str(np.datetime64(day) + offset) for day in days})


class Table:
    """A versioned, partitioned Parquet table. Reading requires neither ``keys`` nor ``part``.

    ``keys`` are non-null primary key columns; a table without keys is append-only. ``part`` is a
    partition expression over the keys, such as ``day_partition("obs_ts")``. Partition values must
    have low cardinality and be valid in a folder name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.keys = list(keys)
        self.part = F.lit("all") if part is None else part
        self.layout = ["part", *keys]
        self._commits = Folder(spark, f"{self.path}/_commits")

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._latest()["version"]

    @property
    def properties(self) -> dict:
        """Small metadata values committed atomically with the data."""
        return self._latest()["properties"]

    @property
    def parts(self) -> list[str]:
        """The sorted values of the non-empty partitions."""
        return sorted(self._latest()["parts"])

    def read(
        self, partitions: Iterable[str] | None = None, mark: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``.

        The result stays valid through one more write. ``mark`` names an optional boolean column
        that flags the rows from the latest upsert.
        """
        manifest = self._latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected = (
            manifest["parts"].keys()
            if partitions is None
            else manifest["parts"].keys() & set(partitions)
        )
        df = self._resolve(
            manifest, [list(manifest["parts"][partition]) for partition in selected]
        )
        if mark:
            df = df.withColumn(mark, F.col("_version") == manifest["version"])
        return df.where(~F.col("_removed")).drop("_removed", "_version")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct partition values of ``df``."""
        return sorted(
            partition for (partition,) in df.select(self.part).distinct().collect()
        )

    def matching(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the partitions that ``df`` touches and semi-join them to it on ``join_keys``.

        ``aggregate`` can pre-aggregate the stored rows so that only the groups are joined. Its
        grouping columns must include ``join_keys``.
        """
        existing_df = self.read(self.parts_of(df))
        keys_df = df.select(*join_keys).distinct()
        return (aggregate(existing_df) if aggregate else existing_df).join(
            keys_df, list(join_keys), "semi"
        )

    def arrange(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate by key with ``combine`` and repartition for ``upsert`` in the same shuffle.

        Adds the partition column ``part``. ``combine`` must group by the ``layout`` columns,
        preserve all other columns, and accept its own output as part of its input. ``df`` is read
        more than once, so checkpoint it with ``pin`` first if it is expensive to compute.
        """
        is_duplicate, duplicate_fraction, n_rows = estimate_duplicate_keys(
            df, self.keys
        )
        df = df.withColumn("part", self.part)
        if duplicate_fraction >= 0.5:
            # Most keys need two shuffles anyway, and range sampling would read the first one twice.
            return self._by_part(combine(df))
        if duplicate_fraction:
            df = df.where(~is_duplicate).unionByName(combine(df.where(is_duplicate)))
        # Range partitioning gives a small table partition one or two files and still spreads a
        # large one over many tasks.
        return combine(repartition_by_range(df, self.layout, n_rows))

    def upsert(
        self,
        df: DataFrame,
        removed: Column | bool = False,
        arranged: bool = False,
        **properties,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys matching ``removed`` are deleted.

        Set ``arranged`` if ``df`` comes from ``arrange`` to write it without another shuffle.
        """
        previous = self._latest()
        version = previous["version"] + 1
        df = df.withColumns({"_removed": F.lit(removed), "_version": F.lit(version)})
        manifest = {
            "version": version,
            "schema": df.drop("part").schema.jsonValue(),
            "keys": self.keys,
            "parts": {
                partition: dict(folders)
                for partition, folders in previous["parts"].items()
            },
            "properties": previous["properties"] | properties,
        }
        self._write(df if arranged else self._by_part(df), manifest)
        to_compact = [
            _pop_folders_to_compact(folders, bool(self.keys))
            for folders in manifest["parts"].values()
        ]
        if any(to_compact):
            self._write(self._by_part(self._resolve(manifest, to_compact)), manifest)
        self._commit(previous, manifest)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        arrange: bool = False,
        unread: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``combine`` to ``df`` and existing rows with the same keys, then upsert the result.

        Returns the merged rows. Setting ``arrange`` saves a shuffle, but the result is then not
        checkpointed. Columns in ``unread`` are pruned from the lookup and are null in the existing
        rows, so ``combine`` must drop any key whose existing row takes precedence.
        """
        if self.version:
            existing_df = self.matching(df, self.keys).drop(*unread)
            existing_df = pin(existing_df) if arrange else existing_df
            df = df.unionByName(existing_df, allowMissingColumns=bool(unread))
        merged_df = self.arrange(df, combine) if arrange else pin(combine(df))
        self.upsert(merged_df, arranged=arrange)
        return merged_df

    def append(self, df: DataFrame, batch_id: int, **properties) -> None:
        """Append a micro-batch idempotently, skipping it if it is already committed."""
        if not self.has_batch(batch_id):
            self.upsert(df, batch_id=batch_id, **properties)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been appended."""
        return batch_id <= self.properties.get("batch_id", -math.inf)

    def _latest(self) -> dict:
        names = [name for name in self._commits.names() if name.endswith(".json")]
        return (
            json.loads(self._commits.read_text(names[-1])) if names else _EMPTY_MANIFEST
        )

    def _resolve(self, manifest: dict, folder_groups: list[list[str]]) -> DataFrame:
        """Return the latest row per key from the given folders, grouped by partition.

        Each partition's oldest and largest folder is anti-joined instead of aggregated.
        """

        def read_folders(names: Iterable[str]) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
            return reader.parquet(*(f"{self.path}/{name}" for name in names))

        keys = manifest["keys"]
        to_merge = [names for names in folder_groups if keys and len(names) > 1]
        unchanged_df = read_folders(
            chain.from_iterable(
                names for names in folder_groups if names not in to_merge
            )
        )
        if not to_merge:
            return unchanged_df
        updates_df = latest(
            read_folders(name for names in to_merge for name in names[1:]),
            keys,
            ["_version"],
        )
        base_df = read_folders(names[0] for names in to_merge).join(
            updates_df, keys, "anti"
        )
        return unchanged_df.unionByName(base_df).unionByName(updates_df)

    def _by_part(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn("part", self.part)
        # Rebalancing writes a small partition as one file and spreads a large one over many tasks.
        return partitioned_df.hint("rebalance", "part") if self.keys else partitioned_df

    def _write(self, partitioned_df: DataFrame, manifest: dict) -> None:
        """Write one new folder per partition and record its path and size in ``manifest``."""
        name = f"data-{manifest['version']:06d}-{uuid.uuid4().hex[:8]}"
        owned = _owned_paths[self.path]
        owned[name] = ScratchFolder(self.spark, self.path, name)
        partitioned_df.write.partitionBy("part").parquet(owned[name].path)
        for entry in owned[name].names():
            if entry.startswith("part="):
                folder = owned[f"{name}/{entry}"] = owned[name].below(entry)
                folder_sizes = manifest["parts"].setdefault(
                    entry.removeprefix("part="), {}
                )
                folder_sizes[f"{name}/{entry}"] = folder.size()

    def _commit(self, previous: dict, manifest: dict) -> None:
        """Commit ``manifest`` and delete owned paths that neither it nor ``previous`` needs."""
        name = f"{manifest['version']:010d}.json"
        owned = _owned_paths[self.path]
        manifest_file = ScratchFolder(self.spark, self._commits.path, name)
        self._commits.create_text(name, json.dumps(manifest))
        owned[name] = manifest_file
        live_folders = set(
            chain(*previous["parts"].values(), *manifest["parts"].values())
        )
        retained = {
            name,
            f"{previous['version']:010d}.json",
            *(f.split("/")[0] for f in live_folders),
        }
        for stale_path in owned.keys() - live_folders - retained:
            owned.pop(stale_path).remove()


def _pop_folders_to_compact(folder_sizes: dict[str, int], has_keys: bool) -> list[str]:
    """Pop the folders to compact from a partition over the folder limit, listed oldest first.

    An older folder is included only once the newer ones total half its size, so each row is
    rewritten a logarithmic number of times. Full folders in append-only tables are skipped.
    """
    candidates = [
        name
        for name, size in folder_sizes.items()
        if has_keys or size < _FULL_FOLDER_BYTES
    ]
    if len(candidates) <= MAX_FOLDERS_PER_PARTITION:
        return []
    selected, size = [], 0
    while candidates and folder_sizes[candidates[-1]] <= (2 * size or math.inf):
        size += folder_sizes[candidates[-1]]
        selected.insert(0, candidates.pop())
    if len(selected) < 2:
        return []
    for name in selected:
        del folder_sizes[name]
    return selected
