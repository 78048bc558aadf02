"""Tables stored as plain Parquet folders that any tool can read, written so that interrupted jobs can be rerun.

A table supports one writer at a time. Changes to multiple partitions aren't atomic for concurrent readers.
Files replaced by a merge are retained under `_replaced`, which readers ignore, until an operator expires them.

Writes shuffle rows into evenly sized files, unless `arranged` indicates that they are already distributed that way.
"""

import random
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from meterhouse.sources.folders import Folder

# Optional column added on read, holding each row's file path relative to the table root.
FILE_COLUMN = "_file"

_ORIGIN = "rewritten_from"
_REWRITE_METADATA_KEY = "rewrite"
_SUCCESS = "_SUCCESS"

# Spark's defaults, set explicitly in case the cluster overrides them.
_WRITE_SETTINGS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a declared schema.

    Attributes:
        folder: Root folder of the table.
        schema: Table schema, including the partition column.
        partition_by: Partition column, which must be a non-null date or integer.
        sort_by: Columns to sort by within each file, which enables data skipping.
        unique_by: Unique key column. If set, files are range-partitioned by the sort order, so readers
            and merges can skip whole files. The key is a tiebreaker that splits skewed ranges.
    """

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    unique_by: str | None = None

    def exists(self) -> bool:
        """Return whether the write that created the table completed."""
        return (self.folder / _SUCCESS).exists()

    def partitions(self) -> list[str]:
        """Return the existing partition values as sorted strings."""
        prefix = f"{self.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def partition_folder(self, partition: object) -> Folder:
        return self.folder / f"{self.partition_by}={partition}"

    def files(self, partition: object) -> list[str]:
        """List a partition's data files as paths relative to the table root."""
        folder = self.partition_folder(partition)
        return [
            f"{folder.name}/{name}"
            for name in folder.names()
            if not name.startswith(("_", "."))
        ]

    def read(
        self, partitions: Collection[object] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table, or only the given partitions without listing the rest. Missing paths yield no rows."""
        folders = (
            [self.folder]
            if partitions is None
            else map(self.partition_folder, partitions)
        )
        return self._scan((folder for folder in folders if folder.exists()), with_file)

    def read_files(self, files: Iterable[str], with_file: bool = False) -> DataFrame:
        """Read specific data files, given as paths relative to the table root."""
        return self._scan((self.folder / file for file in files), with_file)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for evenly sized files, splitting large partitions across tasks and combining small ones."""
        rows = rows.selectExpr(*self.schema.names)
        if self.unique_by:
            return rows.repartitionByRange(
                *self._partitioning, *self.sort_by, self.unique_by
            )
        return rows.hint("rebalance", *self._partitioning)

    def overwrite(self, rows: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table."""
        self._writer(rows, arranged).mode("overwrite").parquet(self.folder.path)

    def append(self, rows: DataFrame, arranged: bool = False) -> None:
        """Append rows without modifying existing files."""
        # With the default attempt ID, the commit would also publish task output left by an earlier killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            )
        }
        self._writer(rows, arranged).options(**attempt_options).mode("append").parquet(
            self.folder.path
        )

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Iterable[object]
    ) -> None:
        """Overwrite the given partitions with `rows`, which must not be read from this table."""
        previous_files = {partition: self.files(partition) for partition in partitions}
        self._writer(rows).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.folder.path)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for partition, files in previous_files.items():
            if files and files == self.files(partition):
                self.write_partition(rows.limit(0), partition)

    def write_partition(self, rows: DataFrame, partition: object) -> None:
        """Overwrite one partition without a shuffle. `rows` doesn't need the partition column."""
        columns = [name for name in self.schema.names if name != self.partition_by]
        writer = rows.selectExpr(*columns).write.options(**_WRITE_SETTINGS)
        writer.mode("overwrite").parquet(self.partition_folder(partition).path)

    def has_whole_partition(self, partition: object) -> bool:
        """Return whether `write_partition` completed for this partition."""
        return (self.partition_folder(partition) / _SUCCESS).exists()

    def replace_files(
        self,
        files: Collection[str],
        retained_rows: DataFrame,
        new_rows: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Replace `files` with `retained_rows` (read using `with_file`) and `new_rows`. No other file is touched.

        In a range-partitioned table, each file's retained rows still form a range, so they are copied without a shuffle.

        Rows are staged once in their final layout, and the rewrite is recorded in metadata before the files are
        moved into place. An interrupted job has therefore either changed nothing or can be completed by `recover`.
        """
        if self.unique_by:
            rows = retained_rows.unionByName(
                new_rows if arranged else self.arrange(new_rows),
                allowMissingColumns=True,
            )
            rows = rows.selectExpr(
                *self.schema.names, f"xxhash64({FILE_COLUMN}) AS {_ORIGIN}"
            )
            writer = self._sorted_writer(rows, [*self._partitioning, _ORIGIN])
        else:
            writer = self._writer(retained_rows.drop(FILE_COLUMN).unionByName(new_rows))
        with self.folder.new_subfolder("_staged") as staging_folder:
            writer.parquet((staging_folder / "rows").path)
            self.folder.write_note(
                _REWRITE_METADATA_KEY,
                {"staged": staging_folder.name, "replaced": sorted(files)},
            )
            self.recover()

    def recover(self) -> None:
        """Complete the pending file replacement, if there is one."""
        pending_rewrite = self.folder.read_note(_REWRITE_METADATA_KEY)
        if not pending_rewrite:
            return
        staged_table = replace(
            self, folder=self.folder / pending_rewrite["staged"] / "rows"
        )
        for partition in staged_table.partitions():
            for file, target_name in _list_staged_files(
                staged_table.partition_folder(partition)
            ):
                file.move_to(self.partition_folder(partition) / target_name)
        for file in pending_rewrite["replaced"]:
            if (self.folder / file).exists():
                (self.folder / file).move_to(self.folder / "_replaced" / file)
        self.folder.write_note(_REWRITE_METADATA_KEY, None)

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _scan(self, paths: Iterable[Folder], with_file: bool) -> DataFrame:
        paths = [path.path for path in paths]
        reader = self.folder.spark.read.schema(self.schema)
        df = (reader.option("basePath", self.folder.path) if paths else reader).parquet(
            *paths
        )
        file_path_expr = f"concat('{self.partition_by}=', {self.partition_by}, '/', _metadata.file_name) AS {FILE_COLUMN}"
        return df.selectExpr(
            *self.schema.names, *([file_path_expr] if with_file else [])
        )

    def _writer(self, rows: DataFrame, arranged: bool = False) -> DataFrameWriter:
        rows = rows.selectExpr(*self.schema.names) if arranged else self.arrange(rows)
        return self._sorted_writer(rows, self._partitioning)

    def _sorted_writer(
        self, rows: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrameWriter:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        return rows.write.partitionBy(*partition_columns).options(**_WRITE_SETTINGS)


def store(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table at `folder` with `rows`, without repartitioning, and read it back."""
    rows.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _list_staged_files(
    folder: Folder, origin_suffix: str = ""
) -> Iterator[tuple[Folder, str]]:
    """Yield a staged partition's files with their target names in the table.

    A task uses the same file name in every origin subfolder, so the origin is added as a suffix to avoid collisions.
    """
    for name in folder.names():
        if name.startswith(f"{_ORIGIN}="):
            yield from _list_staged_files(
                folder / name, name.replace(f"{_ORIGIN}=", "_")
            )
        elif not name.startswith(("_", ".")):
            yield folder / name, name.replace(".", f"{origin_suffix}.", 1)
