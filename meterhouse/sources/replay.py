"""Replay a table as files arriving over time, so that historical and new data share the same ingestion path."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame

from meterhouse.sources.folders import Folder

_LABEL = "delivery"


@dataclass(frozen=True)
class Replay:
    """Named batches of files (deliveries), staged until they are moved into an inbox folder."""

    waiting: Folder

    @classmethod
    def of(
        cls, df: DataFrame, delivery_column: str, staging_folder: Folder
    ) -> "Replay":
        """Stage the rows unchanged, one delivery per value of `delivery_column`. That column isn't stored in the files.

        Each task writes one file per delivery it has rows for. With many deliveries, repartition by the column first.
        """
        df.withColumnRenamed(delivery_column, _LABEL).write.partitionBy(_LABEL).parquet(
            staging_folder.path
        )
        return cls(staging_folder)

    @classmethod
    def of_files(cls, files: DataFrame, staging_folder: Folder) -> "Replay":
        """Stage files byte for byte from a DataFrame with three columns: delivery name, file name and content.

        Executors write the files through pyarrow, which must support the staging folder's file system.
        """
        staging_uri = quote(staging_folder.full_path(), safe=":/@")

        def write_files(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            file_system, root = pyarrow.fs.FileSystem.from_uri(staging_uri)
            for batch in batches:
                for delivery, file_name, content in zip(*batch.columns):
                    file_system.create_dir(folder := f"{root}/{_LABEL}={delivery}")
                    with file_system.open_output_stream(
                        f"{folder}/{file_name}", compression=None
                    ) as stream:
                        stream.write(content.as_py())
                yield batch.select([1])

        files.mapInArrow(write_files, "name string").write.format("noop").mode(
            "overwrite"
        ).save()
        return cls(staging_folder)

    def pending(self) -> list[str]:
        """Return the sorted names of the deliveries that are still staged."""
        return [
            name.removeprefix(f"{_LABEL}=")
            for name in self.waiting.names()
            if name.startswith(f"{_LABEL}=")
        ]

    def deliver(self, names: Iterable[str], inbox: Folder) -> None:
        """Atomically move each named delivery into the inbox, skipping any that are already there."""
        already_delivered = set(inbox.names())
        for name in names:
            if name not in already_delivered:
                (self.waiting / f"{_LABEL}={name}").move_to(inbox / name)
