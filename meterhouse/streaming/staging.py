"""Streaming ingestion of landed records into staging tables.

Every table is partitioned by batch ID. A retried batch overwrites its own partition, so writes are idempotent.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import checkpoint
from meterhouse.plans.landing.staging import (
    validate_records,
    is_from,
    get_staging_schema,
    clear_staged_payloads,
)
from meterhouse.services import SERVICES, Service
from meterhouse.session import run_concurrently
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import get_input_schema
from meterhouse.sources.table import Table
from meterhouse.streaming.inbox import drain, get_checkpoint_folder, read_inbox_stream


@dataclass(frozen=True)
class StagingArea:
    """The staging, quarantine and arrival count tables in a warehouse folder."""

    warehouse: Folder

    def staged(self, service: Service) -> Table:
        return self._table(
            f"staged_{service.name}",
            f"record_id bigint, source_file string, {get_staging_schema(service)}",
        )

    def quarantine(self) -> Table:
        return self._table(
            "unstaged",
            f"{get_input_schema('landed_records')}, reason string, bad_keys array<string>",
        )

    def arrivals(self) -> Table:
        return self._table(
            "arrivals", "source_file string, records bigint, ignored bigint"
        )

    def stage_arrivals(self, inbox: Folder) -> None:
        """Stage all records that have arrived since the last call."""
        drain(
            read_inbox_stream(inbox, "landed_records"),
            self.stage_batch,
            get_checkpoint_folder(self.warehouse, "staging"),
        )

    def stage_batch(self, landed_df: DataFrame, batch_id: int) -> None:
        """Route a micro-batch of landed records to their service's staging table or to the quarantine table."""
        spark = self.warehouse.spark
        tasks = [
            partial(
                checkpoint, clear_staged_payloads(validate_records(landed_df, service))
            )
            for service in SERVICES
        ]
        validated_dfs = dict(zip(SERVICES, run_concurrently(spark, tasks)))

        ignored_count = F.count_if(~F.greatest(*map(is_from, SERVICES))).alias(
            "ignored"
        )
        file_counts_df = landed_df.groupBy("source_file").agg(
            F.count("*").alias("records"), ignored_count
        )
        outputs = [
            *[
                (self.staged(service), df.filter("reason IS NULL"))
                for service, df in validated_dfs.items()
            ],
            (
                self.quarantine(),
                union_all(validated_dfs.values())
                .filter("reason IS NOT NULL")
                .hint("rebalance"),
            ),
            (self.arrivals(), file_counts_df),
        ]
        run_concurrently(
            spark,
            [partial(table.write_partition, df, batch_id) for table, df in outputs],
        )

    def describe(self) -> DataFrame:
        """Return received, staged, quarantined and ignored record counts and the latest pickup time per file."""
        staged_dfs = [self.staged(service).read() for service in SERVICES]
        combined_df = union_all(
            [
                self.arrivals().read(),
                self.quarantine().read().select("source_file", "reason"),
                *[
                    df.select("source_file", "record_id", "pickup_datetime")
                    for df in staged_dfs
                ],
            ]
        )
        return combined_df.groupBy("source_file").agg(
            F.sum("records").alias("records"),
            F.count("record_id").alias("staged"),
            F.count("reason").alias("quarantined"),
            F.sum("ignored").alias("ignored"),
            F.max("pickup_datetime").alias("last_pickup"),
        )

    def _table(self, name: str, columns: str) -> Table:
        return Table(
            self.warehouse / name,
            StructType.fromDDL(f"{columns}, batch_id bigint"),
            "batch_id",
        )
