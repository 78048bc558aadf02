"""Tests for table storage and merges, including recovery from interrupted writes."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from meterhouse.operators.merge import insert_missing, upsert, upsert_changes
from meterhouse.sources.folders import Folder, prepare_checkpoint_root
from meterhouse.sources.table import Table
from tests.builders import make_df, stopped_at, write_parquet_file
from tests.compare import collect_sorted_rows

SCHEMA = "part int, id int, value string"
MERGE_KEY = ["part", "id"]
EXISTING_ROWS = [(1, None, "old"), (1, 1, "old"), (2, 2, "old"), (3, 3, "old")]
BATCH_ROWS = [(1, None, "new"), (2, 5, "new"), (4, 4, "new")]
MERGED_ROWS = [
    (1, None, "new"),
    (1, 1, "old"),
    (2, 2, "old"),
    (2, 5, "new"),
    (3, 3, "old"),
    (4, 4, "new"),
]


@pytest.fixture
def table(spark, folder):
    target_table = Table(folder / "table", StructType.fromDDL(SCHEMA), "part")
    target_table.overwrite(make_df(spark, SCHEMA, EXISTING_ROWS))
    return target_table


def list_partition_files(table, *partitions):
    return {
        path
        for partition in partitions
        for path in Path(table.partition_folder(partition).path).glob("*.parquet")
    }


def test_missing_table_reads_as_empty(folder):
    missing_table = Table(folder / "absent", StructType.fromDDL(SCHEMA), "part")
    assert (
        not missing_table.exists()
        and missing_table.read().columns == ["part", "id", "value"]
        and missing_table.read().isEmpty()
    )


def test_overwrite_removes_all_existing_partitions(spark, table):
    table.overwrite(make_df(spark, SCHEMA, BATCH_ROWS))
    assert collect_sorted_rows(table.read()) == BATCH_ROWS


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    untouched_files = list_partition_files(table, 2, 3)
    upsert(table, make_df(spark, SCHEMA, BATCH_ROWS), MERGE_KEY)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS
    assert untouched_files < list_partition_files(table, 2, 3)


def test_upsert_changes_rewrites_no_files_for_unchanged_rows(spark, table):
    untouched_files = list_partition_files(table, 2, 3)
    batch_df = make_df(spark, SCHEMA, BATCH_ROWS + EXISTING_ROWS[2:])
    upsert_changes(table, batch_df, MERGE_KEY)
    merged_files = list_partition_files(table, 1, 2, 3, 4)
    upsert_changes(table, batch_df, MERGE_KEY)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS
    assert untouched_files < merged_files == list_partition_files(table, 1, 2, 3, 4)


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    upsert(
        table,
        make_df(spark, SCHEMA, [(3, 3, "gone"), (4, 4, "gone")]),
        MERGE_KEY,
        delete_if="value = 'gone'",
    )
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[:3]


@pytest.mark.parametrize(
    "stop",
    [
        (Folder, "write_note"),
        (Folder, "move_to"),
        (Folder, "move_to", lambda _, target: "part=4" in target.path),
        (Folder, "move_to", lambda _, target: "/_replaced/" in target.path),
        (Folder, "write_note", lambda _, __, content: content is None),
    ],
    ids=[
        "rows set aside",
        "rewrite noted",
        "before new rows",
        "all moved in",
        "old files moved out",
    ],
)
@pytest.mark.parametrize("merge", [upsert, upsert_changes])
def test_interrupted_merge_can_be_retried(spark, table, stop, merge):
    batch_df = make_df(spark, SCHEMA, BATCH_ROWS)
    with stopped_at(*stop):
        merge(table, batch_df, MERGE_KEY)
    merge(table, batch_df, MERGE_KEY)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS


def test_merge_interrupted_during_file_moves_is_completed_by_next_merge(spark, table):
    with stopped_at(Folder, "move_to", lambda _, target: "part=2" in target.path):
        upsert(table, make_df(spark, SCHEMA, BATCH_ROWS), MERGE_KEY)
    upsert(table, make_df(spark, SCHEMA, []), MERGE_KEY)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS


def test_merge_writes_once_and_archives_replaced_file(spark, table):
    (replaced_file,) = list_partition_files(table, 1)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        upsert(table, make_df(spark, SCHEMA, BATCH_ROWS), MERGE_KEY)
    assert write_spy.call_count == 1
    assert (
        Path(table.folder.path, "_replaced", "part=1", replaced_file.name).exists()
        and not replaced_file.exists()
    )


def test_insert_missing_leaves_existing_rows_unchanged(spark, table):
    files_before = list_partition_files(table, 1, 2, 3)
    batch_df = make_df(spark, SCHEMA, BATCH_ROWS)
    assert (
        collect_sorted_rows(insert_missing(table, batch_df, MERGE_KEY))
        == BATCH_ROWS[1:]
    )
    assert collect_sorted_rows(insert_missing(table, batch_df, MERGE_KEY)) == []
    assert collect_sorted_rows(table.read()) == [EXISTING_ROWS[0], *MERGED_ROWS[1:]]
    assert files_before < list_partition_files(table, 1, 2, 3)


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, table):
    orphaned_task_dir = Path(
        table.folder.path, "_temporary", "0", "task_1_0001_m_000000"
    )
    write_parquet_file(
        orphaned_task_dir / "part=1" / "left.parquet",
        make_df(spark, SCHEMA, BATCH_ROWS).drop("part").toArrow(),
    )
    table.append(make_df(spark, SCHEMA, BATCH_ROWS[-1:]))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS + BATCH_ROWS[-1:]


def test_truncated_metadata_file_is_treated_as_missing(folder):
    folder.write_note("progress", {"step": 1})
    assert folder.read_note("progress") == {"step": 1}
    # The JSON is deliberately truncated to simulate a partial write.
    Path(folder.path, "_unfinished.json").write_text('{"step"')
    assert folder.read_note("unfinished") is None


def test_checkpoint_root_never_falls_back_to_local_directory_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        prepare_checkpoint_root(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert prepare_checkpoint_root(mock_spark) == "hdfs:///shared"
