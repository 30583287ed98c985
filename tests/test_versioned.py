from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tellerhouse.sources import files
from tellerhouse.sources.scratch import (
    get_materialized_path,
    materialize,
    delete_materialized,
    get_scratch_root,
)
from tellerhouse.sources.versioned import UnknownSnapshot, VersionedTable
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

SCHEMA = "id string, day date, amount int"
FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)
ROWS = [(None, None, 4), ("a", FIRST, 1), ("b", FIRST, 2), ("c", SECOND, 3)]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "a table"), "day")
    versioned_table.overwrite(make_df(spark, SCHEMA, ROWS), {"batch": 1})
    return versioned_table


def test_earlier_snapshots_remain_readable(spark, table):
    table.append(make_df(spark, SCHEMA, [("d", SECOND, 5)]), {"batch": 2})
    table.overwrite(make_df(spark, "day date, other string", []))
    assert collect_sorted_rows(table.read(1)) == ROWS
    assert collect_sorted_rows(table.read(2)) == [*ROWS, ("d", SECOND, 5)]
    assert collect_sorted_rows(table.read_written_by(2)) == [("d", SECOND, 5)]
    assert table.read().columns == ["day", "other"] and table.read().isEmpty()
    assert list(table.notes("batch")) == [2, 1]

    snapshot_ids, commit_times, operations = zip(*collect_sorted_rows(table.history()))
    assert (snapshot_ids, operations) == (
        (1, 2, 3),
        ("overwrite", "append", "overwrite"),
    )
    assert list(commit_times) == sorted(commit_times)


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, table):
    unchanged_files = table.read(partitions=[FIRST]).inputFiles()
    table.merge(
        make_df(spark, SCHEMA, [("c", FIRST, 9)]),
        make_df(spark, "id string", [("c",), (None,)]),
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", FIRST, 1),
        ("b", FIRST, 2),
        ("c", FIRST, 9),
    ]
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read(1)) == ROWS


def test_overwrite_where_splits_matched_and_unmatched_rows(spark, table):
    with table.overwrite_where(
        make_df(spark, SCHEMA, ROWS), F.col("id") < "c", ["id", "day"]
    ) as (matched_df, unmatched_df):
        assert collect_sorted_rows(matched_df) == ROWS[1:3]
        assert collect_sorted_rows(unmatched_df) == [(None, None, 4), ("c", SECOND, 3)]
    assert collect_sorted_rows(table.read()) == [("a", FIRST), ("b", FIRST)]
    assert spark.read.parquet(f"{table.path}/data").count() == len(ROWS) + 2


def test_failed_write_is_not_committed(spark, table):
    failing_df = spark.range(4).select(
        F.raise_error(F.lit("stopped")).cast("string"), F.lit(FIRST), F.lit(1)
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df.toDF("id", "day", "amount"))
    assert table.snapshot_ids() == [1] and collect_sorted_rows(table.read()) == ROWS


def test_rejects_invalid_reads_and_writes(spark, table, tmp_path):
    with pytest.raises(UnknownSnapshot, match="no snapshot 7"):
        table.read(7)
    with pytest.raises(UnknownSnapshot, match="Nothing has been committed"):
        VersionedTable(spark, str(tmp_path / "missing")).read()
    with pytest.raises(ValueError, match="only an overwrite"):
        table.append(make_df(spark, "day date, other string", []))
    with pytest.raises(TypeError, match="dates or integers"):
        VersionedTable(spark, str(tmp_path / "by text"), "id").overwrite(
            make_df(spark, SCHEMA, ROWS)
        )


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "entry", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "entry", "second")
    assert files.list_names(spark, str(tmp_path)) == ["entry"]
    assert files.read_text(spark, str(tmp_path / "entry")) == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_delete_materialized_removes_only_materialized_data(spark, table):
    materialized_df = materialize(spark.range(5))
    table_df = table.read()
    materialized_path = get_materialized_path(materialized_df)
    delete_materialized(materialized_df, materialized_df, table_df)
    assert (
        not files.exists(spark, materialized_path)
        and collect_sorted_rows(table_df) == ROWS
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=mock_context))
