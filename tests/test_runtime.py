"""Tests for scratch storage, caching and broadcast helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import collect_tuples
from tickframe.runtime import (
    Workspace,
    broadcast_if_small,
    cached,
    materialize,
    create_scratch_dir,
    get_shared_dir,
)
from tickframe.sources.filesystem import exists


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    checkpoint_dirs = [None]
    spark.sparkContext.setCheckpointDir.side_effect = checkpoint_dirs.append
    spark.sparkContext.getCheckpointDir.side_effect = lambda: checkpoint_dirs[-1]
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    spark = session("local[2]", None)
    shared_dir = get_shared_dir(spark)
    assert Path(shared_dir).is_dir() and get_shared_dir(spark) == shared_dir
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", None))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(f"{get_shared_dir(spark)}/")


def test_workspace_deletes_temp_tables_but_keeps_materialized_results(spark):
    with Workspace() as workspace:
        temp_df = workspace.table(spark.range(5).repartition(2))
        files = temp_df.inputFiles()
        result = materialize(temp_df.filter("id > 2"))
    assert files and not any(exists(spark, path) for path in files)
    assert result.count() == 2


@pytest.mark.parametrize("n_rows, groups", [(12, [(1, 4), (2, 4), (None, 4)]), (0, [])])
def test_bucketed_table_aggregates_without_shuffle_and_is_cleaned_up(
    spark, capsys, n_rows, groups
):
    df = spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS key")
    with Workspace() as workspace:
        counts = workspace.bucketed_table(df, "key", 5).groupBy("key").count()
        counts.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert collect_tuples(counts) == groups
        assert not spark.catalog.listTables()
        files = counts.inputFiles()
    assert not any(exists(spark, path) for path in files)


def test_cached_unpersists_when_block_raises(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_broadcast_hint_is_added_only_within_row_limit(spark, capsys):
    for max_rows, expect_hint in ((10, True), (9, False)):
        broadcast_if_small(spark.range(10), max_rows).explain("extended")
        assert ("broadcast" in capsys.readouterr().out) == expect_hint
