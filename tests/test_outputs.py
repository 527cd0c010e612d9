from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from claimsift.errors import NotFoundError
from claimsift.functions.frames import create_small_dataframe
from claimsift.parallel import run_concurrently
from claimsift.plans.housekeeping import compact_output
from claimsift.scratch import materialize, scratch_scope, get_shared_folder
from claimsift.sources.outputs import Outputs


@pytest.fixture
def table(spark, output_dir):
    return Outputs(spark, output_dir).table("example")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, "key string, value int")


def values(table) -> list[int]:
    return sorted(row.value for row in table.read().collect())


def test_reading_unwritten_table_raises(table):
    with pytest.raises(NotFoundError):
        table.read()


def test_overwrite_replaces_rows_and_keeps_previous_version_readable(table, rows):
    previous_df = table.overwrite(rows(("a", 1)))
    table.overwrite(rows(("b", 2)))
    assert values(table) == [2]
    assert previous_df.first().value == 1


def test_append_with_idempotency_key_is_applied_once(table, rows):
    table.append(rows(("a", 1)), once_as="first")
    table.append(rows(("a", 2)))
    assert table.append(rows(("a", 3)), once_as="first").first().value == 1
    assert values(table) == [1, 2]


def test_replace_affects_only_matching_keys(spark, output_dir, table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), ["key"])
    table.replace(rows(("a", 6), (None, 7)), ["key"])
    table.replace(rows(("a", 8)), ["key"], covering=rows(("a", 0), ("b", 0)))
    assert values(table) == [4, 7, 8]
    compact_output(spark, output_dir, table="example")
    assert values(table) == [4, 7, 8]
    assert all("version=4" in file for file in table.read().inputFiles())


def test_compaction_merges_small_versions_without_rewriting_large_base(table, rows):
    table.overwrite(rows(*((str(i), i) for i in range(5000))))
    table.replace(rows(("0", -1)), ["key"])
    table.append(rows(("new", -2)))
    table.replace(rows(("0", -3)), ["key"], covering=rows(("0", 0), ("1", 0)))
    table.compact(max_versions=3)
    assert [commit.version for commit in table.live_commits()] == [1, 5]
    assert values(table) == [-3, -2, *range(2, 5000)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert values(table) == [1]
    table.append(rows(("b", 2)))
    assert values(table) == [1, 2]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", 1))).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with scratch_scope(spark):
        (file,) = run_concurrently(spark, lambda: materialize(rows(("b", 2))))[
            0
        ].inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert outer_df.union(materialize(rows(("c", 3)))).count() == 2


def test_non_local_master_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
