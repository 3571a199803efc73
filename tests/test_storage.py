"""Tests for commit tables, output directories and the shared staging area."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import frame, collect_tuples
from wattwake.sources.commit_table import PERIOD_DAYS_SETTING, CommitTable
from wattwake.sources.storage import CHECKPOINT_SETTING, stage, staging_scope
from wattwake.sources.tables import write_table

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> CommitTable:
    table = CommitTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(frame(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA))
    return table


def test_upserts_appends_and_deletes_apply_by_key_and_survive_compaction(spark, table):
    table.upsert(
        frame(spark, [(1, "new")], SCHEMA), delete=frame(spark, [(2,)], "key int")
    )
    table.append(frame(spark, [(3, "more")], SCHEMA))
    expected = [(1, "new"), (3, "d"), (3, "more")]
    assert collect_tuples(table.read()) == expected
    assert table.read(before=1).count() == 4

    table.compact()
    assert collect_tuples(table.read()) == expected
    assert (table.next_commit(), len(table.obsolete_folders())) == (3, 3)


def test_incomplete_commit_is_ignored_and_retry_adds_no_duplicates(spark, table):
    table.upsert(frame(spark, [(1, "half")], SCHEMA))
    next(Path(table.path).glob("*/commit=1/_SUCCESS")).unlink()
    assert collect_tuples(table.read().where("key = 1")) == [(1, "a"), (1, "b")]

    table.upsert(frame(spark, [(1, "whole")], SCHEMA))
    assert collect_tuples(table.read().where("key = 1")) == [(1, "whole")]


def test_date_partitioned_table_reads_and_compacts_only_relevant_partitions(
    spark, tmp_path
):
    def open_table(session) -> CommitTable:
        return CommitTable(session, str(tmp_path), schema, ["day"], day="day")

    schema = "day date, value int"
    days = [None, date(1, 1, 1), date(2024, 1, 1), date(2024, 1, 2), date(2025, 1, 1)]
    table = open_table(spark)
    table.replace(frame(spark, [(day, 0) for day in days], schema))
    # An existing table keeps its partition granularity when the setting changes.
    new_session = spark.newSession()
    new_session.conf.set(PERIOD_DAYS_SETTING, "1")
    open_table(new_session).upsert(
        frame(new_session, [(None, 1), (days[2], 1)], schema)
    )
    table.append(frame(spark, [], schema), delete=frame(spark, [(days[4], 0)], schema))

    filtered_df = table.read(
        days=frame(spark, [(days[1], 0), (days[3], 0), (None, 0)], schema)
    )
    assert collect_tuples(filtered_df) == [(None, 1), (days[1], 0), (days[3], 0)]
    assert len(table.read(days=frame(spark, [(days[1], 0)], schema)).inputFiles()) == 1
    table.compact()
    table.clean_up()
    assert collect_tuples(table.read()) == [
        (None, 1),
        (days[1], 0),
        (days[2], 1),
        (days[3], 0),
    ]
    assert len(list(tmp_path.glob("*/commit=0/period=*"))) == 1
    assert {Path(folder).parent.name for folder in table.obsolete_folders()} == {
        "commit=1"
    }


def test_rerun_overwrites_output_but_never_unrelated_files(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "result")
    assert write_table(spark.range(2), str(tmp_path), "result").count() == 2

    (tmp_path / "result" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "result")
    assert (tmp_path / "result" / "notes.txt").exists()


def test_staging_uses_session_checkpoint_dir_and_cleans_up_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    unscoped_df = stage(session.range(3))
    with staging_scope(session):
        stage(session.range(2))
        assert len(list(tmp_path.glob("wattwake/*"))) == 2
    assert len(list(tmp_path.glob("wattwake/*"))) == 1 and unscoped_df.count() == 3
