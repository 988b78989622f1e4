"""Tests for table storage, journals and merges, including recovery from mid-run failures."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimtide.functions.calendar import instant
from claimtide.operators.versions import VersionOrder
from claimtide.sources.compaction import TableCompactor
from claimtide.sources.files import Journal
from claimtide.sources.merge import KeyedTable, MergeCounts
from claimtide.sources.tables import Table
from tests.builders import crash, table
from tests.comparison import rows_of
from tests.work import spy_on_dataframe_method

SCHEMA_DDL = "key string, version int, month timestamp, kind string"
JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
ORDER = VersionOrder("version")


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, SCHEMA_DDL, *values)


@pytest.fixture
def stored(spark, tmp_path, rows) -> Table:
    return Table(spark, str(tmp_path / "table"), rows().schema, ("month", "kind"))


def list_data_files(stored: Table, month_glob: str = "*") -> set[Path]:
    return set(Path(stored.path).glob(f"month={month_glob}/*/part-*"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_special_partition_values_round_trip_and_can_be_cleared(
    spark, tmp_path, rows, file_format
):
    stored = Table(spark, str(tmp_path), rows().schema, ("month", "kind"), file_format)
    kinds = ["00731", "731", "a/b =%41'\\", "", " é ", "..", "null"]
    records = sorted((kind, 1, JAN, kind) for kind in kinds)
    assert stored.overwrite_partitions(rows(*records)) == {
        (str(JAN), kind) for kind in kinds
    }
    assert rows_of(stored.read()) == records
    stored.replace(rows(("731", 2, JAN, "731")))
    assert rows_of(stored.read()) == [("731", 2, JAN, "731")]


def test_missing_table_raises_on_read_but_not_read_or_empty(stored):
    assert stored.read_or_empty().count() == 0
    with pytest.raises(AnalysisException):
        stored.read()


def test_read_leading_prunes_partitions(stored, rows):
    assert stored.read_leading(lambda month: True).count() == 0
    stored.append(rows(("a", 1, JAN, ""), ("b", 1, FEB, "")))
    february_df = stored.read_leading(lambda month: month >= "2024-02")
    assert rows_of(february_df) == [("b", 1, FEB, "")]
    assert len(february_df.inputFiles()) == 1


def test_overwrite_preserves_files_in_other_partitions(stored, rows):
    stored.overwrite_partitions(rows(("a", 1, JAN, "x"), ("b", 1, FEB, "x")))
    january_files = list_data_files(stored, "2024-01*")
    stored.overwrite_partitions(rows(("c", 1, FEB, "x")))
    assert rows_of(stored.read(), "key") == [("a",), ("c",)]
    assert january_files and list_data_files(stored, "2024-01*") == january_files


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_clears_only_specified_partitions(
    stored, rows, set_option, session_mode
):
    set_option("spark.sql.sources.partitionOverwriteMode", session_mode)
    stored.replace(
        rows(*((f"{m:%b}{k}", 1, m, k) for m in (JAN, FEB, MAR) for k in "xy"))
    )
    stored.replace(rows(("new", 1, JAN, "x")), [(str(JAN),), (str(FEB),)])
    assert rows_of(stored.read(), "key") == [("Marx",), ("Mary",), ("new",)]
    assert not list(Path(stored.path).glob("month=2024-02*"))
    stored.replace(rows(), [(str(MAR), "x")])
    assert rows_of(stored.read(), "key") == [("Mary",), ("new",)]
    stored.replace(rows())
    assert stored.read().count() == stored.read_as_stored().count() == 0


@pytest.mark.parametrize("partition_by", [(), ("kind",)])
def test_writes_one_file_per_partition_unless_oversized(
    spark, tmp_path, set_option, partition_by
):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "'x' AS kind"
    )

    def write_and_count_files(target_size: str) -> int:
        set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", target_size)
        Table(spark, str(tmp_path / target_size), df.schema, partition_by).append(df)
        return len(list((tmp_path / target_size).rglob("part-*")))

    assert write_and_count_files("64m") == 1
    assert write_and_count_files("200k") >= 4


def test_partition_overwrite_rejects_unpartitioned_table(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="no partitions"):
        Table(spark, str(tmp_path), rows().schema).overwrite_one_partition(rows())


def test_append_new_deduplicates_with_null_safe_equality(spark, tmp_path, rows):
    log = Table(spark, str(tmp_path / "log"), rows().schema)
    first_batch = [("a", None, JAN, "x"), ("a", None, FEB, "x")]
    assert log.append_new(rows(*first_batch), ["key", "version"]) == 1
    assert (
        log.append_new(rows(*first_batch, ("a", 1, JAN, "x")), ["key", "version"]) == 1
    )
    assert log.append_new(rows(*first_batch), ["key", "version"]) == 0
    assert rows_of(log.read(), "version") == [(None,), (1,)]


def test_append_does_not_commit_temp_files_from_aborted_write(spark, tmp_path, rows):
    log = Table(spark, str(tmp_path), rows().schema)
    rows(("killed", 1, JAN, "x")).write.parquet(
        f"{tmp_path}/_temporary/0/task_0_0000_m_000000"
    )
    log.append(rows(("a", 1, JAN, "x")))
    assert rows_of(log.read(), "key") == [("a",)]


def test_journal_preserves_entry_order(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert (journal.size(), journal.latest()) == (0, {})
    for number in range(9):
        journal.append(number=number, text="é")
        assert (journal.size(), journal.latest()) == (
            number + 1,
            {"number": number, "text": "é"},
        )
    assert [entry["number"] for entry in journal.entries(7)] == [7, 8]


def test_upsert_rewrites_only_affected_partitions(stored, rows):
    target = KeyedTable(stored, "key")
    first_batch = rows(
        ("moves", 1, JAN, "x"), ("stays", 1, FEB, "x"), ("far", 5, MAR, "x")
    )
    assert target.upsert(first_batch, ORDER) == MergeCounts(inserted=3, replaced=0)
    march_files = list_data_files(stored, "2024-03*")
    version = target.version()

    second_batch = rows(
        ("moves", 2, FEB, "x"), ("new", 1, FEB, "y"), ("far", 5, JAN, "x")
    )
    assert target.upsert(second_batch, ORDER) == MergeCounts(inserted=1, replaced=1)
    assert rows_of(stored.read()) == [
        ("far", 5, MAR, "x"),
        ("moves", 2, FEB, "x"),
        ("new", 1, FEB, "y"),
        ("stays", 1, FEB, "x"),
    ]
    assert list_data_files(stored, "2024-03*") == march_files
    assert target.changed_since(version) == {
        (str(JAN), "x"),
        (str(FEB), "x"),
        (str(FEB), "y"),
    }

    all_files = list_data_files(stored)
    version = target.version()
    assert target.upsert(second_batch, ORDER) == MergeCounts(inserted=0, replaced=0)
    assert (list_data_files(stored), target.version()) == (all_files, version)
    assert not list(Path(stored.path, "_staging").iterdir())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_upsert_copies_unchanged_rows_of_large_file_without_shuffle(
    spark, tmp_path, rows, monkeypatch, file_format
):
    def make_batch(count: int, version: int):
        key = F.sha2(F.col("id").cast("string"), 256)
        columns = key, F.lit(version), instant(JAN), F.lit("")
        return spark.range(count).select(*columns).toDF(*stored.schema.names)

    stored = Table(
        spark, str(tmp_path / "table"), rows().schema, ("month", "kind"), file_format
    )
    target = KeyedTable(stored, "key")
    target.upsert(make_batch(50_000, 1), ORDER)
    shuffled_row_counts = spy_on_dataframe_method(
        monkeypatch, spark, "hint", lambda df: df.count()
    )
    assert target.upsert(make_batch(100, 2), ORDER) == MergeCounts(
        inserted=0, replaced=100
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "replace", crash)
        target.upsert(make_batch(40, 3), ORDER)
    target.recover()

    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 5_000
    assert rows_of(stored.read().groupBy("version").count()) == [
        (1, 49_900),
        (2, 60),
        (3, 40),
    ]
    assert stored.read().select("key").distinct().count() == 50_000
    assert len(list_data_files(stored)) == 2


def test_upsert_recovers_all_rows_after_crash_during_partition_swap(
    stored, rows, monkeypatch
):
    target = KeyedTable(stored, "key")
    target.upsert(rows(("moves", 1, JAN, "x"), ("bystander", 1, JAN, "x")), ORDER)

    def delete_partition_and_crash(*_):
        """Simulate the worst case: a crash after deleting a partition but before replacing it."""
        shutil.rmtree(next(iter(list_data_files(stored))).parent)
        crash()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "replace", delete_partition_and_crash)
        target.upsert(rows(("moves", 2, FEB, "x")), ORDER)
    assert stored.read().count() == 0

    target.upsert(rows(("later", 1, MAR, "x")), ORDER)
    assert rows_of(stored.read(), "key", "month") == [
        ("bystander", JAN),
        ("later", MAR),
        ("moves", FEB),
    ]


def test_upsert_crash_before_journal_write_leaves_table_unchanged(
    stored, rows, monkeypatch
):
    target = KeyedTable(stored, "key")
    target.upsert(rows(("a", 1, JAN, "x")), ORDER)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Journal, "append", crash)
        target.upsert(rows(("a", 2, FEB, "x")), ORDER)
    target.recover()
    assert rows_of(stored.read()) == [("a", 1, JAN, "x")]


def test_inserts_preserve_existing_files_and_recover_without_duplicates(
    stored, rows, monkeypatch
):
    target = KeyedTable(stored, "key")
    append = Table.append
    target.upsert(rows(("old", 1, JAN, "x")), ORDER)
    original_files = list_data_files(stored)
    target.upsert(rows(("a", 1, JAN, "x")), ORDER)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            Table, "append", lambda self, df: crash(append(self, df.where("key = 'b'")))
        )
        target.upsert(rows(("b", 1, JAN, "x"), ("c", 1, JAN, "x")), ORDER)
    target.recover()
    assert rows_of(stored.read(), "key") == [("a",), ("b",), ("c",), ("old",)]
    assert original_files < list_data_files(stored)


def test_compaction_skips_compact_and_open_partitions_and_recovers_from_crash(
    stored, rows, monkeypatch
):
    for _ in range(4):
        stored.append(rows(("same", 1, JAN, ""), ("open", 1, MAR, "x")))
    stored.append(rows(("fine", 1, FEB, "x"), *[("large", 1, JAN, "y")] * 9))
    expected = rows_of(stored.read())
    skipped = list_data_files(stored, "2024-0[23]*")

    def delete_partition_and_crash(*_):
        crash(shutil.rmtree(next(iter(list_data_files(stored, "2024-01*"))).parent))

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "_write", delete_partition_and_crash)
        TableCompactor(stored, file_rows=4).run()
    assert TableCompactor(stored, file_rows=4).run() == 0
    assert rows_of(stored.read()) == expected
    assert len(
        list_data_files(stored, "2024-01*")
    ) == 1 + 3 and skipped < list_data_files(stored)
