from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ridetally.schemas import DATE, LONG, fields, build_schema
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.compaction import CompactionError, compact_files, get_file_stats
from ridetally.sources.periods import month_of
from ridetally.sources.tables import TableSpec, write_table
from tests.support import as_arrow, data_files, make_df, hour, values

SCHEMA = build_schema(fields(LONG, "station_id", "cnt"), fields(DATE, "dteday"))
LAYOUT = TableSpec("counts", SCHEMA, ("station_id", "dteday"), month_of)
MAY, JUNE = date(2011, 5, 1), date(2011, 6, 1)


@pytest.fixture
def rows(spark):
    def build_df(*records):
        return make_df(
            spark, [hour(day, station_id=s, cnt=cnt) for s, cnt, day in records], SCHEMA
        )

    return build_df


@pytest.fixture
def table(spark, out_dir, rows):
    counts_table = AmendableTable(spark, out_dir, LAYOUT)
    counts_table.overwrite(rows((1, 10, MAY), (2, 20, JUNE), (3, 30, JUNE)))
    return counts_table


def test_files_are_plain_snappy_parquet(table):
    assert pq.read_table(table.path).num_rows == 3
    footer = pq.read_metadata(Path(table.path, min(data_files(table.path))))
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_overwrite_drops_old_partitions_and_uses_default_partition_for_invalid_dates(
    table, rows
):
    table.overwrite(
        rows((1, 1, None), (2, 2, date(1905, 1, 1)), (3, 3, date(9999, 1, 1)))
    )
    assert table.periods() == {0}
    assert values(table.read([0, 201105]), "cnt") == [(1,), (2,), (3,)]


def test_failed_overwrite_preserves_existing_data(table, rows):
    failing_df = (
        rows((1, 1, MAY)).repartition(2).filter(assert_true(col("cnt") > 1).isNull())
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert values(table.read(), "cnt") == [(10,), (20,), (30,)]


def test_empty_table_preserves_columns(table, rows):
    assert table.overwrite(rows()).count() == 0
    assert table.stored_columns() == SCHEMA.names


def test_append_ignores_uncommitted_files_from_interrupted_append(table, rows):
    uncommitted_dir = Path(
        table.path, "_temporary/0/task_201101010000_0001_m_000000/period=201105"
    )
    pq.write_to_dataset(as_arrow([hour(MAY, cnt=40)], SCHEMA), uncommitted_dir)
    table.append(rows((4, 40, MAY)))
    assert values(table.read(), "cnt") == [(10,), (20,), (30,), (40,)]


def test_latest_amendment_applies_without_rewriting_base_files(table, rows):
    base_files = data_files(table.path)

    table.amend(
        rows((2, 21, JUNE), (4, 40, None)), outdated=rows((2, 0, JUNE), (3, 0, JUNE))
    )
    assert values(table.read(), "cnt") == [(10,), (21,), (40,)]
    table.amend(rows((3, 31, JUNE), (4, 41, None)), outdated=rows((2, 0, JUNE)))

    assert values(table.read(), "cnt") == [(10,), (31,), (41,)]
    assert values(table.read({201106}), "cnt") == [(31,)]
    assert data_files(table.path) == base_files
    assert values(table.overwrite(rows((2, 22, JUNE))), "cnt") == [(22,)]


def test_compaction_does_not_rewrite_unaffected_partitions(table, rows):
    may_files = {name for name in data_files(table.path) if "201105" in name}
    table.amend(rows((2, 21, JUNE), (4, 40, JUNE)))

    table.compact()

    assert sorted(pq.read_table(table.path)["cnt"].to_pylist()) == [10, 21, 30, 40]
    assert may_files < data_files(table.path)
    assert not data_files(f"{table.path}/_staging") and not table.is_amended()


def test_compaction_handles_partition_with_all_rows_deleted(table, rows):
    table.amend(rows(), outdated=rows((1, 0, MAY)))
    table.compact()
    assert values(table.read(), "cnt") == [(20,), (30,)]


def test_amendments_are_compacted_when_size_threshold_is_exceeded(table, rows):
    with patch("ridetally.sources.amendments.TOLERATED_BYTES", 0):
        for n_rows, expect_pending in ((1, True), (500, False)):
            table.amend(rows(*((n, n, MAY) for n in range(n_rows))))
            table.compact_if_overgrown()
            assert table.is_amended() == expect_pending
    assert table.read().count() == 502


def test_recovery_from_interrupted_partition_swap_is_idempotent(table, rows):
    original_replace = table.replace

    def drop_partitions_and_fail(periods, *_):
        original_replace(periods, rows())
        raise OSError("power cut")

    table.amend(rows((2, 21, JUNE)))
    with patch.object(table, "replace", drop_partitions_and_fail), pytest.raises(
        OSError
    ):
        table.compact()
    assert pq.read_table(table.path)["cnt"].to_pylist() == [10]
    assert values(table.read(), "cnt") == [(10,), (21,), (30,)]
    assert values(table.read([201105]), "cnt") == [(10,)]
    assert values(table.read([]), "cnt") == []

    table.recover()
    table.append(rows((5, 50, JUNE)))
    table.recover()

    assert values(table.read(), "cnt") == [(10,), (21,), (30,), (50,)]


def test_small_file_compaction_applies_amendments_and_is_idempotent(table, rows):
    table.append(rows((4, 40, JUNE)))
    table.amend(
        rows((2, 21, JUNE)), outdated=rows((3, 0, JUNE), (9, 0, date(2012, 1, 1)))
    )
    may_files = data_files(table.folder_of(201105))

    assert compact_files(table) == {201106, 201201}

    assert sorted(pq.read_table(table.path)["cnt"].to_pylist()) == [10, 21, 40]
    assert get_file_stats(table).n_files == 2
    assert data_files(table.folder_of(201105)) == may_files
    compacted_files = data_files(table.path)
    assert compact_files(table) == set()
    assert data_files(table.path) == compacted_files


def test_target_file_size_determines_output_file_count(table, rows):
    for batch in range(1, 6):
        table.append(rows(*((100 * batch + n, n, JUNE) for n in range(20))))
    target_bytes = get_file_stats(table, 201106).n_bytes // 3 + 1

    assert compact_files(table, file_bytes=1) == set()
    assert compact_files(table, target_bytes) == {201106}
    assert get_file_stats(table, 201106).n_files == 3
    assert compact_files(table, target_bytes) == set()
    assert compact_files(table) == {201106}
    assert get_file_stats(table, 201106).n_files == 1
    assert table.read().count() == 103


def test_corrupted_compaction_output_is_not_published(table, rows):
    def write_corrupted_table(staged_df, path):
        return write_table(staged_df.withColumn("cnt", col("cnt") + 1), path)

    table.append(rows((4, 40, JUNE)))
    original_files = data_files(table.folder_of(201106))
    with patch("ridetally.sources.tables.write_table", write_corrupted_table):
        with pytest.raises(CompactionError):
            compact_files(table)
    table.recover()

    assert data_files(table.folder_of(201106)) == original_files
    assert values(table.read(), "cnt") == [(10,), (20,), (30,), (40,)]
