"""Test helpers for building small input tables and comparing results."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ridetally import schemas
from ridetally.definitions import build_sql
from ridetally.operators.summaries import summarise_days, summarise_weeks
from ridetally.plans.warehouse import Warehouse
from ridetally.sources import inputs

TABLES = {
    "rentals": inputs.RENTALS,
    "uploads": inputs.UPLOADS,
    "corrections": inputs.CORRECTIONS,
    "stations": inputs.STATIONS,
    "cities": inputs.CITIES,
}
HEADER = ",".join(schemas.SOURCE.names)


def hour(day="2011-06-01", hr=8, station_id=1, **overrides) -> dict:
    """Build a valid hourly feed row, then apply any overrides. `feed` adds its `row_no`."""
    dteday = date.fromisoformat(day) if isinstance(day, str) else day
    base_date = dteday or date(2011, 6, 1)
    return {
        "city_id": 1,
        "station_id": station_id,
        "received_at": datetime.combine(base_date, time())
        + timedelta(hours=(hr or 0) + 1),
        "instant": 1,
        "dteday": dteday,
        "season": (base_date.month + 2) // 3,
        "yr": base_date.year - 2011,
        "mnth": base_date.month,
        "hr": hr,
        "holiday": 0,
        "weekday": base_date.isoweekday() % 7,
        "workingday": int(base_date.weekday() < 5),
        "weathersit": 1,
        "temp": 0.5,
        "atemp": 0.5,
        "hum": 0.5,
        "windspeed": 0.25,
        "casual": 2,
        "registered": 8,
        "cnt": 10,
        **overrides,
    }


def feed(*rows: dict) -> list[dict]:
    """Add a sequential `row_no` to each row that does not already have one."""
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)]


def csv_line(row: dict) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in schemas.SOURCE.names
    )


def csv_text(*rows: dict) -> str:
    return "\n".join([HEADER, *map(csv_line, rows)]) + "\n"


def upload(file_id: int, text: str | None, station_id: int = 1) -> dict:
    return {
        "file_id": file_id,
        "city_id": 1,
        "station_id": station_id,
        "received_at": datetime(2013, 1, 1),
        "file_name": "upload.csv",
        "csv_text": text,
    }


def correction(
    correction_id: int, row: dict, issued_day: int = 1, withdrawn: bool = False
) -> dict:
    issued_at = datetime(2013, 1, issued_day)
    return {
        **row,
        "correction_id": correction_id,
        "issued_at": issued_at,
        "withdrawn": withdrawn,
    }


def as_arrow(rows: list[dict], schema=schemas.RENTALS) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema=schemas.RENTALS) -> DataFrame:
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def write_inputs(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            as_arrow(rows.get(name, []), table.schema), table.path(str(data_dir))
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query against the tables in `data_dir`."""
    return run_sql(data_dir, build_sql(name))


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def data_files(directory: str) -> set[str]:
    """Return the relative paths of all Parquet part files under `directory`."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_fields, expected_fields = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"columns {actual_fields} instead of {expected_fields}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    fields_floats_last = sorted(
        expected_fields, key=lambda column: pa.types.is_floating(column[1])
    )
    sort_keys = [(name, "ascending") for name, _ in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, data_type in fields_floats_last:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(data_type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def assert_summaries_match_hourly(warehouse: Warehouse) -> None:
    """Assert that the daily and weekly tables match summaries recomputed from the hourly table."""
    assert_same_rows(warehouse.daily.read(), summarise_days(warehouse.hourly.read()))
    assert_same_rows(warehouse.weekly.read(), summarise_weeks(warehouse.hourly.read()))
