"""Shared test helpers for comparing results and building small input datasets."""

from __future__ import annotations

import datetime
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyway.definitions import sql_definition
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.schemas import SCHEMAS

BASE_FETCH_TIME = datetime.datetime(2014, 1, 1, 12)
DAILY_COUNTS_SCHEMA = (
    "date date, site_id string, dir1 bigint, dir2 bigint, total bigint"
)
MONTHLY_COUNTS_SCHEMA = (
    "year int, month int, site_id string, day_type string, adt bigint"
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, input_dir: str | Path) -> pd.DataFrame:
    """Run the named SQL definition and return a pandas DataFrame, with dates as timestamps."""
    return run_sql(sql_definition(name), input_dir).to_pandas(date_as_object=False)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, in the same format as `run_reference_sql`."""
    return df.toArrow().to_pandas(date_as_object=False)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values and then by their rounded floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        floats = [repr(round(value, 6)) for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both sides contain the same rows, ignoring order. Floats may differ by `tolerance`."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            all_close = all(
                _is_close(*pair, tolerance)
                for pair in zip(actual_row, expected_row, strict=True)
            )
            assert all_close, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, input_dir: str | Path
) -> None:
    """Assert that `result` has the same column names, types and rows as the output of the SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, input_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the named input table."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[table_name].split(",")
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def deliver(
    input_dir: Path, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append `rows` to an input table as a new Parquet file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(table, temp_path)
    temp_path.rename(table_dir / f"{len(list(table_dir.iterdir())):05d}.parquet")


def write_inputs(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `input_dir` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        deliver(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def daily_record(
    record_id, site_id, day, total, directions=(None, None), weather=(0.0,) * 6, hours=0
):
    """Build a daily record fetched `hours` after `BASE_FETCH_TIME`. `day` is a date or (year, month, day)."""
    day = day.timetuple()[:3] if isinstance(day, datetime.date) else day
    return (
        record_id,
        *day,
        site_id,
        *directions,
        total,
        *weather,
        BASE_FETCH_TIME + datetime.timedelta(hours=hours),
    )


def monthly_record(record_id, site_id, year, month, day_code, adt, hours=0):
    """Build a monthly record fetched `hours` after `BASE_FETCH_TIME`."""
    return (
        record_id,
        year,
        month,
        site_id,
        day_code,
        adt,
        BASE_FETCH_TIME + datetime.timedelta(hours=hours),
    )


def response_body(*lines: str) -> str:
    """Wrap script lines in the publisher's JSON response envelope."""
    script = "".join(f"\t{line}\r\n" for line in lines)
    return json.dumps({"jscall": [f"eval(({json.dumps({'val': script})}).val)"]})


def chart_body(matrix: list, snow=None) -> str:
    """Build a response body with `matrix` as its chart data and an optional snow lookup."""
    snow_lines = (
        []
        if snow is None
        else [f"days_with_snow_val = ({json.dumps({'val': snow})}).val;"]
    )
    return response_body(
        f"chart_data = {json.dumps(matrix, ensure_ascii=False)};", *snow_lines
    )


def consecutive_dates(start_date: str, count: int) -> list[datetime.date]:
    """Return `count` consecutive dates beginning at `start_date`."""
    return [
        datetime.date.fromisoformat(start_date) + datetime.timedelta(offset)
        for offset in range(count)
    ]


def read_as_external_client(table_path: Path, *columns: str) -> pa.Table:
    """Read columns of a stored table with plain PyArrow, as a client without this library would."""
    table = pq.read_table(table_path).select(columns)
    decoded_types = [
        dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(columns, decoded_types)))


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet part files recursively. Spark names each file uniquely, so a rewrite changes the result."""
    return set(directory.rglob("part-*.parquet"))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle bytes written by its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def peak_mean_rows_per_task(spark: SparkSession, action: Callable[[], object]) -> float:
    """Run `action` and return the highest per-stage mean of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counting shuffled rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def stop_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a crash just before a call to `method` whose arguments satisfy `when`, and assert that it occurs."""
    original_method = getattr(owner, method)

    def call_or_raise(*args):
        if when(*args):
            raise InterruptedError("stopped on purpose")
        return original_method(*args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(owner, method, call_or_raise)
        yield


def expect_crash_before_state(table_name: str, state: str):
    """Inject and expect a crash just before a table is set to `state`, such as 'changing' or 'complete'."""
    return stop_at(
        HadoopDirectory,
        "set_state",
        lambda directory, new_state: directory.uri.endswith(f"{table_name}.parquet")
        and new_state == state,
    )
