"""Helpers for building small shop datasets and comparing query results."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillbook.operators.skew import HOT_KEY_ROWS_SETTING
from tillbook.sources.schemas import DATE, MOMENT, MONEY, TABLES
from tillbook.statements import load_sql_statements
from tillbook.storage.keyed_table import RANGE_ROWS_SETTING

SQL_STATEMENTS = load_sql_statements()
day = date.fromisoformat

_PARSERS_BY_TYPE = {
    DATE: date.fromisoformat,
    MOMENT: datetime.fromisoformat,
    MONEY: Decimal,
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Result(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.dtypes, rows(df))


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(records: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding doubles to 14 significant digits so engines agree."""
    records = rows(records) if isinstance(records, DataFrame) else records
    return Counter(
        tuple(
            float(f"{value:.14g}") if isinstance(value, float) else value
            for value in row
        )
        for row in records
    )


def write_table(path: Path, table: str, records: list[dict]) -> None:
    """Write ``records`` to Parquet with the schema of ``table``. Dates and prices may be strings."""
    unknown_columns = {name for record in records for name in record} - set(
        TABLES[table]
    )
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    columns = {}
    for name, data_type in TABLES[table].items():
        values = [record.get(name) for record in records]
        if data_type in _PARSERS_BY_TYPE:
            values = [
                None if value is None else _PARSERS_BY_TYPE[data_type](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, to_arrow_type(data_type))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_shop(output_dir: Path, **tables: list[dict]) -> Path:
    assert set(tables) <= set(TABLES)
    for table in TABLES:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return output_dir


def run_sql(input_dir: Path, statement: str) -> Result:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = input_dir / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.read_parquet(str(file_pattern)).create_view(table)
        result = connection.sql(statement)
        data_types = [str(data_type).lower() for data_type in result.types]
        data_types = [
            _SPARK_TYPES.get(data_type, data_type) for data_type in data_types
        ]
        return Result(
            list(zip(result.columns, data_types, strict=True)), result.fetchall()
        )


def assert_matches_sql(
    result: DataFrame | Result, query_name: str, input_dir: Path
) -> None:
    actual = Result.of(result) if isinstance(result, DataFrame) else result
    expected = run_sql(input_dir, SQL_STATEMENTS[query_name])
    assert actual.columns == expected.columns
    assert to_multiset(actual.rows) == to_multiset(expected.rows)


def make_large_scale_session(
    spark: SparkSession, hot_key_rows: int = 5
) -> SparkSession:
    """Create a session that plans small tables as if they were large.

    Disables automatic broadcast joins and lowers the hot-key threshold and the rows per key range.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, str(hot_key_rows))
    session.conf.set(RANGE_ROWS_SETTING, "100")
    return session


def run_concurrently(
    names: Iterable[str], action: Callable[[str], object]
) -> Mapping[str, Future]:
    """Run ``action`` for each name in a thread pool, since planning time dominates small jobs."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_table_scans(
    spark: SparkSession, action: Callable[[], object], table_name: str
) -> int:
    """Count scans of ``table_name`` across the physical plans of all queries run by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(latest.apply, range(latest.size()))
        }

    previous_executions = get_recent_executions()
    action()
    plans = (
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id not in previous_executions
    )
    return sum(
        len(re.findall(rf"Location: .*/{table_name}\.parquet", plan)) for plan in plans
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Return Spark metrics for each stage run by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


def read_json(path: Path):
    return json.loads(path.read_text())
