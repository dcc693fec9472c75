"""Test helpers for building small inputs and comparing results."""

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.schema import LABELLED_PLAYERS_SCHEMA
from placewise.sources.tables import DECLARED_SCHEMAS

FEED_START = datetime(2024, 3, 4)

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
}


def player(player_id: str, **values) -> dict:
    """Build a complete player row with valid defaults, overridden by ``values``."""
    defaults = dict.fromkeys(LABELLED_PLAYERS_SCHEMA.names, 0) | {
        "player_id": player_id,
        "group_id": f"team-{player_id}",
        "match_id": "match",
        "match_type": "solo",
        "match_duration": 1400,
        "max_place": 5,
        "num_groups": 5,
        "kill_place": 1,
        "rank_points": 1500,
        "damage_dealt": 50.0,
        "walk_distance": 500.0,
        "weapons_acquired": 2,
        "win_place_perc": 0.5,
    }
    return defaults | values


def make_delivery(delivery_id: int, player_id: str, minute: int = 0, **values) -> dict:
    """Build a feed row received ``minute`` minutes after its match ended."""
    timestamps = {
        "ended_at": FEED_START,
        "received_at": FEED_START + timedelta(minutes=minute),
    }
    return {"delivery_id": delivery_id, **timestamps, **player(player_id, **values)}


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = LABELLED_PLAYERS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table to ``<name>.parquet`` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, DECLARED_SCHEMAS[name])
    return str(data_dir)


def read_as_pandas(data_dir: str, table_name: str = "train_players") -> pd.DataFrame:
    """Read an input table into pandas for brute-force reference calculations."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def pandas_to_rows(pdf: pd.DataFrame) -> list[list]:
    """Convert a pandas DataFrame to lists of Python values, using None for missing values."""
    return pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def submit_for_selected_tests(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``func(name)`` concurrently for each selected test that uses the calling module fixture.

    Small Spark jobs mostly wait on the scheduler, so running them concurrently is much faster.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object,
    function: str,
    when: Callable[..., bool],
    seen_as: type = SimulatedJobFailure,
) -> Iterator[None]:
    """Inject a failure just before a call to ``function`` whose positional arguments satisfy ``when``.

    The enclosed block is expected to raise ``seen_as``.
    """
    original = getattr(owner, function)

    def fail_or_delegate(*args, **kwargs):
        if when(*args):
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(seen_as):
        patch.setattr(owner, function, fail_or_delegate)
        yield


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key`` to a column's value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within a small floating-point tolerance."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return (
            exact_values,
            [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)],
            repr(row),
        )

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                or math.isnan(a)
                and math.isnan(b)
            )
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        mismatches = [
            (position, a, b) for position, (a, b) in pairs if not values_match(a, b)
        ]
        assert (
            not mismatches
        ), f"(position, found, expected) in the row {actual_row[:3]}: {mismatches}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the columns, types and rows DuckDB returns for ``sql`` on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        expected = connection.sql(sql)
        columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types))
        ), expected.types
        assert_same_rows(result.collect(), expected.fetchall())


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started within the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
