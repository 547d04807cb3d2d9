"""Test data builders and pure Python reference implementations shared across tests."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from hazecast.schema import MEASURES, TABLE_SCHEMAS
from hazecast.sql import expand_sql_template
from tests.compare import run_sql

START = datetime(2024, 3, 7)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def hours(count: float) -> datetime:
    return START + timedelta(hours=count)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Omitted columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table in ``folder``."""
    for name, rows in tables.items():
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def write_csv_files(folder: Path, lines: list[dict]) -> None:
    """Write rows of the ``csv_lines`` table to CSV files on disk."""
    for line in sorted(lines, key=lambda line: line["line_id"]):
        path = Path(folder, line["file_name"])
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line_text"] + "\n")


def make_ramp_readings(
    n_hours: int, district: str = "a", first_id: int = 0
) -> list[dict]:
    """Build complete hourly readings with pm25 values 0, 1, 2 and so on."""
    defaults = {**dict.fromkeys(MEASURES, 1.0), "aqi": "1", "district": district}
    return [
        {**defaults, "reading_id": first_id + i, "obs_ts": hours(i), "pm25": float(i)}
        for i in range(n_hours)
    ]


def make_readings_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table("air_readings", rows), TABLE_SCHEMAS["air_readings"]
    )


def expected_examples(tables: str) -> pd.DataFrame:
    """Compute the finite-valued examples, with all features and split assignments, in DuckDB."""
    return run_sql(expand_sql_template("${finite_examples}"), tables).to_pandas()


def calendar_features(timestamp: datetime) -> dict[str, float]:
    hour_angle = math.tau * timestamp.hour / 24
    day_angle = math.tau * timestamp.weekday() / 7
    return {
        "is_weekend": float(timestamp.weekday() >= 5),
        "hour_sin": math.sin(hour_angle),
        "hour_cos": math.cos(hour_angle),
        "day_of_week_sin": math.sin(day_angle),
        "day_of_week_cos": math.cos(day_angle),
    }


def find_leaf(tree, values: dict) -> int:
    """Return the leaf index for one row. Features missing from ``values`` take the right branch."""
    node = 0
    while node < len(tree.thresholds):
        value = values.get(tree.split_features[node])
        threshold = tree.thresholds[node]
        goes_left = value is not None and threshold is not None and value <= threshold
        node = 2 * node + (1 if goes_left else 2)
    return node - len(tree.thresholds)


def predict(model, values: dict) -> float:
    return model.base + sum(
        tree.leaf_values[find_leaf(tree, values)] for tree in model.trees
    )


def indicators(model, district: str) -> dict[str, float]:
    feature_names = [name for name in model.split_names if name.startswith("district=")]
    return {name: float(name == f"district={district}") for name in feature_names}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, values: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
