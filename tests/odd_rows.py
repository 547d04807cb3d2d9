"""Small input tables covering edge cases. All names and values are synthetic.

The data is skewed: one district holds over a third of the rows, most with the same timestamp.
The time range includes New York's daylight saving gap on 10 March 2024.
"""

import math
import random
from datetime import datetime, timedelta

from hazecast.schema import BASE_FEATURES, CALENDAR_FEATURES, LAG_COLUMNS, MEASURES
from tests.helpers import hours

HOT_DISTRICT = "Centre"
SERIES_LENGTHS = {
    HOT_DISTRICT: 150,
    "": 110,
    "NA": 100,
    'Quay, "Old" \\ ${town}\'s': 120,
    " padded ": 70,
    "two\r\nlines\n": 60,
    "caf\u00e9": 60,
    "cafe\u0301": 60,
    "\uff5e wide": 40,
    "\U0001f32b fog": 40,
    "stuck": 60,
    "Stuck": 25,
    "short": 24,
    "single": 1,
    None: 30,
}
_SENTINEL_TIMES = (
    datetime(1000, 1, 9),
    datetime(1582, 10, 10, 5),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(9999, 12, 31, 12),
)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -999.0, -0.0)
_BAD_DATES = (
    None,
    "",
    "31/2/2024",
    "1-2-2024",
    "5/3/24",
    "1/1/0000",
    "\u0667/3/2024",
    "7/3/2024\t",
)
_BAD_HOURS = (
    None,
    "",
    "7:30",
    "noon",
    "100",
    "7:00:00:00",
    "-1",
    "2024-03-08 05:00:00",
)
_EDGE_CASE_FIELDS = (
    "",
    "NA",
    '"NA"',
    " NA",
    "null",
    "NaN",
    '"12,5"',
    "<2",
    "12f",
    "1e",
    " 1.5E+1 ",
    "0x1p3",
)


def _make_values(rng: random.Random, pm25: float, edge_case_rate: float) -> dict:
    values = {name: round(rng.uniform(0, 100), 1) for name in MEASURES}
    values |= {
        "pm25": round(pm25, 2),
        "pm10": round(1.5 * pm25 + rng.random(), 1),
        "so2": 1013.3,
    }
    for name in MEASURES:
        if rng.random() < edge_case_rate:
            values[name] = rng.choice(_EDGE_CASE_NUMBERS)
    return values | {
        "aqi": (
            None
            if rng.random() < edge_case_rate
            else rng.choice(["1", "Fair", "", "NA"])
        )
    }


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for district_index, (district, length) in enumerate(SERIES_LENGTHS.items()):
        is_clean = length <= 40 or district == "NA"
        hour_offsets = [
            offset
            for offset in range(length)
            if is_clean or offset < 30 or rng.random() > 0.02
        ]
        if district == HOT_DISTRICT:
            hour_offsets += [74] * 350
        if district == " padded ":
            hour_offsets = [offset + 200 * (offset // 20) for offset in hour_offsets]
        for offset in hour_offsets:
            pm25 = 50 + 30 * math.sin(offset / 9 + district_index) + rng.gauss(0, 2)
            obs_ts = hours(offset)
            if not is_clean and rng.random() < 0.05:
                obs_ts = rng.choice(
                    [
                        None,
                        obs_ts + timedelta(minutes=30),
                        obs_ts + timedelta(microseconds=5),
                    ]
                )
            values = _make_values(
                rng, 12.3 if district == "stuck" else pm25, 0 if is_clean else 0.008
            )
            rows.append({"district": district, "obs_ts": obs_ts, **values})
    rows += [
        {"district": HOT_DISTRICT, "obs_ts": obs_ts, **_make_values(rng, 50, 0)}
        for obs_ts in _SENTINEL_TIMES
    ]
    rng.shuffle(rows)
    ids = rng.sample(range(-500, 10**12), len(rows))
    return [{"reading_id": reading_id, **row} for reading_id, row in zip(ids, rows)]


def _make_sheet_row(rng: random.Random, reading: dict) -> dict:
    obs_ts = reading["obs_ts"] or hours(0)
    day, hour = (
        (obs_ts - timedelta(days=1), obs_ts.hour + 24)
        if obs_ts.hour < 2
        else (obs_ts, obs_ts.hour)
    )
    date_text = rng.choice([f"{day.day}/{day.month}/{day.year}", f" {day:%d/%m/%Y} "])
    time_text = rng.choice([f"{hour}", f"{hour:02}:00", f" {hour}:00:00 "])
    return reading | {
        "row_id": reading["reading_id"],
        "date_text": rng.choice(_BAD_DATES) if rng.random() < 0.03 else date_text,
        "time_text": rng.choice(_BAD_HOURS) if rng.random() < 0.03 else time_text,
    }


def _make_csv_line(rng: random.Random, reading: dict, columns: list[str]) -> str:
    """Format a reading as a CSV line, occasionally corrupting it on purpose."""
    row = _make_sheet_row(rng, reading) | {
        "remarks": 'said "calm", twice' * rng.choice([1, 400])
    }
    if reading["obs_ts"] and rng.random() < 0.3:
        row["time_text"] = f"{reading['obs_ts']:%Y-%m-%d %H:%M:%S}"
    fields = []
    for column in columns:
        text = "" if row[column] is None else " ".join(str(row[column]).splitlines())
        if '"' in text or "," in text or rng.random() < 0.05:
            text = '"' + text.replace('"', '""') + '"'
        fields.append(rng.choice(_EDGE_CASE_FIELDS) if rng.random() < 0.005 else text)
    line = ",".join(fields)
    malformed_lines = [
        "",
        " ",
        f"{line},",
        line[:20],
        f'"{line}',
        f'x"{line}',
        f'{line}"" ',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.04 else line


def _make_messages(
    rng: random.Random,
    readings: list[dict],
    id_column: str,
    issued_column: str,
    day_offsets: list,
) -> list:
    rows = []
    for message_id, reading in enumerate(rng.choices(readings, k=300)):
        obs_ts = reading["obs_ts"]
        day_offset = rng.choice(day_offsets)
        shift = timedelta(minutes=rng.choice([0, 0, 0, 20, -6000]))
        rows.append(
            _make_values(rng, rng.uniform(0, 90), 0.05)
            | {
                id_column: message_id,
                "district": "new" if rng.random() < 0.03 else reading["district"],
                "obs_ts": obs_ts and obs_ts + shift,
                issued_column: None if day_offset is None else hours(24 * day_offset),
            }
        )
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _make_estimates(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    for estimate_id, reading in enumerate(rng.choices(readings, k=1500)):
        model_name = rng.choice(["exact", "noisy", "Noisy", "it's `odd`.", ""])
        error = 0 if model_name == "exact" else rng.choice([-2.0, 2.0, rng.gauss(0, 5)])
        estimate = (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.03
            else (reading["pm25"] or 0) + error
        )
        rows.append(
            reading
            | {
                "estimate_id": estimate_id,
                "model_name": model_name,
                "estimate": estimate,
            }
        )
    rows += rng.choices(rows, k=100)
    return rng.sample(rows, len(rows))


def _make_trees(rng: random.Random) -> list[dict]:
    edge_case_features = [None, "unknown", "pm25", "district=nowhere"]
    district_features = [f"district={name}" for name in list(SERIES_LENGTHS)[:6]]
    features_by_model = {
        "onehot": [*BASE_FEATURES, *district_features, *edge_case_features],
        "lags_only": [
            *LAG_COLUMNS * 3,
            *CALENDAR_FEATURES,
            "pm10",
            "district=NA",
            None,
        ],
    }
    trees = []
    for model_name, feature_names in features_by_model.items():
        for n_splits in (7, 7, 7, 7, 7, 7, 7, 7, 9, 3, 0):
            features = rng.choices(feature_names, k=n_splits)
            thresholds = [
                (
                    rng.uniform(20, 80)
                    if name in BASE_FEATURES[:12]
                    else rng.uniform(0.01, 0.99)
                )
                for name in features
            ]
            if n_splits and rng.random() < 0.6:
                thresholds[rng.randrange(n_splits)] = rng.choice(
                    [None, math.nan, math.inf, -1.5]
                )
            leaves = [
                rng.choice([None, *[rng.uniform(0, 12)] * 9])
                for _ in range(n_splits + 1)
            ]
            trees.append((model_name, features, thresholds, leaves))
    columns = ("model_name", "split_features", "thresholds", "leaf_values")
    return [
        {"tree_id": tree_id, **dict(zip(columns, tree))}
        for tree_id, tree in enumerate([*trees, trees[0]])
    ]
