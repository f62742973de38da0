"""Test silver and gold tables against hand-calculated results on small synthetic datasets."""

import hashlib
from datetime import date, datetime

import pytest

from tests.comparing import assert_same_rows
from tests.odd_rows import make_hourly_tables, make_raw_tables, write_tables
from wattledger import queries

DAY = date(2024, 12, 30)
TEN = datetime(2024, 12, 30, 10)
ELEVEN = datetime(2024, 12, 30, 11)
EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)
RUN = datetime(2025, 3, 1)
FILE = ("f", EARLY)


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


RAW = {
    "plant_real": [
        ("Sol", DAY, 10, "1,0", "solar", *FILE),
        ("Sol", DAY, 10, "4,0", "solar", "f", LATE),
        ("Sol", DAY, 11, "0,25", "solar", *FILE),
        ("Sol", DAY, 24, "s/i", "solar", *FILE),
        (None, DAY, 10, "9", "solar", *FILE),
    ],
    "plant_coordinated": [
        ("Sol", ELEVEN, "7", "solar", *FILE),
        ("Sol", TEN, "3", "solar", "g", LATE),
    ],
    "plant_reductions": [("Aire", TEN.replace(minute=45), ",5", "eolic", *FILE)],
    "hydropower_consumption": [
        ("Perú", 2000, 1.0, *FILE),
        ("Perú", 2003, 4.0, *FILE),
        ("Perú", 2003, 2.0, *FILE),
        ("Perú", 2100, 8.0, *FILE),
        ("G7", 2000, 1.0, *FILE),
        (None, 2000, 1.0, *FILE),
    ],
    "renewable_energy_consumption": [
        ("PER Ú", 2000, 1.0, 1.0, None, 0.0, *FILE),
        ("per", 2003, 2.0, 0.5, 1.0, 0.0, *FILE),
        ("per", 2100, 0.0, 0.0, 0.0, 0.0, *FILE),
    ],
}
SHARES = {"Chile": 40.0, "South America": 65.0, "World": 25.0}
RAW["installed_solar"] = [(name, 2019, 1.0, *FILE) for name in SHARES]
RAW["modern_renewable_prod"] = [
    (name, 2019, 2.0, 3.0, 4.0, 5.0, *FILE) for name in SHARES
]
RAW["share_electricity_renewable"] = [
    (name, 2019, share, *FILE) for name, share in SHARES.items()
]

SHARES_BY_NORMALIZED_NAME = {"chile": 40, "southamerica": 65, "world": 25}
BOTH = sha256("SOLSOL")
REAL = sha256("SOL")
CUT = sha256("AIRE")
PERU = sha1("per")


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("gold_weekly_measure", "avg_real"),
        ("iso_week_measure", "avg_real"),
        ("gold_different_real_coordinated", "value_"),
        ("hourly_plan_deviation", "value_"),
    ],
)
def test_rounds_to_six_decimals_first(spark, tmp_path, all_cases_at_once, name, column):
    rounded = {"0,1250005": 0.13, "0,5050005": 0.51, "4,0349995": 4.04, "0,125": 0.12}
    data_dir = write_tables(
        make_hourly_tables([(x, TEN, x, None, None) for x in rounded]), tmp_path
    )

    def check(name, column):
        result_df = getattr(queries, name)(spark, data_dir)
        assert_same_rows(result_df.select(column), zip(rounded.values()))

    all_cases_at_once(check)


def test_availability_excludes_curtailed_unplanned_and_unmetered_hours(spark, tmp_path):
    measures = [
        (5, 6, None),
        (0, 4, None),
        (0, 3, 3),
        (0, 0, None),
        (None, 9, None),
        (-1, 2, 0),
    ]
    rows = [("A", TEN.replace(hour=hour), *row) for hour, row in enumerate(measures)]
    result_df = queries.plant_availability(
        spark, write_tables(make_hourly_tables(rows), tmp_path)
    )
    assert_same_rows(result_df, [("A", date(2024, 12, 1), 5, 1, 2, 0.5, 6)])


def test_anticorrelated_wind_and_solar_smooth_combined_output(spark, tmp_path):
    readings = [
        ("solar", 10, "1"),
        ("solar", 11, "7"),
        ("eolic", 10, "5"),
        ("eolic", 11, "3"),
    ]
    rows = [
        (resource, DAY, hour, value, resource, *FILE)
        for resource, hour, value in readings
    ]
    data_dir = write_tables(make_raw_tables(plant_real=rows), tmp_path)
    result_df = queries.solar_wind_complement(spark, data_dir)
    assert_same_rows(result_df, [(date(2024, 12, 1), 2, 8, 6, 0.5)])
