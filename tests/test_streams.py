"""Test that streaming queries match batch results regardless of arrival order and restarts."""

from datetime import datetime

import pytest

from tests.comparing import assert_matches_definition, assert_same_rows
from tests.odd_rows import ARRIVAL_TIMES
from wattledger import queries
from wattledger.functions.times import timestamp_literal
from wattledger.plans.plants.hubs import Hub
from wattledger.plans.plants.readings import DEFAULT_RUN_TIME, REAL, read_raw
from wattledger.plans.plants.redelivery import FILE_HUB, apply_deliveries
from wattledger.sources.tables import StoredTable

STREAMING_QUERIES = [
    name
    for name in queries.__all__
    if name.startswith(
        ("plant_readings", "silver_hub", "silver_dim", "silver_fact", "stream_")
    )
]


def test_old_load_date_rejects_all_readings(spark, odd_dir):
    assert queries.plant_readings(
        spark, odd_dir, run_time=datetime(2024, 1, 1)
    ).isEmpty()


def test_hub_key_must_include_hash_key():
    with pytest.raises(ValueError, match="hash_key"):
        Hub("hub", REAL, ("plant_name", "value_date"))


def test_apply_deliveries_is_order_independent_and_idempotent(spark, odd_dir):
    raw_df = read_raw(spark, odd_dir, REAL)
    hub = StoredTable(spark, FILE_HUB)
    first, second, last = ARRIVAL_TIMES
    for arrival in (second, last, first, last):
        apply_deliveries(
            hub,
            raw_df.filter(raw_df.modification_date == timestamp_literal(arrival)),
            DEFAULT_RUN_TIME,
        )
    stored_df = hub.read().drop("modification_date")
    assert_matches_definition(stored_df, "redelivered_file_replace", odd_dir)


def test_redelivery_with_null_names_deletes_file_rows_and_supersedes_late_data(spark):
    hub = StoredTable(spark, FILE_HUB)

    def apply_delivery(path, name, day):
        raw_df = spark.sql(
            """
            SELECT string(:name) AS nombre, DATE '2025-01-01' AS fecha, 1 AS hora, '1' AS valor,
                'solar' AS resource, :path AS file_path,
                make_timestamp_ntz(2025, 1, :day, 0, 0, 0) AS modification_date
            """,
            {"path": path, "name": name, "day": day},
        )
        apply_deliveries(hub, raw_df, DEFAULT_RUN_TIME)

    for delivery in [
        ("other", "A", 2),
        ("sent", "B", 2),
        ("sent", None, 4),
        ("sent", "C", 3),
    ]:
        apply_delivery(*delivery)
    assert_same_rows(hub.read().select("record_source", "plant_name"), [("other", "A")])
