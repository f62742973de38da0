"""Test query parameters and the tables that queries write as side effects."""

from tests.comparing import assert_same_rows, get_expected_rows
from wattledger import queries
from wattledger.plans.audits.values import DEFECT_FLAGS, USABLE_ROWS
from wattledger.plans.landing.bronze import YEARLY_FILES
from wattledger.plans.landing.evolution import with_inferred_schema
from wattledger.plans.output.series import interpolate_short_gaps
from wattledger.plans.yearly.feeds import HYDROPOWER, RENEWABLE_PRODUCTION, raw_table
from wattledger.session import materialize
from wattledger.sources.tables import StoredTable


def test_every_plant_row_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    quarantined_df = queries.plant_quarantine(spark, odd_dir, str(tmp_path)).drop(
        *DEFECT_FLAGS
    )
    valid_df = StoredTable(spark, USABLE_ROWS, str(tmp_path)).read()
    rows_without_resource = [
        row[:5] + row[6:] for row in get_expected_rows("plant_rows", odd_dir)
    ]
    assert_same_rows(valid_df.union(quarantined_df), rows_without_resource)


def test_entity_lookup_stores_all_rows_and_prevents_sql_injection(
    spark, odd_dir, tmp_path
):
    result_df = queries.clustered_entity_lookup(
        spark, odd_dir, str(tmp_path), entity="' OR '' = '"
    )
    assert result_df.isEmpty()
    stored_df = spark.read.parquet(f"{tmp_path}/*/data/*")
    assert_same_rows(stored_df, raw_table(RENEWABLE_PRODUCTION).read(spark, odd_dir))


def test_type_widening_preserves_all_values(spark, odd_dir, tmp_path):
    queries.yearly_type_widening(spark, odd_dir, str(tmp_path))
    tables = with_inferred_schema(YEARLY_FILES).tables(
        spark, f"{tmp_path}/bronze_inferred"
    )
    years = ["2018", "2019", "2020", "2020", "2020", "2023/24", "2100"]
    assert_same_rows(
        tables[HYDROPOWER].read().select("year"), [(year,) for year in years]
    )


def test_gap_filling_is_idempotent(spark, odd_dir):
    filled_df = materialize(queries.short_gap_fill(spark, odd_dir, max_gap_hours=3))
    assert not filled_df.filter("estimated").isEmpty()
    assert interpolate_short_gaps(filled_df, 3).filter("estimated").isEmpty()
