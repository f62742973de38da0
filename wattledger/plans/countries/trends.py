"""Trends over time for each entity. Inputs have at most one row per entity and year."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lag, least, lit, when

from wattledger.functions.regression import fit_line
from wattledger.plans.countries.current import read_current_years
from wattledger.plans.yearly.facts import ENTITY_YEAR_KEY
from wattledger.plans.yearly.feeds import RENEWABLE_PRODUCTION, RENEWABLE_SHARE

# Maps each renewable energy source to its production column. Ties are broken in this order.
ENERGY_SOURCE_COLUMNS = {
    "wind": "electricity_from_wind",
    "hydro": "electricity_from_hydro",
    "solar": "electricity_from_solar",
    "other": "other_renewables_including_bioenergy",
}

MIN_TREND_YEARS = 3


def compute_production_mix(yearly_df: DataFrame) -> DataFrame:
    """Compute each entity-year's production mix, its leading source and whether that changed.

    Null and negative amounts are treated as 0. Entity-years with no production are excluded.
    """
    amounts = {
        source: greatest(measure, lit(0.0))
        for source, measure in ENERGY_SOURCE_COLUMNS.items()
    }
    max_amount = greatest(*amounts.values())
    leading_source_expr = coalesce(
        *(when(amount == max_amount, source) for source, amount in amounts.items())
    )
    total = col("total_twh")
    leading_source = col("leading_source")
    previous_source = lag(leading_source).over(
        Window.partitionBy("entity").orderBy("year")
    )
    return (
        yearly_df.withColumns(
            {
                "total_twh": reduce(add, amounts.values()),
                "leading_source": leading_source_expr,
            }
        )
        .filter(total > 0)
        .select(
            *ENTITY_YEAR_KEY,
            total,
            *(
                (100 * amounts[source] / total).alias(f"{source}_percentage")
                for source in ENERGY_SOURCE_COLUMNS
            ),
            leading_source,
            coalesce(leading_source != previous_source, lit(False)).alias(
                "lead_changed"
            ),
        )
    )


def compute_compound_growth(
    yearly_df: DataFrame, lookback_years: int = 10
) -> DataFrame:
    """Compute annual growth factors of wind, hydro and solar production over ``lookback_years``."""
    source_cols = [
        col(ENERGY_SOURCE_COLUMNS[source]).alias(source)
        for source in ("wind", "hydro", "solar")
    ]
    start_year_window = (
        Window.partitionBy("entity", "energy_source")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-lookback_years, -lookback_years)
    )
    growth_factor = F.pow(col("end_twh") / col("start_twh"), 1 / lookback_years).alias(
        "growth_factor"
    )
    return (
        yearly_df.unpivot(ENTITY_YEAR_KEY, source_cols, "energy_source", "end_twh")
        .filter(col("end_twh") > 0)
        .withColumn("start_twh", F.max("end_twh").over(start_year_window))
        .dropna(subset="start_twh")
        .select(
            "entity", "energy_source", "year", "start_twh", "end_twh", growth_factor
        )
    )


def fit_share_trends(
    yearly_df: DataFrame, first_year: int, last_year: int, target_year: int
) -> DataFrame:
    """Fit a linear trend to each entity's renewable share and project it to ``target_year``."""
    in_range = col("year").between(first_year, last_year) & col("renewables").between(
        0, 100
    )
    trend = fit_line("year", "renewables")
    projected_share = least(greatest(trend.at(target_year), lit(0.0)), lit(100.0))
    return (
        yearly_df.filter(in_range)
        .groupBy("entity")
        .agg(
            count("*").alias("year_count"),
            trend.slope.alias("slope"),
            projected_share.alias("projected_share"),
        )
        .filter(col("year_count") >= MIN_TREND_YEARS)
    )


def renewable_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each entity's yearly production by source and flag leading source changes."""
    return compute_production_mix(
        read_current_years(spark, data_dir, RENEWABLE_PRODUCTION)
    )


def decade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing ten-year compound annual growth of wind, hydro and solar production."""
    return compute_compound_growth(
        read_current_years(spark, data_dir, RENEWABLE_PRODUCTION)
    )


def renewable_share_trend(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2010,
    last_year: int = 2019,
    target_year: int = 2030,
) -> DataFrame:
    """Fit each entity's recent renewable share trend and project it to a target year."""
    yearly_df = read_current_years(spark, data_dir, RENEWABLE_SHARE)
    return fit_share_trends(yearly_df, first_year, last_year, target_year)
