"""Re-exports all queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from wattledger.jobs.operations import (
    delivery_withdrawal_run,
    job_rule_counts,
    published_table_catalog,
    stored_key_report,
)
from wattledger.plans.audits.deliveries import (
    approx_distinct_plant_hours,
    file_lineage,
    late_delivery_report,
)
from wattledger.plans.audits.keys import foreign_key_orphans, primary_key_violations
from wattledger.plans.audits.matching import (
    fact_join_losses,
    hydro_feed_reconciliation,
    satellite_fanout_audit,
)
from wattledger.plans.audits.names import (
    entity_name_keys,
    plant_alias_groups,
    plant_name_forms,
)
from wattledger.plans.audits.rules import expectation_metrics
from wattledger.plans.audits.values import decimal_comma_values, plant_quarantine
from wattledger.plans.countries.current import entity_year_current
from wattledger.plans.countries.standings import (
    share_vs_world_ranking,
    solar_capacity_factor,
)
from wattledger.plans.countries.trends import (
    decade_growth,
    renewable_mix_shift,
    renewable_share_trend,
)
from wattledger.plans.landing.bronze import bronze_plant_ingest, bronze_yearly_ingest
from wattledger.plans.landing.evolution import (
    plant_schema_evolution,
    yearly_type_widening,
)
from wattledger.plans.landing.profiling import csv_malformed_lines, csv_type_inference
from wattledger.plans.models.clusters import plant_profile_clusters
from wattledger.plans.models.faults import plant_fault_detection
from wattledger.plans.models.forecast import output_forecast
from wattledger.plans.models.risk import curtailment_risk
from wattledger.plans.monitors.energy import (
    stream_distinct_readings,
    stream_monthly_energy,
)
from wattledger.plans.monitors.health import (
    stream_daily_feed_health,
    stream_plant_status,
)
from wattledger.plans.output.accuracy import (
    approx_deviation_quantiles,
    plan_accuracy_monthly,
    plan_calibration,
    worst_plan_deviations,
)
from wattledger.plans.output.current import plant_hour_current
from wattledger.plans.output.curtailment import curtailment_episodes, curtailment_rollup
from wattledger.plans.output.periods import (
    calendar_day_measure,
    fleet_hourly_balance,
    iso_week_measure,
    plant_hourly_profile,
)
from wattledger.plans.output.reliability import (
    plant_availability,
    solar_wind_complement,
)
from wattledger.plans.output.revisions import (
    monthly_restatement,
    reading_revision_history,
)
from wattledger.plans.output.series import (
    outlier_clipping,
    reading_gaps,
    rolling_week_output,
    short_gap_fill,
    stuck_meter_runs,
)
from wattledger.plans.plants.averages import (
    gold_daily_measure,
    gold_different_real_coordinated,
    gold_monthly_measure,
    gold_weekly_measure,
    hourly_plan_deviation,
)
from wattledger.plans.plants.export import pseudonymized_readings
from wattledger.plans.plants.hubs import (
    reading_row_distance,
    silver_hub_coordinated,
    silver_hub_plant,
    silver_hub_reductions,
)
from wattledger.plans.plants.measures import silver_link_measure, silver_sat_measure
from wattledger.plans.plants.readings import plant_readings
from wattledger.plans.plants.redelivery import redelivered_file_replace
from wattledger.plans.yearly.dimension import silver_dim_country
from wattledger.plans.yearly.facts import (
    silver_fact_energy_consumption,
    silver_fact_energy_production,
)
from wattledger.plans.yearly.lookup import clustered_entity_lookup

__all__ = [
    "approx_deviation_quantiles",
    "approx_distinct_plant_hours",
    "bronze_plant_ingest",
    "bronze_yearly_ingest",
    "calendar_day_measure",
    "clustered_entity_lookup",
    "csv_malformed_lines",
    "csv_type_inference",
    "curtailment_episodes",
    "curtailment_risk",
    "curtailment_rollup",
    "decade_growth",
    "decimal_comma_values",
    "delivery_withdrawal_run",
    "entity_name_keys",
    "entity_year_current",
    "expectation_metrics",
    "fact_join_losses",
    "file_lineage",
    "fleet_hourly_balance",
    "foreign_key_orphans",
    "gold_daily_measure",
    "gold_different_real_coordinated",
    "gold_monthly_measure",
    "gold_weekly_measure",
    "hourly_plan_deviation",
    "hydro_feed_reconciliation",
    "iso_week_measure",
    "job_rule_counts",
    "late_delivery_report",
    "monthly_restatement",
    "outlier_clipping",
    "output_forecast",
    "plan_accuracy_monthly",
    "plan_calibration",
    "plant_alias_groups",
    "plant_availability",
    "plant_fault_detection",
    "plant_hour_current",
    "plant_hourly_profile",
    "plant_name_forms",
    "plant_profile_clusters",
    "plant_quarantine",
    "plant_readings",
    "plant_schema_evolution",
    "primary_key_violations",
    "pseudonymized_readings",
    "published_table_catalog",
    "reading_gaps",
    "reading_revision_history",
    "reading_row_distance",
    "redelivered_file_replace",
    "renewable_mix_shift",
    "renewable_share_trend",
    "rolling_week_output",
    "satellite_fanout_audit",
    "share_vs_world_ranking",
    "short_gap_fill",
    "silver_dim_country",
    "silver_fact_energy_consumption",
    "silver_fact_energy_production",
    "silver_hub_coordinated",
    "silver_hub_plant",
    "silver_hub_reductions",
    "silver_link_measure",
    "silver_sat_measure",
    "solar_capacity_factor",
    "solar_wind_complement",
    "stored_key_report",
    "stream_daily_feed_health",
    "stream_distinct_readings",
    "stream_monthly_energy",
    "stream_plant_status",
    "stuck_meter_runs",
    "worst_plan_deviations",
    "yearly_type_widening",
]
