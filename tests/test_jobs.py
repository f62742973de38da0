"""End-to-end tests for both jobs and the CLI, from landing files to stored tables."""

import os
import subprocess
import sys

import pyarrow.compute as pc
import pytest

from tests.comparing import assert_matches_definition
from wattledger.cli import main
from wattledger.plans.yearly.dimension import DIMENSION
from wattledger.sources.tables import StoredTable

# Source overrides for the SQL definitions: read the ingested rows instead of the raw tables.
LANDED_ROWS = {
    "plant_rows": "bronze_plant_ingest",
    "yearly_rows": "bronze_yearly_ingest",
}


def get_storage_root(replay):
    return replay.landing_root.removesuffix("/landing")


def get_table_versions(replay):
    return {name: table.version() for name, table in replay.tables().items()}


def layer_options(replay):
    return [
        "--yearly",
        *vars(replay.yearly).values(),
        "--plants",
        *vars(replay.plants).values(),
    ]


def assert_derived_tables_match_definitions(replay):
    for name, table in replay.tables().items():
        if table.spec.layer != "bronze":
            df = table.read().drop("modification_date")
            assert_matches_definition(df, name, replay.data_dir, LANDED_ROWS)


def test_preview_requires_catalog_and_schema(capsys):
    with pytest.raises(SystemExit):
        main(["preview"])
    assert "required: --catalog, --schema" in capsys.readouterr().err


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    main(
        ["query", "file_lineage", "--data-dir", odd_dir, "--output", f"{tmp_path}/out"]
    )
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/out"), "file_lineage", odd_dir
    )


def test_query_resumes_from_existing_location(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(
            [
                "query",
                "silver_dim_country",
                "--data-dir",
                odd_dir,
                "--location",
                str(tmp_path),
            ]
        )
    assert StoredTable(spark, DIMENSION, str(tmp_path)).version() == 1
