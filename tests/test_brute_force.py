"""Compare queries that have no SQL equivalent with brute-force Python implementations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows, get_expected_rows, collect_rows
from wattledger import queries
from wattledger.plans.output.series import find_sigma_clipped_outliers


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_sigma_clip(readings, num_stddevs, max_passes):
    groups, outliers = defaultdict(list), []
    for plant, time, value in readings:
        groups[plant, time.hour].append((plant, time, value))
    for rows in groups.values():
        for pass_number in range(1, max_passes + 1):
            values = [row[2] for row in rows]
            mean, threshold = np.mean(values), num_stddevs * np.std(values) + 1e-9
            outliers += [
                (*row, pass_number) for row in rows if abs(row[2] - mean) > threshold
            ]
            rows = [row for row in rows if abs(row[2] - mean) <= threshold]
    return outliers


@pytest.mark.parametrize(("data", "deviations"), [("odd_dir", 1.1), ("medium_dir", 4)])
def test_outlier_clipping(spark, request, data, deviations):
    data_dir = request.getfixturevalue(data)
    current = get_expected_rows("plant_hour_current", data_dir)
    metered = [(row[0], row[1], row[3]) for row in current if row[3] is not None]
    expected = reference_sigma_clip(metered, deviations, 10)
    assert max(row[3] for row in expected) > 1
    assert_same_rows(queries.outlier_clipping(spark, data_dir, deviations), expected)


def test_clipping_respects_max_passes_and_keeps_constant_groups(spark):
    series = {"layered": [1.0] * 40 + [1e3, 1e6, 1e9], "constant": [1e11 / 3] * 41}
    start = datetime(2025, 1, 1)
    rows = [
        (key, start + timedelta(day), v)
        for key in series
        for day, v in enumerate(series[key])
    ]
    schema = "plant_name string, value_date timestamp_ntz, real_value double"
    outliers = find_sigma_clipped_outliers(
        spark.createDataFrame(rows, schema), 4, max_passes=2
    )
    assert_same_rows(
        outliers.drop("value_date"), [("layered", 1e9, 1), ("layered", 1e6, 2)]
    )


def test_alias_groups(spark, data_dir):
    match_keys, counts = {}, {}
    for spelling, _, name, upper_name, count, _ in get_expected_rows(
        "plant_name_forms", data_dir
    ):
        normalized = "".join(
            char for char in spelling if char.isascii() and char.isalnum()
        ).lower()
        match_keys[spelling] = {(0, name), (1, upper_name)} | (
            {(2, normalized)} if normalized else set()
        )
        counts[spelling] = count
    groups = []
    for spelling, keys in match_keys.items():
        connected = [
            group
            for group in groups
            if any(keys & match_keys[other] for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {spelling}.union(*connected)
        ]

    expected = [
        (spelling, min(group, key=lambda alias: (-counts[alias], alias)), len(group))
        for group in groups
        for spelling in group
    ]
    assert max(map(len, groups)) > 2
    assert_same_rows(queries.plant_alias_groups(spark, data_dir), expected)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for _, time, resource, actual, planned, _ in get_expected_rows(
        "plant_hour_current", data_dir
    ):
        if actual is not None and planned is not None:
            groups[resource, time.date().replace(day=1)].append(actual - planned)
    rows = collect_rows(queries.approx_deviation_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(groups[key])) for key in groups]
    )
    for resource, month, size, *estimates in rows:
        sorted_values = sorted(groups[resource, month])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size), size)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for feed, _, plant, time, *_ in get_expected_rows("plant_readings", data_dir):
        for period in (f"{time:%Y-%m}", "all") if time else ():
            groups[feed, period].append((plant, time))
    rows = collect_rows(queries.approx_distinct_plant_hours(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(groups[key])) for key in groups]
    )
    for feed, period, _, plant_count, plant_hour_count in rows:
        distinct = set(groups[feed, period])
        assert plant_count == pytest.approx(
            len({plant for plant, _ in distinct}), rel=0.05
        )
        assert plant_hour_count == pytest.approx(len(distinct), rel=0.05)
