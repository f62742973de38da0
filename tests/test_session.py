"""Test the shared checkpoint directory, session configuration and concurrent actions."""

from types import SimpleNamespace

import pytest
from wattledger.session import (
    LISTING_TASKS_SETTING,
    batched_listing,
    cached,
    run_concurrently,
    materialize,
    get_shared_folder,
)


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert get_shared_folder(session_without_shared_folder("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_run_concurrently_does_not_modify_session_config(spark, configure):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure({config_key: "false"})
    spark.conf.unset(config_key)
    assert run_concurrently(spark, lambda: spark.conf.get(config_key, None)) == [None]


def test_cached_unpersists_on_failure(spark):
    with pytest.raises(KeyError), cached(spark.range(3)) as df:
        raise KeyError
    assert not df.storageLevel.useMemory


def test_run_concurrently_completes_other_actions_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_batched_listing_restores_config_and_respects_explicit_setting(
    spark, configure
):
    configure({LISTING_TASKS_SETTING: "777"})
    with batched_listing(spark):
        assert spark.conf.get(LISTING_TASKS_SETTING) == "777"
    spark.conf.unset(LISTING_TASKS_SETTING)
    with pytest.raises(KeyError), batched_listing(spark):
        assert (
            int(spark.conf.get(LISTING_TASKS_SETTING))
            == spark.sparkContext.defaultParallelism
        )
        raise KeyError
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None
