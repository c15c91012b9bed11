"""Test shared storage, session settings and concurrent actions."""

import pytest

from launchlens.runtime import (
    checkpoint,
    run_concurrently,
    session_settings,
    get_checkpoint_dir,
    clone_session,
    new_work_dir,
)

TIME_ZONE_KEY = "spark.sql.session.timeZone"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_checkpoints_and_work_dirs_are_under_shared_dir(spark):
    assert checkpoint(spark.range(5)).count() == 5
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(f"{checkpoint_dir}/job-")


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    with session_settings(spark, {TIME_ZONE_KEY: "Asia/Tokyo"}):
        clone = clone_session(spark, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert (clone.conf.get(TIME_ZONE_KEY), clone.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
        "Asia/Tokyo",
        "3",
    )
    assert (spark.conf.get(TIME_ZONE_KEY), spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == (
        "UTC",
        "8",
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
