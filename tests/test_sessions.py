"""Test that sessionization splits a backlog of user actions across many small tasks."""

import pyarrow.parquet as pq

from shopwatch.analytics import shoppers
from shopwatch.jobs import traffic
from shopwatch.streaming.runs import JobRun
from tests.support import T0, make_df, collect_rows

USER_ACTIONS_SCHEMA = "arrival_no long, user_id long, item_id long, category_id long, behavior string, epoch_s long"


def test_sessionization_limits_task_input_to_split_size(
    spark, few_state_stores, tmp_path, monkeypatch
):
    monkeypatch.setattr(traffic, "SESSION_SPLIT_BYTES", 16 << 10, raising=False)
    source = tmp_path / "actions"
    source.mkdir()
    df = make_df(
        spark,
        USER_ACTIONS_SCHEMA,
        [(i, i % 2, i, 1, "pv", T0 + i) for i in range(10_000)],
    )
    pq.write_table(df.toArrow(), source / "backlog.parquet", row_group_size=500)
    original_user_sessions = shoppers.user_sessions

    def sessionize_with_size_check(actions, gap):
        assert actions.sparkSession is spark

        def check_partition_size(batches):
            batches = list(batches)
            if sum(batch.num_rows for batch in batches) > 2_000:
                raise ValueError("One task got too much of the backlog.")
            yield from batches

        return original_user_sessions(
            actions.mapInArrow(check_partition_size, actions.schema), gap
        )

    monkeypatch.setattr(shoppers, "user_sessions", sessionize_with_size_check)
    original_conf = spark.conf.getAll
    run = JobRun(spark, str(tmp_path / "output"), "drain")
    traffic.user_sessions(run, str(source))
    expected = [(user, user, 9_998 + user, 5_000, 5_000, 0) for user in (0, 1)]
    assert collect_rows(run.table("sessions").read()) == expected
    assert spark.conf.getAll == original_conf
