"""Test that known-IP state is keyed by account group but isolated per account."""

import pyarrow.parquet as pq

from shopwatch.jobs import logins
from shopwatch.streaming import accounts
from shopwatch.streaming.runs import JobRun
from tests.support import T0, make_df, collect_rows

LOGIN_SCHEMA = (
    "arrival_no long, user_id long, ip string, event_type string, epoch_s long"
)


def test_accounts_share_state_entries_but_not_known_ips(
    spark, few_state_stores, tmp_path, monkeypatch
):
    monkeypatch.setattr(accounts, "ACCOUNT_GROUPS", 3, raising=False)
    state_lookups = spark.sparkContext.accumulator(0)

    class CountingProcessor(accounts._KnownAddresses):
        def handleInputRows(self, key, rows, timerValues):
            state_lookups.add(1)
            return super().handleInputRows(key, rows, timerValues)

    monkeypatch.setattr(accounts, "_KnownAddresses", CountingProcessor)
    source_dir = tmp_path / "logins"
    source_dir.mkdir()

    def write_logins(start: int, num_ips: int) -> None:
        # Synthetic data: all users log in from the same IP addresses, one address per second.
        rows = [
            (
                (start + i) * 100 + user_id,
                user_id,
                f"192.0.2.{i}",
                "success",
                T0 + start + i,
            )
            for user_id in range(40)
            for i in range(num_ips if user_id < 6 else 2)
        ]
        pq.write_table(
            make_df(spark, LOGIN_SCHEMA, rows).toArrow(),
            source_dir / f"{start}.parquet",
        )

    def run_and_collect_warnings(output: str, mode: str) -> list[tuple]:
        run = JobRun(spark, str(tmp_path / output), mode)
        logins.new_address_logins(run, str(source_dir))
        return collect_rows(run.table("warnings").read())

    write_logins(0, 30)
    assert run_and_collect_warnings("stream", "catch_up")
    write_logins(100, 35)
    stream_warnings = run_and_collect_warnings("stream", "drain")
    assert len(stream_warnings) == 6 * 34 + 34
    assert stream_warnings == run_and_collect_warnings("batch", "batch")
    assert 0 < state_lookups.value <= 2 * 3
