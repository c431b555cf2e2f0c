"""Compare each catalog query with its reference SQL."""

import pytest

from shopwatch.plans import plain_sql
from shopwatch.plans.catalog import QUERIES
from shopwatch.session import SHUFFLE_PARTITIONS, overridden
from tests import odd_data
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_in_parallel,
    get_selected_names,
    splitting_everything,
)


def results(request, spark, data_dir):
    return run_in_parallel(
        lambda name: QUERIES[name](spark, str(data_dir)).toArrow(),
        get_selected_names(request),
    )


def expected(name, data_dir):
    return connect_duckdb(data_dir).sql(plain_sql.get_query_sql(name)).to_arrow_table()


@pytest.fixture(scope="module")
def shop_results(request, spark, data_root):
    with overridden(spark, {SHUFFLE_PARTITIONS: "3"}):
        return results(request, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_shop):
    with splitting_everything():
        return results(request, spark, odd_shop)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_data.tables().items()
    }
    data_dir = odd_data.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)
    with overridden(spark, {SHUFFLE_PARTITIONS: "1"}):
        return results(request, spark, data_dir)


@pytest.mark.parametrize("name", plain_sql.names())
def test_query_matches_reference_sql(name, shop_results, data_root):
    assert_same_rows(shop_results[name].result(), expected(name, data_root / "sf0.001"))


@pytest.mark.parametrize("name", plain_sql.names())
def test_query_matches_reference_sql_on_edge_cases_with_hot_keys(
    name, odd_results, odd_shop
):
    expected_table = expected(name, odd_shop)
    assert expected_table.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected_table)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(name, empty_results):
    # The backtest returns one row per cap, even when there are no clicks.
    assert empty_results[name].result().num_rows == (
        200 if name == "click_cap_backtest" else 0
    )
