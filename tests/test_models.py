"""Tests for the ML models: holdout accuracy, data leakage and model persistence."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopwatch.jobs import learning
from shopwatch.models import forecast as forecasting
from shopwatch.models import recommendations
from shopwatch.models.common import get_latest_date
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.plain_sql import with_feed_ctes
from shopwatch.plans.shop import ShopDataset
from shopwatch.session import materialize
from shopwatch.streaming.runs import JobRun
from tests.support import (
    T0,
    connect_duckdb,
    make_df,
    recorded_work,
    collect_rows,
    run_in_parallel,
    get_selected_names,
)

LAST_DAY_SQL = "(SELECT max(t) // 86400 FROM actions)"
DAY_HOLDOUT_MODELS = [
    "item_recommendations",
    "purchase_propensity",
    "page_view_forecast",
]
ABUSE_TABLES = ["account_reviews", "ad_clicks", "login_events", "user_actions"]


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return ShopDataset(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def other_last_day(spark, shop, tmp_path_factory):
    """Return a dataset with the holdout day's actions replaced by a single purchase."""
    data_dir = tmp_path_factory.mktemp("other-last-day")
    query = f"""SELECT * EXCLUDE (t, ts), t AS epoch_s FROM actions WHERE t // 86400 < {LAST_DAY_SQL}
        UNION ALL SELECT 0, 1, 2, 3, 'buy', {LAST_DAY_SQL} * 86400"""
    connect_duckdb(shop.data_dir).sql(with_feed_ctes(query)).write_parquet(
        str(data_dir / "user_actions.parquet")
    )
    return ShopDataset(spark, data_dir)


def train_all(shop, model_names):
    def train(name):
        tables = ABUSE_TABLES if name == "abusive_account_scores" else ["user_actions"]
        return shop.batch(getattr(learning, name), *tables)

    return {
        name: future.result()
        for name, future in run_in_parallel(train, model_names).items()
    }


@pytest.fixture(scope="module")
def runs(shop):
    return train_all(
        shop, [*DAY_HOLDOUT_MODELS, "abusive_account_scores", "user_segments"]
    )


@pytest.fixture(scope="module")
def blind_runs(other_last_day):
    return train_all(other_last_day, DAY_HOLDOUT_MODELS)


@pytest.fixture(scope="module")
def odd_scores(request, spark, odd_shop):
    return run_in_parallel(
        lambda name: QUERIES[name](spark, str(odd_shop)), get_selected_names(request)
    )


def run_reference_sql(shop, query):
    return connect_duckdb(shop.data_dir).sql(with_feed_ctes(query)).fetchall()


def read_table_rows(run, table_name, *columns):
    return collect_rows(run.table(table_name).read(), *columns)


def auc(scores_and_labels):
    positives = np.array([score for score, label in scores_and_labels if label])[
        :, None
    ]
    negatives = np.array([score for score, label in scores_and_labels if not label])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def load_view_history(shop):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    view_counts = Counter()
    for user, item, is_holdout in run_reference_sql(
        shop, f"SELECT user_id, item_id, t // 86400 = {LAST_DAY_SQL} FROM views"
    ):
        (holdout_items if is_holdout else train_items)[user].add(item)
        view_counts[item] += not is_holdout
    return train_items, holdout_items, +view_counts


def validate_recommendations(run, train_items, view_counts):
    recs_by_user = defaultdict(list)
    for user, rank, item, score in read_table_rows(run, "recommendations"):
        assert rank == len(recs_by_user[user]) + 1 and all(
            score <= prev_score for _, prev_score in recs_by_user[user]
        )
        recs_by_user[user].append((item, score))
    recommended_items = {
        user: {item for item, _ in recs_by_user[user]} for user in train_items
    }
    assert recs_by_user.keys() == train_items.keys()
    for user, seen in train_items.items():
        eligible = view_counts.keys() - seen
        assert recommended_items[user] <= eligible and len(
            recommended_items[user]
        ) == min(10, len(eligible))
    return recommended_items


def test_recommendations_outperform_popularity_baseline(shop, runs, blind_runs):
    run = runs["item_recommendations"]
    train_items, holdout_items, view_counts = load_view_history(shop)
    recommended_items = validate_recommendations(run, train_items, view_counts)
    users = train_items.keys() & holdout_items.keys()
    popular_items = sorted(view_counts, key=lambda item: (-view_counts[item], item))
    baseline = {
        user: [item for item in popular_items if item not in train_items[user]][:10]
        for user in users
    }
    hits = sum(bool(holdout_items[user] & recommended_items[user]) for user in users)
    assert hits > 1.3 * sum(
        bool(holdout_items[user] & set(baseline[user])) for user in users
    )
    assert read_table_rows(run, "quality", "users", "hits") == [(len(users), hits)]

    expected_recs = read_table_rows(run, "recommendations")
    altered_holdout_run = blind_runs["item_recommendations"]
    assert read_table_rows(altered_holdout_run, "recommendations") == expected_recs
    learning.item_recommendations(run, shop.path("user_actions"), train=False)
    assert read_table_rows(run, "recommendations") == expected_recs


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, odd_shop
):
    shop = ShopDataset(spark, odd_shop)
    train_items, _, view_counts = load_view_history(shop)
    recommended_items = validate_recommendations(
        shop.batch(learning.item_recommendations, "user_actions"),
        train_items,
        view_counts,
    )
    assert min(map(len, recommended_items.values())) < 10


def test_recommendations_do_not_broadcast_users_or_items(spark):
    # User u has viewed the first 15 * u items, so recommendations start on different pages of the item rankings.
    views = [(user, item, 1, "pv") for user in range(1, 5) for item in range(15 * user)]
    schema = "user_id long, item_id long, category_id long, behavior string"
    holdout_df = make_df(
        spark, schema, [(user, 15 * user, 1, "pv") for user in range(1, 5)]
    )
    with recorded_work(spark) as metrics:
        model = recommendations.train(make_df(spark, schema, views))
        model = model._make(materialize(df, "model") for df in model)
        recs_df = materialize(recommendations.recommend(model, 15), "lists")
        quality = collect_rows(
            recommendations.count_hits(model, recs_df, holdout_df, 15)
        )
    expected = [
        (user, 15 * user + offset) for user in range(1, 4) for offset in range(15)
    ]
    assert collect_rows(recs_df, "user_id", "item_id") == expected
    assert quality == [(4, 3, 3)]
    assert metrics["broadcasts"] == 0


def test_purchase_propensity_meets_auc_and_calibration_thresholds(
    shop, runs, blind_runs
):
    run = runs["purchase_propensity"]
    query = f"""SELECT user_id, count(*) FILTER (behavior = 'buy' AND t // 86400 = {LAST_DAY_SQL}) > 0
        FROM actions GROUP BY 1 HAVING min(t) // 86400 < {LAST_DAY_SQL}"""
    assert read_table_rows(run, "scores", "user_id", "bought") == sorted(
        run_reference_sql(shop, query)
    )
    scores_and_labels = read_table_rows(run, "scores", "probability", "bought")
    quality = run.table("quality").read().first()
    assert (
        quality.auc == pytest.approx(auc(scores_and_labels), abs=1e-3)
        and quality.auc >= 0.7
    )
    assert [quality.mean_score, quality.positive_share] == pytest.approx(
        np.mean(scores_and_labels, axis=0)
    )
    assert abs(quality.mean_score - quality.positive_share) <= 0.1

    expected_scores = pytest.approx(
        dict(read_table_rows(run, "scores", "user_id", "probability"))
    )
    altered_holdout_run = blind_runs["purchase_propensity"]
    assert (
        dict(read_table_rows(altered_holdout_run, "scores", "user_id", "probability"))
        == expected_scores
    )
    learning.purchase_propensity(run, shop.path("user_actions"), train=False)
    assert (
        dict(read_table_rows(run, "scores", "user_id", "probability"))
        == expected_scores
    )


def test_scoring_requires_trained_model(shop):
    with pytest.raises(FileNotFoundError, match="No model"):
        shop.batch(learning.purchase_propensity, "user_actions", train=False)


def test_forecast_outperforms_both_baselines(shop, runs, blind_runs):
    run = runs["page_view_forecast"]
    query = f"SELECT category_id, t // 3600 - {LAST_DAY_SQL} * 24 FROM views"
    view_counts = Counter(run_reference_sql(shop, query))
    train_counts = Counter(
        category for category, hour in view_counts.elements() if hour < 0
    )
    n_train_days = len({hour // 24 for _, hour in view_counts if hour < 0})
    category_hours = [
        (category, hour) for category in sorted(train_counts) for hour in range(24)
    ]
    forecast = read_table_rows(run, "forecast")
    assert [(row[0], (row[1] // 3600 - 1) % 24, row[3]) for row in forecast] == [
        (*key, view_counts[key]) for key in category_hours
    ]
    predictions = [
        [row[2] for row in forecast],
        [view_counts[category, hour - 24] for category, hour in category_hours],
        [train_counts[category] / 24 / n_train_days for category, _ in category_hours],
    ]
    errors = (
        (np.array(predictions) - [view_counts[key] for key in category_hours]) ** 2
    ).sum(axis=1)
    assert errors[0] < min(errors[1:])
    assert read_table_rows(run, "quality")[0] == pytest.approx(errors)
    altered_holdout_forecast = read_table_rows(
        blind_runs["page_view_forecast"], "forecast"
    )
    assert [row[:3] for row in altered_holdout_forecast] == [
        row[:3] for row in forecast
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_robust_to_sparse_historical_outliers(spark, data_root, scale):
    actions_df = ShopDataset(spark, data_root / scale).read("user_actions")
    hourly_df = materialize(forecasting.count_hourly_views(actions_df), "hourly")
    day = get_latest_date(hourly_df)
    for n_days in (1, 8, 100):
        outlier_rows = [
            (1, day - timedelta(10 + 3 * n), n % 24, 1) for n in range(n_days)
        ]
        noisy_df = hourly_df.union(
            make_df(spark, "c long, d date, h int, pv long", outlier_rows)
        )
        error, *baseline_errors = forecasting.evaluate_forecast(
            forecasting.forecast(noisy_df, day)
        ).first()
        assert error < min(baseline_errors)


def test_recommendation_baseline_ranks_by_view_count_then_item_id(spark):
    views = (
        [(1, 9)] * 3
        + [(user, item) for user in (1, 2) for item in (8, 7, 6)]
        + [(3, 6)]
    )
    rows = [(*view, 1, "pv") for view in views]
    actions_df = make_df(
        spark, "user_id long, item_id long, category_id long, behavior string", rows
    )
    baseline_df = recommendations.recommend(
        recommendations.train(actions_df), n=2, personal=False
    )
    assert collect_rows(baseline_df, "user_id", "rank", "item_id") == [
        (2, 1, 9),
        (3, 1, 9),
        (3, 2, 7),
    ]


def test_future_day_forecast_ignores_flash_sale_spike(spark, tmp_path):
    hours = [hour for hour in range(72) for _ in range(500 if hour == 36 else 4)]
    (tmp_path / "views.csv").write_text(
        "".join(f"1,1,9,pv,{T0 + 3600 * h}\n" for h in hours)
    )
    run = JobRun(spark, str(tmp_path / "out"), input_format="text")
    learning.page_view_forecast(run, str(tmp_path / "views.csv"), day="2024-01-04")
    expected = [(9, 3600 * end_hour, pytest.approx(4), 0) for end_hour in range(73, 97)]
    assert read_table_rows(run, "forecast") == expected


def test_abuse_scores_meet_holdout_auc_threshold_without_label_leakage(
    shop, runs, tmp_path
):
    run = runs["abusive_account_scores"]
    query = """SELECT max(epoch_s), user_id, last(abusive ORDER BY epoch_s, abusive)
        FROM account_reviews WHERE abusive IN (0, 1) GROUP BY user_id"""
    latest_reviews = sorted(run_reference_sql(shop, query))
    holdout_users = {
        user
        for _, user, _ in latest_reviews[
            len(latest_reviews) - len(latest_reviews) // 3 :
        ]
    }
    scores = read_table_rows(run, "scores")
    labelled_rows = [
        (user, label, "test" if user in holdout_users else "train")
        for _, user, label in latest_reviews
    ]
    assert [row[:3] for row in scores if row[2] != "unlabelled"] == sorted(
        labelled_rows
    )
    holdout_auc = auc(
        [(score, label) for user, label, _, score in scores if user in holdout_users]
    )
    assert holdout_auc >= 0.7 and read_table_rows(run, "quality", "auc") == [
        (pytest.approx(holdout_auc, abs=1e-3),)
    ]

    reviews = pq.read_table(shop.path("account_reviews")).to_pylist()
    for review in reviews:
        if review["user_id"] in holdout_users and review["abusive"] is not None:
            review["abusive"] = 1 - review["abusive"]
    pq.write_table(pa.Table.from_pylist(reviews), tmp_path / "flipped.parquet")
    feed_paths = map(shop.path, ABUSE_TABLES[1:])
    learning.abusive_account_scores(run, str(tmp_path / "flipped.parquet"), *feed_paths)
    assert [row[3] for row in read_table_rows(run, "scores")] == pytest.approx(
        [row[3] for row in scores]
    )


def test_segmentation_is_deterministic_and_assigns_users_to_nearest_centroid(
    shop, runs
):
    run = runs["user_segments"]
    users = read_table_rows(run, "users")
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    profiles = run_reference_sql(
        shop, f"SELECT user_id, {count_exprs} FROM actions GROUP BY 1"
    )
    assert [row[:5] for row in users] == sorted(profiles)
    features = np.log1p([row[1:5] for row in users])
    segments = np.array([row[5] for row in users])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == segments).mean() >= 0.95
    expected_summary = np.c_[range(5), np.bincount(segments), centroids]
    assert np.array(read_table_rows(run, "centres")) == pytest.approx(expected_summary)
    assert (
        read_table_rows(shop.batch(learning.user_segments, "user_actions"), "users")
        == users
    )


def test_crawler_and_slow_poller_have_highest_anomaly_scores(spark, tmp_path):
    # Synthetic access log: 200 human browsing sessions and two bots.
    rng, visits = random.Random(0), []
    for client_id in range(200):
        offset_s = rng.randrange(7 * 3600, 22 * 3600)
        for _ in range(rng.randrange(1, 60)):
            offset_s += int(rng.expovariate(1 / 40))
            visits.append(
                (
                    f"192.0.2.{client_id}",
                    offset_s,
                    rng.choice(["/", "/a.css", f"/{offset_s % 97}"]),
                )
            )
    visits += [
        ("crawler", offset_s, f"/{offset_s}") for offset_s in range(0, 86_400, 30)
    ]
    visits += [
        ("poller", offset_s, "/stock") for offset_s in range(30_000, 54_000, 600)
    ]
    lines = (
        f"{ip} - - {datetime.fromtimestamp(T0 + offset_s, UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}\n"
        for ip, offset_s, url in visits
    )
    (tmp_path / "log.txt").write_text("".join(lines))
    run = JobRun(spark, str(tmp_path / "out"), input_format="text")
    learning.client_anomaly_scores(run, str(tmp_path / "log.txt"))
    scores = read_table_rows(run, "scores", "score", "ip")
    assert len(scores) == 202 and {ip for _, ip in scores[-2:]} == {"crawler", "poller"}
    assert scores[-2][0] > 2 * scores[-3][0]


@pytest.mark.parametrize(
    ("name", "column", "highest"),
    [
        ("purchase_propensity", "probability", 1),
        ("abusive_account_scores", "score", 1),
        ("user_segments", "segment", 4),
        ("page_view_forecast", "forecast_pv", 1000),
        ("client_anomaly_scores", "score", 1000),
    ],
)
def test_model_outputs_stay_in_range_on_edge_case_data(
    odd_scores, name, column, highest
):
    values = collect_rows(odd_scores[name].result(), column)
    assert values and all(0 <= value <= highest for (value,) in values)
