"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from footfall.models import DEFAULT_CUTOFF
from footfall.models.churn import score_churn, user_churn_model
from footfall.models.click_fraud import (
    click_fraud_model,
    build_clicker_features,
    score_clickers,
)
from footfall.models.embeddings import embed_products
from footfall.models.forecast import ad_click_forecast, forecast_clicks
from footfall.models.next_page import next_page_model, predict_next_pages
from footfall.models.recommendations import product_recommendations, recommend_products
from footfall.models.segments import segment_users, user_segments
from footfall.models.session_orders import score_sessions, session_order_model
from footfall.plans.steps import product_moves
from footfall.sources.ad_log import parse_clicks, read_clicks
from footfall.sources.schemas import ACTIONS, AD_LOG, FRAUD_REVIEWS, USERS
from footfall.sources.tables import read_table, read_tables
from tests.comparing import assert_rows, collect_sorted_rows, run_sql_to_pandas
from tests.rows import make_action, line, make_log_records, make_table_df

CUTOFF_DATE_STR = "2018-12-24"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_key_columns_match_sql(scored: pd.DataFrame, source: str, sql: str) -> None:
    """Assert that the first two columns, which hold observed values, match the ``sql`` result."""
    assert sorted(scored.values[:, :2].tolist()) == sorted(
        run_sql_to_pandas(source, sql).values.tolist()
    )


def assert_same_scores(left_df, right_df) -> None:
    scores = [
        dict(collect_sorted_rows(df.select(df.columns[0], "score")))
        for df in (left_df, right_df)
    ]
    assert len(set(scores[0].values())) > 1
    assert scores[0] == pytest.approx(scores[1], abs=1e-8)


def test_session_order_model_meets_auc_threshold(spark, large_shop):
    sql = f"""SELECT session_id, count(order_category_ids) > 0 FROM session_actions
              GROUP BY session_id HAVING min(sec) >= {DEFAULT_CUTOFF}"""
    scored = to_pandas(session_order_model(spark, large_shop))
    assert_key_columns_match_sql(scored, large_shop, sql)
    assert area_under_curve(scored.ordered, scored.score) >= 0.66


def test_session_scores_ignore_orders_at_or_after_cutoff(spark, messy_shop):
    actions, users = read_tables(spark, messy_shop, ACTIONS, USERS)
    past_orders = when(col("action_time") < CUTOFF_DATE_STR, col("order_category_ids"))
    masked_actions = actions.withColumn("order_category_ids", past_orders)
    assert_same_scores(
        score_sessions(actions, users), score_sessions(masked_actions, users)
    )


def test_churn_model_meets_auc_threshold(spark, large_shop):
    sql = f"""SELECT user_id, max(sec) < {DEFAULT_CUTOFF} FROM timed_actions
              WHERE action_date BETWEEN '2018-11-26' AND '2019-01-06'
              GROUP BY user_id HAVING min(sec) < {DEFAULT_CUTOFF}"""
    scored = to_pandas(user_churn_model(spark, large_shop))
    assert_key_columns_match_sql(scored, large_shop, sql)
    assert area_under_curve(scored.churned, scored.score) >= 0.7


def test_churn_scores_ignore_actions_at_or_after_cutoff(spark, small_shop):
    actions = read_table(spark, small_shop, ACTIONS)
    past_actions = actions.where(col("action_time") < CUTOFF_DATE_STR)
    assert_same_scores(score_churn(actions), score_churn(past_actions))


def test_scoring_works_in_spark_session_with_observed_metrics(spark, messy_shop):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert (
        len({row.score for row in user_churn_model(session, messy_shop).collect()}) > 1
    )


def test_fraud_model_meets_auc_threshold_on_holdout(spark, large_shop):
    scored = to_pandas(click_fraud_model(spark, large_shop))
    assert_key_columns_match_sql(
        scored, large_shop, "SELECT uid, count(*) FROM ad_clicks GROUP BY uid"
    )
    holdout = scored[scored.held_out & scored.is_fraud.notna()]
    assert area_under_curve(holdout.is_fraud, holdout.score) >= 0.9


def test_fraud_scores_ignore_holdout_labels(spark, messy_shop):
    clicks = read_clicks(spark, messy_shop)
    reviews = read_table(spark, messy_shop, FRAUD_REVIEWS)
    flipped = reviews.withColumn(
        "is_fraud", col("is_fraud") != (col("user_id") % 5 == 0)
    )
    assert_same_scores(score_clickers(clicks, reviews), score_clickers(clicks, flipped))


def read_product_clicks(source: str, comparison_op: str) -> pd.DataFrame:
    sql = f"""SELECT DISTINCT user_id, click_product_id AS product_id FROM timed_actions
              WHERE product_id > 0 AND sec {comparison_op} {DEFAULT_CUTOFF}"""
    return run_sql_to_pandas(source, sql)


def get_validated_recommendations(spark, source: str) -> pd.Series:
    past_clicks = read_product_clicks(source, "<")
    recs = to_pandas(product_recommendations(spark, source))
    recs_by_user = recs.groupby("user_id").product_id.agg(set)
    catalogue = set(past_clicks.product_id)
    for user, seen in past_clicks.groupby("user_id").product_id.agg(set).items():
        recommended = recs_by_user.get(user, set())
        assert recommended <= catalogue and not recommended & seen
        assert len(recommended) == min(10, len(catalogue) - len(seen))
    assert (recs.groupby("user_id").place.rank(method="first") == recs.place).all()
    return recs_by_user


def test_recommends_all_unseen_products_when_fewer_than_k_remain(spark, messy_shop):
    assert get_validated_recommendations(spark, messy_shop).map(len).min() < 10


def test_recommendations_match_or_beat_popularity_baseline(spark, large_shop):
    model_recs = get_validated_recommendations(spark, large_shop)
    past_clicks = read_product_clicks(large_shop, "<")
    future_clicks = (
        read_product_clicks(large_shop, ">=").groupby("user_id").product_id.agg(set)
    )
    ranked_products = (
        past_clicks.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_recs = (
        past_clicks.groupby("user_id")
        .product_id.agg(set)
        .map(
            lambda seen: set(
                [p for p in ranked_products[: len(seen) + 10] if p not in seen][:10]
            )
        )
    )

    def count_hits(recs_by_user: pd.Series) -> int:
        return sum(
            bool(recs & future_clicks.get(user, set()))
            for user, recs in recs_by_user.items()
        )

    assert count_hits(model_recs) >= count_hits(baseline_recs)
    assert len(set().union(*model_recs)) >= 100


@pytest.mark.parametrize("shop", ["small_shop", "large_shop"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, shop):
    source = request.getfixturevalue(shop)
    sql = "SELECT user_id, click_category_id FROM actions WHERE kind = 'click'"
    clicks = run_sql_to_pandas(source, sql)
    shares = pd.crosstab(clicks.user_id, clicks.click_category_id, normalize="index")
    users = to_pandas(user_segments(spark, source)).set_index("user_id").sort_index()
    centroids = shares.groupby(users.segment).mean()
    distances = ((shares.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert users.click_count.to_dict() == clicks.user_id.value_counts().to_dict()
    assert users.distance.values == pytest.approx(
        distances[range(len(users)), users.segment]
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert users.distance.sum() <= 0.82 * ((shares - shares.mean()) ** 2).values.sum()


def test_fewer_users_than_segments(spark):
    actions = make_table_df(spark, ACTIONS, [make_action(click_category_id=3)] * 2)
    assert_rows(segment_users(actions), [(1, 2, 0, 0.0)])


@pytest.mark.parametrize("shop", ["messy_shop", "large_shop"])
def test_next_page_hit_counts_are_correct_and_match_first_order_baseline(
    spark, request, shop
):
    source = request.getfixturevalue(shop)
    context_cols = ["previous_page", "page_id"]
    sql = f"""SELECT lag(page_id, 1, 0) OVER visit AS previous_page, page_id,
                  lead(page_id) OVER visit AS outcome,
                  lead(sec) OVER visit < {DEFAULT_CUTOFF} AS trains
              FROM session_actions WINDOW visit AS (PARTITION BY session_id ORDER BY sec, page_id)
              QUALIFY outcome IS NOT NULL"""
    examples = run_sql_to_pandas(source, sql)
    model = (
        to_pandas(next_page_model(spark, source)).set_index(context_cols).sort_index()
    )
    holdout = examples[~examples.trains].join(model, on=context_cols)
    hits = (holdout.outcome == holdout.predicted_page).groupby(
        [holdout[name] for name in context_cols]
    )
    assert model.case_count.to_dict() == hits.size().to_dict()
    assert model.hit_count.to_dict() == hits.sum().to_dict()
    baseline = (
        examples[examples.trains]
        .groupby("page_id")
        .outcome.agg(lambda pages: pages.mode().min())
    )
    assert (
        model.hit_count.sum()
        >= 0.99 * (holdout.outcome == holdout.page_id.map(baseline)).sum()
    )


def test_next_page_prediction_depends_on_previous_page(spark):
    rows = [
        make_action(start + step, session_id=f"{start}-{path}-{i}", page_id=int(page))
        for start, num_sessions in ((-100, 200), (100, 1))
        for path in ("153", "254")
        for i in range(num_sessions)
        for step, page in enumerate(path)
    ]
    from_page_five = predict_next_pages(make_table_df(spark, ACTIONS, rows)).where(
        "page_id = 5"
    )
    assert_rows(from_page_five, [(1, 5, 1, 3, 1), (2, 5, 1, 4, 1)])


def test_forecast_beats_previous_day_baseline(spark, large_shop):
    sql = """SELECT ads_id, hour(event_time) AS hour,
                 count(*) FILTER (click_date = '2019-01-05') AS clicks,
                 count(*) FILTER (
                     click_date = '2019-01-04' AND arrived_us < epoch_us(TIMESTAMP '2019-01-05')
                 ) AS day_before
             FROM ad_clicks GROUP BY ALL"""
    hourly = to_pandas(ad_click_forecast(spark, large_shop))
    hourly["hour"] = hourly.hour_start.dt.hour
    hourly = hourly.merge(run_sql_to_pandas(large_shop, sql), how="left")
    assert (hourly.groupby("ads_id").hour.nunique() == 24).all()
    assert (hourly.actual == hourly.clicks.fillna(0)).all()
    naive_error = (hourly.day_before.fillna(0) - hourly.actual).abs().sum()
    assert (hourly.forecast - hourly.actual).abs().sum() <= 0.8 * naive_error


def test_forecast_ignores_clicks_arriving_on_forecast_date(spark):
    late_arrivals = [*[(0, line(-10_000))] * 9, (0, line(-1, ad=2))]
    records = make_log_records((-10, line(-10_000)), (-5, line(0)), *late_arrivals)
    forecast = forecast_clicks(
        parse_clicks(make_table_df(spark, AD_LOG, records)), CUTOFF_DATE_STR
    )
    nonzero_hours = forecast.where(col("actual") + col("forecast") > 0).drop(
        "hour_start"
    )
    assert_rows(nonzero_hours, [(1, 1, 0.0), (1, 0, 1.0)])


def test_embeddings_rank_holdout_neighbours_above_random_negatives(spark, small_shop):
    actions = read_table(spark, small_shop, ACTIONS)
    is_past = col("action_time") < CUTOFF_DATE_STR
    vectors = dict(collect_sorted_rows(embed_products(actions.where(is_past))))
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    transitions = collect_sorted_rows(
        product_moves(actions.where(~is_past)).select("source", "target")
    )
    pairs = np.array(
        [
            [vectors[a], vectors[b]]
            for a, b in transitions
            if a in vectors and b in vectors
        ]
    )
    negatives = np.random.default_rng(0).permutation(pairs[:, 1])
    assert ((pairs[:, 0] * (pairs[:, 1] - negatives)).sum(axis=1) > 0).mean() >= 0.8


def test_segmentation_recovers_eight_clusters_with_many_categories(spark):
    # One extra user clicks every category, most of which have no other clicks.
    clicks = spark.range(800).selectExpr(
        "id AS user_id", "id % 8 * 70 AS click_category_id"
    )
    users = to_pandas(
        segment_users(clicks.union(spark.range(600).selectExpr("-1", "id")))
    )
    assert users[users.user_id >= 0].segment.value_counts().tolist() == [100] * 8
    assert users.distance.sum() < 1


def test_fraud_features_do_not_depend_on_id_order(spark):
    # Two account pairs click in lockstep. Only the second pair's IDs sort between those of the
    # unrelated users clicking at the same time.
    records = [
        (second, line(1000 * second, uid, ad, area=""))
        for ad, pair in enumerate([(1, 2), (5000, 5001)], start=1)
        for second in range(30)
        for uid in (*pair, 100 * ad + second, 9000 * ad + second)
    ]
    features = build_clicker_features(
        parse_clicks(make_table_df(spark, AD_LOG, make_log_records(*records)))
    )
    lockstep_features = (
        features.where(col("uid").isin(1, 2, 5000, 5001)).drop("uid").distinct()
    )
    assert_rows(lockstep_features.select("instant_clicks", "times_in_step"), [(29, 30)])


def test_forecast_uses_older_history_without_zero_filling_to_outlier_timestamp(spark):
    def make_clicks(days_ago, hour):
        return [
            (-9, line(hour * 3_600_000 - day * 86_400_000))
            for day in days_ago
            for _ in range(40)
        ]

    records = make_log_records(
        *make_clicks(range(1, 10), 1), *make_clicks(range(10, 20), 2), (-9, "5 N a 1 1")
    )
    forecast = forecast_clicks(
        parse_clicks(make_table_df(spark, AD_LOG, records)), CUTOFF_DATE_STR
    )
    hourly = [row.forecast for row in forecast.orderBy("hour_start").collect()]
    assert hourly[1] > hourly[2] > 5 and sum(hourly) >= 38


def test_low_ranked_shared_neighbour_can_be_top_recommendation(spark):
    # Product 99 ranks only 21st for each of user 1's products, but is a neighbour of all three.
    transitions = [
        (seen_id, 100 * seen_id + offset)
        for seen_id in (1, 2, 3)
        for offset in range(20)
    ] * 2
    transitions += [(seen_id, 99) for seen_id in (1, 2, 3)]
    rows = [
        make_action(step - 9, user_id=2, session_id=f"s{i}", click_product_id=product)
        for i, transition in enumerate(transitions)
        for step, product in enumerate(transition)
    ]
    rows += [
        make_action(-9, session_id=f"own{seen_id}", click_product_id=seen_id)
        for seen_id in (1, 2, 3)
    ]
    rows += [make_action(-9, user_id=3, session_id="fan", click_product_id=7)]
    recs = recommend_products(make_table_df(spark, ACTIONS, rows), k=1, depth=20)
    assert_rows(recs.where("user_id = 1"), [(1, 1, 99)])
