"""Boundary tests for time windows, ties and thresholds, with hand-computed expected results."""

from footfall.functions.times import DAY, HOUR
from footfall.plans.ads import ad_traffic_spikes
from footfall.plans.attribution import ad_last_click_attribution, ad_linear_attribution
from footfall.plans.orders import order_payment_match
from footfall.plans.patterns import frequent_category_sequences
from footfall.plans.search import search_click_through
from tests.comparing import assert_rows
from tests.rows import make_action, at, line, make_log_records, write_source


def test_attribution_one_day_lookback_includes_both_bounds(spark, tmp_path):
    # Tuples are (ms, user, ad). Both users order at 0, and ad 9 falls 1 ms outside each bound.
    clicks = [(-1000 * DAY, 1, 1), (-1000 * DAY - 1, 1, 9), (1, 1, 9)]
    clicks += [(0, 2, 3), (0, 2, 2), (-1, 2, 1), (-1, 2, 1)]
    source = write_source(
        tmp_path,
        ads_log=make_log_records(*((0, line(*click)) for click in clicks)),
        user_visit_action=[
            make_action(user_id=user, order_category_ids="1") for user in (1, 2)
        ],
    )
    assert_rows(
        ad_last_click_attribution(spark, source),
        [
            (1, 3, 1, 1, float(DAY)),
            (2, 1, 1, 1, 0.0),
            (3, 1, 0, 0, None),
            (9, 2, 0, 0, None),
        ],
    )
    credit = ad_linear_attribution(spark, source)
    assert_rows(credit, [(1, 1.5, 3, 2), (2, 0.25, 1, 1), (3, 0.25, 1, 1)])


def test_payment_matches_orders_with_same_basket_within_one_day(spark, tmp_path):
    rows = [
        make_action(second, order_product_ids="2,10,,2")
        for second in (-1, 0, 0, DAY, DAY + 1)
    ]
    rows += [
        make_action(DAY, pay_product_ids="10,2"),
        make_action(5, pay_product_ids="10, 2"),
    ]
    matches = order_payment_match(spark, write_source(tmp_path, user_visit_action=rows))
    delays = {-1: None, 0: DAY, DAY: 0, DAY + 1: None}
    expected = [(1, at(second), "10,2", delay) for second, delay in delays.items()]
    assert_rows(matches.drop("pay_time"), expected)


def test_search_counts_strictly_later_clicks_within_30_minutes(spark, tmp_path):
    rows = [
        make_action(search_keyword=keyword)
        for keyword in (" Red  Hat", "red hat", "scarf", " ")
    ]
    rows += [
        make_action(second, click_product_id=1) for second in (0, 1, 1800, 1800, 1801)
    ]
    report = search_click_through(spark, write_source(tmp_path, user_visit_action=rows))
    assert_rows(report, [("red hat", 1, 1, 3, 1.0), ("scarf", 1, 0, 0, 0.0)])


def test_spike_requires_ten_clicks_and_z_score_above_four(spark, tmp_path):
    # Four clicks every other hour give a mean of 2 and a standard deviation of 2.
    counts = {(ad, hour): 4 for ad in (1, 2) for hour in range(-24, 0, 2)}
    counts |= {(1, 0): 10, (2, 0): 11, (3, 0): 9, (4, 0): 10, (4, -25): 9}
    lines = [
        line(1000 * HOUR * hour, ad=ad)
        for (ad, hour), n in counts.items()
        for _ in range(n)
    ]
    source = write_source(
        tmp_path, ads_log=make_log_records(*((0, value) for value in lines))
    )
    expected = [(2, at(0), 11, 1, 2.0, 2.0), (4, at(0), 10, 1, 0.0, 0.0)]
    assert_rows(ad_traffic_spikes(spark, source), expected)


def test_sequence_requires_ten_sessions_with_strictly_increasing_timestamps(
    spark, tmp_path
):
    # Categories 2 and 3 have the same timestamp, and only nine sessions reach category 4.
    rows = [
        make_action(second, session_id=f"s{i}", click_category_id=category)
        for i in range(10)
        for second, category in [(0, 1), (0, 1), (1, 2), (1, 3), (2, 4 if i else 5)]
    ]
    patterns = frequent_category_sequences(
        spark, write_source(tmp_path, user_visit_action=rows)
    )
    assert_rows(patterns, [("1>2", 2, 10), ("1>3", 2, 10)])
