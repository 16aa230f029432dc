"""Tests for reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import date

import pytest

from linemill.operators.cells import preview_puts
from linemill.plans.orders import reports
from linemill.plans.orders.records import parse_order_lines
from linemill.plans.scores.reports import compute_course_ranks, build_report_cards
from linemill.sources.tables import CELL_SCHEMA
from tests.support import assert_same_rows, make_df, make_line_table


@pytest.fixture
def orders(spark):
    rows = [
        ("ann", "2022-12-31 09", "old tea", 2, 3, "tea"),
        ("bob", "2022-12-31 10", "new tea", 4, 1, "tea"),
        ("ann", "2023-01-01 09", "pot", 10, 1, "pot"),
        ("ann", "2023-03-05 09", "green tea", 4, 2, "tea"),
        ("cy", "2023-03-06 09", "big pot", 12, 2, "pot"),
    ]
    lines = ("{}\t{}:00:00.000\t{}\t{}\t{}\t{}".format(*row) for row in rows)
    return parse_order_lines(make_line_table(spark, lines))


@pytest.fixture
def scores(spark):
    rows = [
        ("a", "01", 50),
        ("a", "01", 90),
        ("b", "01", 90),
        ("c", "01", 60),
        ("a", "08", 30),
    ]
    schema = "student_id string, course_id string, score int, exam_month string"
    return make_df(spark, [(*row, "202301") for row in rows], schema)


def test_rollup_counts_distinct_buyers_per_period(orders):
    expected = [
        ("day", "2022-12-31", 2, 2, 10.0),
        ("day", "2023-01-01", 1, 1, 10.0),
        ("day", "2023-03-05", 1, 1, 8.0),
        ("day", "2023-03-06", 1, 1, 24.0),
        ("month", "2022-12", 2, 2, 10.0),
        ("month", "2023-01", 1, 1, 10.0),
        ("month", "2023-03", 2, 2, 32.0),
        ("year", "2022", 2, 2, 10.0),
        ("year", "2023", 3, 2, 42.0),
        ("all", "all", 5, 3, 52.0),
    ]
    assert_same_rows(reports.build_calendar_rollup(orders), expected)


def test_month_without_orders_counts_as_zero_spend(orders):
    expected = [
        ("ann", "2022-12", 1, 6.0, 0.0, 6.0, 6.0),
        ("ann", "2023-01", 1, 10.0, 6.0, 16.0, 16.0),
        ("ann", "2023-03", 1, 8.0, 0.0, 18.0, 24.0),
    ]
    assert_same_rows(
        reports.compute_monthly_spend(orders).filter("user_id = 'ann'"), expected
    )


def test_cohort_retention(orders):
    december = [
        ("2022-12", 0, 2, 2, 1.0),
        ("2022-12", 1, 1, 2, 0.5),
        ("2022-12", 3, 1, 2, 0.5),
    ]
    assert_same_rows(
        reports.compute_cohort_retention(orders), [*december, ("2023-03", 0, 1, 1, 1.0)]
    )


def test_price_history_tracks_changes_in_daily_closing_price(orders):
    expected = [
        ("tea", date(2022, 12, 31), None, 4.0),
        ("pot", date(2023, 1, 1), date(2023, 3, 6), 10.0),
        ("pot", date(2023, 3, 6), None, 12.0),
    ]
    assert_same_rows(reports.price_history(orders), expected)


def test_opening_price_is_previous_closing_price(orders):
    first_order_date = date(2022, 12, 31)
    expected = [
        (1, first_order_date, "green tea", None),
        (2, first_order_date, "green tea", None),
        (3, first_order_date, "big pot", None),
        (4, first_order_date, "green tea", 4.0),
        (5, date(2023, 3, 6), "big pot", 10.0),
    ]
    added_columns = ("first_order_date", "current_title", "opening_price")
    assert_same_rows(
        reports.enrich_orders(orders).select("line_id", *added_columns), expected
    )


def test_top_products_break_ties_by_id_and_use_latest_title_in_month(orders):
    expected = [
        ("2022-12", 1, "tea", "new tea", 4, 10.0, 2),
        ("2023-01", 1, "pot", "pot", 1, 10.0, 1),
        ("2023-03", 1, "pot", "big pot", 2, 24.0, 1),
    ]
    assert_same_rows(reports.rank_top_products(orders, n=1), expected)


def test_mean_prices_are_weighted_by_quantity(orders):
    assert_same_rows(
        reports.compute_weighted_mean_prices(orders),
        [("tea", 3, 3.0), ("pot", 2, 34 / 3)],
    )


def test_tied_best_scores_share_a_rank(scores):
    ranks_df = compute_course_ranks(scores).filter("course_id = '01'")
    actual_df = ranks_df.select(
        "student_id", "score_rank", "share_at_or_below", "course_mean"
    )
    assert_same_rows(
        actual_df, [("a", 1, 1.0, 80.0), ("b", 1, 1.0, 80.0), ("c", 3, 1 / 3, 80.0)]
    )


def test_report_cards_average_all_courses_and_count_only_core_courses_as_missing(
    scores,
):
    columns = (
        "student_id",
        "score_01",
        "score_02",
        "n_missing",
        "n_courses",
        "mean_score",
    )
    expected = [
        ("a", 90, None, 2, 2, 60.0),
        ("b", 90, None, 2, 1, 90.0),
        ("c", 60, None, 2, 1, 60.0),
    ]
    assert_same_rows(build_report_cards(scores).select(*columns), expected)


def test_preview_returns_only_puts_that_change_current_value(spark):
    def make_cells_df(**cells):
        rows = [
            ("r", "f", qualifier, ts, 0, value)
            for qualifier, (ts, value) in cells.items()
        ]
        return make_df(spark, rows, CELL_SCHEMA)

    stored_df = make_cells_df(
        older=(5, b"x"), same=(5, b"x"), rewritten=(5, b"x"), untouched=(5, b"x")
    )
    puts_df = make_cells_df(
        older=(4, b"y"), same=(6, b"x"), rewritten=(5, b"y"), new=(1, b"y")
    )
    expected = [
        ("r", "f", "rewritten", 5, b"x", 5, b"y"),
        ("r", "f", "new", None, None, 1, b"y"),
    ]
    assert_same_rows(preview_puts(stored_df, puts_df), expected)
