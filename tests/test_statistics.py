"""Check statistical tests and studies against published values and brute-force references."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.period import ANALYSIS_PERIOD
from tallyhouse.plans import deliveries, studies
from tallyhouse.sql_statements import expand_sql
from tallyhouse.stats import effects, means, ranks, selection
from tallyhouse.stats.normality import shapiro_wilk
from tests import brute_force as slow
from tests.marketplace import make_daily_orders
from tests.support import assert_same_rows, run_duckdb_query, rows

BUSINESS_DAY_FILTER = "isodow(purchase_date) < 6 AND purchase_date NOT IN (SELECT #1 FROM public_holidays)"


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_rows(source_dir, sql):
    return run_duckdb_query(source_dir, expand_sql(sql)).fetchall()


def make_two_sample_df(spark, treatment, control):
    records = [(1, value) for value in treatment] + [(0, value) for value in control]
    return spark.createDataFrame(records, "flagged int, x int")


def split(pairs, predicate):
    return [
        [value for key, value in pairs if predicate(key) == flag]
        for flag in (True, False)
    ]


def lift(treatment, control):
    if not treatment or not control:
        return None, None
    return slow.mean(treatment) - slow.mean(control), 100 * (
        slow.mean(treatment) / slow.mean(control) - 1
    )


def is_month_end(day):
    return (day + timedelta(days=3)).month != day.month


def test_two_sample_tests_match_worked_example(spark):
    df = make_two_sample_df(spark, [10, 12, 14, 16], [8, 9, 10, 11, 12])
    result = means.ttest_two_sample(df, "x", "flagged").first()
    actual = result.difference_pct, result.t_stat, result.p_value, result.cohens_d
    assert actual == pytest.approx((30, 2.160247, 0.067583, 1.449138), abs=1e-6)
    assert (result.effect_size, result.verdict) == ("Large", "NOT SIGNIFICANT")
    assert means.anova_oneway(df, "x", "flagged").first().f_stat == pytest.approx(
        4.666667
    )
    assert ranks.levene(df, "x", "flagged").first().levene_stat == pytest.approx(
        1.464052
    )
    assert ranks.mann_whitney(df, "x", "flagged").first().u_stat == 17


def test_shapiro_wilk_on_weights_from_1965_paper(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    result = shapiro_wilk(make_two_sample_df(spark, weights, []), "x").first()
    assert (result.w_stat, result.p_value) == pytest.approx(
        (0.78881, 0.0067038), rel=1e-4
    )


def test_shapiro_wilk_handles_small_samples_and_ties_across_blocks(spark):
    rng = random.Random(1)
    samples = {n: [rng.randrange(9) for _ in range(n)] for n in (*range(1, 15), 300)}
    samples[20] = [4] * 20
    df = spark.createDataFrame(
        [(n, x) for n in samples for x in samples[n]], "size int, x int"
    )
    expected = [(n, n, *slow.shapiro_wilk(sample)) for n, sample in samples.items()]
    assert_same_rows(shapiro_wilk(df, "x", by=["size"], block=7), expected)


def test_shapiro_wilk_p_value_is_null_above_5000_values(spark):
    w, _ = slow.shapiro_wilk([i % 50 for i in range(5001)])
    actual_df = shapiro_wilk(spark.range(5001).selectExpr("id % 50 AS x"), "x")
    assert_same_rows(actual_df, [(5001, w, None)])


scores = st.lists(st.integers(1, 5), max_size=12)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(cases=st.lists(st.tuples(scores, scores), min_size=20, max_size=20))
@example(
    cases=[
        ([], [1, 2]),
        ([3], [1, 2]),
        ([2, 2], [2, 2]),
        ([1, 1], [2, 2]),
        ([1, 3], [2, 4]),
    ]
)
def test_two_sample_tests_match_brute_force(spark, cases):
    cases = {case_id: case for case_id, case in enumerate(cases) if any(case)}
    records = [
        (n, 1 - group, x) for n in cases for group in (0, 1) for x in cases[n][group]
    ]
    args = (
        spark.createDataFrame(records, "id int, flagged int, x int"),
        "x",
        "flagged",
        ["id"],
    )
    for actual_df, reference_fn in (
        (
            means.ttest_two_sample(*args)["id", "t_stat", "p_value", "cohens_d"],
            slow.two_sample_t,
        ),
        (ranks.mann_whitney(*args)["id", "u_stat", "p_value"], slow.mann_whitney),
        (ranks.levene(*args), slow.levene),
    ):
        assert_same_rows(
            actual_df,
            [(case_id, *reference_fn(*case)) for case_id, case in cases.items()],
        )


def test_continuous_values_are_ranked_across_and_within_buckets(spark):
    rng = random.Random(4)
    wide = [rng.gauss(0, 50) for _ in range(299)] + [0.0, 900.0]
    narrow = [rng.gauss(20, 0.01) for _ in range(200)]
    records = [(1, x) for x in wide] + [(0, x) for x in narrow] + [(1, None)]
    df = spark.createDataFrame(records, "flagged int, x double")
    assert_same_rows(ranks.levene(df, "x", "flagged"), [slow.levene(wide, narrow)])

    expected_box_stats, expected_normality = [], []
    for flagged, values in ((1, wide), (0, narrow)):
        q1, median, q3 = statistics.quantiles(values, method="inclusive")
        inliers = [
            x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        whiskers = min(inliers), max(inliers), len(values) - len(inliers)
        expected_box_stats.append(
            (flagged, len(values), q1, median, q3, slow.mean(values), *whiskers)
        )
        expected_normality.append((flagged, len(values), *slow.shapiro_wilk(values)))
    assert_same_rows(ranks.segment_box_stats(df, "x", ["flagged"]), expected_box_stats)
    assert_same_rows(
        ranks.segment_box_stats(df.filter("flagged = 1"), "x", []),
        [expected_box_stats[0][1:]],
    )
    assert_same_rows(shapiro_wilk(df, "x", ["flagged"]), expected_normality)


def test_single_partition_and_distributed_t_test_results_match(spark, monkeypatch):
    df = make_two_sample_df(spark, [10, 12, 14, 16], [8, 9, 10, 11, 90])
    single_partition_rows = rows(
        effects.t_test_with_assumption_checks(df, "x", "flagged")
    )
    monkeypatch.setattr(effects, "SORT_LIMIT", 0)
    assert_same_rows(
        effects.t_test_with_assumption_checks(df, "x", "flagged"), single_partition_rows
    )


def test_mann_whitney_is_reported_only_when_an_assumption_fails(spark):
    normal_df = make_two_sample_df(spark, [10, 12, 14, 16], [8, 9, 10, 11, 12])
    result = effects.t_test_with_assumption_checks(normal_df, "x", "flagged").first()
    assert (result.normality, result.equal_variance, result.u_stat) == (
        "MET",
        "MET",
        None,
    )
    skewed_df = make_two_sample_df(spark, [10, 12, 14, 16], [8, 9, 10, 11, 90])
    result = effects.t_test_with_assumption_checks(skewed_df, "x", "flagged").first()
    assert (result.normality, result.u_stat) == ("VIOLATED", 14.5)


def test_payday_studies(spark, folder):
    daily_counts = fetch_rows(
        folder,
        "SELECT purchase_date, count(*) FROM {{period_orders}} WHERE %s GROUP BY 1"
        % BUSINESS_DAY_FILTER,
    )

    def compute_t_test_row(*samples):
        t, p, d = slow.two_sample_t(*samples)
        summary_stats = [
            stat_fn(sample)
            for stat_fn in (len, slow.mean, slow.spread)
            for sample in samples
        ]
        effect_size = "Large" if abs(d) > 0.8 else "Medium" if abs(d) > 0.5 else "Small"
        return *summary_stats, lift(*samples)[0], t, p, d, effect_size, slow.verdict(p)

    assert_same_rows(
        studies.month_end_study(spark, folder),
        [compute_t_test_row(*split(daily_counts, is_month_end))],
    )

    samples = split(daily_counts, lambda day: day.day in (14, 15, 16))
    shapiro_p_values = [slow.shapiro_wilk(sample)[1] for sample in samples]
    levene_p = slow.levene(*samples)[1]
    assert min(shapiro_p_values) < 0.05
    assumptions = (
        *shapiro_p_values,
        "VIOLATED",
        levene_p,
        "VIOLATED" if levene_p < 0.05 else "MET",
    )
    test_stats = (
        *compute_t_test_row(*samples),
        lift(*samples)[1],
        slow.anova(samples)[0],
    )
    expected = *test_stats, *assumptions, *slow.mann_whitney(*samples)
    assert_same_rows(studies.mid_month_study(spark, folder), [expected])


def test_studies_return_zero_counts_and_null_statistics_for_empty_input(spark, empty):
    assert rows(studies.month_end_study(spark, empty)) == [(0, 0, *[None] * 10)]
    assert set(*rows(studies.mid_month_study(spark, empty))) == {0, None, "MET"}
    contrasts = rows(studies.day_24_study(spark, empty))
    assert [row[1:] for row in contrasts] == [(0, 0, *[None] * 7)] * 3


@pytest.mark.parametrize("years", [(2016, 2017), (2017,)])
def test_day_24_study_with_one_or_two_christmas_eves(spark, exports, years):
    rng = random.Random(2)
    dates = [
        date(year, month, day)
        for year in years
        for month in (10, 11, 12)
        for day in (5, 9, 24)
    ]
    daily_counts = [(day, rng.randint(1, 30)) for day in dates]
    christmas_eves, rest_of_december = split(
        [d for d in daily_counts if d[0].month == 12], lambda day: day.day == 24
    )
    other_24ths, other_days = split(
        [d for d in daily_counts if d[0].month < 12], lambda day: day.day == 24
    )
    expected = []
    for contrast, treatment, control in (
        ("december_vs_other_24ths", christmas_eves, other_24ths),
        ("within_december", christmas_eves, rest_of_december),
        ("outside_december", other_24ths, other_days),
    ):
        t, p, _ = slow.two_sample_t(treatment, control)
        if control is rest_of_december and len(christmas_eves) == 1:
            t, p = slow.one_sample_t(rest_of_december, *christmas_eves)
        summary_stats = (
            len(treatment),
            len(control),
            slow.mean(treatment),
            slow.mean(control),
        )
        expected.append(
            (contrast, *summary_stats, *lift(treatment, control), t, p, slow.verdict(p))
        )
    source = exports(raw_orders=make_daily_orders(dict(daily_counts)))
    assert_same_rows(studies.day_24_study(spark, source), expected)


def test_calendar_effects_by_state(spark, folder):
    sql = """SELECT customer_state, (purchase_date, count(*))
             FROM {{period_orders}} JOIN raw_customers USING (customer_id)
             WHERE customer_state NOT NULL AND %s GROUP BY customer_state, purchase_date"""
    payday_predicates = {
        "first_3_days": lambda day: day.day <= 3,
        "mid_month": lambda day: 14 <= day.day <= 16,
        "last_3_days": is_month_end,
    }
    expected = []
    for state, daily_counts in slow.group_by_key(
        fetch_rows(folder, sql % BUSINESS_DAY_FILTER)
    ).items():
        for effect, predicate in payday_predicates.items():
            samples = split(daily_counts, predicate)
            summary_stats = (
                *map(len, samples),
                *map(slow.mean, samples),
                lift(*samples)[1],
            )
            expected.append(
                (state, effect, *summary_stats, *slow.two_sample_t(*samples))
            )
    assert_same_rows(studies.calendar_effects_by_state(spark, folder), expected)


def test_weekday_anova_by_category(spark, folder):
    sql = """SELECT coalesce(product_category_name, 'unknown'),
                    (isodow(purchase_date), count(DISTINCT order_id))
             FROM raw_order_items JOIN {{period_orders}} USING (order_id)
             JOIN raw_products USING (product_id) GROUP BY 1, purchase_date"""
    expected = []
    for category, daily_counts in slow.group_by_key(fetch_rows(folder, sql)).items():
        weekday_samples = list(slow.group_by_key(daily_counts).values())
        expected.append(
            (
                category,
                len(daily_counts),
                len(weekday_samples),
                *slow.anova(weekday_samples),
            )
        )
    assert_same_rows(studies.weekday_anova_by_category(spark, folder), expected)


def test_delivery_estimate_bias(spark, folder):
    sql = """SELECT seller_id, delivery_vs_estimate
             FROM raw_order_items JOIN {{parsed_orders}} USING (order_id)
             WHERE seller_id NOT NULL AND delivery_vs_estimate NOT NULL GROUP BY 1, 2, order_id"""
    expected = []
    for seller, estimate_errors in slow.group_by_key(fetch_rows(folder, sql)).items():
        t, p = slow.one_sample_t(estimate_errors, 0)
        summary_stats = (
            len(estimate_errors),
            slow.mean(estimate_errors),
            slow.spread(estimate_errors),
        )
        expected.append((seller, *summary_stats, t, p, slow.verdict(p)))
    assert_same_rows(deliveries.delivery_estimate_bias(spark, folder), expected)


def test_delivery_normality_by_state(spark, folder):
    sql = """SELECT customer_state, delivery_days
             FROM {{parsed_orders}} JOIN raw_customers USING (customer_id)
             WHERE customer_state NOT NULL AND delivery_days NOT NULL"""
    expected = []
    for state, delivery_days in slow.group_by_key(fetch_rows(folder, sql)).items():
        w, p = slow.shapiro_wilk(delivery_days)
        expected.append(
            (state, len(delivery_days), w, p, w and ("VIOLATED" if p < 0.05 else "MET"))
        )
    assert_same_rows(deliveries.delivery_normality_by_state(spark, folder), expected)


def test_late_review_rank_test(spark, folder):
    sql = """SELECT customer_state, (on_time_delivery, review_score)
             FROM {{first_reviews}} JOIN {{parsed_orders}} USING (order_id)
             JOIN raw_customers USING (customer_id)
             WHERE customer_state NOT NULL AND on_time_delivery NOT NULL
               AND review_score BETWEEN 1 AND 5"""
    expected = []
    for state, reviews in slow.group_by_key(fetch_rows(folder, sql)).items():
        samples = split(reviews, lambda on_time: not on_time)
        test_stats = *slow.mann_whitney(*samples), *slow.levene(*samples)
        expected.append((state, *map(len, samples), *test_stats))
    assert_same_rows(deliveries.late_review_rank_test(spark, folder), expected)


def test_p_values_are_adjusted_for_false_discovery_rate(spark):
    expected = [(0.01, 0.04), (0.03, 0.04), (0.03, 0.04), (0.5, 0.5), (None, None)]
    p_values_df = spark.createDataFrame([row[:1] for row in expected], "p_value double")
    assert_same_rows(selection.with_adjusted_p_values(p_values_df), expected)


def test_feature_selection_keeps_injected_effects_and_ignores_trend(spark, exports):
    rng = random.Random(3)
    counts = {}
    for index in range(ANALYSIS_PERIOD.days):
        day = ANALYSIS_PERIOD.start + timedelta(days=index)
        multiplier = (0.7 if day.weekday() > 4 else 1) * (
            1.3 if 14 <= day.day <= 16 else 1
        )
        counts[day] = int((20 + index / 20) * multiplier * rng.uniform(0.6, 1.4))
    selection_df = studies.calendar_feature_selection(
        spark, exports(raw_orders=make_daily_orders(counts))
    )
    decisions = slow.group_by_key(rows(selection_df.select("decision", "feature")))
    assert set(decisions["keep"]) == {"is_weekend", "is_mid_month"}
    assert "is_carnival" in decisions["drop"]


def test_black_friday_spike_is_not_attributed_to_friday_or_day_24(spark, exports):
    dates = [
        ANALYSIS_PERIOD.start + timedelta(days=n) for n in range(ANALYSIS_PERIOD.days)
    ]
    counts = {day: 20 + n % 2 for n, day in enumerate(dates)} | {
        date(2017, 11, 24): 400
    }
    selection_df = studies.calendar_feature_selection(
        spark, exports(raw_orders=make_daily_orders(counts))
    )
    assert rows(selection_df.filter("decision != 'drop'").select("feature")) == [
        ("is_shopping_holiday",)
    ]
