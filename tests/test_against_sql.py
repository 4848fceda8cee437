"""Every job that has a SQL statement of its result must match it in DuckDB."""

import os

import pytest

from cartscope.plans import (
    brand_reports,
    cohort_reports,
    competition_reports,
    event_reports,
    price_reports,
    recovery_reports,
    shopper_reports,
    time_reports,
)
from oracle import assert_same

CASES = [
    (brand_reports, "brand_daypart_risk_report", "BRAND_DAYPART_RISK_REPORT_SQL"),
    (brand_reports, "brand_preference_shares", "BRAND_PREFERENCE_SHARES_SQL"),
    (brand_reports, "brand_share_gap", "BRAND_SHARE_GAP_SQL"),
    (brand_reports, "top_brands_per_cohort", "TOP_BRANDS_PER_COHORT_SQL"),
    (brand_reports, "representative_brands", "REPRESENTATIVE_BRANDS_SQL"),
    (brand_reports, "brand_dominance_pairs", "BRAND_DOMINANCE_PAIRS_SQL"),
    (brand_reports, "daypart_shift", "DAYPART_SHIFT_SQL"),
    (brand_reports, "brand_time_effects", "BRAND_TIME_EFFECTS_SQL"),
    (brand_reports, "brand_mix_by_daypart", "BRAND_MIX_BY_DAYPART_SQL"),
    (cohort_reports, "converted_carts", "CONVERTED_CARTS_SQL"),
    (cohort_reports, "abandoned_carts", "ABANDONED_CARTS_SQL"),
    (cohort_reports, "session_ab_labels", "SESSION_AB_LABELS_SQL"),
    (cohort_reports, "user_month_labels", "USER_MONTH_LABELS_SQL"),
    (cohort_reports, "grain_comparison", "GRAIN_COMPARISON_SQL"),
    (cohort_reports, "cohort_summary", "COHORT_SUMMARY_SQL"),
    (cohort_reports, "conversion_within_days", "CONVERSION_WITHIN_DAYS_SQL"),
    (cohort_reports, "cohort_table_build", "COHORT_TABLE_BUILD_SQL"),
    (cohort_reports, "user_cart_history", "USER_CART_HISTORY_SQL"),
    (cohort_reports, "repeat_cart_counts", "REPEAT_CART_COUNTS_SQL"),
    (cohort_reports, "cohort_profile", "COHORT_PROFILE_SQL"),
    (cohort_reports, "category_conversion", "CATEGORY_CONVERSION_SQL"),
    (cohort_reports, "category_mix", "CATEGORY_MIX_SQL"),
    (cohort_reports, "product_abandonment_ranking", "PRODUCT_ABANDONMENT_RANKING_SQL"),
    (cohort_reports, "cross_session_purchases", "CROSS_SESSION_PURCHASES_SQL"),
    (cohort_reports, "time_to_purchase", "TIME_TO_PURCHASE_SQL"),
    (cohort_reports, "time_to_removal", "TIME_TO_REMOVAL_SQL"),
    (event_reports, "event_cleaning", "EVENT_CLEANING_SQL"),
    (event_reports, "events_in_period", "EVENTS_IN_PERIOD_SQL"),
    (event_reports, "events_in_hour_range", "EVENTS_IN_HOUR_RANGE_SQL"),
    (event_reports, "dataset_profile", "DATASET_PROFILE_SQL"),
    (event_reports, "event_type_counts", "EVENT_TYPE_COUNTS_SQL"),
    (event_reports, "cart_purchase_event_ratio", "CART_PURCHASE_EVENT_RATIO_SQL"),
    (event_reports, "funnel_report", "FUNNEL_REPORT_SQL"),
    (event_reports, "nested_funnel", "NESTED_FUNNEL_SQL"),
    (event_reports, "funnel_by_brand", "FUNNEL_BY_BRAND_SQL"),
    (event_reports, "hourly_funnel", "HOURLY_FUNNEL_SQL"),
    (event_reports, "daily_funnel_trend", "DAILY_FUNNEL_TREND_SQL"),
    (time_reports, "conversion_by_hour", "CONVERSION_BY_HOUR_SQL"),
    (time_reports, "hourly_cohort_distribution", "HOURLY_COHORT_DISTRIBUTION_SQL"),
    (time_reports, "conversion_by_clock_period", "CONVERSION_BY_CLOCK_PERIOD_SQL"),
    (time_reports, "cohort_peak_hours", "COHORT_PEAK_HOURS_SQL"),
    (time_reports, "weekday_hour_conversion", "WEEKDAY_HOUR_CONVERSION_SQL"),
    (price_reports, "price_stats_by_cohort", "PRICE_STATS_BY_COHORT_SQL"),
    (price_reports, "session_basket_summary", "SESSION_BASKET_SUMMARY_SQL"),
    (price_reports, "basket_value_stats", "BASKET_VALUE_STATS_SQL"),
    (price_reports, "price_box_stats", "PRICE_BOX_STATS_SQL"),
    (price_reports, "loss_by_price_band", "LOSS_BY_PRICE_BAND_SQL"),
    (price_reports, "price_histogram", "PRICE_HISTOGRAM_SQL"),
    (price_reports, "price_distribution_overlap", "PRICE_DISTRIBUTION_OVERLAP_SQL"),
    (price_reports, "brand_price_band_risk", "BRAND_PRICE_BAND_RISK_SQL"),
    (price_reports, "conversion_by_dimensions", "CONVERSION_BY_DIMENSIONS_SQL"),
    (shopper_reports, "brand_scorecard", "BRAND_SCORECARD_SQL"),
    (shopper_reports, "brand_substitution", "BRAND_SUBSTITUTION_SQL"),
    (shopper_reports, "brand_detail_extract", "BRAND_DETAIL_EXTRACT_SQL"),
    (shopper_reports, "open_cart_audience", "OPEN_CART_AUDIENCE_SQL"),
    (event_reports, "funnel_dropoff_by_daypart", "FUNNEL_DROPOFF_BY_DAYPART_SQL"),
    (price_reports, "brand_price_histogram_by_category", "BRAND_PRICE_HISTOGRAM_BY_CATEGORY_SQL"),
    (cohort_reports, "cohort_table_build_by_date", "COHORT_TABLE_BUILD_BY_DATE_SQL"),
    (competition_reports, "cart_association_rules", "CART_ASSOCIATION_RULES_SQL"),
    (competition_reports, "comparison_shopping", "COMPARISON_SHOPPING_SQL"),
    (competition_reports, "brand_like_for_like", "BRAND_LIKE_FOR_LIKE_SQL"),
    (competition_reports, "discount_response", "DISCOUNT_RESPONSE_SQL"),
    (recovery_reports, "cart_break_off", "CART_BREAK_OFF_SQL"),
    (recovery_reports, "loss_driver_ranking", "LOSS_DRIVER_RANKING_SQL"),
    (recovery_reports, "evening_effect_adjusted", "EVENING_EFFECT_ADJUSTED_SQL"),
    (recovery_reports, "reminder_backtest", "REMINDER_BACKTEST_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(module, job)(spark, data_dir), getattr(module, sql), data_dir)


@pytest.mark.parametrize("module,job,sql", CASES[:1] + CASES[9:10] + CASES[23:24])
def test_job_matches_sql_mid_scale(spark, sf_mid, module, job, sql):
    assert_same(getattr(module, job)(spark, sf_mid), getattr(module, sql), sf_mid)


def test_t_statistics_match_sql(spark, sf_small):
    for job, sql in (("price_t_test", "PRICE_T_TEST_SQL"), ("basket_value_t_test", "BASKET_VALUE_T_TEST_SQL")):
        df = getattr(price_reports, job)(spark, sf_small).drop("p_value")
        assert_same(df, getattr(price_reports, sql), sf_small)
