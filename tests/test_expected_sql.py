"""Each job against its expected SQL, on the regular and the odd table sets."""

from __future__ import annotations

import pytest

from indicata.plans import countries, health, indicators, questions, sentiment
from indicata.plans.sql import expected_sql
from tests.compare import assert_matches, duck

# (job, expected SQL file, key columns)
CASES = [
    (countries.integrate_country_sources, "integrated_countries", ["country"]),
    (countries.percent_text_parse, "percent_text_parse", ["row_index"]),
    (countries.percent_text_parse_corrected, "percent_text_parse_corrected", ["row_index"]),
    (countries.happiness_2019_mean_fill, "happiness_2019_mean_fill", ["country"]),
    (countries.group_mean_impute, "group_mean_impute", ["country"]),
    (countries.group_median_impute, "group_median_impute", ["country"]),
    (countries.indicator_group_fills, "indicator_group_fills", ["country"]),
    (countries.health_period_join, "health_period_join", ["country"]),
    (countries.gdp_lookup_replace, "gdp_lookup_replace", ["country"]),
    (countries.cohort_mean_overwrite, "cohort_mean_overwrite", ["country"]),
    (countries.hepatitis_region_median_fill, "hepatitis_region_median_fill", ["country"]),
    (countries.development_features, "development_features", ["country"]),
    (countries.country_name_match_audit, "country_name_match_audit", ["country", "source"]),
    (health.null_counts, "null_counts", ["column_name"]),
    (health.drop_sparse_columns, "drop_sparse_columns", ["column_name"]),
    (health.choose_imputer_by_skew, "choose_imputer_by_skew", ["column_name"]),
    (health.describe_numeric, "describe_numeric", ["column_name"]),
    (health.column_quantiles, "column_quantiles", ["column_name", "p"]),
    (health.zero_value_counts, "zero_value_counts", ["year"]),
    (health.value_histogram, "value_histogram", ["bin"]),
    (health.value_kde, "value_kde", ["point"]),
    (health.box_stats, "box_stats", ["column_name"]),
    (health.iqr_outlier_flags, "iqr_outlier_flags", ["country", "year", "column_name"]),
    (health.iqr_low_outliers, "iqr_low_outliers", ["country", "year"]),
    (health.iqr_high_outliers, "iqr_high_outliers", ["country", "year"]),
    (health.group_statistics, "group_statistics", ["status", "year"]),
    (health.region_health_trends, "region_health_trends", ["region", "year"]),
    (health.health_panel_validation, "health_panel_validation", ["country", "year"]),
    (questions.literacy_health_fits, "literacy_health_fits", ["x_name"]),
    (questions.happiness_inequality_fits, "happiness_inequality_fits", ["x_name"]),
    (questions.area_population_fit, "area_population_fit", ["x_name"]),
    (questions.unemployment_driver_fits, "unemployment_driver_fits", ["x_name"]),
    (questions.happiness_longevity_fit, "happiness_longevity_fit", ["x_name"]),
    (questions.regression_confidence_band, "regression_confidence_band", ["point"]),
    (questions.region_gdp_mortality, "region_gdp_mortality", ["region"]),
    (questions.status_schooling, "status_schooling", ["status"]),
    (questions.region_total_gdp_happiness, "region_total_gdp_happiness", ["region"]),
    (countries.country_profile_changes, "country_profile_changes", ["source", "country", "attribute", "changed_at"]),
    (questions.region_density_measles, "region_density_measles", ["region"]),
    (questions.region_gni_vs_gdp, "region_gni_vs_gdp", ["region"]),
    (questions.region_happiness_change, "region_happiness_change", ["region"]),
    (questions.region_longevity_change, "region_longevity_change", ["region"]),
    (questions.top_happiest_countries, "top_happiest_countries", ["position"]),
    (questions.sorted_gdp_values, "sorted_gdp_values", ["position"]),
    (sentiment.resolve_country_places, "resolve_country_places", ["country"]),
    (indicators.country_indicator_panel, "country_indicator_panel", ["country", "year", "source", "indicator"]),
    (indicators.gdp_source_audit, "gdp_source_audit", ["country", "year"]),
    (health.complete_health_panel, "complete_health_panel", ["country", "year"]),
    (countries.country_name_crosswalk, "country_name_crosswalk", ["source", "name"]),
    (questions.research_questions_report, "research_questions_report", ["question", "measure", "factor", "level"]),
    (sentiment.weekly_sentiment_change, "weekly_sentiment_change", ["country", "week"]),
    (sentiment.sentiment_scorer_agreement, "sentiment_scorer_agreement", ["label", "scored_label"]),
    (sentiment.late_arrivals_per_day, "late_arrivals_per_day", ["day"]),
    (sentiment.post_polarity, "post_polarity", ["post_id"]),
    (sentiment.daily_country_sentiment, "daily_country_sentiment", ["country", "day"]),
    (sentiment.daily_sentiment_scheduled_runs, "daily_sentiment_scheduled_runs", ["country", "day"]),
    (sentiment.sentiment_vs_happiness, "sentiment_vs_happiness", ["country"]),
    (sentiment.region_daily_sentiment, "region_daily_sentiment", ["region", "day"]),
    (sentiment.latest_posts_per_country_day, "latest_posts_per_country_day",
     ["country", "day", "rank"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cleaning_matches_expected_sql(spark, request, which):
    from indicata.plans import countries as C

    tables_dir = request.getfixturevalue(which)
    expected = duck(tables_dir, expected_sql("cleaned_countries"))
    got = C.clean_country_indicators(spark, tables_dir)
    assert_matches(got, expected, ["country"], rel=1e-7, abs_=1e-9)
