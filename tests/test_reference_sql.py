"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

import compare
from brewscope import jobs

# (query, module holding its reference SQL, constant, compare in order)
CASES = [
    ("curate_purchases", "brewscope.operators.curate", "CURATE_PURCHASES_SQL", False),
    ("sales_enriched", "brewscope.plans.model", "SALES_ENRICHED_SQL", False),
    ("anchor_date", "brewscope.plans.model", "ANCHOR_DATE_SQL", False),
    ("shopper_profile", "brewscope.plans.model", "SHOPPER_PROFILE_SQL", False),
    ("market_baseline", "brewscope.plans.markets", "MARKET_BASELINE_SQL", False),
    ("market_momentum", "brewscope.plans.markets", "MARKET_MOMENTUM_SQL", False),
    ("market_retention", "brewscope.plans.markets", "MARKET_RETENTION_SQL", False),
    ("shopper_rfm", "brewscope.plans.shoppers", "SHOPPER_RFM_SQL", False),
    ("market_rfm_mix", "brewscope.plans.markets", "MARKET_RFM_MIX_SQL", False),
    ("shopper_concentration_ranks", "brewscope.plans.shoppers", "SHOPPER_CONCENTRATION_RANKS_SQL", False),
    ("market_concentration", "brewscope.plans.markets", "MARKET_CONCENTRATION_SQL", False),
    ("market_portfolio", "brewscope.plans.markets", "MARKET_PORTFOLIO_SQL", False),
    ("hero_product_ranking", "brewscope.plans.markets", "HERO_PRODUCT_RANKING_SQL", False),
    ("whitespace_scan", "brewscope.plans.markets", "WHITESPACE_SCAN_SQL", True),
    ("market_percentiles", "brewscope.plans.scorecard", "MARKET_PERCENTILES_SQL", False),
    ("expansion_scorecard", "brewscope.plans.scorecard", "EXPANSION_SCORECARD_SQL", True),
    ("rescore", "brewscope.plans.scorecard", "RESCORE_SQL", False),
    ("weight_sensitivity", "brewscope.plans.scorecard", "WEIGHT_SENSITIVITY_SQL", False),
    ("scorecard_feed_impact", "brewscope.plans.scorecard", "SCORECARD_FEED_IMPACT_SQL", False),
    ("scorecard_export", "brewscope.plans.scorecard", "EXPANSION_SCORECARD_SQL", True),
    ("refresh_market_metrics", "brewscope.plans.scorecard", "REFRESH_MARKET_METRICS_SQL", False),
    ("cltv_deciles", "brewscope.plans.shoppers", "CLTV_DECILES_SQL", False),
    ("top_decile_vs_bottom_half", "brewscope.plans.shoppers", "TOP_DECILE_VS_BOTTOM_HALF_SQL", False),
    ("cohort_revenue_retention", "brewscope.plans.cohorts", "COHORT_REVENUE_RETENTION_SQL", False),
    ("market_seasonality", "brewscope.plans.seasonality", "MARKET_SEASONALITY_SQL", False),
    ("price_realisation", "brewscope.plans.pricing", "PRICE_REALISATION_SQL", False),
    ("time_to_second_purchase", "brewscope.plans.shoppers", "TIME_TO_SECOND_PURCHASE_SQL", False),
    ("time_to_second_purchase_days", "brewscope.plans.shoppers", "TIME_TO_SECOND_PURCHASE_DAYS_SQL", False),
    ("median_time_to_second_purchase", "brewscope.plans.shoppers", "MEDIAN_TIME_TO_SECOND_PURCHASE_SQL", False),
    ("basket_affinity", "brewscope.plans.baskets", "BASKET_AFFINITY_SQL", True),
    ("basket_affinity_all", "brewscope.plans.baskets", "BASKET_AFFINITY_ALL_SQL", False),
    ("hero_basket_ranks", "brewscope.plans.baskets", "HERO_BASKET_RANKS_SQL", False),
    ("attachment_rate", "brewscope.plans.baskets", "ATTACHMENT_RATE_SQL", True),
    ("attachment_rate_all", "brewscope.plans.baskets", "ATTACHMENT_RATE_ALL_SQL", False),
    ("dated_market_scorecard", "brewscope.plans.scorecard", "DATED_MARKET_SCORECARD_SQL", False),
    ("unserved_expansion_ranking", "brewscope.plans.stores", "UNSERVED_EXPANSION_RANKING_SQL", False),
    ("store_opening_effect", "brewscope.plans.stores", "STORE_OPENING_EFFECT_SQL", False),
    ("stream_daily_sales", "brewscope.streaming.daily_sales", "DAILY_SALES_SQL", False),
    ("stream_market_metrics", "brewscope.streaming.shopper_days", "MERGED_MARKET_METRICS_SQL", False),
    ("store_purchases_by_shopper", "brewscope.plans.shoppers", "PURCHASE_SUMMARY_SQL", False),
    ("duplicate_purchases", "brewscope.operators.quality", "DUPLICATE_PURCHASES_SQL", False),
    ("null_revenue", "brewscope.operators.quality", "NULL_REVENUE_SQL", False),
    ("price_mismatch", "brewscope.operators.quality", "PRICE_MISMATCH_SQL", False),
    ("null_ratings", "brewscope.operators.quality", "NULL_RATINGS_SQL", False),
    ("purchase_audit", "brewscope.operators.quality", "PURCHASE_AUDIT_SQL", False),
    ("check_not_null", "brewscope.operators.quality", "CHECK_NOT_NULL_SQL", False),
    ("check_unique_keys", "brewscope.operators.quality", "CHECK_UNIQUE_KEYS_SQL", False),
    ("check_foreign_keys", "brewscope.operators.quality", "CHECK_FOREIGN_KEYS_SQL", False),
    ("check_ranges", "brewscope.operators.quality", "CHECK_RANGES_SQL", False),
    ("check_name_lengths", "brewscope.operators.quality", "CHECK_NAME_LENGTHS_SQL", False),
    ("integrity_report", "brewscope.plans.reports", "INTEGRITY_REPORT_SQL", False),
    ("enrichment_dropouts", "brewscope.plans.reports", "ENRICHMENT_DROPOUTS_SQL", False),
    ("revenue_reconciliation", "brewscope.plans.reports", "REVENUE_RECONCILIATION_SQL", False),
    ("restrict_delete", "brewscope.operators.keys", "RESTRICT_DELETE_SQL", False),
    ("apply_shopper_deletions", "brewscope.operators.keys", "APPLY_SHOPPER_DELETIONS_SQL", False),
    ("load_purchase_drops", "brewscope.sources.feed", "LOAD_PURCHASE_DROPS_SQL", False),
    ("feed_type_violations", "brewscope.sources.feed", "FEED_TYPE_VIOLATIONS_SQL", False),
    ("feed_quarantine", "brewscope.sources.feed", "FEED_QUARANTINE_SQL", False),
    ("feed_load_report", "brewscope.sources.feed", "FEED_LOAD_REPORT_SQL", False),
    ("merge_purchase_feed", "brewscope.operators.merge", "MERGE_PURCHASE_FEED_SQL", False),
    ("stream_purchase_feed", "brewscope.operators.merge", "MERGE_PURCHASE_FEED_SQL", False),
    ("incremental_purchase_refresh", "brewscope.operators.curate", "CURATE_PURCHASES_SQL", False),
    ("repeat_interval_by_market", "brewscope.plans.repeat_buyers", "REPEAT_INTERVAL_BY_MARKET_SQL", False),
    ("momentum_drivers", "brewscope.plans.repeat_buyers", "MOMENTUM_DRIVERS_SQL", False),
    ("second_purchase_offers", "brewscope.plans.repeat_buyers", "SECOND_PURCHASE_OFFERS_SQL", False),
    ("store_tables", "brewscope.jobs", "STORE_TABLES_SQL", False),
    ("register_views", "brewscope.jobs", "REGISTER_VIEWS_SQL", False),
    ("lasting_views", "brewscope.jobs", "LASTING_VIEWS_SQL", False),
]

# The sample with nulls, repeated rows and repeated keys exercises the same queries.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,module,const,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, module, const, ordered):
    path = compare.data_dir(folder)
    sql = getattr(importlib.import_module(module), const)
    result = getattr(jobs, name)(spark, path)
    compare.assert_same(result, compare.duck(path), sql, ordered=ordered, rel=1e-9)
