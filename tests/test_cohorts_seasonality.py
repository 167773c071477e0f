"""Cohort retention and seasonality on small hand-built day tables."""

import datetime as dt
from decimal import Decimal

from brewscope.plans.cohorts import cohort_revenue_retention
from brewscope.plans.seasonality import market_seasonality

DAYS_SCHEMA = "shopper_id long, market_id long, purchase_date date, spend decimal(20,2)"


def _d(y, m, d):
    return dt.date(y, m, d)


def test_cohorts(spark):
    days = spark.createDataFrame(
        [
            (1, 10, _d(2023, 1, 5), Decimal("10.00")),
            (1, 10, _d(2023, 1, 20), Decimal("5.00")),
            (1, 10, _d(2023, 3, 2), Decimal("7.50")),
            (2, 10, _d(2023, 1, 31), Decimal("4.00")),
            (3, 11, _d(2023, 2, 1), None),  # a day whose totals are all missing
            (3, 11, _d(2023, 2, 9), Decimal("1.00")),
            (4, 11, _d(2023, 12, 31), Decimal("2.00")),
            (4, 11, _d(2024, 1, 1), Decimal("3.00")),
        ],
        DAYS_SCHEMA,
    )
    got = {
        (r["cohort_month"], r["months_since_first"]): (
            r["cohort_buyers"],
            r["active_buyers"],
            r["active_pct"],
            r["revenue"],
        )
        for r in cohort_revenue_retention(days).collect()
    }
    assert got == {
        (_d(2023, 1, 1), 0): (2, 2, 100.0, Decimal("19.00")),
        (_d(2023, 1, 1), 2): (2, 1, 50.0, Decimal("7.50")),
        (_d(2023, 2, 1), 0): (1, 1, 100.0, Decimal("1.00")),
        (_d(2023, 12, 1), 0): (1, 1, 100.0, Decimal("2.00")),
        (_d(2023, 12, 1), 1): (1, 1, 100.0, Decimal("3.00")),
    }


def test_seasonality_counts_empty_months(spark):
    markets = spark.createDataFrame([(1, "North"), (2, "South")], "market_id long, market_name string")
    days = spark.createDataFrame(
        [
            (7, 1, _d(2023, 1, 3), Decimal("100.00")),
            (8, 1, _d(2024, 1, 9), Decimal("300.00")),
            (9, 2, _d(2023, 2, 14), Decimal("50.00")),
            (9, 2, _d(2023, 2, 15), None),
        ],
        DAYS_SCHEMA,
    )
    got = {
        (r["market_name"], r["calendar_month"]): (r["months_observed"], r["avg_monthly_revenue"], r["seasonality_index"])
        for r in market_seasonality(days, markets).collect()
    }
    # Three months carry data (Jan 2023, Feb 2023, Jan 2024); North sold nothing in
    # February, which still counts as one of its three months.
    assert got == {
        ("North", 1): (2, 200.0, 150.0),
        ("South", 2): (1, 50.0, 300.0),
    }
