"""Forecasts against what buyers did afterwards."""

import datetime as dt

import pytest

import compare
from brewscope import jobs
from brewscope.plans.forecast import return_forecast


def _days(spark, rows):
    return spark.createDataFrame(rows, "shopper_id long, market_id long, purchase_date date")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_those_who_return_had_the_higher_chance(spark, folder):
    found = jobs.buyer_return_forecast(spark, compare.data_dir(folder)).toPandas()
    assert not found.duplicated(["as_of", "shopper_id"]).any()
    assert found.return_probability.between(0, 1).all()
    test = found[found.as_of == found.as_of.min()]
    assert found[found.as_of == found.as_of.max()].returned.isna().all()
    back = test.returned.astype(bool)
    assert min(back.sum(), (~back).sum()) >= 500
    ranks = test.return_probability.rank()
    higher = (ranks[back].sum() - back.sum() * (back.sum() + 1) / 2) / (back.sum() * (~back).sum())
    print(folder, "pairs in order", higher, "mean chance", test.return_probability.mean(), "returned", back.mean())
    assert higher >= 0.77
    assert abs(test.return_probability.mean() - back.mean()) <= 0.07


def test_later_purchases_do_not_change_a_forecast(spark):
    days = jobs._days(spark, compare.data_dir("sf0.001"), reused=True)
    full = return_forecast(days).collect()
    test_date = min(r.as_of for r in full)
    until_then = days.where(days.purchase_date <= test_date)
    assert until_then.where(days.purchase_date == test_date).count() > 0
    alone = {r.shopper_id: r.return_probability for r in return_forecast(until_then).collect() if r.as_of == test_date}
    assert alone == {r.shopper_id: r.return_probability for r in full if r.as_of == test_date}


def test_month_ends_first_purchases_and_empty_tables(spark):
    assert return_forecast(_days(spark, [])).count() == 0
    lone = return_forecast(_days(spark, [(1, 1, dt.date(2024, 5, 31)), (2, 1, dt.date(2024, 2, 29))])).collect()
    assert {(r.as_of, r.shopper_id): (r.return_probability, r.returned) for r in lone} == {
        (dt.date(2024, 5, 31), 1): (pytest.approx(0.5, abs=0.1), None),
        (dt.date(2024, 5, 31), 2): (pytest.approx(0.5, abs=0.1), None),
        (dt.date(2024, 2, 29), 2): (0.5, False),
    }
