"""A small hand-made market, with values worked out by hand (made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

MARKETS = [
    (1, "Alpha", 12_000_000, D("1000.00"), 1),
    (2, "Beta", 10_000_000, D("0.00"), 2),
    (3, "Gamma", 20_000_000, D("500.00"), 3),
    (4, "Delta", 30_000_000, D("800.00"), 4),
]
SHOPPERS = [(1, "Sam", 1), (2, "Sam", 1), (3, "Kai", 1), (4, "Lee", 2), (5, "Ari", 2), (6, "Noor", 3), (7, "Jo", 4)]
PRODUCTS = [(1, "Premium Roast", D("100.00")), (2, "house beans", D("50.00")), (3, "Bean Jar", D("20.00")), (4, "Mug", D("10.00"))]
_SALES = [
    (1, "2023-11-29", 1, 1, "100.00", "5"),
    (2, "2023-11-30", 2, 1, "50.00", "4"),
    (3, "2024-05-31", 1, 1, "100.00", "5"),
    (4, "2024-05-31", 2, 1, "50.00", "4"),
    (5, "2024-01-29", 3, 2, "20.00", "3"),
    (6, "2024-02-28", 4, 2, "10.01", "3"),
    (7, "2024-01-29", 4, 3, "10.02", "2"),
    (8, "2024-02-29", 3, 3, "20.00", "1"),
    (9, "2023-12-01", 1, 4, "100.00", "4"),
    (10, "2023-12-01", 1, 4, "100.00", "4"),
    (11, "2023-12-01", 2, 4, "50.00", "5"),
    (12, "2024-03-01", 4, 5, "10.00", "3"),
    (13, "2024-03-15", 4, 5, "10.00", "3"),
    (14, "2024-04-10", 1, 6, "100.00", "5"),
    (15, "2024-04-10", 3, 6, "20.00", "4"),
]


def purchases():
    out = []
    for pid, day, prod, shop, total, rating in _SALES:
        d = dt.date.fromisoformat(day)
        out.append((pid, d, prod, shop, D(total), D(rating), dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=1)))
    return out


def frames(spark):
    from brewscope.sources.tables import SCHEMAS

    return {
        "markets": spark.createDataFrame(MARKETS, SCHEMAS["markets"]),
        "shoppers": spark.createDataFrame(SHOPPERS, SCHEMAS["shoppers"]),
        "product_catalog": spark.createDataFrame(PRODUCTS, SCHEMAS["product_catalog"]),
        "purchases": spark.createDataFrame(purchases(), SCHEMAS["purchases"]),
    }
