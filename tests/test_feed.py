"""Parsing of delivered purchase text (made-up lines with every kind of defect)."""

import datetime as dt
from decimal import Decimal as D

from brewscope.sources import feed as fd
from brewscope.sources.tables import SCHEMAS

T = dt.datetime(2024, 10, 1, 0, 1)
LINES = [
    ("f1", 2, T, "10", "2024-10-01", "3", "5", "419.99", "4"),
    ("f1", 3, T, ' "11" ', "2024-10-01", "3", " 5 ", '"400"', "4.0"),
    ("f1", 4, T, "12", "2023-02-30", "3", "5", "1.00", "4"),
    ("f1", 5, T, "13", "01/10/2024", "3", "5", "1.00", "4"),
    ("f1", 6, T, "14", "2024-10-01", "P3", "5", "1.00", "4"),
    ("f1", 7, T, "15.5", "2024-10-01", "3", "5", "1.00", "4"),
    ("f1", 8, T, "16", "2024-10-01", "3", "5", "abc", "4"),
    ("f1", 9, T, "17", "2024-10-01", "3", "5", "100000000.00", "4"),
    ("f1", 10, T, "18", "2024-10-01", "3", "5", "", "6"),
    ("f1", 11, T, "19", "2024-10-01", None, "", "1.00", None),
    ("f1", 11, T, "19", "2024-10-01", None, "", "1.00", None),
    ("f1", 12, T, "99999999999999999999", "2024-10-01", "3", "5", "-5.00", "4"),
]


def test_parse_and_quarantine(spark):
    feed = spark.createDataFrame(LINES, SCHEMAS["purchase_feed"])
    rows = {r["line_no"]: r for r in fd.load_purchase_drops(feed).collect()}
    assert len(rows) == 11
    assert (rows[3]["purchase_id"], rows[3]["shopper_id"], rows[3]["total"], rows[3]["rating"]) == (11, 5, D("400.00"), D("4.00"))
    assert rows[10]["parse_ok"] and rows[10]["total"] is None and rows[10]["rating"] == D("6.00")
    assert not rows[11]["parse_ok"]
    reasons = {r["line_no"]: r["reason"] for r in fd.feed_quarantine(feed).collect()}
    assert reasons == {
        4: "purchase_date_type", 5: "purchase_date_type", 6: "product_id_type", 7: "purchase_id_type",
        8: "total_type", 9: "total_type", 11: "shopper_id_missing", 12: "purchase_id_type",
    }
    counts = {r["rule_name"]: r["violation_rows"] for r in fd.feed_type_violations(feed).collect()}
    assert counts == {"purchase_id_type": 2, "purchase_date_type": 2, "product_id_type": 1,
                      "shopper_id_type": 0, "total_type": 2, "rating_type": 0}
    report = fd.feed_load_report(feed).first()
    assert (report["stored_rows"], report["distinct_lines"], report["accepted_lines"], report["rejected_lines"]) == (12, 11, 3, 8)
