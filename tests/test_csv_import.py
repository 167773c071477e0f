"""CSV files round-trip into typed tables, and a bad value fails the import."""

import csv
import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from brewscope.sources.csv_import import import_csv_tables
from brewscope.sources.csv_records import csv_records, ends_inside
from brewscope.sources.store import VersionedRoot
from brewscope.sources.tables import load_csv

FILES = {
    "markets": 'market_id,market_name,population,estimated_rent,market_rank\n"1","Sao ""P"", A ","10",5.50,1\n',
    "shoppers": 'shopper_id,shopper_name,market_id\n1,"",1\n2,,\n3,"two\nlines",1\n',
    "product_catalog": "product_id,product_name,price\n1, Beans ,9.90\n",
    "purchases": "purchase_id,purchase_date,product_id,shopper_id,total,rating,loaded_at\n"
    "7,2024-01-31,1,1,9.90,4.5,2024-02-01T10:00:00.123456Z\n",
}


def write_files(folder, **changed):
    for name, text in (FILES | changed).items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_round_trip_and_bad_value(spark, scratch):
    write_files(scratch)
    out = os.path.join(scratch, "tables")
    totals = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_csv_tables(spark, scratch, out).collect()}
    assert len(totals) == 18
    assert totals["shoppers", "shopper_name"] == (3, 1, None, 9, None)
    assert totals["markets", "population"] == (1, 0, Decimal("10.00"), None, None)
    assert totals["purchases", "purchase_date"] == (1, 0, None, None, dt.datetime(2024, 1, 31))
    tables = VersionedRoot(spark, out)
    assert [tuple(r) for r in tables.read("markets").collect()] == [(1, 'Sao "P", A ', 10, Decimal("5.50"), 1)]
    assert sorted(map(tuple, tables.read("shoppers").collect())) == [(1, "", 1), (2, None, None), (3, "two\nlines", 1)]
    assert tables.read("product_catalog").first()["product_name"] == " Beans "
    assert tables.read("purchases").selectExpr("unix_micros(loaded_at)").first()[0] == 1706781600123456

    write_files(scratch, product_catalog="product_id,product_name,price\nP1,Beans,9.90\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        import_csv_tables(spark, scratch, out)
    assert tables.read("product_catalog").count() == 1


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    rng = random.Random(6)
    names = ["plain", "two\nlines", 'a "quoted" word', "comma, and\n\n\"\"\nmore", 'inch 5"', "", "\r\nedge\r", "long\n" * 40]
    rows = [(i, rng.choice(names), rng.randint(1, 9)) for i in range(150)]
    with open(os.path.join(scratch, "shoppers.csv"), "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\r\n")
        writer.writerow(["shopper_id", "shopper_name", "market_id"])
        for i, name, market in rows:
            writer.writerow([i, name, market] if name else [i, None, market])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    expected = [(i, name or None, market) for i, name, market in rows]
    for size in (150, 2_000, 10**8):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", size)
        try:
            read = load_csv(spark, os.path.join(scratch, "shoppers.csv"), "shoppers")
            assert sorted(map(tuple, read.collect())) == expected
            if size < 10**8:
                assert csv_records(spark, scratch).rdd.getNumPartitions() > 1
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_blocks_stay_when_the_number_of_cores_changes(spark, scratch):
    rows = [(i, "two\nlines" if i % 3 else "plain", 1) for i in range(400)]
    with open(os.path.join(scratch, "shoppers.csv"), "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("shopper_id", "shopper_name", "market_id"), *rows])
    spark.conf.set("spark.sql.files.openCostInBytes", 100)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
        read = load_csv(spark, os.path.join(scratch, "shoppers.csv"), "shoppers")
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 7)
        assert sorted(map(tuple, read.collect())) == rows
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_totals_of_large_keys(spark, scratch):
    key = 2**62
    write_files(scratch, shoppers="shopper_id,shopper_name,market_id\n" + f"{key},A,1\n" * 3)
    totals = import_csv_tables(spark, scratch, os.path.join(scratch, "tables")).where("column_name = 'shopper_id'")
    assert {r["table_name"]: r["numeric_sum"] for r in totals.collect()} == {"shoppers": 3 * key, "purchases": 1}


def test_quotes_open_only_at_the_start_of_a_field():
    assert not ends_inside('5" pipe,2', False)
    assert ends_inside('x,"5"" pipe', False)
    assert not ends_inside('"",""', False)
    assert not ends_inside('end",x', True)
    assert ends_inside('end","x', True)


def test_a_wrong_header_fails(spark, scratch):
    write_files(scratch, product_catalog="product_id,price,product_name\n1,9.90,Beans\n")
    with pytest.raises(ValueError, match="product_catalog"):
        load_csv(spark, os.path.join(scratch, "product_catalog.csv"), "product_catalog")


def scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_files_are_read_again_only_for_records_that_lie_in_several_blocks(spark, scratch):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, 100)
    spark.conf.set("spark.sql.files.openCostInBytes", 100)
    try:
        for name, times in (("plain", 1), ("two\nlines" * 20, 2)):
            rows = [(i, name, 1) for i in range(40)]
            path = os.path.join(scratch, f"{times}.csv")
            with open(path, "w", encoding="utf-8", newline="") as file:
                csv.writer(file, lineterminator="\n").writerows([("shopper_id", "shopper_name", "market_id"), *rows])
            read = load_csv(spark, path, "shoppers")
            assert scans(read) == times
            assert sorted(map(tuple, read.collect())) == rows
    finally:
        spark.conf.set(size, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_headers_of_several_files(spark, scratch):
    # Made up for the test: a byte order mark, quoted names, a line break in a name, an empty file.
    right = ["\ufeffshopper_id,shopper_name,market_id\r\n1,A,1\r\n", '"Shopper_ID","shopper_name\n",market_id\n2,"",\n', ""]
    for i, text in enumerate(right):
        write_files(scratch, **{f"part{i}": text})
    read = load_csv(spark, os.path.join(scratch, "part*.csv"), "shoppers")
    assert sorted(map(tuple, read.collect())) == [(1, "A", 1), (2, "", None)]
    write_files(scratch, part3='shopper_id,"shopper\nname",market_id\n3,B,1\n')
    with pytest.raises(ValueError, match="not those of shoppers"):
        load_csv(spark, os.path.join(scratch, "part*.csv"), "shoppers")
