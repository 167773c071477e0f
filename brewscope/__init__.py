"""brewscope: market-expansion analytics for a coffee retailer, built on Spark.

From purchases, shoppers, markets and the product catalogue it checks data quality,
curates the current purchase table, loads raw purchase drops, and computes market
baselines, momentum, retention, RFM segments, revenue concentration, product mix,
basket affinity, lifetime-value deciles and a weighted expansion scorecard.

Every analysis is a function from DataFrames to a lazy DataFrame; `brewscope.jobs`
wraps each one as a job that reads the tables from a folder.
"""

__all__ = ["jobs"]
