"""Jobs over a folder of tables: each reads `<folder>/<table>.parquet` and returns the
lazy result of one analysis.

These are the entry points a scheduler or notebook calls; the analyses themselves
live in `brewscope.plans` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.operators import keys
from brewscope.operators import merge as mg
from brewscope.operators import quality as q
from brewscope.operators.cooccurrence import baskets
from brewscope.operators.curate import CURATE_PURCHASES_SQL, current_purchases
from brewscope.plans import assortment
from brewscope.plans import backtest as bt
from brewscope.plans import baskets as bk
from brewscope.plans import cohorts as ch
from brewscope.plans import forecast as fc
from brewscope.plans import markets as mk
from brewscope.plans import model
from brewscope.plans import pricing as pr
from brewscope.plans import repeat_buyers as rb
from brewscope.plans import reports as rp
from brewscope.plans import scorecard as sc
from brewscope.plans import seasonality as ss
from brewscope.plans import shoppers as sh
from brewscope.plans import stability as sb
from brewscope.plans import stores
from brewscope.session import checkpoint_dir
from brewscope.sources import feed as fd
from brewscope.sources import lasting_views as lv
from brewscope.sources import store as st
from brewscope.sources.store import VersionedRoot
from brewscope.sources.tables import read_table, read_tables
from brewscope.streaming.daily_sales import DailySales
from brewscope.streaming.feed_stream import IncrementalPurchaseRefresh, PurchaseFeedStream
from brewscope.streaming.shopper_days import ShopperDays


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return model.sales_enriched(
        read_table(spark, folder, "purchases"),
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "markets"),
        read_table(spark, folder, "product_catalog"),
    )


def _sold_and_buyers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (
        model.sold_items(read_table(spark, folder, "purchases"), read_table(spark, folder, "product_catalog")),
        model.known_shoppers(read_table(spark, folder, "shoppers"), read_table(spark, folder, "markets")),
    )


def _days(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """The per-(shopper, day) table: one pass over the fact. Checkpointed when more
    than one stage reads it, so the fact table is scanned and shuffled only once."""
    days = model.shopper_days(*_sold_and_buyers(spark, folder))
    if reused:
        checkpoint_dir(spark)
        return days.checkpoint()
    return days


def _profile(spark: SparkSession, folder: str, reused: bool = False, dated: bool = False) -> DataFrame:
    """The per-shopper profile.

    `dated` results use the analysis date, which is a second read of the day table;
    `reused` profiles feed several stages (global tiles and ranks each take their own
    pass), so the profile itself is checkpointed too.
    """
    profile = model.profile_from_days(_days(spark, folder, reused or dated))
    if reused:
        return profile.checkpoint()
    return profile


# Curated and enriched data -------------------------------------------------------


def curate_purchases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the current purchase table under `out` and returns it."""
    root = VersionedRoot(spark, _out(spark, "curate_purchases", out))
    root.write({"purchases": current_purchases(read_table(spark, folder, "purchases"))})
    return root.read("purchases")


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def anchor_date(spark: SparkSession, folder: str) -> DataFrame:
    return model.anchor_date(_enriched(spark, folder))


def shopper_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder, dated=True).select(*model.PROFILE_COLUMNS)


# Market measures -------------------------------------------------------------------


def market_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_baseline(_profile(spark, folder), read_table(spark, folder, "markets"))


def market_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_momentum(_profile(spark, folder, dated=True))


def market_retention(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_retention(_profile(spark, folder))


def shopper_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return sh.shopper_rfm(_profile(spark, folder, reused=True))


def market_rfm_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_rfm_mix(sh.shopper_rfm(_profile(spark, folder, reused=True)))


def shopper_concentration_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return sh.shopper_concentration_ranks(_profile(spark, folder, reused=True))


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_concentration(sh.shopper_concentration_ranks(_profile(spark, folder, reused=True)))


def market_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_portfolio(_profile(spark, folder))


def hero_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return mk.hero_product_ranking(_enriched(spark, folder))


def whitespace_scan(spark: SparkSession, folder: str) -> DataFrame:
    return mk.whitespace_scan(market_baseline(spark, folder))


def approx_market_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return mk.approx_market_buyers(_enriched(spark, folder))


def _metric_tables(
    profile: DataFrame, markets: DataFrame, period: Sequence[str] = (), spend: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Each market measure, all from one shared profile; apart for each `period`. `spend`
    has the spend around the analysis date if the profile lacks it."""
    return {
        "market_baseline": mk.market_baseline(profile, markets, period),
        "market_momentum": mk.market_momentum(profile if spend is None else spend, period),
        "market_retention": mk.market_retention(profile, period),
        "market_rfm_mix": mk.market_rfm_mix(sh.shopper_rfm(profile, period), period),
        "market_concentration": mk.market_concentration(sh.shopper_concentration_ranks(profile, period=period), period),
        "market_portfolio": mk.market_portfolio(profile, period),
    }


def market_metric_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _metric_tables(_profile(spark, folder, reused=True), read_table(spark, folder, "markets"))


def market_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mk.market_metrics(**market_metric_tables(spark, folder))


# Scorecard -------------------------------------------------------------------------


def market_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sc.market_percentiles(market_metrics(spark, folder))


def expansion_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sc.expansion_scorecard(market_percentiles(spark, folder))


def rescore(spark: SparkSession, folder: str) -> DataFrame:
    return sc.rescore(market_percentiles(spark, folder), read_table(spark, folder, "weight_sets"))


def _scorecards(profile: DataFrame, spend: DataFrame, markets: DataFrame, period: Sequence[str]) -> DataFrame:
    """One scorecard for each `period`, all in one pass."""
    metrics = mk.market_metrics(**_metric_tables(profile, markets, period, spend), period=period)
    return sc.expansion_scorecard(sc.market_percentiles(metrics, period), period=period)


def _scorecard_of_days(days: DataFrame, markets: DataFrame) -> DataFrame:
    profile = model.profile_from_days(days.checkpoint()).checkpoint()
    metrics = mk.market_metrics(**_metric_tables(profile, markets))
    return sc.expansion_scorecard(sc.market_percentiles(metrics))


def _scorecard_of(tables: dict[str, DataFrame], current: bool = False) -> DataFrame:
    """The scorecard; `current` purchases hold each id once."""
    items = model.current_items if current else model.sold_items
    sold = items(tables["purchases"], tables["product_catalog"])
    buyers = model.known_shoppers(tables["shoppers"], tables["markets"])
    return _scorecard_of_days(model.shopper_days(sold, buyers), tables["markets"])


def dated_market_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard with each purchase in the market where its shopper lived at the time,
    beside today's."""
    checkpoint_dir(spark)
    t, history = _tables(spark, folder), read_table(spark, folder, "shopper_market_history")
    sold = model.sold_items(t["purchases"], t["product_catalog"])
    dated = _scorecard_of_days(model.dated_shopper_days(sold, t["shoppers"], t["markets"], history), t["markets"])
    return sc.scorecard_change(_scorecard_of(t), dated, ("current", "dated")).drop("decision_changed")


def unserved_expansion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard's markets where no store of the retailer is open."""
    days = _days(spark, folder, reused=True)
    card = _scorecard_of_days(days, read_table(spark, folder, "markets"))
    anchor = days.agg(F.max("purchase_date")).scalar()
    return stores.unserved_markets(card, read_table(spark, folder, "store_locations"), anchor)


def launch_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """The products that a new store in each market should carry, in order."""
    return assortment.launch_assortment(*_sold_and_buyers(spark, folder), read_table(spark, folder, "product_catalog"))


def store_opening_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Growth around each market's first store opening against markets without a store."""
    return stores.opening_effect(_days(spark, folder, reused=True), read_table(spark, folder, "store_locations"))


def scorecard_feed_impact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges the waiting feed lines into the purchases and shows what that changes in the
    scorecard. Writes the merged purchases, the quarantine and the new scorecard."""
    out = _out(spark, "scorecard_feed_impact", out)
    tables, lines = _tables(spark, folder), _parsed_feed_lines(spark, folder)
    merged = mg.merge_purchase_feed(tables["purchases"], fd.accepted_from_lines(lines))
    purchases, scorecard = VersionedRoot(spark, out), VersionedRoot(spark, f"{out}/scorecard")
    purchases.write({"purchases": merged, "quarantine": fd.quarantine_from_lines(lines)})
    after = _scorecard_of({**tables, "purchases": purchases.read("purchases")}, current=True)
    scorecard.write({"expansion_scorecard": after})
    return sc.scorecard_change(_scorecard_of(tables), scorecard.read("expansion_scorecard"))


def scorecard_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard as it stood at each past month end, and what revenue did next."""
    days = _days(spark, folder, reused=True)
    dates, period = bt.month_ends(days).checkpoint(), ["month_end"]
    profile = model.profile_at(days, dates).checkpoint()
    scorecards = _scorecards(profile, model.market_spend_at(days, dates), read_table(spark, folder, "markets"), period)
    return bt.scorecard_backtest(scorecards, bt.revenue_around(days))


def scorecard_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How each market's position and action hold when part of the buyers is left out."""
    checkpoint_dir(spark)
    # A checkpoint hides that a shopper's days lie together, so they are numbered before it.
    days = sb.with_part(model.number_days(_days(spark, folder)).checkpoint())
    runs = sb.runs(days).checkpoint()
    profile = sb.profile_of_runs(model.profile_from_days(days), runs).checkpoint()
    spend = model.market_spend_at(days, runs, left_out=sb.LEFT_OUT)
    return sb.stability(_scorecards(profile, spend, read_table(spark, folder, "markets"), [sb.LEFT_OUT]))


def buyer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's chance of another purchase within three months."""
    return fc.return_forecast(_days(spark, folder, reused=True))


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return sc.weight_sensitivity(rescore(spark, folder))


# Lifetime value and repeat purchase ------------------------------------------------


def cltv_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return sh.cltv_deciles(_profile(spark, folder, reused=True))


def top_decile_vs_bottom_half(spark: SparkSession, folder: str) -> DataFrame:
    return sh.top_decile_vs_bottom_half(cltv_deciles(spark, folder))


def price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against list price per market and product, with refund and off-list rows."""
    return pr.price_realisation(_enriched(spark, folder))


def market_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's revenue index by calendar month against its own monthly mean."""
    return ss.market_seasonality(_days(spark, folder), read_table(spark, folder, "markets"))


def cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active buyers and revenue per first-purchase month cohort and month since."""
    return ch.cohort_revenue_retention(_days(spark, folder))


def time_to_second_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return sh.time_to_second_purchase(read_table(spark, folder, "purchases"))


def time_to_second_purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    return sh.time_to_second_purchase(read_table(spark, folder, "purchases"), distinct_days=True)


def median_time_to_second_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return sh.median_time_to_second_purchase(read_table(spark, folder, "purchases"))


def repeat_interval_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return rb.repeat_interval_by_market(_days(spark, folder))


def momentum_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return rb.momentum_drivers(_days(spark, folder, reused=True))


def second_purchase_offers(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return rb.second_purchase_offers(
        _days(spark, folder, reused=True), _baskets(spark, folder).checkpoint(), read_table(spark, folder, "product_catalog")
    )


# Baskets ---------------------------------------------------------------------------


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets(*_sold_and_buyers(spark, folder))


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return bk.basket_affinity(_baskets(spark, folder), read_table(spark, folder, "product_catalog"))


def basket_affinity_all(spark: SparkSession, folder: str) -> DataFrame:
    return bk.basket_affinity_all(_baskets(spark, folder), read_table(spark, folder, "product_catalog"))


def hero_basket_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return bk.hero_basket_ranks(_baskets(spark, folder), read_table(spark, folder, "product_catalog"))


def attachment_rate(spark: SparkSession, folder: str) -> DataFrame:
    return bk.attachment_rate(_baskets(spark, folder), read_table(spark, folder, "product_catalog"))


def attachment_rate_all(spark: SparkSession, folder: str) -> DataFrame:
    return bk.attachment_rate_all(_baskets(spark, folder), read_table(spark, folder, "product_catalog"))


def sampled_basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return bk.sampled_basket_affinity(
        _baskets(spark, folder), read_table(spark, folder, "product_catalog")
    )


def approx_cltv_decile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return sh.approx_cltv_decile_bounds(_profile(spark, folder))


# Purchase quality ------------------------------------------------------------------


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, "markets", "shoppers", "product_catalog", "purchases")


def duplicate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_purchases(read_table(spark, folder, "purchases"))


def null_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return q.null_revenue(read_table(spark, folder, "purchases"))


def null_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return q.null_ratings(read_table(spark, folder, "purchases"))


def price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return q.price_mismatch(read_table(spark, folder, "purchases"), read_table(spark, folder, "product_catalog"))


def purchase_audit(spark: SparkSession, folder: str) -> DataFrame:
    return q.purchase_audit(read_table(spark, folder, "purchases"), read_table(spark, folder, "product_catalog"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_not_null(_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_unique_keys(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_foreign_keys(_tables(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_ranges(_tables(spark, folder))


def check_name_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_name_lengths(_tables(spark, folder))


def integrity_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every rule in one report, written as a table under `out`."""
    report = rp.integrity_report(_tables(spark, folder), read_table(spark, folder, "purchase_feed"))
    root = VersionedRoot(spark, _out(spark, "integrity_report", out))
    root.write({"integrity_report": report})
    return root.read("integrity_report")


def enrichment_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rp.enrichment_dropouts(t["purchases"], t["shoppers"], t["markets"], t["product_catalog"])


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    enriched = _enriched(spark, folder)
    profile = _profile(spark, folder, reused=True)
    return rp.revenue_reconciliation(
        enriched,
        mk.market_baseline(profile, read_table(spark, folder, "markets")),
        mk.hero_product_ranking(enriched),
        sh.cltv_deciles(profile),
    )


# Keys ------------------------------------------------------------------------------


def rekey_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return keys.rekey_outcomes(read_table(spark, folder, "shopper_rekeys"), read_table(spark, folder, "shoppers"))


def cascade_shopper_rekeys(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the id changes: writes shoppers under new ids, purchases with rewritten
    shopper ids and the outcome of every change, then reports per shopper."""
    rekeys = read_table(spark, folder, "shopper_rekeys")
    shoppers = read_table(spark, folder, "shoppers")
    purchases = read_table(spark, folder, "purchases")
    replayed = keys.replay_rekeys(rekeys, shoppers).checkpoint()
    mapping = keys.shopper_id_map(replayed)
    root = VersionedRoot(spark, _out(spark, "cascade_shopper_rekeys", out))
    root.write(
        {
            "shoppers": keys.rekeyed_shoppers(shoppers, mapping),
            "purchases": keys.rekeyed_purchases(purchases, mapping),
            "rekey_outcomes": replayed.select(*keys.OUTCOME_COLUMNS),
        }
    )
    return keys.cascade_shopper_rekeys(mapping, shoppers, purchases)


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    return keys.restrict_delete(
        read_table(spark, folder, "deletion_requests"),
        read_table(spark, folder, "shoppers"),
        read_table(spark, folder, "purchases"),
    )


def apply_shopper_deletions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the new shopper table and the outcome of every request; returns the
    shoppers that remain."""
    requests = read_table(spark, folder, "deletion_requests")
    shoppers = read_table(spark, folder, "shoppers")
    purchases = read_table(spark, folder, "purchases")
    root = VersionedRoot(spark, _out(spark, "apply_shopper_deletions", out))
    root.write(
        {
            "shoppers": keys.apply_shopper_deletions(requests, shoppers, purchases),
            "deletion_outcomes": keys.deletion_outcomes(requests, shoppers, purchases),
        }
    )
    return root.read("shoppers")


# Purchase drops --------------------------------------------------------------------


def load_purchase_drops(spark: SparkSession, folder: str) -> DataFrame:
    return fd.load_purchase_drops(read_table(spark, folder, "purchase_feed"))


def feed_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_type_violations(read_table(spark, folder, "purchase_feed"))


def feed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_load_report(read_table(spark, folder, "purchase_feed"))


def _parsed_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct feed lines, parsed once and checkpointed for the jobs that split
    them into accepted and rejected lines."""
    checkpoint_dir(spark)
    return fd.parse_lines(read_table(spark, folder, "purchase_feed")).checkpoint()


def feed_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes accepted lines and the quarantine beside them; returns the quarantine."""
    lines = _parsed_feed_lines(spark, folder)
    root = VersionedRoot(spark, _out(spark, "feed_quarantine", out))
    root.write({"accepted": fd.accepted_from_lines(lines), "quarantine": fd.quarantine_from_lines(lines)})
    return root.read("quarantine")


def merge_purchase_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upserts accepted feed lines into the current purchases; writes the merged table
    and the quarantine as one committed version under `out`."""
    purchases = read_table(spark, folder, "purchases")
    lines = _parsed_feed_lines(spark, folder)
    merged = mg.merge_purchase_feed(purchases, fd.accepted_from_lines(lines))
    root = VersionedRoot(spark, _out(spark, "merge_purchase_feed", out))
    root.write({"purchases": merged, "quarantine": fd.quarantine_from_lines(lines)})
    return root.read("purchases")


def _feed_source(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where a stream finds the feed: the table is one file or a folder of files, and a
    stream reads folders only."""
    table = f"{folder.rstrip('/')}/purchase_feed.parquet"
    if st.is_folder(spark, table):
        return {"source_dir": table, "file_glob": "*"}
    return {"source_dir": folder, "file_glob": "purchase_feed.parquet"}


def stream_purchase_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the feed into the purchase table under `out` until every delivered file
    is processed, then returns the table."""
    stream = PurchaseFeedStream(
        spark, _out(spark, "stream_purchase_feed", out), read_table(spark, folder, "purchases")
    )
    stream.start(**_feed_source(spark, folder)).awaitTermination()
    return stream.table()


def stream_daily_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the feed into the daily sales under `out` until every delivered file is
    processed, then returns them."""
    t = _tables(spark, folder)
    sales = DailySales(spark, _out(spark, "stream_daily_sales", out), t["shoppers"], t["markets"], t["product_catalog"])
    sales.start(t["purchases"], **_feed_source(spark, folder)).awaitTermination()
    return sales.table()


def stream_market_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Streams the feed into sums per shopper and day under `out` until every delivered file
    is processed, then returns every market's measures from these sums."""
    t = _tables(spark, folder)
    kept = ShopperDays(spark, _out(spark, "stream_market_metrics", out), t["product_catalog"])
    kept.start(t["purchases"], **_feed_source(spark, folder)).awaitTermination()
    days = kept.of_buyers(t["shoppers"], t["markets"]).checkpoint()
    profile = model.profile_from_days(days).checkpoint()
    return mk.market_metrics(**_metric_tables(profile, t["markets"]))


INCREMENTAL_WINDOW = dt.timedelta(days=90)


def incremental_purchase_refresh(
    spark: SparkSession, folder: str, out: str | None = None, window: dt.timedelta = INCREMENTAL_WINDOW
) -> DataFrame:
    """Brings the current purchase table under `out` up to date in loaded_at windows,
    resuming from the progress recorded there."""
    refresh = IncrementalPurchaseRefresh(spark, _out(spark, "incremental_purchase_refresh", out))
    refresh.run(read_table(spark, folder, "purchases"), window)
    return refresh.table()


# Storage and publishing ------------------------------------------------------------


def store_tables(spark: SparkSession, folder: str, out: str | None = None, database: str = "brewscope") -> DataFrame:
    t = _tables(spark, folder)
    t["purchases"] = current_purchases(t["purchases"])
    return st.store_tables(spark, t, _out(spark, "store_tables", out), database)


def store_purchases_by_shopper(
    spark: SparkSession, folder: str, out: str | None = None, database: str = "brewscope"
) -> DataFrame:
    """Stores the current purchases by shopper as `<database>.purchases_by_shopper` and
    returns each shopper's summary, read from that table."""
    purchases = current_purchases(read_table(spark, folder, "purchases"))
    stored = st.store_by_shopper(purchases, _out(spark, "store_purchases_by_shopper", out), database)
    return sh.purchase_summary(stored, read_table(spark, folder, "shoppers"))


def analysis_views(spark: SparkSession, tables: dict[str, DataFrame], current: bool = False) -> dict[str, DataFrame]:
    """The ten analysis views over a set of stored tables; `current` purchases hold each id once."""
    enriched = model.sales_enriched(tables["purchases"], tables["shoppers"], tables["markets"], tables["product_catalog"])
    checkpoint_dir(spark)
    sold = (model.current_items if current else model.sold_items)(tables["purchases"], tables["product_catalog"])
    buyers = model.known_shoppers(tables["shoppers"], tables["markets"])
    # A checkpoint hides that a shopper's days lie together, so they are numbered before it.
    days = model.number_days(model.shopper_days(sold, buyers)).checkpoint()
    profile = model.profile_from_days(days).checkpoint()
    return {
        "sales_enriched": enriched,
        **_metric_tables(profile, tables["markets"]),
        "time_to_second_purchase": sh.time_to_second_purchase(tables["purchases"], current=current),
        "attachment_rate": bk.attachment_rate(baskets(sold, buyers), tables["product_catalog"]),
        "cltv_deciles": sh.cltv_deciles(profile),
    }


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    return st.register_views(spark, analysis_views(spark, _tables(spark, folder)))


# The column of each view that sums up its content.
VIEW_TOTALS = {
    "sales_enriched": "total",
    "market_baseline": "total_revenue",
    "market_momentum": "recent_3m_revenue",
    "market_retention": "m1_retention_pct",
    "market_rfm_mix": "champion_pct",
    "market_concentration": "top_10pct_shopper_revenue_share",
    "market_portfolio": "premium_mix_pct",
    "time_to_second_purchase": "shopper_count",
    "attachment_rate": "baskets_bought_together",
    "cltv_deciles": "total_segment_revenue",
}


def _view_rows(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The rows of the views that need whole jobs, computed from the stored tables, whose
    purchases are current already."""
    tables = {name: st.read_stored(spark, database, name) for name in ("markets", "shoppers", "product_catalog", "purchases")}
    return {f"{name}_rows": df for name, df in analysis_views(spark, tables, current=True).items() if name != "sales_enriched"}


def lasting_views(
    spark: SparkSession, folder: str, out: str | None = None, database: str = "brewscope_views"
) -> DataFrame:
    """Publishes the ten analysis views for all sessions, merges the waiting feed lines into
    the stored purchases, and returns one total per view from before and after that."""
    tables, location = _tables(spark, folder), _out(spark, "lasting_views", out)
    lv.create_tables({**tables, "purchases": current_purchases(tables["purchases"])}, location, database)
    rows = _view_rows(spark, database)
    lv.create_tables(rows, location, database)
    queries = {name.removesuffix("_rows"): f"SELECT * FROM {database}.{name}" for name in rows}
    lv.create_views(spark, {"sales_enriched": model.sales_enriched_view(database), **queries}, database)
    before = _view_totals(spark.newSession(), database)
    merged = mg.merge_purchase_feed(tables["purchases"], fd.accepted_from_lines(_parsed_feed_lines(spark, folder)))
    lv.replace_rows({"purchases": merged}, database)
    lv.replace_rows(_view_rows(spark, database), database)
    after = _view_totals(spark.newSession(), database)
    totals = [(name, before[name], after[name]) for name in VIEW_TOTALS]
    return spark.createDataFrame(totals, "view_name string, total_before double, total_after double")


def _view_totals(session: SparkSession, database: str) -> dict[str, float]:
    """One number for each view, read by name."""
    session.catalog.setCurrentDatabase(database)
    total = "SELECT CAST(coalesce(sum({}), 0) AS DOUBLE) AS total FROM {}"
    return {name: session.sql(total.format(column, name)).first()["total"] for name, column in VIEW_TOTALS.items()}


def scorecard_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the scorecard as `expansion_scorecard.csv` in `out`; returns the file's rows."""
    return st.export_csv(expansion_scorecard(spark, folder), _out(spark, "scorecard_export", out), "expansion_scorecard")


def refresh_market_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes every market measure and the assembled table as one committed version."""
    tables = market_metric_tables(spark, folder)
    assembled = mk.market_metrics(**tables)
    root = VersionedRoot(spark, _out(spark, "refresh_market_metrics", out))
    root.write({**tables, "market_metrics": assembled})
    return root.read("market_metrics")


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    """`out`, or a new folder for this run under the session's checkpoint folder."""
    if out is not None:
        return out
    return f"{checkpoint_dir(spark).rstrip('/')}/results/{name}-{uuid.uuid4().hex[:12]}"


# Reference SQL (DuckDB) for the storage and publishing jobs.
STORE_TABLES_SQL = f"""
SELECT 'markets' AS table_name, count(*) AS row_count FROM markets
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'purchases', count(*) FROM ({CURATE_PURCHASES_SQL})
"""


_VIEW_SQL = {
    "sales_enriched": model.SALES_ENRICHED_SQL,
    "market_baseline": mk.MARKET_BASELINE_SQL,
    "market_momentum": mk.MARKET_MOMENTUM_SQL,
    "market_retention": mk.MARKET_RETENTION_SQL,
    "market_rfm_mix": mk.MARKET_RFM_MIX_SQL,
    "market_concentration": mk.MARKET_CONCENTRATION_SQL,
    "market_portfolio": mk.MARKET_PORTFOLIO_SQL,
    "time_to_second_purchase": sh.TIME_TO_SECOND_PURCHASE_SQL,
    "attachment_rate": bk.ATTACHMENT_RATE_SQL,
    "cltv_deciles": sh.CLTV_DECILES_SQL,
}

REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})" for name, sql in _VIEW_SQL.items()
)

_VIEW_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST(coalesce(sum({VIEW_TOTALS[name]}), 0) AS DOUBLE) AS total FROM ({sql})"
    for name, sql in _VIEW_SQL.items()
)
LASTING_VIEWS_SQL = f"""WITH merged AS MATERIALIZED ({mg.MERGE_PURCHASE_FEED_SQL}),
b AS ({_VIEW_TOTALS_SQL}),
a AS (WITH purchases AS (SELECT * FROM merged) SELECT * FROM ({_VIEW_TOTALS_SQL}))
SELECT view_name, b.total AS total_before, a.total AS total_after FROM b JOIN a USING (view_name)
"""
