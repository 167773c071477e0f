"""Product co-occurrence counts over baskets, without listing pairs per basket.

A basket is the set of distinct products one shopper bought on one day. Baskets with
the same product set are first counted together, then each task turns its product
sets into a 0/1 matrix X (sets x products, weighted by how many baskets share the
set) and emits the cells of X^T X: the diagonal is the number of baskets holding a
product, the upper triangle the number holding both products of a pair. A final
grouped sum adds the cells of all tasks. Where baskets hold many different products, the
matrix would be large and nearly empty; then the pairs that occur are listed and counted
in parts of bounded size.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-task functions of this module run in Python workers. Shipping them by value
# lets executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "product_1_id long, product_2_id long, baskets long"
# Product sets that are counted at once.
_BLOCK = 4096
# Up to so many different products in a block, a matrix of all their pairs is the fastest way.
_MATRIX_PRODUCTS = 512
# Pairs that are listed at once for more products, and cells held before they are passed on.
_PAIRS = 1 << 21
_HELD_CELLS = 1 << 20


def baskets(sold: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per basket: shopper, day and the sorted array of its distinct products.

    Baskets are packed before they are matched with `buyers`, so that a very active
    shopper sends one product set per day and task to the shuffle, not every line.
    """
    packed = sold.where(F.col("product_id").isNotNull()).groupBy("shopper_id", "purchase_date").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )
    return packed.join(buyers.select("shopper_id"), "shopper_id", "left_semi")


def basket_sets(basket_rows: DataFrame) -> DataFrame:
    """Distinct product sets with the number of baskets holding exactly that set."""
    return basket_rows.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))


def _matrix_cells(items: np.ndarray, row: np.ndarray, weight: np.ndarray, products: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of products, numbered first * products + second, with its baskets."""
    x = np.zeros((len(weight), products), dtype=np.int64)
    x[row, items] = 1
    cells = np.triu(x.T @ (x * weight[:, None])).ravel()
    pairs = np.flatnonzero(cells)
    return pairs, cells[pairs]


def _listed_cells(
    items: np.ndarray, row: np.ndarray, weight: np.ndarray, products: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same from a list of the pairs that occur, a bounded part of it at a time. The
    parts of a very large basket may lie in several."""
    end = np.searchsorted(row, row, side="right")
    partners = end - np.arange(len(items))
    listed = np.cumsum(partners)
    at = 0
    while at < len(items):
        stop = max(at + 1, int(np.searchsorted(listed, (listed[at - 1] if at else 0) + _PAIRS, side="right")))
        n = partners[at:stop]
        first = np.repeat(np.arange(at, stop), n)
        second = first + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        pairs, which = np.unique(items[first] * products + items[second], return_inverse=True)
        baskets = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(baskets, which, weight[row[first]])
        yield pairs, baskets
        at = stop


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Baskets per pair of products, in parts that add up; memory does not grow with the catalogue."""
    held: Counter[tuple[int, int]] = Counter()

    def cells() -> pd.DataFrame:
        keys = np.array(list(held), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"product_1_id": keys[:, 0], "product_2_id": keys[:, 1], "baskets": list(held.values())})

    for pdf in batches:
        for start in range(0, len(pdf), _BLOCK):
            block = pdf.iloc[start : start + _BLOCK]
            lengths = block["items"].map(len).to_numpy()
            if not lengths.sum():
                continue
            ids, items = np.unique(np.concatenate(block["items"].to_list()).astype(np.int64), return_inverse=True)
            row, weight = np.repeat(np.arange(len(block)), lengths), block["weight"].to_numpy(dtype=np.int64)
            if len(ids) <= _MATRIX_PRODUCTS:
                pairs, baskets = _matrix_cells(items, row, weight, len(ids))
                for a, b, n in zip(ids[pairs // len(ids)].tolist(), ids[pairs % len(ids)].tolist(), baskets.tolist()):
                    held[a, b] += n
            else:
                for pairs, baskets in _listed_cells(items, row, weight, len(ids)):
                    yield pd.DataFrame(
                        {"product_1_id": ids[pairs // len(ids)], "product_2_id": ids[pairs % len(ids)], "baskets": baskets}
                    )
            if len(held) >= _HELD_CELLS:
                yield cells()
                held.clear()
    if held:
        yield cells()


def cooccurrence_cells(sets: DataFrame) -> DataFrame:
    """(p1 <= p2, baskets holding both); p1 = p2 gives baskets holding p1."""
    cells = sets.select("items", "weight").mapInPandas(_count_pairs, CELL_SCHEMA)
    return cells.groupBy("product_1_id", "product_2_id").agg(F.sum("baskets").alias("baskets"))


def basket_counts(basket_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pair counts t, product counts n_p, one-row total N) over baskets."""
    sets = basket_sets(basket_rows)
    cells = cooccurrence_cells(sets)
    pairs = cells.where(F.col("product_1_id") < F.col("product_2_id")).select(
        "product_1_id", "product_2_id", F.col("baskets").alias("together")
    )
    singles = cells.where(F.col("product_1_id") == F.col("product_2_id")).select(
        F.col("product_1_id").alias("product_id"), F.col("baskets").alias("product_baskets")
    )
    total = sets.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("all_baskets"))
    return pairs, singles, total
