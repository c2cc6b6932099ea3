"""Right-closed bins ``(a, b]`` with named labels, as used by the catalogue reports.

A value on or below the first edge (for example a price of 0) falls in no bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Price segments: (0,20] Budget, (20,50] Mid-range, (50,100] Premium, above 100 Luxury.
PRICE_EDGES = (0.0, 20.0, 50.0, 100.0, INF)
PRICE_SEGMENTS = ("Budget", "Mid-range", "Premium", "Luxury")

# Stock levels use the same edges: Critical, Low, Medium, High.
STOCK_EDGES = (0.0, 20.0, 50.0, 100.0, INF)
STOCK_LEVELS = ("Critical", "Low", "Medium", "High")

# Discount bands in percent: (0,5], (5,10], (10,15], (15,20], above 20.
DISCOUNT_EDGES = (0.0, 5.0, 10.0, 15.0, 20.0, INF)
DISCOUNT_BINS = ("0-5%", "5-10%", "10-15%", "15-20%", "20%+")


def cut(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin holding ``value``; NULL outside every bin."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = value > F.lit(low)
        if high != INF:
            cond = cond & (value <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_segment(price: Column) -> Column:
    return cut(price, PRICE_EDGES, PRICE_SEGMENTS)


def stock_level(stock: Column) -> Column:
    return cut(stock, STOCK_EDGES, STOCK_LEVELS)


def discount_bin(discount: Column) -> Column:
    return cut(discount, DISCOUNT_EDGES, DISCOUNT_BINS)
