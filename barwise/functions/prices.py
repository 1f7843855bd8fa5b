"""Price transforms of one bar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def avgprice(o="open", h="high", l="low", c="close") -> Column:
    return (F.col(o) + F.col(h) + F.col(l) + F.col(c)) / 4


def medprice(h="high", l="low") -> Column:
    return (F.col(h) + F.col(l)) / 2


def typprice(h="high", l="low", c="close") -> Column:
    return (F.col(h) + F.col(l) + F.col(c)) / 3


def wclprice(h="high", l="low", c="close") -> Column:
    return (F.col(h) + F.col(l) + 2 * F.col(c)) / 4


def price_transform_columns() -> dict[str, Column]:
    return {
        "avgprice": avgprice(),
        "medprice": medprice(),
        "typprice": typprice(),
        "wclprice": wclprice(),
    }
