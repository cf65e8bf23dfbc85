"""Brand tagging: the first tracked brand a text mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.session import bounded_rows

# The brands the feed tracks, in priority order, for callers without a table.
DEFAULT_BRANDS = ["Pepsi", "Coke", "Nike", "Apple", "Samsung"]


def brand_list(tracked_brands: DataFrame, most: int = 10_000) -> list[str]:
    """The tracked brands in ``list_order``; a table of more than ``most`` rows is refused, as it goes into every plan."""
    rows = bounded_rows(
        tracked_brands.select("list_order", "brand").orderBy("list_order", "brand"),
        most,
        "tracked_brands",
    )
    return [r["brand"] for r in rows if r["brand"] is not None]


def first_brand(text: Column, brands: list[str]) -> Column:
    """The first brand, in list order, that occurs in ``text`` as a case-sensitive substring.

    List order beats position: ``Samsung or Apple`` gives Apple when Apple is
    listed first.  ``Applesauce`` and ``#Pepsi`` match; ``nike`` does not.
    A null text matches nothing.
    """
    if not brands:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.instr(text, b) > 0, F.lit(b)) for b in brands])


def all_brands(text: Column, brands: list[str]) -> Column:
    """Every brand that occurs in ``text`` as a case-sensitive substring, once each, in list order."""
    known = F.array(*[F.lit(b) for b in dict.fromkeys(brands)]).cast("array<string>")
    return F.filter(known, lambda brand: F.contains(text, brand))
