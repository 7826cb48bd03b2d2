"""Column expressions for customer identity, loyalty tier and age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.parsing import date_key


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_customer(username="username", name="name") -> Column:
    """A customer document needs a non-empty username and name (no trimming)."""
    u, n = _col(username), _col(name)
    return u.isNotNull() & (u != "") & n.isNotNull() & (n != "")


def customer_key(username="username", name="name") -> Column:
    """The natural key ``username + '_' + name``, exactly as written."""
    return F.concat(_col(username), F.lit("_"), _col(name))


def active_entries(tiers="tier_and_details") -> Column:
    """Loyalty entries whose ``active`` flag is true, in map (document) order."""
    return F.filter(F.map_values(_col(tiers)), lambda e: F.coalesce(e["active"], F.lit(False)))


def current_tier(tiers="tier_and_details") -> Column:
    """Tier of the last active entry in document order; NULL when none is active."""
    return F.try_element_at(active_entries(tiers), F.lit(-1))["tier"]


def active_benefits(tiers="tier_and_details") -> Column:
    """Sorted distinct union of the benefits of all active entries; NULL if empty."""
    lists = F.transform(
        active_entries(tiers),
        lambda e: F.coalesce(e["benefits"], F.array().cast("array<string>")),
    )
    merged = F.array_sort(
        F.array_distinct(F.filter(F.flatten(lists), lambda b: b.isNotNull()))
    )
    return F.when(F.size(merged) > 0, merged)


def completed_years(birthdate, as_of: date) -> Column:
    """Whole years from a birth date to ``as_of``; a birthday on ``as_of`` counts."""
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return F.floor((F.lit(as_of_key) - date_key(_col(birthdate))) / 10000).cast("int")


def age_band(birthdate, as_of: date) -> Column:
    """Ten-year band label of the age at ``as_of``.

    Bands are ``[10-19]`` to ``[70-79]``, then ``[80+]``; a NULL birth date or an
    age under ten is ``UNKNOWN``.
    """
    age = completed_years(birthdate, as_of)
    decade = (F.floor(age / 10) * 10).cast("int")
    return (
        F.when(_col(birthdate).isNull() | (age < 10), F.lit("UNKNOWN"))
        .when(age >= 80, F.lit("[80+]"))
        .otherwise(F.concat(F.lit("["), decade, F.lit("-"), decade + 9, F.lit("]")))
    )
