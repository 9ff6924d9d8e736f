"""Join keys between sites and their activity feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_id(c: Column | str) -> Column:
    """A site key as delivered (text, or float text such as ``32.0``) -> join key.

    Exactly one trailing ``.0`` is removed and nothing else changes: ``32.00``
    and ``32.5`` stay, `` 32.0`` gives `` 32``. Null becomes ``''``.
    ``\\z`` anchors at the true end, so a key ending in a newline is kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_replace(c, r"\.0\z", ""), F.lit(""))


def activity_key(c: Column | str = "facility_id") -> Column:
    """Join key of a shift or offer row; null for rows that can never join."""
    k = clean_id(c)
    return F.when(k != "", k)


def site_key(c: Column | str = "id") -> Column:
    """A site's key: its numeric id as decimal text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")
