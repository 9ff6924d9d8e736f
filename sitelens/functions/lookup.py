"""Rule-list lookups: brand logos and specialization colours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LOGO = "logo.png"

# Map colour per shift specialization label (exact text), and the default.
SPECIALIZATION_COLOURS = {
    "Consulta de enfermería": "#007bff",
    "Médico": "#28a745",
    "Pediatría": "#e67e22",
    "Urgencias": "#e74c3c",
    "Farmacia": "#8e44ad",
    "": "#007bff",
}
DEFAULT_COLOUR = "#007bff"


def load_rules(rules: DataFrame, key: str, value: str, order: str = "ord") -> list[tuple[str, str]]:
    """A hand-kept, ordered rule table as (key, value) pairs, earliest first."""
    return [(r[key], r[value]) for r in rules.select(order, key, value).orderBy(order, key).collect()]


def brand_tag(name: Column | str, rules: Sequence[tuple[str, str]],
              default: str = DEFAULT_LOGO) -> Column:
    """Logo of the first rule whose keyword occurs in the lower-cased name.

    Plain substring test, so a keyword also matches inside longer words and
    accents matter. Null or empty names and unmatched names get ``default``.
    """
    name = F.col(name) if isinstance(name, str) else name
    if not rules:
        return F.lit(default)
    table = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in rules])
    matching = F.filter(table, lambda rule: F.instr(F.lower(name), rule["key"]) > 0)
    return F.when(F.size(matching) > 0, F.get(matching, F.lit(0))["value"]).otherwise(F.lit(default))


def specialization_colour(label: Column | str,
                          colours: dict[str, str] | None = None,
                          default: str = DEFAULT_COLOUR) -> Column:
    """Exact lookup of a specialization label's map colour, else ``default``."""
    label = F.col(label) if isinstance(label, str) else label
    colours = SPECIALIZATION_COLOURS if colours is None else colours
    pairs = []
    for k, v in colours.items():
        pairs += [F.lit(k), F.lit(v)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, label), F.lit(default))
