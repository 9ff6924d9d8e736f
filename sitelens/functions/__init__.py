"""Column expressions shared by the operators."""

from sitelens.functions.keys import activity_key, clean_id, site_key
from sitelens.functions.lookup import brand_tag, load_rules, specialization_colour
from sitelens.functions.text import (compose_query, first_chars, fold_name, nan_to_null,
                                     non_empty, repair_mojibake, split_list, truncate_text)
from sitelens.functions.time import format_local_time, local_display, parse_utc

__all__ = [
    "activity_key", "site_key", "brand_tag", "load_rules",
    "specialization_colour", "compose_query", "first_chars", "fold_name", "nan_to_null",
    "non_empty", "repair_mojibake", "split_list", "truncate_text",
    "local_display",
]
