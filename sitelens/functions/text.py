"""Text repair and shaping, all as native column expressions."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose presence suggests UTF-8 bytes were read as a single-byte
# code page; text without them is never touched.
MOJIBAKE_TRIGGERS = "ÃâÂÑñ"

# Windows-1252 gives printable characters to 27 of the bytes 0x80..0x9F
# (0x81, 0x8D, 0x8F, 0x90 and 0x9D stay undefined). Built from the standard
# codec: each pair is (character, the Latin-1 character of its byte).
_CP1252_PAIRS = []
for _b in range(0x80, 0xA0):
    try:
        _CP1252_PAIRS.append((bytes([_b]).decode("cp1252"), chr(_b)))
    except UnicodeDecodeError:
        pass
CP1252_SPECIALS = "".join(ch for ch, _ in _CP1252_PAIRS)
CP1252_BYTES = "".join(b for _, b in _CP1252_PAIRS)

# Column names (compared case-insensitively) that hold identifiers, which
# the text repair must leave alone.
IDENTIFIER_COLUMNS = ("id", "facility_id", "professional_id", "shift_id",
                      "postal_code", "phone_number")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utf8_from_latin1_bytes(c: Column) -> Column:
    # Each character <= U+00FF taken as one byte, then read as UTF-8;
    # null when the bytes are not valid UTF-8.
    return F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))


def _class_of(chars: str) -> str:
    return "".join(f"\\x{{{ord(ch):04X}}}" for ch in chars)


def repair_mojibake(c: Column | str) -> Column:
    """Undo one layer of UTF-8 read as Latin-1 or Windows-1252.

    Text with none of the trigger characters is returned as it is. Otherwise
    the first of these that yields valid UTF-8 wins: the text as Latin-1
    bytes; the text as Windows-1252 bytes; the text unchanged. One pass over
    the whole string; null stays null. The guards keep ``encode`` from ever
    seeing a character it cannot map.
    """
    c = _col(c)
    triggered = c.rlike(f"[{_class_of(MOJIBAKE_TRIGGERS)}]")
    all_latin1 = c.rlike(r"^[\x{0000}-\x{00FF}]*\z")
    all_cp1252 = c.rlike(r"^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}" + _class_of(CP1252_SPECIALS) + r"]*\z")
    repaired = F.coalesce(
        F.when(all_latin1, _utf8_from_latin1_bytes(c)),
        F.when(all_cp1252, _utf8_from_latin1_bytes(F.translate(c, CP1252_SPECIALS, CP1252_BYTES))),
        c,
    )
    return F.when(triggered, repaired).otherwise(c)


def split_list(c: Column | str) -> Column:
    """Comma list -> array of items: each stripped of edge white space,
    empties dropped, order and repeats kept. Null or empty text gives []."""
    c = _col(c)
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","),
                        lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(items, lambda x: x != "")


def truncate_text(c: Column | str, limit: int = 100, ellipsis: str = "...") -> Column:
    """The first ``limit`` characters, plus ``ellipsis`` when text was cut; null gives ''."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("")).when(
        F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(ellipsis))).otherwise(c)


def first_chars(c: Column | str, limit: int = 100) -> Column:
    """The first ``limit`` characters, no ellipsis (catalog descriptions)."""
    return F.substring(_col(c), 1, limit)


def compose_query(parts: Iterable[Column], country: str | None = "Spain") -> Column:
    """Geocoder query text: parts joined by ', ', null or empty parts left out."""
    cols = [F.when(p != "", p) for p in parts]
    if country:
        cols.append(F.lit(country))
    return F.concat_ws(", ", *cols)


def fold_name(c: Column | str) -> Column:
    """Lower case, edge white space trimmed, inner runs of white space made one space."""
    c = _col(c)
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"^\s+|\s+$", ""), r"\s+", " ")


@cache
def _base_letters() -> tuple[str, str]:
    """Composed characters, and the letter that each is without its combining marks."""
    pairs = []
    for code in range(0xA0, 0x30000):
        bare = "".join(c for c in unicodedata.normalize("NFD", chr(code)) if unicodedata.category(c)[0] != "M")
        if len(bare) == 1 and bare != chr(code):
            pairs.append((chr(code), bare))
    return tuple("".join(side) for side in zip(*pairs))


def fold_accents(c: Column | str) -> Column:
    """Text without accents and other combining marks, composed or not: ``ñ`` becomes ``n``.

    Decomposes as Unicode's NFD, except for Hangul syllables, which stay whole.
    """
    return F.regexp_replace(F.translate(_col(c), *_base_letters()), r"\p{M}+", "")


def nan_to_null(c: Column | str) -> Column:
    """Coordinates arrive with NaN for missing; treat it as null."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def non_empty(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")
