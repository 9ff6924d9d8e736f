"""Landed BI-tool fetches: body shapes, decoders, and the card catalog.

Each body is parsed into a VARIANT for its structure (is it an array, an
object, does ``data`` hold ``cols`` and ``rows``), and read a second time
with ``from_json`` into strings for the values' text, with numbers marked so
that they stay exactly as written (``1.50`` stays ``1.50``). The two views are paired by array position, so a string item
that merely looks like an object is never decoded as one. All of it is a
narrow, JVM-side transform of each fetch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import variant_json as J
from sitelens.session import spread

CARD_QUERY = "card_query_json"
CARD_LIST = "card_list"

# Name fragments that mark a saved query as site or health data.
RELEVANT_KEYWORDS = ["facility", "hospital", "clinic", "centro", "instalacion", "healthcare", "health"]
CATALOG_HEAD = 20


def _as_array(v: Column) -> Column:
    return F.when(J.is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def _as_map(v: Column) -> Column:
    return F.when(J.is_object(v), F.try_variant_get(v, "$", "map<string,variant>"))


def _item_texts(json_text: Column) -> Column:
    """Each element of a JSON array as text (objects as JSON, strings unquoted)."""
    return F.from_json(json_text, "array<string>")


def _fields(obj_text: Column) -> Column:
    """A JSON object's values as text by key; JSON null gives null, and a repeated key its last value.

    The object's numbers are marked; those of the values are as written.
    """
    found = F.from_json(obj_text, "map<string,string>")
    keys = F.map_keys(found)
    last = F.filter(F.map_entries(found), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    once = F.when(F.size(keys) == F.size(F.array_distinct(keys)), found).otherwise(F.map_from_entries(last))
    return F.transform_values(once, lambda _, value: J.unmark_numbers(value))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _paired_items(v: Column, texts: Column) -> Column:
    """``array<struct<item: variant, text: string>>`` pairing each element's
    variant with its text by position."""
    return _once(texts, lambda found: F.transform(_as_array(v), lambda x, i: F.struct(
        x.alias("item"), F.element_at(found, i + 1).alias("text"))))


def _rows_cols(v: Column) -> Column:
    """True when the body is an object whose ``data`` object holds arrays ``cols`` and ``rows``."""
    data = J.get(v, "$.data")
    return (J.is_object(v) & J.is_object(data)
            & J.is_array(J.get(data, "$.cols")) & J.is_array(J.get(data, "$.rows")))


def usable_fetch(v: Column) -> Column:
    """A card fetch is usable with HTTP 200 and a record list or a rows-and-columns object."""
    return F.coalesce((F.col("http_status") == 200) & (J.is_array(v) | _rows_cols(v)), F.lit(False))


# --- shapes and routing -------------------------------------------------------------------

def payload_shape_profile(fetches: DataFrame) -> DataFrame:
    """Per landed fetch: body shape, item count, keys, and the decoder it routes to."""
    v = J.parse("body")
    shape = (F.when(F.col("body").isNull(), F.lit("none"))
             .when(v.isNull(), F.lit("not_json"))
             .when(J.is_array(v), F.lit("list"))
             .when(J.is_object(v), F.lit("object"))
             .otherwise(F.lit("scalar")))
    items = (F.when(J.is_array(v), F.size(_as_array(v)))
             .when(J.is_object(v), F.size(F.map_keys(_as_map(v)))))
    first = J.get(v, "$[0]")
    keys = F.coalesce(J.object_keys(v), F.when(J.is_array(v), J.object_keys(first)),
                      F.array().cast("array<string>"))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & shape.isin("list", "object")
    route = (F.when(~ok, F.lit("reject"))
             .when(F.col("endpoint") == CARD_LIST, F.lit("catalog"))
             .when(shape == "list", F.lit("records"))
             .when(_rows_cols(v), F.lit("rows_cols"))
             .otherwise(F.lit("reject")))
    reason = (F.when(route != "reject", F.lit(None).cast("string"))
              .when(F.col("http_status").isNull(), F.lit("no answer"))
              .when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
              .when(shape == "none", F.lit("no body"))
              .when(shape == "not_json", F.lit("body is not JSON"))
              .when(shape == "scalar", F.lit("body is a JSON scalar"))
              .otherwise(F.lit("object without data.cols and data.rows")))
    return fetches.select("fetch_id", "http_status", shape.alias("shape"),
                          items.cast("bigint").alias("items"), keys.alias("keys"),
                          route.alias("route"), reason.alias("reason"))


# --- card query decoders ------------------------------------------------------------------

def decode_records(fetches: DataFrame) -> DataFrame:
    """Record-list bodies -> one row per (fetch, object position, key) with text values.

    Strings are unquoted, numbers and booleans rendered as text, nested values
    as JSON text, JSON null as null. Non-object items are skipped.
    """
    v = J.parse("body")
    items = (fetches.where((F.col("endpoint") == CARD_QUERY) & (F.col("http_status") == 200))
             .select("fetch_id", F.posexplode(_paired_items(v, _item_texts(J.mark_numbers("body"))))
                     .alias("pos", "p")))
    fields = (items.where(J.is_object(F.col("p.item")))
              .select("fetch_id", "pos", F.explode(_fields(F.col("p.text"))).alias("key", "value")))
    return fields.select("fetch_id", F.col("pos").cast("int").alias("pos"), "key", "value")


def decode_rows_cols(fetches: DataFrame) -> DataFrame:
    """Rows-and-columns bodies -> header list and value rows as text; no rows gives []."""
    v = J.parse("body")
    data = J.get(v, "$.data")
    cols = F.transform(_as_array(J.get(data, "$.cols")), lambda c: J.text(c, "$.display_name"))
    row_texts = _item_texts(F.get_json_object(J.mark_numbers("body"), "$.data.rows"))
    rows = F.transform(_paired_items(J.get(data, "$.rows"), row_texts),
                       lambda r: F.coalesce(F.when(J.is_array(r["item"]),
                                                   F.transform(_item_texts(r["text"]), J.unmark_numbers)),
                                            F.array().cast("array<string>")))
    return (fetches.where((F.col("endpoint") == CARD_QUERY) & (F.col("http_status") == 200) & _rows_cols(v))
            .select("fetch_id", cols.alias("columns"), rows.alias("rows")))


def rows_cols_to_fields(decoded: DataFrame) -> DataFrame:
    """``decode_rows_cols`` output -> (fetch_id, pos, key, value), keys being column names."""
    cells = decoded.select("fetch_id", "columns", F.posexplode("rows").alias("pos", "row"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("columns") - 1),
                        lambda i: F.struct(F.element_at("columns", i + 1).alias("key"),
                                           F.try_element_at("row", i + 1).alias("value")))
    return (cells.where(F.size("columns") > 0)
            .select("fetch_id", F.col("pos").cast("int").alias("pos"), F.explode(pairs).alias("kv"))
            .select("fetch_id", "pos", "kv.key", "kv.value"))


def card_fields(fetches: DataFrame) -> DataFrame:
    """Every usable card body, either form, as (fetch_id, pos, key, value) field rows."""
    return decode_records(fetches).unionByName(rows_cols_to_fields(decode_rows_cols(fetches)))


def body_records(fetches: DataFrame) -> DataFrame:
    """One row per record of each usable body, either form: the other columns, ``pos`` and ``fields``.

    ``fields`` lists the record's (key, value) pairs as texts with marked numbers.
    Items of a record list that aren't objects are skipped; a row that isn't a
    list counts as a record without values.
    """
    read = spread(fetches, "fetch_id").select("*", J.parse("body").alias("parsed"), J.mark_numbers("body").alias("marked"))
    v, marked = F.col("parsed"), F.col("marked")
    objects = F.filter(_paired_items(v, _item_texts(marked)), lambda p: J.is_object(p["item"]))
    listed = F.transform(objects, lambda p: F.map_entries(F.from_json(p["text"], "map<string,string>")))
    names = F.transform(_as_array(J.get(v, "$.data.cols")), lambda c: J.text(c, "$.display_name"))
    rows = F.transform(_item_texts(F.get_json_object(marked, "$.data.rows")), lambda r: F.from_json(r, "array<string>"))
    tabled = _once(names, lambda found: F.transform(rows, lambda r: F.transform(found, lambda name, i: F.struct(
        name.alias("key"), F.get(r, i).alias("value")))))
    both = F.when(J.is_array(v), listed).when(_rows_cols(v), tabled)
    return read.select(*[c for c in fetches.columns if c != "body"], F.posexplode(both).alias("pos", "fields"))


def body_summary() -> list[Column]:
    """``records`` and the distinct ``fields`` names, ascending, of a usable card body; null for others."""
    v = J.parse("body")
    objects = F.filter(_as_array(v), J.is_object)
    rows, names = (_as_array(J.get(v, f"$.data.{c}")) for c in ("rows", "cols"))
    found = F.when(J.is_array(v), F.flatten(F.transform(objects, lambda o: F.map_keys(_as_map(o))))).otherwise(
        F.filter(F.transform(names, lambda c: J.text(c, "$.display_name")), lambda n: n.isNotNull()))
    count = F.when(J.is_array(v), F.size(objects)).otherwise(F.size(rows)).cast("bigint")
    return [F.when(usable_fetch(v), count).alias("records"), F.when(usable_fetch(v), F.array_sort(F.array_distinct(found))).alias("fields")]


def normal_names(fields: Column) -> Column:
    """Pairs as a map whose names are lower-cased, with underscores for spaces; of equal names the last counts."""
    named = F.transform(F.filter(fields, lambda f: f["key"].isNotNull()), lambda f: F.struct(
        F.translate(F.lower(f["key"]), " ", "_").alias("key"), f["value"].alias("value")))
    last = _once(named, lambda pairs: _once(F.transform(pairs, lambda f: f["key"]), lambda names: F.filter(
        pairs, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))))
    return F.map_from_entries(last)


def records_to_table(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Decoded record fields (``fetch_id, pos, key, value``) -> one row per record.

    Columns are the union of keys, as text. Passing ``columns`` fixes the
    output schema and skips the pass that finds the distinct keys (Spark
    bounds that pass by ``spark.sql.pivotMaxValues``).
    """
    grouped = records.groupBy("fetch_id", "pos")
    pivoted = grouped.pivot("key", columns) if columns is not None else grouped.pivot("key")
    return pivoted.agg(F.first("value"))


def card_fetch_latest(fetches: DataFrame) -> DataFrame:
    """Per saved query: fetches, failures, last fetch time, and the latest usable fetch.

    Latest means by ``fetched_at`` (ties: highest fetch_id), not by position,
    so late-landing rows are ranked by their own time.
    """
    v = J.parse("body")
    rows = (fetches.where((F.col("endpoint") == CARD_QUERY) & F.col("card_id").isNotNull())
            .select("card_id", "fetch_id", "fetched_at", usable_fetch(v).alias("usable")))
    best = F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))
    return (rows.groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(~F.col("usable")).alias("failures"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.max(best).alias("best"))
            .select("card_id", "fetches", "failures", "last_fetched_at",
                    F.col("best.fetch_id").alias("usable_fetch_id")))


# --- the card catalog ---------------------------------------------------------------------

def catalog_list(v: Column) -> Column:
    """The card list of a catalog body (a variant array): the body itself, or
    the array under ``data``; null when there is neither."""
    data = J.get(v, "$.data")
    return F.when(J.is_array(v), v).when(J.is_object(v) & J.is_array(data), data)


def catalog_items(fetches: DataFrame) -> DataFrame:
    """Every item of every HTTP-200 catalog fetch, with its 0-based position."""
    v = J.parse("body")
    list_text = F.when(J.is_array(v), J.mark_numbers("body")).otherwise(
        F.get_json_object(J.mark_numbers("body"), "$.data"))
    return (fetches.where((F.col("endpoint") == CARD_LIST) & (F.col("http_status") == 200))
            .select("fetch_id", "fetched_at",
                    F.posexplode(_paired_items(catalog_list(v), _item_texts(list_text))).alias("pos", "p"))
            .select("fetch_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("p.item").alias("item"), F.col("p.text").alias("text")))


def flatten_cards(items: DataFrame) -> DataFrame:
    """Object items -> id, name, description (100 chars), collection and table ids, with defaults.

    Absent keys and JSON nulls take the defaults ``unknown_{pos}``,
    ``Unknown`` or ``N/A``; a collection counts only when it is an object
    holding a name.
    """
    item = F.col("item")
    f = _fields(F.col("text"))
    coll_name = F.when(J.is_object(J.get(item, "$.collection")),
                       _fields(J.mark_numbers(F.element_at(f, "collection")))["name"])

    def field(key: str) -> Column:
        return F.try_element_at(f, F.lit(key))

    name = field("name")
    return (items.where(J.is_object(item))
            .select("*",
                    F.coalesce(field("id"), F.concat(F.lit("unknown_"), F.col("pos").cast("string"))).alias("id"),
                    F.coalesce(name, F.lit("Unknown")).alias("name"),
                    F.coalesce(F.substring(field("description"), 1, 100), F.lit("N/A")).alias("description"),
                    F.coalesce(coll_name, F.lit("N/A")).alias("collection_name"),
                    F.coalesce(field("database_id"), F.lit("N/A")).alias("database_id"),
                    F.coalesce(field("table_id"), F.lit("N/A")).alias("table_id"),
                    *[F.coalesce(field(c), F.lit("N/A")).alias(c) for c in ("created_at", "updated_at")],
                    name.isNotNull().alias("has_name"), field("id").isNotNull().alias("has_id"))
            .drop("item", "text"))


def keyword_match(name: Column, keywords: list[str] = RELEVANT_KEYWORDS) -> Column:
    lowered = F.lower(name)
    out = F.lit(False)
    for k in keywords:
        out = out | (F.instr(lowered, k) > 0)
    return F.coalesce(name.isNotNull() & out, F.lit(False))


CARD_COLUMNS = ["id", "name", "description", "collection_name", "database_id", "table_id"]


def catalog_flatten(fetches: DataFrame) -> DataFrame:
    return flatten_cards(catalog_items(fetches)).select("fetch_id", "pos", *CARD_COLUMNS)


def catalog_head(fetches: DataFrame, n: int = CATALOG_HEAD) -> DataFrame:
    """Object items among the first ``n`` positions of each catalog fetch."""
    items = catalog_items(fetches).where(F.col("pos") < n)
    return flatten_cards(items).select("fetch_id", "pos", "id")


def catalog_keyword_search(fetches: DataFrame, keywords: list[str] = RELEVANT_KEYWORDS) -> DataFrame:
    cards = flatten_cards(catalog_items(fetches))
    hit = keyword_match(F.when(F.col("has_name"), F.col("name")), keywords)
    return cards.where(hit).select("fetch_id", "pos", "id", "name", "description")


def latest_catalog_fetch(fetches: DataFrame) -> DataFrame:
    """The newest HTTP-200 catalog fetch whose body holds a card list (one row or none)."""
    v = J.parse("body")
    ok = fetches.where((F.col("endpoint") == CARD_LIST) & (F.col("http_status") == 200)
                       & catalog_list(v).isNotNull())
    best = ok.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("b")).select("b.fetch_id")
    return best.where(F.col("fetch_id").isNotNull())


def catalog_history(fetches: DataFrame) -> DataFrame:
    """Every card the catalog ever listed: first and last time seen, its latest listing, and whether it is still listed.

    Columns: id, name, collection_name, created_at, updated_at, first_seen,
    last_seen, listed. Fetches count by their own time, not by when they landed.
    """
    cards = flatten_cards(catalog_items(fetches)).where("has_id")
    newest = latest_catalog_fetch(fetches).agg(F.max("fetch_id")).scalar()
    cards = cards.withColumn("newest", F.col("fetch_id") == newest)
    listing = F.struct("name", "collection_name", "created_at", "updated_at")
    seen = cards.groupBy("id").agg(
        F.max_by(listing, F.struct("fetched_at", "fetch_id", -F.col("pos"))).alias("latest"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"), F.bool_or("newest").alias("listed"))
    return seen.select("id", "latest.*", "first_seen", "last_seen", "listed")


def catalog_discovery(fetches: DataFrame, n: int = CATALOG_HEAD,
                      keywords: list[str] = RELEVANT_KEYWORDS) -> DataFrame:
    """The newest catalog's first ``n`` cards, flattened, flagged when relevant."""
    latest = latest_catalog_fetch(fetches)
    items = catalog_items(fetches.join(latest, "fetch_id", "left_semi")).where(F.col("pos") < n)
    cards = flatten_cards(items)
    relevant = keyword_match(F.when(F.col("has_name"), F.col("name")), keywords)
    return cards.select("pos", *CARD_COLUMNS, relevant.alias("relevant"))
