"""Shift and offer activity: what is open, and how it rolls up per site.

Counts are aggregated per key before any join with the site table, so a site
joins one pre-counted row per feed instead of every shift (joining both feeds
first would multiply the counts), and partial aggregation keeps a busy site
from landing all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.keys import activity_key, site_key
from sitelens.functions.time import DISPLAY_ZONE, format_local_time, parse_utc, wall_clock

AS_OF = "2025-07-01T00:00:00Z"
NURSE = "ENF"
ASSISTANT = "TCAE"

def _as_of(as_of: str):
    return parse_utc(F.lit(as_of))


def open_shift_filter(shifts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Shift rows open to outside staff, raw text columns kept.

    Published (exact case), externally visible (null is not), and starting
    strictly after ``as_of``; unparsable starts drop out.
    """
    return shifts.where(
        (F.col("status") == "PUBLISHED")
        & F.coalesce(F.col("external_visible"), F.lit(False))
        & (parse_utc("start_time_utc") > _as_of(as_of)))


def available_shifts(shifts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Open shifts with both times parsed to UTC instants; nine columns."""
    return open_shift_filter(shifts, as_of).select(
        "facility_id", "id",
        parse_utc("start_time_utc").alias("start_time_utc"),
        parse_utc("finish_time_utc").alias("finish_time_utc"),
        "specialization", "specialization_display_text", "category", "capacity",
        "facility_name")


def published_offers(offers: DataFrame) -> DataFrame:
    """Offers shown on the map: status exactly ``PUBLISHED``; no date filter."""
    if "status" not in offers.columns:
        return offers
    return offers.where(F.col("status") == "PUBLISHED")


def shift_counts(open_shifts: DataFrame) -> DataFrame:
    """Per site key: open shifts in total, and for nurses and assistants.

    Rows count as landed (not capacity, not distinct ids); only the exact
    category codes count in ``enf`` and ``tcae``.
    """
    return (open_shifts
            .select(activity_key("facility_id").alias("key"), "category")
            .where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("category") == NURSE).alias("enf"),
                 F.count_if(F.col("category") == ASSISTANT).alias("tcae")))


def offer_counts(offers: DataFrame) -> DataFrame:
    """Published offers per site key (pass already-published offers)."""
    return (offers.select(activity_key("facility_id").alias("key"))
            .where(F.col("key").isNotNull())
            .groupBy("key").agg(F.count(F.lit(1)).alias("offers")))


def facility_activity_counts(facilities: DataFrame, shifts: DataFrame, offers: DataFrame,
                             as_of: str = AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per site: open shifts (total, enf, tcae) and published offers.

    Activity whose key matches no site is dropped; idle sites get zeros.
    ``keep`` names extra site columns to carry along.
    """
    return site_counts(facilities, open_shift_filter(shifts, as_of), published_offers(offers), keep)


def site_counts(facilities: DataFrame, open_shifts: DataFrame, offers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for shifts known to be open and offers known to be published."""
    sc, oc = shift_counts(open_shifts), offer_counts(offers)
    sites = facilities.select("id", *keep, site_key("id").alias("key"))
    joined = sites.join(sc, "key", "left").join(oc, "key", "left")
    return joined.select(
        "id", *keep,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("total", "enf", "tcae", "offers")])


def nest_shifts(shifts: DataFrame, as_of: str = AS_OF, page_width: int | None = None) -> DataFrame:
    """Per site key, its open shifts as a list ordered by shift id.

    Times are shown in Madrid time from the raw texts. The whole list of a key
    is one output row, so its size is bounded by the busiest site's open
    shifts; the counts-only form is ``facility_activity_counts``.

    With ``page_width`` the lists are split into pages of shift-id ranges
    (``page = id div page_width``): one row per (key, page), pages in id order,
    so a very busy site's list is built by many tasks and no row grows past a
    page. Reading the pages in order gives the same list.
    """
    elements = _shift_elements(shifts, as_of)
    keys = ["key"]
    if page_width:
        elements = elements.withColumn("page", F.floor(F.col("shift.sort_id") / page_width).cast("bigint"))
        keys.append("page")
    nested = elements.groupBy(*keys).agg(F.array_sort(F.collect_list("shift")).alias("shifts"))
    return nested.select(*keys, _drop_sort_id("shifts"))


def _drop_sort_id(c: str):
    return F.transform(c, lambda s: s.dropFields("sort_id")).alias(c)


def _shift_elements(shifts: DataFrame, as_of: str) -> DataFrame:
    return open_shift_filter(shifts, as_of).select(
        activity_key("facility_id").alias("key"),
        F.col("category"),
        F.struct(
            F.col("id").alias("sort_id"),
            F.col("id").cast("string").alias("shift_id"),
            format_local_time("start_time_utc").alias("start_time"),
            format_local_time("finish_time_utc").alias("finish_time"),
            F.coalesce("specialization_display_text", "specialization").alias("specialization"),
            F.col("category"),
            F.col("capacity"),
        ).alias("shift")).where(F.col("key").isNotNull())


def shift_rollup(shifts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per site key, the open-shift counts and the ordered shift list in one aggregation."""
    agg = _shift_elements(shifts, as_of).groupBy("key").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("category") == NURSE).alias("enf"),
        F.count_if(F.col("category") == ASSISTANT).alias("tcae"),
        F.array_sort(F.collect_list("shift")).alias("shifts"))
    return agg.select("key", "total", "enf", "tcae", _drop_sort_id("shifts"))


def nest_offers(offers: DataFrame, description_limit: int = 100, page_width: int | None = None) -> DataFrame:
    """Per site key, the published-offer count and the offers as a list ordered by offer id.

    ``page_width`` splits counts and lists into pages of offer-id ranges, as in ``nest_shifts``.
    """
    from sitelens.functions.text import truncate_text

    rows = published_offers(offers).select(
        activity_key("facility_id").alias("key"),
        F.struct(
            F.col("id").alias("sort_id"),
            F.col("id").cast("string").alias("offer_id"),
            "external_id", "category", "skill", "contract_type", "salary_min", "salary_max",
            "salary_period", "start_date",
            F.col("status") if "status" in offers.columns else F.lit(None).cast("string").alias("status"),
            truncate_text("job_description", description_limit).alias("job_description"),
        ).alias("offer")).where(F.col("key").isNotNull())
    keys = ["key"]
    if page_width:
        rows = rows.withColumn("page", F.floor(F.col("offer.sort_id") / page_width).cast("bigint"))
        keys.append("page")
    nested = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("offer_count"),
                                     F.array_sort(F.collect_list("offer")).alias("offers"))
    return nested.select(*keys, "offer_count", _drop_sort_id("offers"))


def activity_pages(facilities: DataFrame, shifts: DataFrame, offers: DataFrame, page_width: int = 1000,
                   as_of: str = AS_OF) -> DataFrame:
    """What each site's marker lists, in pages: id, kind (shifts or offers), page, shifts, offers.

    A page holds the entries of one range of ``page_width`` ids, so no row grows
    with the busiest site, and many tasks share the work on it. A site's pages of
    a kind, read in order, give its whole list. The list of the other kind is
    null. Entries without an id are on a page without a number, the first.
    """
    listed = (nest_shifts(shifts, as_of, page_width).withColumn("kind", F.lit("shifts"))
              .unionByName(nest_offers(offers, page_width=page_width).drop("offer_count").withColumn("kind", F.lit("offers")),
                           allowMissingColumns=True))
    sites = facilities.select(site_key("id").alias("key")).distinct()
    return listed.join(sites, "key", "left_semi").select(F.col("key").alias("id"), "kind", "page", "shifts", "offers")


def staffing_calendar(shifts: DataFrame, as_of: str = AS_OF, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Open work per calendar day in ``zone`` and category: day, category, starting, shifts, places, place_hours.

    A shift counts on every day it touches, from its start up to its finish.
    ``place_hours`` is places times the time that falls on the day, as elapsed, so
    days of a clock change have 23 or 25 hours. Without a finish after its start, a
    shift touches the day of its start alone and takes no time.
    """
    start, finish = wall_clock("UTC", F.col("start_time_utc")), wall_clock("UTC", F.col("finish_time_utc"))
    timed = available_shifts(shifts, as_of).select(
        "category", F.coalesce("capacity", F.lit(0)).alias("places"), start.alias("start"),
        F.when(finish > start, finish).otherwise(start).alias("finish"), wall_clock(zone, F.col("start_time_utc")).cast("date").alias("first_day"),
        F.when(finish > start, wall_clock(zone, F.col("finish_time_utc") - F.expr("interval 1 microsecond")).cast("date")).alias("last_day"))
    days = timed.withColumn("day", F.explode(F.sequence("first_day", F.coalesce("last_day", "first_day"))))

    def midnight(day):
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))

    spent = F.timestamp_diff("MICROSECOND", F.greatest("start", midnight(F.col("day"))),
                             F.least("finish", midnight(F.date_add("day", 1))))
    return days.groupBy("day", "category").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("starting"), F.count(F.lit(1)).alias("shifts"),
        F.sum("places").alias("places"),
        (F.sum((F.col("places") * spent).cast("decimal(38,0)")).cast("double") / 3.6e9).alias("place_hours"))


def orphan_activity(facilities: DataFrame, shifts: DataFrame, offers: DataFrame,
                    as_of: str = AS_OF) -> DataFrame:
    """Open shifts and published offers the map drops, counted by cause.

    ``null_key``: no facility_id; ``empty_key``: the cleaned key is empty;
    ``unknown_site``: a non-empty key that equals no site key. Rows are
    pre-counted per key before the site lookup, so the join sees one row per
    distinct key rather than every shift.
    """
    from sitelens.functions.keys import clean_id

    def per_key(df: DataFrame, feed: str) -> DataFrame:
        return (df.select(
                    F.lit(feed).alias("feed"),
                    F.when(F.col("facility_id").isNull(), F.lit("null_key"))
                     .when(clean_id("facility_id") == "", F.lit("empty_key"))
                     .alias("blank"),
                    F.when(F.col("facility_id").isNotNull(), clean_id("facility_id")).alias("key"))
                .groupBy("feed", "blank", "key").agg(F.count(F.lit(1)).alias("rows")))

    counted = per_key(open_shift_filter(shifts, as_of), "shifts").unionByName(
        per_key(published_offers(offers), "offers"))
    sites = facilities.select(site_key("id").alias("key")).distinct().withColumn("known", F.lit(True))
    flagged = counted.join(sites, "key", "left").select(
        "feed", "key", "rows",
        F.coalesce(F.col("blank"), F.when(F.col("known").isNull(), F.lit("unknown_site"))).alias("cause"))
    return (flagged.where(F.col("cause").isNotNull())
            .groupBy("feed", "cause")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count_distinct(F.when(F.col("cause") != "null_key", F.col("key"))).alias("keys")))


def shift_duplicate_audit(shifts: DataFrame) -> DataFrame:
    """Shift ids landed more than once: copies, distinct variants, statuses.

    Variants compare whole rows with nulls equal to nulls. Repeated ids are
    found first by an id-only count (a narrow shuffle of ids), so only the few
    rows of repeated ids take part in the whole-row comparison.
    """
    repeated = (shifts.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    dup_rows = shifts.join(repeated.select("id"), "id", "left_semi")
    whole_row = F.struct(*[F.col(c) for c in shifts.columns])
    detail = dup_rows.groupBy("id").agg(F.count_distinct(whole_row).alias("variants"),
                                        F.array_sort(F.collect_set("status")).alias("statuses"))
    return repeated.join(detail, "id").select("id", "copies", "variants", "statuses")


def top_sites_by_open_shifts(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sites with the most open shifts, ties by smaller id, ranked 1..n.

    ``counts`` is ``facility_activity_counts(..., keep=("name",))``. The order
    and limit plan as one top-k (TakeOrderedAndProject), so only ``n`` rows per
    partition travel.
    """
    top = counts.orderBy(F.col("total").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id", "name", "total", "enf", "tcae", "offers")
