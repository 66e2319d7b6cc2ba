"""Timetable feed monitoring: fetch planning, gap detection and delay revisions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from railcast.functions.clock import seconds_between, timestamp_ntz_literal
from railcast.functions.delays import delay_class_index
from railcast.functions.literals import array_literal
from railcast.functions.slots import (
    SLOT_LENGTH,
    nth_slot,
    page_feed,
    page_name,
    page_path,
    request_key,
)
from railcast.operators.ordered import OrderedGroups
from railcast.operators.rows import repeat_rows
from railcast.sources.records import (
    PUBLICATION_ORDER,
    parse_graph_elements,
    filter_page_files,
)
from railcast.storage.scratch import materialize


def resolve_lookback_period(
    now: datetime, start: datetime | None = None, end: datetime | None = None
) -> tuple[datetime, datetime]:
    """Fill in missing bounds: ``end`` defaults to ``now`` floored to a slot, ``start`` to a calendar month earlier."""
    end = end or now - (now - datetime.min) % SLOT_LENGTH
    end_of_last_month = end.replace(day=1) - timedelta(days=1)
    return (
        start or end_of_last_month.replace(day=min(end.day, end_of_last_month.day)),
        end,
    )


def build_slot_grid(feeds: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return one row per ``feed`` and slot in ``[start, end)``, with its page name and request key."""
    n_slots = -((start - end) // SLOT_LENGTH)
    repeated_feeds = repeat_rows(feeds.withColumn("n_slots", lit(n_slots)), "n_slots")
    return repeated_feeds.select(
        *feeds.columns, nth_slot(start, col("copy")).alias("slot")
    ).withColumns({"page_name": page_name("slot"), "request_key": request_key("slot")})


def build_fetch_plan(
    files: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    force: bool = False,
) -> DataFrame:
    """Return the unfetched pages in the period for each feed in ``files``, or all pages if ``force`` is set.

    Any existing file counts as fetched, regardless of its content. If ``end`` is omitted, the latest ``landed_at``
    is used as the current time. Nothing is downloaded.
    """
    now = end or files.agg(F.max("landed_at")).first()[0] or datetime.now()
    grid = build_slot_grid(
        files.select(page_feed("page_path").alias("feed")).distinct(),
        *resolve_lookback_period(now, start, end),
    )
    return (
        grid
        if force
        else grid.join(
            files, col("page_path") == page_path("feed", "page_name"), "left_anti"
        )
    )


def build_download_requests(
    files: DataFrame,
    feed_urls: Mapping[str, str],
    file_urls: Mapping[str, str],
    period: tuple[datetime, datetime],
    force: bool = False,
) -> DataFrame:
    """Return the ``url`` and ``path`` of each download missing from ``files``, or of all downloads if ``force`` is set.

    ``feed_urls`` maps each feed to the base URL to which a slot's request key is appended. ``file_urls`` maps the
    paths of standalone files, such as a station list, to their URLs.
    """

    def urls_to_df(urls: Mapping[str, str], key_col: str) -> DataFrame:
        pairs = arrays_zip(
            array_literal(urls).alias(key_col),
            array_literal(urls.values()).alias("url"),
        )
        return files.sparkSession.range(1).select(inline(pairs))

    page_requests = build_slot_grid(urls_to_df(feed_urls, "feed"), *period).select(
        page_path("feed", "page_name").alias("path"),
        concat("url", "request_key").alias("url"),
    )
    all_requests = page_requests.unionByName(urls_to_df(file_urls, "path"))
    return (
        all_requests
        if force
        else all_requests.join(
            files.selectExpr("page_path AS path"), "path", "left_anti"
        )
    )


def find_feed_gaps(files: DataFrame) -> DataFrame:
    """Return each feed's outages: maximal ranges of consecutive expected slots without a readable page.

    Slots are expected from the earliest to the latest page across all feeds. Gaps are derived from the existing
    pages, which avoids generating the full grid of expected slots.
    """
    pages = filter_page_files(files).withColumn("feed", page_feed("page_path"))
    first_slot, last_slot = (
        slot or datetime.min for slot in pages.agg(F.min("slot"), F.max("slot")).first()
    )
    slot_index = seconds_between("first", "slot") / SLOT_LENGTH.total_seconds()
    landed_slots = (
        pages.withColumn("first", timestamp_ntz_literal(first_slot))
        .select(
            "feed",
            slot_index.alias("number"),
            parse_graph_elements("page_json").isNotNull().alias("readable"),
        )
        .filter("number % 1 = 0")
    )
    # Add a readable sentinel page after the last slot to close each feed's trailing gap.
    sentinels = pages.selectExpr(
        "feed",
        f"{(last_slot - first_slot) // SLOT_LENGTH + 1} AS number",
        "true AS readable",
    )
    slots = (
        landed_slots.union(sentinels)
        .groupBy("feed", "number")
        .agg(bool_or("readable").alias("readable"))
    )
    # Each feed now has at most one row per slot, so the time range bounds the window partition size.
    preceding_window = (
        Window.partitionBy("feed")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(
        F.max(expr("IF(readable, number + 1, NULL)")).over(preceding_window), lit(0)
    )
    return (
        slots.withColumn("start", gap_start)
        .groupBy("feed", "start")
        .agg(
            F.max("number").alias("end"), expr("count_if(NOT readable) AS n_unreadable")
        )
        .filter("end > start")
        .select(
            "feed",
            nth_slot(first_slot, col("start")).alias("first_slot"),
            nth_slot(first_slot, expr("end - 1")).alias("last_slot"),
            expr("CAST(end - start AS BIGINT) AS n_slots"),
            "n_unreadable",
        )
    )


def find_delay_revisions(entries: DataFrame) -> DataFrame:
    """Summarize the revision history of connections whose departure delay differs across valid page ``entries``."""
    versions = materialize(entries.select("id", *PUBLICATION_ORDER, "departuredelay"))
    history = OrderedGroups(versions, ["id"], PUBLICATION_ORDER).look_back(
        versions, latest={"previous_delay": col("departuredelay")}
    )
    publication_key = struct(PUBLICATION_ORDER)
    return (
        history.groupBy("id")
        .agg(
            count("*").alias("n_copies"),
            min_by("departuredelay", publication_key).alias("first_delay"),
            max_by("departuredelay", publication_key).alias("last_delay"),
            expr("count_if(departuredelay != previous_delay) AS n_changes"),
        )
        .filter("n_changes > 0")
        .withColumn(
            "class_changed",
            delay_class_index("first_delay") != delay_class_index("last_delay"),
        )
    )
