"""Point-in-time filtering of URL captures against blocklists and allowlists.

Each list's change history is converted to validity intervals. Joining on the entry alone would pair
every capture of a popular site with that site's entire history. To avoid this, each entry's
timeline is split into as many equal-width slots as it has intervals, and a capture is joined only
to the intervals in the slot containing its fetch date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.llm.corpus import unique_column_name
from parcelpace.storage.scratch import materialize

# Actions in ascending priority. The highest priority applies among same-day changes to an entry.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user info, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)
_IP_HOST_PATTERN = r"^(\[.*\]|[\d.]+)$"
_ENTRY_KEY = ["entry", "list_name"]
_SECONDS_PER_DAY = 86_400


def _extract_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(F.trim(url), _URL_PATTERN, 1)), F.lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(F.trim(url), _URL_PATTERN, 2), "/"), ""
    )


def _build_entry(host: Column, segments: Column) -> Column:
    return F.concat_ws("/", host, segments)


def _entry_depths(entry: Column) -> tuple[Column, Column]:
    """Return the number of host labels and the number of path segments in an entry."""
    parts = F.split(entry, "/")
    return F.size(F.split(parts[0], r"\.")), F.size(parts) - 1


def _generate_candidate_entries(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each ``visit`` with every candidate ``entry`` that could match its URL.

    Candidates are limited to listed domains and to the path depths of each domain's entries.
    """
    n_labels, n_segments = _entry_depths(F.col("entry"))
    label_counts = [row[0] for row in entries.select(n_labels).distinct().collect()]
    domains = entries.groupBy(F.substring_index("entry", "/", 1).alias("domain"))
    host = _extract_host(F.col("visit.url"))
    path = _extract_path_segments(F.col("visit.url"))
    suffixes = F.array(
        *(F.substring_index(host, ".", -count) for count in label_counts)
    )
    candidate_domains = F.when(host.rlike(_IP_HOST_PATTERN), F.array(host)).otherwise(
        suffixes
    )
    return (
        visits.withColumn("domain", F.explode(F.array_distinct(candidate_domains)))
        .join(
            materialize(domains.agg(F.collect_set(n_segments).alias("depths"))),
            "domain",
        )
        .select(
            "visit", "domain", path.alias("path"), F.explode("depths").alias("depth")
        )
        .filter(F.col("depth") <= F.size("path"))
        .select(
            "visit",
            _build_entry(F.col("domain"), F.slice("path", 1, "depth")).alias("entry"),
        )
    )


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals for each list's ``action`` on each ``entry``.

    A change applies until the entry's next change on the same list; a null ``valid_to`` means it is
    still current. Duplicate and no-op changes are collapsed. Changes without a host, a date or a
    known action are ignored, and null list names become empty strings.

    Args:
        changes: Rows of ``list_name``, ``pattern``, ``action`` and the UTC date ``changed_on``. A
            pattern is a domain (subdomains included), optionally followed by whole path segments.
    """
    pattern = F.col("pattern")
    normalized = changes.filter(_extract_host(pattern) != "").select(
        _build_entry(_extract_host(pattern), _extract_path_segments(pattern)).alias(
            "entry"
        ),
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        F.col("changed_on").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
        .cast("int")
        .alias("strength"),
    )
    # Aggregate to one row per entry per day to bound the size of the window partitions.
    daily = normalized.filter("valid_from IS NOT NULL AND strength > 0").groupBy(
        *_ENTRY_KEY, "valid_from"
    )
    states = daily.agg(
        F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action")
    )
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy("valid_from")
    return (
        states.withColumn(
            "same", F.col("action").eqNullSafe(F.lag("action").over(entry_window))
        )
        .filter("NOT same")
        .select(*_ENTRY_KEY, "action", "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(entry_window))
        .filter(F.col("action") != "remove")
    )


def _timeline_slot(day: Column) -> Column:
    """Return the slot index of a date on an entry's timeline. The last slot is open-ended."""
    elapsed_slots = (
        F.datediff(day, "first_day").cast("bigint") * F.col("slots") / F.col("days")
    )
    return F.least(F.floor(elapsed_slots), F.col("slots") - 1)


def _join_active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``visit`` to the intervals that match its URL and are active on its date."""
    timelines = materialize(
        intervals.groupBy(*_ENTRY_KEY).agg(
            F.min("valid_from").alias("first_day"),
            (F.datediff(F.max("valid_from"), F.min("valid_from")) + 1).alias("days"),
            F.count("*").alias("slots"),
        )
    )
    day = F.col("visit.day")
    candidates = _generate_candidate_entries(visits, timelines).join(timelines, "entry")
    visit_slots = candidates.select(
        "visit", *_ENTRY_KEY, _timeline_slot(day).alias("slot")
    )
    slot_range = F.sequence(
        _timeline_slot(F.col("valid_from")), _timeline_slot(F.date_sub("valid_to", 1))
    )
    interval_slots = intervals.join(timelines, _ENTRY_KEY).withColumn(
        "slot", F.explode(slot_range)
    )
    is_active = (day >= F.col("valid_from")) & (
        F.isnull("valid_to") | (day < F.col("valid_to"))
    )
    return visit_slots.join(materialize(interval_slots), [*_ENTRY_KEY, "slot"]).filter(
        is_active
    )


def _visit_key(captures: DataFrame, url_column: str, time_column: str) -> Column:
    """Build the (URL, UTC date) join key for decisions. Naive timestamps are treated as UTC."""
    day = F.to_date(time_column)
    if dict(captures.dtypes)[time_column] == "timestamp":
        day = F.date_from_unix_date(
            F.floor(F.unix_seconds(time_column) / _SECONDS_PER_DAY)
        )
    return F.struct(F.col(url_column).alias("url"), day.alias("day"))


def _resolve_decisions(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the most specific active entry for each matched ``visit`` as a ``ruling`` struct."""
    active = _join_active_entries(
        visits.distinct(), materialize(build_validity_intervals(changes))
    )
    n_labels, n_segments = _entry_depths(F.col("entry"))
    sort_keys = [n_labels, n_segments, F.col("action") == "block"]
    fields = ["action", "list_name", "entry", "valid_from", "valid_to"]
    return materialize(
        active.groupBy("visit").agg(
            F.max(F.struct(*sort_keys, *fields)).alias("ruling")
        )
    )


def evaluate_captures(
    captures: DataFrame,
    changes: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return each capture's ID, URL, timestamp, ``blocked`` flag and the interval that applied.

    Entries active on the fetch date are ranked by longest host, then longest path. Ties prefer
    block over allow, then the list name that sorts last. Unmatched captures are not blocked,
    including those with a null or unparseable URL or a null timestamp, so empty lists block
    nothing.

    The output has one row per input row, including duplicates, so empty input gives empty output.
    URLs may be of any length, and other columns are ignored.

    Args:
        changes: List change history, in the format accepted by ``build_validity_intervals``.
    """
    visit_key = _visit_key(captures, url_column, time_column).alias("visit")
    decisions = _resolve_decisions(captures.select(visit_key), changes)
    keyed_captures = captures.select(
        F.struct(id_column, url_column, time_column).alias("capture"), visit_key
    )
    return keyed_captures.join(decisions, "visit", "left").select(
        "capture.*",
        F.col("ruling.action").eqNullSafe("block").alias("blocked"),
        *(
            f"ruling.{name}"
            for name in ("list_name", "entry", "valid_from", "valid_to")
        ),
    )


def drop_blocked(
    captures: DataFrame,
    changes: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return the rows not blocked by ``evaluate_captures``, unchanged and including duplicates."""
    visit_key = _visit_key(captures, url_column, time_column)
    key_column = unique_column_name(captures, "visit")
    decisions = _resolve_decisions(captures.select(visit_key.alias("visit")), changes)
    blocked = decisions.filter("ruling.action = 'block'").select(
        F.col("visit").alias(key_column)
    )
    return captures.join(blocked, visit_key == F.col(key_column), "left_anti")
