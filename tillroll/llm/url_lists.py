"""Point-in-time blocklist and allowlist matching for URL captures, using only built-in functions.

A list is a timestamped change log. Each entry is valid until the next one for the same pattern,
and an as-of join finds the validity intervals that contain a capture's fetch time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import restore_columns, alias_passthrough_columns
from tillroll.operators.skew import MAX_SALTED_KEYS, is_busy, salted_join
from tillroll.session import stage

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)

CAPTURE_KEY_COLUMNS = ["url", "instant"]
PERIOD_MICROS = 7 * 24 * 3600 * 10**6


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build block and allow intervals from a change log of ``(pattern, action, listed_at)``.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths.
    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for an open interval.
    ``remove`` closes an interval, while an entry that repeats the current action does not.
    Entries with a null field, an unknown action or no host are ignored.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    actions = F.lit(ACTIONS)
    change_log = entries.filter(host != "").select(
        F.concat(host, path).alias("pattern"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.array_position(actions, F.col("action")).cast("int").alias("rank"),
    )
    valid_entries = change_log.filter(
        (F.col("rank") > 0) & F.col("valid_from").isNotNull()
    )
    deduplicated = valid_entries.groupBy("pattern", "valid_from").agg(
        F.max("rank").alias("rank")
    )
    with_previous = _with_lag_or_lead(deduplicated, F.lag("rank"), "previous")
    changes = with_previous.filter(~F.col("rank").eqNullSafe(F.col("previous")))
    intervals = _with_lag_or_lead(changes, F.lead("valid_from"), "valid_to")
    action = F.element_at(actions, F.col("rank")).alias("action")
    return intervals.select("pattern", action, "valid_from", "valid_to").filter(
        "action <> 'remove'"
    )


def _with_lag_or_lead(
    change_log: DataFrame, offset_expr: Column, output_col: str
) -> DataFrame:
    """Add a ``lag`` or ``lead`` column per pattern without sorting its whole log in one task.

    The first window is partitioned by week. Only each week's first and last entries are then
    compared across weeks.
    """
    week = _period_start(F.unix_micros("valid_from"))
    week_window = Window.partitionBy("pattern", week).orderBy("valid_from")
    is_interior = (
        F.lag("rank").over(week_window).isNotNull()
        & F.lead("rank").over(week_window).isNotNull()
    )
    marked = change_log.withColumns(
        {output_col: offset_expr.over(week_window), "inside": F.when(is_interior, week)}
    )
    cross_week_window = Window.partitionBy("pattern", "inside").orderBy("valid_from")
    return marked.withColumn(
        output_col, F.coalesce(output_col, offset_expr.over(cross_week_window))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each ``url`` against the list entries active at its ``fetched_at``.

    The most specific active pattern takes precedence: longest host first, then longest path.
    Adds ``matched_pattern``, ``listed_since`` and ``blocked``. Host matching is case-insensitive
    and path matching is case-sensitive; scheme, port, query and fragment are ignored.

    A capture is unmatched and not blocked if its timestamp is null, its URL is null, empty or has
    no host, or the list is empty. Duplicate captures are preserved, and URL length is unlimited.
    Empty input returns an empty DataFrame.
    """
    intervals = stage(build_validity_intervals(entries))
    fetched_micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    keyed_captures = alias_passthrough_columns(
        captures, "url", "fetched_at"
    ).withColumn("instant", fetched_micros)
    candidates = _generate_candidate_patterns(
        stage(keyed_captures.select(CAPTURE_KEY_COLUMNS).dropna().distinct()), intervals
    )

    # Join each capture only to its own week's intervals, to limit fan-out on often-changed patterns.
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_to")
    join_keys = ["pattern", "period"]
    period = F.col("period")
    multi_week_intervals = intervals.filter(
        ~_period_start(start).eqNullSafe(_period_start(end))
    )
    carried_over = (
        candidates.select(join_keys)
        .distinct()
        .join(multi_week_intervals, "pattern")
        .filter((_period_start(start) < period) & (end.isNull() | (period < end)))
    )
    weekly_intervals = intervals.withColumn("period", _period_start(start)).unionByName(
        carried_over
    )
    active_matches = salted_join(candidates, weekly_intervals, join_keys).filter(
        (start <= F.col("instant")) & (end.isNull() | (F.col("instant") < end))
    )
    entry = F.struct("labels", "segments", "pattern", "action", "valid_from")
    best_matches = stage(
        active_matches.groupBy(CAPTURE_KEY_COLUMNS).agg(F.max(entry).alias("entry"))
    )
    is_hot_key = is_busy(keyed_captures, CAPTURE_KEY_COLUMNS, max_keys=MAX_SALTED_KEYS)
    return restore_columns(
        salted_join(
            keyed_captures, best_matches, CAPTURE_KEY_COLUMNS, "left", is_hot_key
        ),
        captures,
        matched_pattern=F.col("entry.pattern"),
        listed_since=F.col("entry.valid_from"),
        blocked=F.col("entry.action").eqNullSafe("block"),
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host = F.regexp_extract(url, URL_PATTERN, 1)
    path = F.regexp_extract(url, URL_PATTERN, 2)
    return F.trim(F.lower(host), F.lit(".")), F.rtrim(path, F.lit("/"))


def _period_start(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(PERIOD_MICROS))


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Explode each capture into all patterns that could match it, up to the maximum listed depth."""

    def get_depths(host: Column, path: Column) -> tuple[Column, Column]:
        return F.size(F.split(host, r"\.")), F.size(F.split(path, "/")) - 1

    pattern_depths = get_depths(*_parse_host_and_path(F.col("pattern")))
    max_labels, max_segments = intervals.agg(*map(F.max, pattern_depths)).first()
    parsed = captures.select(
        *CAPTURE_KEY_COLUMNS, *_parse_host_and_path(F.col("url"))
    ).toDF(*CAPTURE_KEY_COLUMNS, "host", "path")
    n_labels, n_segments = get_depths(F.col("host"), F.col("path"))
    suffix_depths = F.sequence(F.lit(1), F.least(n_labels, F.lit(max_labels or 1)))
    prefix_depths = F.sequence(F.lit(0), F.least(n_segments, F.lit(max_segments or 0)))
    exploded = parsed.withColumn("labels", F.explode(suffix_depths))
    exploded = exploded.withColumn("segments", F.explode(prefix_depths))
    domain = F.expr("substring_index(host, '.', -labels)")
    path_prefix = F.expr("substring_index(path, '/', segments + 1)")
    return exploded.select(
        *CAPTURE_KEY_COLUMNS,
        "labels",
        "segments",
        F.concat(domain, path_prefix).alias("pattern"),
        _period_start(F.col("instant")).alias("period"),
    )
