"""Point-in-time matching of web captures against URL blocklists and allowlists.

Each list is a log of timestamped entries, converted to validity intervals per pattern. A capture's
URL expands to a few candidate patterns, and an as-of join finds each one's interval at fetch time.
Both sides are sorted together by pattern and time, so neither needs to be small, and hot hosts are
split into time slices to handle skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
)

from logfold.functions.text import lower_case
from logfold.llm.frames import wrap_rows, find_balanced_slices, unwrap_rows
from logfold.operators.aggregates import (
    max_measure,
    with_running_aggregates,
    with_previous,
)
from logfold.operators.records import with_column_evaluated_once
from logfold.sources.workspace import materialize, materialized

# Entry actions in ascending priority, used to break ties on the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?+(?=[/?#]|\s*$)([^?#\s]*+)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each `pattern`'s `action` over [`valid_from`, `valid_to`); a null end is unbounded.

    An entry has a `pattern`, one of `ACTIONS`, a `listed_at` timestamp and a nullable `expires_at`.
    It is valid until it expires or the pattern's next entry supersedes it. A pattern is a domain
    (including subdomains) with an optional path (including subpaths). Entries missing a host, a
    known action or a timestamp are dropped. Among duplicates, the latest expiry is kept.
    """
    priority = array_position(lit(list(ACTIONS)), col("action"))
    valid_entries = entries.select(
        _parse_url(col("pattern")).alias("address"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
        "action",
    ).filter((size("address.labels") > 0) & (priority > 0) & isnotnull("valid_from"))
    pattern = _format_pattern(col("address.labels"), col("address.segments")).alias(
        "pattern"
    )
    top_entry = F.max(
        struct(priority, isnull("expires_at"), "expires_at", "action")
    ).alias("entry")
    changes = materialize(valid_entries.groupBy(pattern, "valid_from").agg(top_entry))
    changes_with_age = changes.withColumn("age", -unix_micros("valid_from"))
    intervals = with_previous(
        changes_with_age, ["pattern"], ["age"], "valid_from", "replaced_at"
    )
    return intervals.selectExpr(
        "pattern",
        "entry.action",
        "valid_from",
        "least(replaced_at, entry.expires_at) AS valid_to",
    ).filter("action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def apply_url_filters(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and the matching rule's `pattern`, `action`, `valid_from` and `valid_to`.

    A capture has a `url` and a `fetched_at` timestamp. Among matching entries active at that time,
    the longest domain takes precedence, then the longest path. Hosts are case-insensitive and paths
    are case-sensitive. Scheme, user, port, query and fragment are ignored.

    All rows are preserved, including duplicates. A row with no host, timestamp or active entry is
    not blocked, and its other new columns are null.
    """
    visit = struct("url", col("fetched_at").cast("timestamp").alias("time"))
    wrapped = wrap_rows(captures, visit=visit)
    joined = wrapped.join(
        _resolve_matching_rules(wrapped.select("visit").distinct(), entries),
        "visit",
        "left",
    )
    rule_columns = {
        name: col("verdict")[name]
        for name in ("pattern", "action", "valid_from", "valid_to")
    }
    return unwrap_rows(
        joined, blocked=rule_columns["action"].eqNullSafe("block"), **rule_columns
    )


@materialized
def _resolve_matching_rules(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific active rule for each `visit`, omitting unmatched visits."""
    intervals = materialize(build_validity_intervals(entries))
    candidates = _generate_candidate_patterns(visits, intervals).join(
        intervals.select("pattern").distinct(), "pattern"
    )
    interval = struct("valid_from", "valid_to", "action", "pattern").alias("entry")
    interval_starts = intervals.select(
        "pattern", col("valid_from").alias("time"), interval
    )
    # Interval starts have a null visit, so they sort before visits with the same timestamp.
    timeline = interval_starts.unionByName(candidates, allowMissingColumns=True)
    timeline = materialize(timeline.withColumn("turn", struct("visit.url")))

    order = ["time", "turn"]
    measures = {"entry": max_measure(col("entry"))}
    slices = find_balanced_slices(timeline, ["pattern"], order)
    matches = with_running_aggregates(
        timeline, ["pattern"], order, measures, slices=slices
    )
    matches = matches.filter("visit IS NOT NULL AND entry IS NOT NULL")
    active_matches = matches.filter("entry.valid_to IS NULL OR time < entry.valid_to")
    return active_matches.groupBy("visit").agg(
        max_by("entry", "precision").alias("verdict")
    )


def _generate_candidate_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode timestamped visits into candidate patterns; higher `precision` is more specific.

    Candidates are capped at the maximum label and segment counts of the listed patterns.
    """
    parsed_pattern = _parse_url(col("pattern"))
    max_depths = intervals.agg(
        *(F.max(size(parsed_pattern[field])) for field in ("labels", "segments"))
    )
    max_labels, max_segments = (lit(depth or 0) for depth in max_depths.first())
    labels = col("address.labels")
    segments = col("address.segments")

    def build_path_patterns(depth: Column) -> Column:
        lengths = sequence(lit(0), least(size(segments), max_segments))
        domain = F.slice(labels, -depth, depth)
        return transform(
            lengths,
            lambda length: _format_pattern(domain, F.slice(segments, 1, length)),
        )

    depths = sequence(lit(1), greatest(least(size(labels), max_labels), lit(1)))
    patterns = flatten(transform(depths, build_path_patterns))
    parsed_visits = with_column_evaluated_once(
        visits.filter(isnotnull("visit.time")), "address", _parse_url(col("visit.url"))
    )
    return parsed_visits.filter(size(labels) > 0).select(
        "visit", "visit.time", posexplode(patterns).alias("precision", "pattern")
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into a struct of lowercase host `labels` and path `segments`."""
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return struct(
        array_remove(split(lower_case(host), r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
