"""Point-in-time classification of captured URLs against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.llm.frames import with_join_hint, stored

# Scheme, credentials, host, port and path. Only the host is required, so list patterns parse too.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*+)(?::\d*)?(/[^?#]*?)?(?:[?#]|\s*$)"
_MICROSECONDS_PER_DAY = 86_400_000_000
_UNBOUNDED_MICROS = 2**62
_NUM_SALTS = 16
_ACTIONS = ["remove", "allow", "block"]
_ENTRY_KEY = ["list_name", "pattern"]


def classify_captures(
    captures: DataFrame, entries: DataFrame, *, slice_days: int = 30
) -> DataFrame:
    """Add or replace each capture's ``verdict`` and the matched entry's ``list_name``, ``pattern`` and ``listed_at``.

    ``captures`` must have ``url`` and ``fetched_at``; all rows and other columns are preserved. For ``entries``, see
    ``build_validity_intervals``. A pattern matches its host and all subdomains, and its path and all
    subpaths. Among entries valid at ``fetched_at``, the longest host takes precedence, then the longest
    path. Ties are broken by block over allow, then by list name in ascending order.

    The verdict is ``blocked``, ``allowed`` or ``unlisted``, or ``invalid`` for a URL that is null or has no host.
    A null ``fetched_at`` uses the latest state of the lists. Host matching ignores case and a trailing dot; path
    matching is case-sensitive and ignores empty segments. Scheme, credentials, port, query and fragment are ignored.
    Duplicate captures each get a verdict, and every valid URL is ``unlisted`` if the lists are empty.

    The as-of join is keyed by pattern, time bucket and salt. This spreads a skewed host across tasks, and
    a capture joins only to intervals that overlap its time bucket, however long a pattern's history is.
    """
    intervals = stored(_build_intervals(entries))
    url = captures["url"].cast("string")
    fetch_micros = F.coalesce(
        _to_epoch_micros(captures["fetched_at"]), F.lit(_UNBOUNDED_MICROS - 1)
    )
    capture_keys = captures.select(
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
        fetch_micros.alias("instant"),
    )
    matches = stored(_find_most_specific_entries(capture_keys, intervals, slice_days))

    join_condition = (
        (_extract_host(url) == matches["host"])
        & (_path(url) == matches["path"])
        & (fetch_micros == matches["instant"])
    )
    row_bytes = 96 + F.octet_length(
        F.concat("host", "path", "entry.list_name", "entry.pattern")
    )
    joined = captures.join(with_join_hint(matches, row_bytes), join_condition, "left")
    entry = matches["entry"]
    verdict = (
        F.when(_extract_host(url).isNull(), "invalid")
        .when(entry.action == "block", "blocked")
        .when(entry.action == "allow", "allowed")
        .otherwise("unlisted")
    )
    entry_columns = {
        "list_name": entry.list_name,
        "pattern": entry.pattern,
        "listed_at": _from_epoch_micros(entry.since),
    }
    return joined.withColumns({"verdict": verdict} | entry_columns).drop(
        *(matches[name] for name in matches.columns)
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build intervals with ``list_name``, ``pattern``, ``action``, ``valid_from`` and an exclusive ``valid_until``.

    ``entries`` has ``list_name``, ``pattern`` (a host with an optional path), ``action`` (``block``, ``allow`` or
    ``remove``) and ``listed_at``. An entry is valid until the next one for the same list and pattern; the latest has
    a null ``valid_until``. For equal timestamps, precedence is block, then allow, then remove. A null ``listed_at``
    gives a null ``valid_from``, and a null list name becomes ``""``. Entries with no host or an unknown action are
    dropped. Timestamps are compared as wall-clock times, without a time zone.
    """
    start = _from_epoch_micros(F.col("since")).alias("valid_from")
    end = _from_epoch_micros(F.col("until")).alias("valid_until")
    return _build_intervals(entries).select(*_ENTRY_KEY, "action", start, end)


def _build_intervals(entries: DataFrame) -> DataFrame:
    """End each entry at the next one, searching within its day and then across days to keep window partitions small."""
    pattern = F.col("pattern").cast("string")
    changes = entries.select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        F.concat(
            F.regexp_replace(_extract_host(pattern), r"^\*?\.", ""), _path(pattern)
        ).alias("pattern"),
        F.coalesce(
            _to_epoch_micros(F.col("listed_at")), F.lit(-_UNBOUNDED_MICROS)
        ).alias("since"),
        F.array_position(F.lit(_ACTIONS), F.lower(F.trim("action")))
        .cast("int")
        .alias("force"),
    ).where(F.col("pattern").isNotNull() & (F.col("force") > 0))
    deduped = changes.groupBy(*_ENTRY_KEY, "since").agg(
        F.element_at(F.lit(_ACTIONS), F.max("force")).alias("action")
    )
    deduped = deduped.withColumn("day", _slice("since", 1))

    next_within_day = F.lead("since").over(
        Window.partitionBy(*_ENTRY_KEY, "day").orderBy("since")
    )
    next_after_day = F.lead(F.min("since"), default=_UNBOUNDED_MICROS).over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("day")
    )
    change_days = deduped.groupBy(*_ENTRY_KEY, "day").agg(
        next_after_day.alias("next_day")
    )
    intervals = deduped.withColumn("until", next_within_day).join(
        change_days, [*_ENTRY_KEY, "day"]
    )
    listed_intervals = intervals.where(F.col("action") != "remove")
    return listed_intervals.select(
        *_ENTRY_KEY, "action", "since", F.coalesce("until", "next_day").alias("until")
    )


def _find_most_specific_entries(
    capture_keys: DataFrame, intervals: DataFrame, slice_days: int
) -> DataFrame:
    """Return the most specific valid ``entry`` for each (host, path, instant) that has a match."""
    patterns = stored(intervals.select("pattern").distinct())
    candidates = capture_keys.withColumn(
        "pattern", F.explode(_generate_candidate_patterns(patterns))
    )
    matches = candidates.join(
        with_join_hint(patterns, 32 + F.octet_length("pattern")), "pattern", "left_semi"
    )
    salt = F.pmod(F.hash("host", "path", "instant"), F.lit(_NUM_SALTS))
    join_keys = ["pattern", "slice", "salt"]
    salted_matches = stored(
        matches.withColumns({"slice": _slice("instant", slice_days), "salt": salt})
    )

    overlaps_bucket = F.col("slice").between(
        _slice("since", slice_days), _slice("until", slice_days)
    )
    salted_intervals = (
        salted_matches.select(*join_keys)
        .distinct()
        .join(intervals, "pattern")
        .where(overlaps_bucket)
    )
    valid_matches = salted_matches.join(salted_intervals, join_keys).where(
        (F.col("since") <= F.col("instant")) & (F.col("instant") < F.col("until"))
    )
    precedence = F.struct(
        (-F.length(F.substring_index("pattern", "/", 1))).alias("host_length"),
        (-F.length("pattern")).alias("length"),
        (F.col("action") == "allow").alias("allows"),
        "list_name",
    )
    best_entry = F.min_by(F.struct(*_ENTRY_KEY, "action", "since"), precedence)
    return valid_matches.groupBy("host", "path", "instant").agg(
        best_entry.alias("entry")
    )


def _generate_candidate_patterns(patterns: DataFrame) -> Column:
    """Combine each ``host`` suffix with each ``path`` prefix, up to the maximum depth of the listed patterns."""
    max_dots_expr = F.max(
        F.regexp_count(F.substring_index("pattern", "/", 1), F.lit(r"\."))
    )
    max_dots, max_slashes = patterns.agg(
        max_dots_expr, F.max(F.regexp_count("pattern", F.lit("/")))
    ).first()
    host_depths = F.sequence(
        F.lit(1),
        F.least(F.regexp_count("host", F.lit(r"\.")), F.lit(max_dots or 0)) + 1,
    )
    path_depths = F.sequence(
        F.lit(1),
        F.least(F.regexp_count("path", F.lit("/")), F.lit(max_slashes or 0)) + 1,
    )
    hosts = F.transform(
        host_depths,
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    paths = F.transform(
        path_depths,
        lambda depth: F.call_function("substring_index", "path", F.lit("/"), depth),
    )
    return F.flatten(
        F.transform(
            hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))
        )
    )


def _extract_host(url: Column) -> Column:
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def _path(url: Column) -> Column:
    return F.rtrim(
        F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), "/+", "/"), F.lit("/")
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), timestamp.cast("timestamp_ntz"))


def _from_epoch_micros(micros: Column) -> Column:
    return F.when(
        F.abs(micros) < _UNBOUNDED_MICROS,
        F.timestamp_add("MICROSECOND", micros, _epoch()),
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _slice(micros_col: str, days: int) -> Column:
    return F.floor(F.col(micros_col) / (days * _MICROSECONDS_PER_DAY))
