"""Classify captured pages against the blocklists and allowlists as of fetch time, using only built-in Spark functions.

A list entry specifies a *pattern*: a host, which also matches its subdomains, and an optional path prefix. Host
matching ignores case, port, user info and a trailing dot. Paths are compared segment by segment, without normalization.

The as-of join is implemented as an equi-join. Each interval is bucketed into the one or two *periods* it overlaps, at
the scale where a period is up to 16 times its length. A capture looks up its own period at each scale that its pattern
uses. It therefore joins to at most 18 intervals per list and scale, regardless of the length of the pattern's history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import pack_rows, unpack_rows
from riskframe.operators.joins import salted_join, lookup_join
from riskframe.operators.ordered import with_row_number
from riskframe.sources.workspace import materialize, scratch_tables

BLOCK, ALLOW, DELIST = "block", "allow", "delist"
UNLISTED = "unlisted"
INVALID = "invalid"
UNDATED = "undated"

# Matches an optional scheme and user info, the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*+\]|[^/?#:@\s]++)(?::\d*+)?+"
    r"(?:(/[^?#\s]*+)|[?#]|\s*+$)"
)
# Sentinel for open-ended intervals, in epoch microseconds. With either sign it lies beyond any real date.
_UNBOUNDED_MICROS = 1 << 58
_BITS_PER_SCALE = 4


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into half-open ``[valid_from, valid_to)`` intervals; a null bound is unbounded.

    An entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``delist``), ``listed_at`` and
    optionally ``expires_at``. It is valid until it expires or is superseded by a later entry for the same list and
    pattern. An undated entry has no lower bound. Timestamp ties are broken by action (block over allow over delist),
    then by latest expiry. Entries with an invalid pattern or action are ignored; a null ``list_name`` becomes ``""``.
    """
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    expiry = F.coalesce(_to_micros(expires_at), F.lit(_UNBOUNDED_MICROS)).alias(
        "expiry"
    )
    precedence = F.array_position(F.lit([DELIST, ALLOW, BLOCK]), F.col("action")).alias(
        "precedence"
    )
    parsed = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        *_split_url(F.col("pattern")),
        F.coalesce(_to_micros(F.col("listed_at")), F.lit(-_UNBOUNDED_MICROS)).alias(
            "since"
        ),
        F.struct(precedence, "action", expiry).alias("entry"),
    )
    valid_entries = parsed.where(
        (F.size("labels") > 0) & (F.col("entry.precedence") > 0)
    )
    pattern = _pattern(F.col("labels"), F.col("segments")).alias("pattern")
    events = materialize(
        valid_entries.groupBy("list_name", pattern, "since").agg(
            F.max("entry").alias("entry")
        )
    )
    key_cols = ["list_name", "pattern"]
    numbered = materialize(with_row_number(events, key_cols, ["since"], "number"))
    next_events = numbered.select(
        *key_cols,
        (F.col("number") - 1).alias("number"),
        F.col("since").alias("replaced"),
    )
    end_micros = F.least("replaced", "entry.expiry")
    intervals = numbered.join(next_events, [*key_cols, "number"], "left").where(
        F.col("since") < end_micros
    )
    return intervals.where(F.col("entry.action") != DELIST).select(
        *key_cols,
        "entry.action",
        _from_micros(F.col("since")).alias("valid_from"),
        _from_micros(end_micros).alias("valid_to"),
    )


def classify_captures(
    captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at"
) -> DataFrame:
    """Add a ``verdict`` to each capture from the ``entries`` valid at ``time`` (see :func:`build_validity_intervals`).

    Matches are ranked by longest path, then longest host, then block over allow, then last ``list_name`` in
    alphabetical order. The top match's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` are also added. The
    verdict is ``block``, ``allow``, or ``unlisted`` if no entry matches. It is ``invalid`` for a URL that is null or
    has no host, and ``undated`` for a null time. ``kept`` is true for ``allow`` and ``unlisted``.
    """
    packed = pack_rows(
        captures, url=F.col(url).cast("string"), at=_to_micros(F.col(time))
    )
    with scratch_tables(captures.sparkSession) as stage:
        bucketed_intervals = stage(_bucket_by_period(build_validity_intervals(entries)))
        candidates = stage(
            _candidate_patterns(
                packed.select("url", "at").dropna().distinct(), bucketed_intervals
            )
        )
        with_scale = salted_join(
            candidates,
            bucketed_intervals.select("pattern", "scale").distinct(),
            ["pattern"],
        )
        with_period = stage(
            with_scale.withColumn("period", F.expr("shiftright(at, scale)"))
        )
        matches = salted_join(
            with_period, bucketed_intervals, ["pattern", "scale", "period"]
        ).where("since <= at AND at < until")
        entry = F.struct(
            "n_segments",
            "n_labels",
            "action",
            "list_name",
            "pattern",
            "valid_from",
            "valid_to",
        )
        best_matches = materialize(
            matches.groupBy("url", "at").agg(F.max(entry).alias("entry"))
        )
    labels, _ = _split_url(F.col("url"))
    verdict = (
        F.when(F.col("url").isNull() | (F.size(labels) == 0), INVALID)
        .when(F.col("at").isNull(), UNDATED)
        .otherwise(F.coalesce("entry.action", F.lit(UNLISTED)))
    )
    entry_cols = {
        name: F.col("entry")[name]
        for name in ("list_name", "pattern", "valid_from", "valid_to")
    }
    return unpack_rows(
        lookup_join(packed, best_matches, ["url", "at"]),
        verdict=verdict,
        kept=verdict.isin(ALLOW, UNLISTED),
        **entry_cols,
    )


def _bucket_by_period(intervals: DataFrame) -> DataFrame:
    labels, segments = _split_url(F.col("pattern"))
    derived_cols = {
        "since": F.coalesce(_to_micros(F.col("valid_from")), F.lit(-_UNBOUNDED_MICROS)),
        "until": F.coalesce(_to_micros(F.col("valid_to")), F.lit(_UNBOUNDED_MICROS)),
        "n_labels": F.size(labels),
        "n_segments": F.size(segments),
    }
    return (
        intervals.withColumns(derived_cols)
        .withColumn(
            "scale", F.length(F.hex(F.col("until") - F.col("since"))) * _BITS_PER_SCALE
        )
        .withColumn(
            "period",
            F.expr(
                "explode(sequence(shiftright(since, scale), shiftright(until - 1, scale)))"
            ),
        )
    )


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return every pattern that matches each capture's URL, up to the longest host and path of any list entry."""
    max_labels, max_segments = (
        value or 0
        for value in intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    )
    is_ip_address = "array_join(labels, '') RLIKE '^[0-9]+$'"
    suffix_lengths = f"IF({is_ip_address}, array(size(labels)), sequence(1, least(size(labels), {max(max_labels, 1)})))"
    return (
        captures.select("*", *_split_url(F.col("url")))
        .where(F.size("labels") > 0)
        .withColumn(
            "labels",
            F.expr(f"explode(transform({suffix_lengths}, n -> slice(labels, -n, n)))"),
        )
        .withColumn(
            "depth",
            F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))"),
        )
        .select(
            "url",
            "at",
            _pattern(F.col("labels"), F.slice("segments", 1, F.col("depth"))).alias(
                "pattern"
            ),
        )
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host ``labels`` (without wildcards) and path ``segments``. A missing host yields no labels."""
    labels = F.regexp_extract_all(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("[^.*]+"), 0
    )
    segments = F.regexp_extract_all(
        F.regexp_extract(url, _URL_PATTERN, 2), F.lit("[^/]+"), 0
    )
    return labels.alias("labels"), segments.alias("segments")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _to_micros(timestamp: Column) -> Column:
    return F.unix_micros(timestamp.cast("timestamp"))


def _from_micros(microseconds: Column) -> Column:
    return F.timestamp_micros(
        F.when(F.abs(microseconds) < _UNBOUNDED_MICROS, microseconds)
    )
