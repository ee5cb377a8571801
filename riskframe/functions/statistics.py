"""Build aliased aggregate expressions from a ``{column: statistics}`` spec."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier

AggregationSpec = Mapping[str, Sequence[str]]

# All of these ignore nulls. A sum over rows that are all null is 0, while a sum over no rows is null.
_AGGREGATE_TEMPLATES = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "sum": "sum(coalesce({}, 0))",
    "count": "count({})",
}

# Statistics used to roll up per-loan or per-credit aggregates to the client level.
ROLLUP_STATISTICS = ("min", "max", "mean")


def statistic_names(spec: AggregationSpec, pattern: str = "{}") -> list[str]:
    """Return ``<column>_<statistic>`` for each entry in the spec, formatted with ``pattern``."""
    return [
        pattern.format(f"{column}_{stat}")
        for column, stats in spec.items()
        for stat in stats
    ]


def build_aggregates(
    spec: AggregationSpec, pattern: str = "{}", where: str | None = None
) -> list[Column]:
    """Build aggregate expressions aliased with :func:`statistic_names`. All except counts are doubles.

    ``where`` is an SQL predicate that restricts them to a segment of each group, so a single ``groupBy`` can compute
    any number of segments.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    exprs = [
        _AGGREGATE_TEMPLATES[stat].format(f"CAST({quote_identifier(column)} AS DOUBLE)")
        + filter_clause
        for column, stats in spec.items()
        for stat in stats
    ]
    aliases = statistic_names(spec, pattern)
    return [
        F.expr(f"{expr} AS {quote_identifier(alias)}")
        for expr, alias in zip(exprs, aliases, strict=True)
    ]
