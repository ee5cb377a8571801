"""Feature encoding for tree models: one float array per row, without imputation.

MLlib's trees accept neither nulls nor strings. A missing numeric value is encoded as a sentinel below all other values.
Rare missing values would share a bin with the lowest values, so a missing indicator lets the trees isolate them in one
split. Strings become nominal category codes: one per value seen in training, plus two for "missing" and "other".

The low-order bits of a distributed sum depend on summation order. Casting to 32 bits and rounding near-zero values to
zero keeps that floating-point noise out of the splits, so a rebuilt mart produces the same model.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.identifiers import quote_identifier, quote_literal
from riskframe.names import IDENTITY_COLUMNS
from riskframe.operators.columns import categorical_columns, melt
from riskframe.sources.workspace import cached

VALUES_COL = "_values"
VECTOR_COL = "_vector"

MISSING_CODE = 0
OTHER_CODE = 1
# Bounded because the trees keep a histogram bin per category and the model stores every category string.
MAX_CATEGORIES = 4096
MAX_CATEGORY_BYTES = 1 << 20
MISSING_SENTINEL = -(2.0**127)
_MAX_MAGNITUDE = 2.0**126
# Magnitudes below this threshold, relative to the feature's scale, are treated as zero.
_NOISE_TOLERANCE = 1e-9
# An empty array whose lambda excludes a projection from whole-stage codegen, where all columns would share one method
# too large for the JVM to compile. The columns themselves stay outside the lambda, which Spark interprets.
_CODEGEN_FALLBACK_EXPR = "filter(array(0F), x -> false)"


@dataclass(frozen=True)
class FeatureEncoding:
    """A model's ordered features, the known values of its categorical features, and its missing indicators.

    ``marked`` lists the numeric features that get a missing indicator because they had missing values in training. A
    feature's scale is 1 unless all its magnitudes were smaller; ``units`` then holds the largest one rounded down to a
    power of ten. Features missing in the same rows share a fingerprint in ``gap_patterns``, which only fitting needs.
    """

    features: tuple[str, ...]
    categories: Mapping[str, tuple[str, ...]]
    marked: tuple[str, ...] = ()
    units: Mapping[str, float] = field(default_factory=dict)
    gap_patterns: Mapping[str, int] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> "FeatureEncoding":
        """Assign category codes and find the numeric features with missing values. Labels are not used."""
        if not features or len(set(features) - set(IDENTITY_COLUMNS)) < len(features):
            raise ValueError(
                f"features must be one or more distinct columns other than {', '.join(IDENTITY_COLUMNS)}"
            )
        categorical_cols = [
            name for name in categorical_columns(df) if name in features
        ]
        encoding = cls(
            tuple(features),
            _collect_categories(df, categorical_cols) if categorical_cols else {},
        )
        with_row_hash = df.selectExpr(
            "xxhash64(monotonically_increasing_id()) AS tag",
            f"{encoding._numbers_sql()} AS numbers",
        )
        exploded = with_row_hash.selectExpr("tag", "posexplode(numbers) AS (place, x)")
        agg_exprs = F.expr("bit_xor(IF(x IS NULL OR isnan(x), tag, NULL))"), F.expr(
            "coalesce(max(nanvl(abs(x), 0)), 0)"
        )
        stats = [
            (features[index], *rest)
            for index, *rest in sorted(
                exploded.groupBy("place").agg(*agg_exprs).collect()
            )
        ]
        scales = {
            name: 10.0 ** math.floor(math.log10(max_abs))
            for name, _, max_abs in stats
            if 0 < max_abs < 1
        }
        missing_patterns = {
            name: fingerprint
            for name, fingerprint, _ in stats
            if fingerprint is not None
        }
        return replace(
            encoding,
            marked=tuple(missing_patterns),
            units=scales,
            gap_patterns=missing_patterns,
        )

    @property
    def sources(self) -> list[int]:
        """The index of the source feature for each element of :meth:`vector`."""
        return [*range(len(self.features)), *map(self.features.index, self.marked)]

    @property
    def code_counts(self) -> dict[str, int]:
        """The number of codes for each categorical feature."""
        return {
            name: OTHER_CODE + 1 + len(values)
            for name, values in self.categories.items()
        }

    def only(self, features: Sequence[str]) -> "FeatureEncoding":
        """Return the encoding for a subset of the features, preserving their current order."""
        unknown = set(features) - set(self.features)
        if unknown:
            raise ValueError(
                f"not among the encoded features: {', '.join(sorted(unknown))}"
            )
        selected = tuple(name for name in self.features if name in features)
        categories = {
            name: self.categories[name] for name in selected if name in self.categories
        }
        scales = {name: self.units[name] for name in selected if name in self.units}
        indicator_features = tuple(name for name in self.marked if name in features)
        return replace(
            self,
            features=selected,
            categories=categories,
            marked=indicator_features,
            units=scales,
        )

    def without_repeated_markers(self) -> "FeatureEncoding":
        """Keep only the first missing indicator of features missing in the same rows, such as one block of history."""
        first_by_pattern = {}
        for name in self.marked:
            first_by_pattern.setdefault(self.gap_patterns.get(name, name), name)
        return replace(self, marked=tuple(first_by_pattern.values()))

    def encode(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Add the :data:`VALUES_COL` column, resolving features by name. Raise ``ValueError`` if one is missing.

        ``compact`` computes the same values with a single interpreted lambda, which keeps scoring query plans small.
        """
        input_cols = set(df.columns)
        categorical_cols = set(categorical_columns(df))
        missing = [name for name in self.features if name not in input_cols]
        if missing:
            raise ValueError(
                f"the input lacks these features of the model: {', '.join(missing)}"
            )
        type_mismatches = [
            name
            for name in self.features
            if (name in categorical_cols) != (name in self.categories)
        ]
        if type_mismatches:
            raise ValueError(
                f"these features changed between text and number: {', '.join(type_mismatches)}"
            )
        if compact:
            thresholds = ", ".join(map(self._floor_sql, self.features))
            clamped_sql = (
                f"CAST({_clamp_number_sql('x', f'array({thresholds})[at]')} AS FLOAT)"
            )
            return df.withColumn(
                VALUES_COL,
                F.expr(f"transform({self._numbers_sql()}, (x, at) -> {clamped_sql})"),
            )
        values_sql = f"array({', '.join(f'CAST({self._value_sql(name)} AS FLOAT)' for name in self.features)})"
        return df.withColumn(
            VALUES_COL, F.expr(f"concat({values_sql}, {_CODEGEN_FALLBACK_EXPR})")
        )

    def _value_sql(self, feature: str) -> str:
        if feature in self.categories:
            return self._number_sql(feature)
        return _clamp_number_sql(
            f"CAST({quote_identifier(feature)} AS DOUBLE)", self._floor_sql(feature)
        )

    def _floor_sql(self, feature: str) -> str:
        return f"{_NOISE_TOLERANCE * self.units.get(feature, 1)!r}D"

    def _numbers_sql(self) -> str:
        return f"array({', '.join(f'CAST({self._number_sql(feature)} AS DOUBLE)' for feature in self.features)})"

    def _number_sql(self, feature: str) -> str:
        if feature not in self.categories:
            return quote_identifier(feature)
        categories_sql = f"CAST(array({', '.join(map(quote_literal, self.categories[feature]))}) AS ARRAY<STRING>)"
        return f"coalesce({OTHER_CODE} + array_position({categories_sql}, {quote_identifier(feature)}), {MISSING_CODE})"

    def picked_from(
        self, source_encoding: "FeatureEncoding", column: str = VALUES_COL
    ) -> Column:
        """Select this encoding's feature values from an array produced by the wider ``source_encoding``."""
        if source_encoding.features == self.features:
            return F.col(column)
        return F.expr(
            f"array({', '.join(f'{column}[{source_encoding.features.index(name)}]' for name in self.features)})"
        )

    def vector(self, source_encoding: "FeatureEncoding") -> Column:
        """Build the MLlib vector :data:`VECTOR_COL` for rows encoded by ``source_encoding``.

        The features come first, followed by the missing indicators, which are 0 for a missing value and 1 otherwise.
        The column metadata tells the trees which elements are categorical.
        """
        indices_sql = f"CAST(array({', '.join(str(source_encoding.features.index(name)) for name in self.marked)}) AS ARRAY<INT>)"
        indicators = F.expr(
            f"transform({indices_sql}, at -> CAST({VALUES_COL}[at] > {MISSING_SENTINEL} AS FLOAT))"
        )
        nominal = [
            {"idx": self.features.index(name), "num_vals": count}
            for name, count in self.code_counts.items()
        ]
        metadata = {
            "ml_attr": {
                "attrs": {"nominal": nominal} if nominal else {},
                "num_attrs": len(self.sources),
            }
        }
        return array_to_vector(
            F.concat(self.picked_from(source_encoding), indicators)
        ).alias(VECTOR_COL, metadata=metadata)


def _clamp_number_sql(value: str, zero_threshold: str) -> str:
    return f"""CASE
        WHEN {value} IS NULL OR isnan({value}) THEN {MISSING_SENTINEL}
        WHEN abs({value}) < {zero_threshold} THEN 0
        ELSE greatest(least({value}, {_MAX_MAGNITUDE}), {-_MAX_MAGNITUDE})
        END"""


def _collect_categories(
    df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Return the sorted distinct values of each categorical feature, checking size limits before collecting them."""
    with cached(
        melt(df, [], features, "feature", "category", "string").dropna().distinct()
    ) as distinct_values:
        sizes = (
            distinct_values.groupBy("feature")
            .agg(F.count("*"), F.sum(F.octet_length("category")))
            .collect()
        )
        if oversized := sorted(
            name
            for name, count, n_bytes in sizes
            if count > MAX_CATEGORIES or n_bytes > MAX_CATEGORY_BYTES
        ):
            limits = f"{MAX_CATEGORIES} categories of {MAX_CATEGORY_BYTES} bytes in all"
            raise ValueError(
                f"a feature may have {limits}; group the values of {', '.join(oversized)} or leave them out"
            )
        rows = sorted(distinct_values.collect())
    return {
        name: tuple(category for feature, category in rows if feature == name)
        for name in features
    }
