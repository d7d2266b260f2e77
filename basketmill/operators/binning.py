"""Quantile binning: encode numeric columns as transactions of ``<feature>_q<bin>`` tokens."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.items import bin_token
from basketmill.functions.literals import array_literal, double_array, quoted
from basketmill.operators.quantiles import compute_order_statistics
from basketmill.plans.sizing import create_local_df

# The column types treated as features, and the default binning settings.
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
N_BINS = 10
REL_ERROR = 0.001

# The join key between ``Bins.melt`` and ``Bins.ranges``.
BIN_KEY = ["position", "bin_merged"]

Ties = Literal["merge", "keep"]


@dataclass(frozen=True)
class FeatureCuts:
    """A feature's ascending cut points, including duplicates, and the number of values fitted."""

    feature: str
    n_values: int
    cuts: tuple[float, ...]

    @property
    def edges(self) -> list[float]:
        """The distinct cuts, which define ``len(edges) + 1`` intervals."""
        return sorted(set(self.cuts))

    def labels(self, ties: Ties) -> list[int]:
        """Return each interval's bin number: the number of cuts, or distinct cuts, below it."""
        boundaries = self.edges if ties == "merge" else self.cuts
        return [0, *(bisect_right(boundaries, edge) for edge in self.edges)]

    def tokens(self, ties: Ties) -> list[str]:
        return [bin_token(self.feature, label) for label in self.labels(ties)]


@dataclass(frozen=True)
class Bins:
    """Fitted cut points. Their size depends on the number of features, never on the row count.

    A value's bin is the number of cuts strictly below it, so a value on a cut is in the lower bin.
    Null is in bin 0 and NaN sorts above all cuts. With ``ties="merge"`` duplicate cuts count once
    and labels are consecutive; with ``"keep"`` each counts and labels have gaps (q0, q7, q8).
    Both modes group rows identically.
    """

    fitted: tuple[FeatureCuts, ...]
    ties: Ties = "merge"

    def __post_init__(self):
        if self.ties not in ("merge", "keep"):
            raise ValueError(f"ties must be 'merge' or 'keep', not {self.ties!r}")

    @property
    def features(self) -> list[str]:
        return [fit.feature for fit in self.fitted]

    @property
    def edges(self) -> list[list[float]]:
        return [fit.edges for fit in self.fitted]

    @property
    def tokens(self) -> list[str]:
        """Every possible token, ordered by feature and then by ascending bin."""
        return [item for fit in self.fitted for item in fit.tokens(self.ties)]

    def with_ties(self, ties: Ties) -> "Bins":
        return replace(self, ties=ties)

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(*keep, items)``, one token per feature in column order. Supports streaming."""
        tokens = [fit.tokens(self.ties) for fit in self.fitted]
        return df.select(
            *map(quoted, keep), self._look_up(tokens, "string").alias("items")
        )

    def assign(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``(*keep, *features)`` with each value replaced by its bin number."""
        labels = self._look_up([fit.labels(self.ties) for fit in self.fitted], "int")
        columns = [
            f"_bins[{i}] AS {quoted(name)}" for i, name in enumerate(self.features)
        ]
        return df.withColumn("_bins", labels).selectExpr(*map(quoted, keep), *columns)

    def melt(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot to ``(*keep, position, bin_merged, value)``; join ``ranges`` for the names."""
        values = F.posexplode_outer(double_array(self.features)).alias(
            "position", "value"
        )
        edges = F.get(array_literal(self.edges, "array<array<double>>"), "position")
        intervals = range(1 + max(map(len, self.edges), default=0))
        cases = " ".join(
            f"WHEN (value > get(edges, {i})) IS NOT TRUE THEN {i}" for i in intervals
        )
        return (
            df.select(*keep, values)
            .withColumn("edges", edges)
            .selectExpr(*keep, "position", f"CASE {cases} END AS bin_merged", "value")
        )

    def leading(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the features in fitted order, then ``keep``, as the kernels expect."""
        columns = [f"{quoted(name)} AS _{i}" for i, name in enumerate(self.features)]
        return df.selectExpr(*columns, *keep)

    def ranges(self, spark: SparkSession) -> DataFrame:
        """Return each token's index in ``tokens``, feature, both labels and range (low, high]."""
        rows = []
        for position, fit in enumerate(self.fitted):
            bounds = [None, *fit.edges, None]
            labelled_tokens = zip(
                fit.tokens(self.ties), fit.labels("keep"), strict=True
            )
            for bin_merged, (item, bin_kept) in enumerate(labelled_tokens):
                low, high = bounds[bin_merged : bin_merged + 2]
                rows.append(
                    (
                        len(rows),
                        item,
                        position,
                        fit.feature,
                        bin_kept,
                        bin_merged,
                        low,
                        high,
                    )
                )
        schema = (
            "code int, item string, position int, feature string, bin_kept int, bin_merged int, "
            "low double, high double"
        )
        return create_local_df(spark, rows, schema)

    def all_cuts(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, cut_idx, n_values, cut)`` for every cut, including duplicates."""
        rows = [
            (fit.feature, cut_idx, fit.n_values, cut)
            for fit in self.fitted
            for cut_idx, cut in enumerate(fit.cuts, 1)
        ]
        return create_local_df(
            spark, rows, "feature string, cut_idx int, n_values bigint, cut double"
        )

    def merged_cuts(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, cut_idx, cut, n_merged)`` for every distinct cut."""
        rows = [
            (fit.feature, cut_idx, edge, fit.cuts.count(edge))
            for fit in self.fitted
            for cut_idx, edge in enumerate(fit.edges, 1)
        ]
        return create_local_df(
            spark, rows, "feature string, cut_idx int, cut double, n_merged int"
        )

    def _look_up(self, outcomes: list[list], data_type: str) -> Column:
        """Map each feature value to the entry in ``outcomes`` for its interval.

        The cuts are an array literal rather than ``CASE`` branches: with a hundred features,
        codegen would otherwise produce a method too large for the JVM to compile.
        """
        per_feature = zip(self.edges, outcomes, strict=True)
        lookups = array_literal(
            [
                {"edges": edges, "outcomes": feature_outcomes}
                for edges, feature_outcomes in per_feature
            ],
            f"array<struct<edges: array<double>, outcomes: array<{data_type}>>>",
        )
        return F.zip_with(
            double_array(self.features),
            lookups,
            lambda value, lookup: F.get(
                lookup["outcomes"],
                F.size(F.filter(lookup["edges"], lambda edge: value > edge)),
            ),
        )


def feature_names(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric columns that are not excluded, in schema order."""
    excluded = set(exclude)
    return [
        name
        for name, dtype in df.dtypes
        if dtype in NUMERIC_TYPES and name not in excluded
    ]


def select_features(
    df: DataFrame, exclude: Iterable[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, then the remaining features cast to double."""
    features = map(quoted, feature_names(df, [*exclude, *keep]))
    return df.selectExpr(
        *map(quoted, keep), *(f"CAST({f} AS double) AS {f}" for f in features)
    )


def fit_bins(
    df: DataFrame,
    features: Sequence[str],
    n_bins: int = N_BINS,
    rel_error: float = 0.0,
    ties: Ties = "merge",
) -> Bins:
    """Fit all features together. Cut ``i`` is the ``ceil(i * n / n_bins)``-th smallest value.

    Cuts are exact by default; ``rel_error`` sets the allowed relative rank error.
    """
    statistics = compute_order_statistics(
        df, features, build_cut_ranks_sql(n_bins), rel_error
    )
    return Bins(tuple(FeatureCuts(name, *statistics[name]) for name in features), ties)


def build_cut_ranks_sql(n_bins: int) -> str:
    """Build the SQL expression for the ranks of the cuts among ``n_values`` sorted values."""
    if n_bins < 2:
        raise ValueError(f"binning needs at least 2 bins, not {n_bins}")
    ranks = ", ".join(
        f"({i} * n_values + {n_bins - 1}) div {n_bins}" for i in range(1, n_bins)
    )
    return f"array({ranks})"


def to_transactions(
    df: DataFrame,
    exclude: Iterable[str] = (),
    keep: Sequence[str] = (),
    n_bins: int = N_BINS,
    rel_error: float = REL_ERROR,
    ties: Ties = "merge",
) -> DataFrame:
    """Fit bins on the numeric columns of ``df`` and encode its rows as transactions."""
    features = feature_names(df, [*exclude, *keep])
    return fit_bins(df, features, n_bins, rel_error, ties).encode(df, keep)


def expand_vector_column(df: DataFrame, vector: str, prefix: str = "f") -> DataFrame:
    """Expand ``vector`` into one column per element, padding shorter vectors with nulls."""
    [(width,)] = df.agg(F.max(F.array_size(vector))).collect()
    columns = [
        f"get({quoted(vector)}, {i}) AS {quoted(f'{prefix}{i}')}"
        for i in range(width or 0)
    ]
    return df.selectExpr(*columns)
