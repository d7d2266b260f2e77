"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The estimate is the mean and covariance of the fraction of a group's rows whose covariance has the
smallest determinant, which makes it robust to outliers. As in FAST-MCD (Rousseeuw and Van Driessen,
1999), it is found by concentration steps (C-steps): refit on the rows nearest to the previous fit,
which never increases the determinant. The steps run from two initialisations, the classical fit and
the medians, and the better result is selected. A floor on each variance keeps the covariance
nonsingular when most rows have the same value for a feature (Boudt et al., 2020).

Each step is one aggregation over all rows. Tasks sum moments per narrow distance bucket (shell),
and a group's nearest rows are selected from its few hundred shells, so no task has to hold a
group's rows in memory.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmill.plans.joins import join_with_skew_handling
from basketmill.plans.sizing import Measured, checkpoint_and_measure
from basketmill.plans.workspace import materialize

SUPPORT_FRACTION = 0.75
TOLERANCE = 0.01
SHELLS_PER_DOUBLING = 16


class RobustCovariance:
    """MCD estimator for feature columns with finite values.

    ``min_stddevs`` maps each feature to its minimum standard deviation. ``support`` is the fraction
    of rows used in the estimate. Iteration stops when no group's log-determinant decreases by more
    than ``tolerance``.
    """

    def __init__(
        self,
        min_stddevs: Mapping[str, float],
        support: float = SUPPORT_FRACTION,
        tolerance: float = TOLERANCE,
    ):
        if not 0.5 <= support < 1 or tolerance <= 0 or min(min_stddevs.values()) <= 0:
            raise ValueError(
                "support must be in [0.5, 1); tolerance and floors must be positive"
            )
        self.features = list(min_stddevs)
        self.floors = list(min_stddevs.values())
        self.support, self.tolerance = support, tolerance
        self.p = len(min_stddevs)
        self.pairs = list(combinations_with_replacement(range(self.p), 2))

    def fit(self, df: DataFrame, group_col: str) -> Measured:
        """Fit each group and return ``(group_col, center, precision, log_det)``.

        ``precision`` is the inverse covariance matrix in row-major order.
        """
        df = df.select(group_col, *self.features)
        fits = checkpoint_and_measure(self._starts(df, group_col))
        while not fits.frame.where(f"gain > {self.tolerance!r}D").isEmpty():
            refitted_df = self._concentrate(
                join_with_skew_handling(df, fits, [group_col]), [group_col, "start"]
            )
            fits = Measured(materialize(refitted_df), fits.rows, fits.size_bytes)
        best_sql = "min_by(struct(center, precision, log_det), struct(round(log_det, 9), start))"
        best_df = (
            fits.frame.groupBy(group_col)
            .agg(F.expr(best_sql).alias("best"))
            .select(group_col, "best.*")
        )
        return Measured(materialize(best_df), fits.rows // 2, fits.size_bytes)

    def squared_distance_sql(self) -> str:
        """Return SQL for the squared Mahalanobis distance of a row joined to its group's fit."""
        deltas = [f"({name} - center[{i}])" for i, name in enumerate(self.features)]
        terms = (
            f"{1 if i == j else 2} * precision[{i * self.p + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self.pairs
        )
        return f"abs({' + '.join(terms)})"

    def _starts(self, df: DataFrame, group_col: str) -> DataFrame:
        medians_sql = ", ".join(
            f"percentile_approx({name}, 0.5, 200)" for name in self.features
        )
        moments_df = df.groupBy(group_col).agg(
            F.expr(f"array({medians_sql}) AS medians"),
            *(
                F.expr(f"avg({term}) AS {name}")
                for name, term in self._moments().items()
            ),
        )
        initial_fits_df = moments_df.selectExpr(
            group_col,
            f"""stack(2, 'classical', {self._mean_sql()}, {self._covariance_sql(1.0)},
                         'medians', medians, {self._covariance_sql(0.0)})
                AS (start, center, covariance)""",
        )
        infinity = F.lit(math.inf)
        return self._inverted(initial_fits_df).withColumns(
            {"log_det": infinity, "gain": infinity}
        )

    def _concentrate(self, joined_df: DataFrame, keys: list[str]) -> DataFrame:
        """Run one C-step. The cutoff shell gets a fractional weight, so tied rows count equally."""
        moments = self._moments()
        shell_sql = f"floor({SHELLS_PER_DOUBLING} * log2(0.01D + {self.squared_distance_sql()}))"
        shells_df = joined_df.groupBy(*keys, F.expr(shell_sql).alias("shell")).agg(
            F.expr("count(*) AS n"),
            F.expr("max(log_det) AS before"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        window = Window.partitionBy(*keys)
        n_support = F.ceil(self.support * F.sum("n").over(window))
        n_preceding = F.sum("n").over(window.orderBy("shell")) - F.col("n")
        mean_exprs = (
            f"sum(weight * {name}) / sum(weight * n) AS {name}" for name in moments
        )
        refitted_df = (
            shells_df.withColumn(
                "weight", F.least(F.lit(1.0), (n_support - n_preceding) / F.col("n"))
            )
            .where("weight > 0")
            .groupBy(*keys)
            .agg(F.expr("max(before) AS before"), *map(F.expr, mean_exprs))
            .selectExpr(
                *keys,
                "before",
                f"{self._mean_sql()} AS center",
                f"{self._covariance_sql(self._consistency())} AS covariance",
            )
        )
        return (
            self._inverted(refitted_df)
            .selectExpr("*", "before - log_det AS gain")
            .drop("before")
        )

    def _inverted(self, fits_df: DataFrame) -> DataFrame:
        """Replace ``covariance`` with ``precision`` and ``log_det`` via Gauss-Jordan elimination."""
        p = self.p
        pivot = f"state.cells[k * {p} + k]"
        elimination_sql = f"""transform(state.cells, (cell, place) -> CASE
            WHEN place = k * {p} + k THEN 1 / cell
            WHEN place DIV {p} = k THEN cell / {pivot}
            WHEN place % {p} = k THEN -cell / {pivot}
            ELSE cell - state.cells[place - place % {p} + k]
                      * state.cells[k * {p} + place % {p}] / {pivot} END)"""
        inverse_sql = f"""aggregate(
            sequence(0, {p - 1}),
            named_struct('cells', covariance, 'log_det', 0D),
            (state, k) -> named_struct(
                'cells', {elimination_sql}, 'log_det', state.log_det + ln({pivot})))"""
        return (
            fits_df.selectExpr("*", f"{inverse_sql} AS solved")
            .selectExpr("*", "solved.cells AS precision", "solved.log_det AS log_det")
            .drop("covariance", "solved")
        )

    def _moments(self) -> dict[str, str]:
        names = self.features
        first_moments = {f"moment_{i}": name for i, name in enumerate(names)}
        return first_moments | {
            f"moment_{i}_{j}": f"{names[i]} * {names[j]}" for i, j in self.pairs
        }

    def _mean_sql(self) -> str:
        return f"array({', '.join(f'moment_{i}' for i in range(self.p))})"

    def _covariance_sql(self, scale: float) -> str:
        entries = (
            f"{scale!r}D * (moment_{min(i, j)}_{max(i, j)} - moment_{i} * moment_{j})"
            f" + {self.floors[i] ** 2 if i == j else 0.0!r}D"
            for i in range(self.p)
            for j in range(self.p)
        )
        return f"array({', '.join(entries)})"

    def _consistency(self) -> float:
        """Return the consistency factor that corrects the covariance of a trimmed normal sample."""
        cutoff = chi_square_quantile(self.support, self.p)
        return self.support / chi_square_cdf(cutoff, self.p + 2)


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF (the regularised lower incomplete gamma function).

    Computed by recurrence, starting from 1 or 2 degrees of freedom.
    """
    half_x = x / 2
    cdf = math.erf(math.sqrt(half_x)) if dof % 2 else -math.expm1(-half_x)
    for k in range(2 - dof % 2, dof, 2):
        cdf -= half_x ** (k / 2) * math.exp(-half_x) / math.gamma(k / 2 + 1)
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
