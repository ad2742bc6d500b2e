"""Per-item linear regression, solved from aggregated covariances entirely in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.expressions import double, named

# A feature is collinear if the other features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_by_item(
    rows: DataFrame,
    features: Sequence[str],
    *,
    intercept_by: str | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Regress ``value`` on the features per item, returning ``<feature>_coef`` columns and ``extra_aggs``.

    Fits a single intercept, or one per value of the ``intercept_by`` column. Constant features
    get a coefficient of 0. Items that still have no unique solution are dropped.
    """
    columns = [*features, "value"]
    n_features = len(features)
    centered_cols = {
        column: f"{column}_centered" if intercept_by else column for column in columns
    }
    if intercept_by:
        group_window = f"OVER (PARTITION BY item_id, {intercept_by})"
        centered_exprs = {
            name: f"{column} - avg({column}) {group_window}"
            for column, name in centered_cols.items()
        }
        rows = rows.select("*", *named(**centered_exprs))

    def build_covariance_expr(i: int, j: int) -> str:
        """Build entry (i, j) of the normal equations. A constant feature's equation becomes 1 * coef = 0."""
        both_vary = " AND ".join(
            f"min({columns[k]}) < max({columns[k]})" for k in (i, j)
        )
        return f"if({both_vary}, covar_pop({centered_cols[columns[i]]}, {centered_cols[columns[j]]}), {int(i == j)})"

    matrix_entries = {
        f"a_{i}_{j}": build_covariance_expr(i, j)
        for i in range(n_features)
        for j in range(i, n_features + 1)
    }
    pivot_thresholds = {
        f"floor_{i}": f"{double(_COLLINEARITY_TOLERANCE)} * var_pop({features[i]})"
        for i in range(n_features)
    }
    equations = rows.groupBy("item_id").agg(
        *named(**matrix_entries, **pivot_thresholds, **extra_aggs)
    )

    # Gaussian elimination on the upper triangle, then back substitution, for all items at once.
    for pivot in range(n_features - 1):
        equations = equations.withColumns(
            {
                f"a_{i}_{j}": F.expr(
                    f"a_{i}_{j} - try_divide(a_{pivot}_{i} * a_{pivot}_{j}, a_{pivot}_{pivot})"
                )
                for i in range(pivot + 1, n_features)
                for j in range(i, n_features + 1)
            }
        )
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - a_{i}_{j} * {features[j]}_coef" for j in range(i + 1, n_features)
        )
        equations = equations.selectExpr(
            "*",
            f"try_divide(a_{i}_{n_features}{solved_terms}, a_{i}_{i}) AS {features[i]}_coef",
        )
    is_full_rank = " AND ".join(f"a_{i}_{i} > floor_{i}" for i in range(n_features))
    return equations.filter(is_full_rank).select(
        "item_id", *(f"{feature}_coef" for feature in features), *extra_aggs
    )


def linear_predictor(features: Sequence[str], term_template: str = "{}") -> str:
    """Build SQL for the dot product of coefficients and features, formatting each feature with ``term_template``."""
    return (
        "("
        + " + ".join(
            f"{feature}_coef * ({term_template.format(feature)})"
            for feature in features
        )
        + ")"
    )
