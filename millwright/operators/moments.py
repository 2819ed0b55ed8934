"""Per-group linear algebra on small matrices, using column expressions over a single aggregation pass.

Each matrix has one row per input column, so it stays small. Each group is a DataFrame row, so
the number of groups can scale with the data.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnan, lit, when

SINGULAR_DETERMINANT = 1e-6


def cholesky_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each group's `row_count` and, for the i-th column, `mean_i`, `sd_i` and `l_i_0` to `l_i_i`.

    `sd` is the sample standard deviation, or null for a constant column. `l` is the lower Cholesky
    factor of the correlation matrix; entries that depend on a constant or collinear column are null.
    """
    agg_exprs = ["count(*) AS row_count"]
    for i, name in enumerate(columns):
        agg_exprs += [
            f"avg({name}) AS mean_{i}",
            f"IF(min({name}) < max({name}), stddev({name}), NULL) AS sd_{i}",
        ]
        agg_exprs += [
            f"covar_samp({name}, {columns[j]}) AS covariance_{i}_{j}" for j in range(i)
        ]
    factors_df = df.groupBy(group_col).agg(*map(expr, agg_exprs))
    for j in range(len(columns)):
        residual_var = _subtract_products_sql(
            "1.0D", [(f"l_{j}_{k}", f"l_{j}_{k}") for k in range(j)]
        )
        factors_df = factors_df.withColumn(
            f"l_{j}_{j}", expr(f"sqrt(IF({residual_var} < 0, 0, {residual_var}))")
        )
        below_diagonal = {}
        for i in range(j + 1, len(columns)):
            correlation = f"try_divide(covariance_{i}_{j}, sd_{i} * sd_{j})"
            residual = _subtract_products_sql(
                correlation, [(f"l_{i}_{k}", f"l_{j}_{k}") for k in range(j)]
            )
            below_diagonal[f"l_{i}_{j}"] = expr(f"try_divide({residual}, l_{j}_{j})")
        factors_df = factors_df.withColumns(below_diagonal)
    return factors_df


def is_invertible(num_cols: int) -> Column:
    """Check that the first `num_cols` columns are non-constant and their correlation matrix is not near-singular."""
    determinant = prod(F.pow(f"l_{i}_{i}", 2) for i in range(num_cols))
    return coalesce(
        (determinant >= SINGULAR_DETERMINANT) & ~isnan(determinant), lit(False)
    )


def with_squared_distance(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add the squared Mahalanobis distance. Rows must already have their group's `cholesky_by_group` columns."""
    for i, column in enumerate(columns):
        z_score = f"try_divide({column} - mean_{i}, sd_{i})"
        residual = _subtract_products_sql(
            z_score, [(f"l_{i}_{k}", f"_white_{k}") for k in range(i)]
        )
        df = df.withColumn(f"_white_{i}", expr(f"try_divide({residual}, l_{i}_{i})"))
    whitened_cols = [f"_white_{i}" for i in range(len(columns))]
    return df.withColumn(
        output_col, expr(" + ".join(f"{c} * {c}" for c in whitened_cols))
    ).drop(*whitened_cols)


def least_squares(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit ordinary least squares per group, returning `row_count`, `intercept`, `per_<feature>` slopes and `r_squared`.

    All outputs except `row_count` are null if a column is constant or the features are nearly collinear.
    """
    n = len(feature_cols)
    fit_df = cholesky_by_group(df, group_col, [*feature_cols, target_col])
    for i in reversed(range(n)):
        residual = _subtract_products_sql(
            f"l_{n}_{i}", [(f"l_{k}_{i}", f"beta_{k}") for k in range(i + 1, n)]
        )
        fit_df = fit_df.withColumn(
            f"beta_{i}", expr(f"try_divide({residual}, l_{i}_{i})")
        )
    slopes = [f"try_divide(beta_{i} * sd_{n}, sd_{i})" for i in range(n)]
    outputs = {
        "intercept": _subtract_products_sql(
            f"mean_{n}", [(slope, f"mean_{i}") for i, slope in enumerate(slopes)]
        ),
        **{f"per_{name}": slope for name, slope in zip(feature_cols, slopes)},
        "r_squared": " + ".join(f"l_{n}_{i} * l_{n}_{i}" for i in range(n)),
    }
    solvable = is_invertible(n)
    return fit_df.select(
        group_col,
        "row_count",
        *[when(solvable, expr(sql)).alias(name) for name, sql in outputs.items()],
    )


def _subtract_products_sql(base_expr: str, pairs: Sequence[tuple[str, str]]) -> str:
    return (
        f"({' - '.join([base_expr, *[f'{left} * {right}' for left, right in pairs]])})"
    )
