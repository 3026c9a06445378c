"""Student's t-tests comparing a target's mean between the categories of a column.

The input is scanned once and aggregated to a count, mean and sum of squared deviations per
category. Tests use these summary statistics, so the input rows are never self-joined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from forecourt.functions.numbers import finite
from forecourt.functions.student import two_sided_p_value
from forecourt.operators.categories import CATEGORY_KEY, rank_categories
from forecourt.operators.ordering import ranked
from forecourt.operators.reshape import Columns, unpivot_categories, to_column_map
from forecourt.sources.storage import materialize
from forecourt.sources.tables import create_small_df

# Categories per tile in the self-join. This caps the rows per join key on each side.
_TILE = 512
_FRONTIER_SALTS = 256
_MOMENTS = ("category", "size", "mean", "squares")


def pairwise_ttests(df: DataFrame, columns: Columns, target_col: str) -> DataFrame:
    """Run a pooled-variance t-test on each column's category pairs, more frequent category first.

    The result has k (k - 1) / 2 rows for k categories. To check only whether any pair differs, use
    :func:`significance_screen`, which avoids enumerating every pair.
    """
    tests = _with_t_statistic(
        _tiled_self_join(rank_categories(_compute_moments(df, columns, target_col)))
    )
    return tests.select(
        "column_name",
        col("a.category").alias("category_a"),
        col("b.category").alias("category_b"),
        col("a.size").alias("n_a"),
        col("b.size").alias("n_b"),
        "df",
        "t",
        two_sided_p_value(col("t"), col("df")).alias("p_value"),
    )


def significance_screen(
    df: DataFrame,
    columns: Columns,
    target_col: str,
    alpha_percents: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Test whether each column's two most frequent categories, and any pair, differ in target mean.

    Significance levels are Bonferroni-corrected for the number of pairs. Results are exact although
    few pairs are tested. Each category is first compared with its column's most frequent one, which
    resolves most significant columns. For the rest, only potentially significant pairs are tested.
    """
    categories = rank_categories(_compute_moments(df, columns, target_col))
    stats_by_column = {
        row["column_name"]: row.asDict()
        for row in _compare_to_most_frequent(categories).collect()
    }
    unresolved_alphas = {
        name: _level(max(alpha_percents), stats["k"])
        for name, stats in stats_by_column.items()
        if stats["k"] > 2
        and not _is_significant(stats["least_p"], min(alpha_percents), stats["k"])
    }
    if unresolved_alphas:
        remaining = categories.filter(col("column_name").isin(*unresolved_alphas))
        for row in min_p_values(
            remaining.drop("rank", "total"), unresolved_alphas
        ).collect():
            stats_by_column[row["column_name"]]["least_p"] = row["least_p"]

    results = []
    for name in to_column_map(columns):
        stats = stats_by_column.get(name, {"k": 0, "top_p": None, "least_p": None})
        k = stats["k"]
        for alpha_percent in alpha_percents:
            top_significant, any_significant = (
                _is_significant(stats[key], alpha_percent, k)
                for key in ("top_p", "least_p")
            )
            results.append(
                (
                    name,
                    alpha_percent,
                    k,
                    k * (k - 1) // 2,
                    top_significant,
                    any_significant,
                )
            )
    return create_small_df(
        df.sparkSession,
        results,
        "column_name string, alpha_percent int, n_categories bigint, n_pairs bigint,"
        " top_pair_significant boolean, any_pair_significant boolean",
    )


def min_p_values(moments: DataFrame, alphas: Mapping[str, float]) -> DataFrame:
    """Return each column's minimum pairwise p-value, exact if it is at most the column's alpha.

    Other columns get a value above their alpha or are omitted. ``moments`` holds the ``size``,
    ``mean`` and sum of squared deviations (``squares``) of each category's target values.
    """
    tests = _with_t_statistic(find_candidate_pairs(moments, alphas))
    max_t_stats = tests.groupBy("column_name", "df").agg(F.max(F.abs("t")).alias("t"))
    p_values = max_t_stats.withColumn("p", two_sided_p_value(col("t"), col("df")))
    return p_values.groupBy("column_name").agg(F.min("p").alias("least_p"))


def find_candidate_pairs(moments: DataFrame, alphas: Mapping[str, float]) -> DataFrame:
    """Return the category pairs (``a``, ``b``) that could be a column's most significant pair.

    Categories are grouped into tiles of similar size and mean. Two tiles are joined only if the
    p-value lower bound derived from their min/max statistics is at most the column's alpha.
    """
    salt = pmod(xxhash64("category"), lit(_FRONTIER_SALTS))
    candidates = _prune_dominated_categories(
        _prune_dominated_categories(moments.filter(col("size") > 0), salt)
    )
    ranked_candidates = ranked(
        candidates, ["column_name"], ["size", "mean", "category"]
    )
    tiled = materialize(ranked_candidates.withColumn("tile", ceil(col("rank") / _TILE)))
    tile_stats = tiled.groupBy("column_name", col("tile").alias("rank")).agg(
        ceil(F.max("total") / _TILE).alias("total"),
        F.max("size").alias("size"),
        F.min("squares").alias("squares"),
        F.min("mean").alias("low"),
        F.max("mean").alias("high"),
    )
    a, b = col("a"), col("b")
    max_mean_diff = greatest(a["high"] - b["low"], b["high"] - a["low"])
    dof = a["size"] + b["size"] - 2
    variance = try_divide(a["squares"] + b["squares"], dof) * (
        1 / a["size"] + 1 / b["size"]
    )
    p_lower_bound = coalesce(
        two_sided_p_value(try_divide(max_mean_diff, sqrt(variance)), dof), lit(0.0)
    )
    alpha = map_from_arrays(lit([*alphas]), lit([*alphas.values()]))[col("column_name")]
    tile_pairs = _tiled_self_join(
        tile_stats, ["size", "squares", "low", "high"], with_itself=True
    ).filter((max_mean_diff > 0) & (p_lower_bound <= alpha * (1 + 1e-9)))
    pairs = tile_pairs.select(
        "column_name", a["rank"].alias("tile_a"), b["rank"].alias("tile_b")
    )
    for side in "ab":
        tile_categories = tiled.select(
            "column_name", col("tile").alias(f"tile_{side}"), _category_struct(side)
        )
        pairs = pairs.join(tile_categories, ["column_name", f"tile_{side}"])
    return pairs.filter(a["rank"] < b["rank"])


def _level(alpha_percent: int, k: int) -> float:
    return alpha_percent / 100 / (k * (k - 1) // 2)


def _is_significant(p_value: float | None, alpha_percent: int, k: int) -> bool:
    return p_value is not None and p_value <= _level(alpha_percent, k)


def _compute_moments(df: DataFrame, columns: Columns, target_col: str) -> DataFrame:
    value = finite(col(target_col))
    # Floating-point error can make the merged variance of identical values slightly positive.
    sum_sq = when(F.min(value) < F.max(value), var_pop(value) * count(value)).otherwise(
        0.0
    )
    return (
        unpivot_categories(df, columns, [target_col])
        .groupBy(*CATEGORY_KEY)
        .agg(
            count("*").alias("n"),
            count(value).alias("size"),
            avg(value).alias("mean"),
            sum_sq.alias("squares"),
        )
    )


def _category_struct(name: str, fields: Sequence[str] = _MOMENTS) -> Column:
    return struct("rank", *fields).alias(name)


def _with_t_statistic(pairs: DataFrame) -> DataFrame:
    """Add degrees of freedom ``df`` and ``t`` (null if undefined) to each (``a``, ``b``) pair."""
    a, b = col("a"), col("b")
    dof = a["size"] + b["size"] - 2
    sum_sq = a["squares"] + b["squares"]
    std_error = sqrt(sum_sq / dof * (1 / a["size"] + 1 / b["size"]))
    is_defined = (
        (a["rank"] != b["rank"]) & (a["size"] > 0) & (b["size"] > 0) & (sum_sq > 0)
    )
    return pairs.withColumns(
        {"df": dof, "t": when(is_defined, (a["mean"] - b["mean"]) / std_error)}
    )


def _tiled_self_join(
    categories: DataFrame, fields: Sequence[str] = _MOMENTS, with_itself: bool = False
) -> DataFrame:
    """Pair each category with those ranked after it, partitioning the self-join by tile."""
    current_tile, last_tile = (
        floor((col(name) - 1) / _TILE) for name in ("rank", "total")
    )
    join_keys = ["column_name", "tile_a", "tile_b"]
    left = categories.select(
        "column_name",
        current_tile.alias("tile_a"),
        explode(sequence(current_tile, last_tile)).alias("tile_b"),
        _category_struct("a", fields),
    )
    right = categories.select(
        "column_name",
        explode(sequence(lit(0), current_tile)).alias("tile_a"),
        current_tile.alias("tile_b"),
        _category_struct("b", fields),
    )
    # AQE sizes partitions by the input and would choose too few for the much larger join output.
    num_partitions = categories.sparkSession.sparkContext.defaultParallelism
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter(col("a.rank") < col("b.rank") + int(with_itself))


def _compare_to_most_frequent(categories: DataFrame) -> DataFrame:
    """Return each column's category count ``k`` and p-values against its most frequent category."""
    most_frequent = categories.filter(col("rank") == 1).select(
        "column_name", _category_struct("a")
    )
    pairs = categories.select("column_name", _category_struct("b")).join(
        broadcast(most_frequent), "column_name"
    )
    tests = _with_t_statistic(pairs).withColumn(
        "p", two_sided_p_value(col("t"), col("df"))
    )
    return tests.groupBy("column_name").agg(
        count("*").alias("k"),
        F.min(when(col("b.rank") == 2, col("p"))).alias("top_p"),
        F.min("p").alias("least_p"),
    )


def _prune_dominated_categories(moments: DataFrame, *salt: Column) -> DataFrame:
    """Drop categories dominated in every possible comparison by another of the same size.

    With both sizes fixed, |t| increases with the difference in means and decreases with the sum of
    squared deviations. A category is therefore needed only if its mean is the highest or lowest
    among same-size categories with equal or lower variance. Zero-variance categories cannot be
    tested against each other, so they are never used to prune those with positive variance.
    """
    lower_variance_window = (
        Window.partitionBy("column_name", "size", col("squares") > 0, *salt)
        .orderBy("squares", xxhash64("category"), "category")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = col("mean").between(
        F.min("mean").over(lower_variance_window),
        F.max("mean").over(lower_variance_window),
    )
    flagged = moments.withColumn("outdone", coalesce(is_dominated, lit(False)))
    return flagged.filter(~col("outdone")).drop("outdone")
