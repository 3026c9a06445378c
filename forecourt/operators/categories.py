"""Category frequency counts and detection of unseen categories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    element_at,
    lit,
    row_number,
    when,
)

from forecourt.operators.cleaning import LABELLED, SCORING, union_with_sample_tag
from forecourt.operators.joins import lookup
from forecourt.operators.ordering import ranked
from forecourt.operators.quantiles import box_stats
from forecourt.operators.reshape import Columns, unpivot_categories
from forecourt.sources.storage import materialize

CATEGORY_KEY = ["column_name", "category"]


def count_categories(df: DataFrame, columns: Columns) -> DataFrame:
    """Return the row count ``n`` for each value of each column, including null."""
    return (
        unpivot_categories(df, columns)
        .groupBy(*CATEGORY_KEY)
        .agg(count("*").alias("n"))
    )


def rank_categories(counts_df: DataFrame) -> DataFrame:
    """Rank each column's non-null categories by descending ``n``, breaking ties by value."""
    non_null_df = counts_df.filter(col("category").isNotNull())
    return ranked(non_null_df, ["column_name"], [desc("n"), "category"])


def top_categories(df: DataFrame, columns: Columns, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent non-null categories, with ``n`` and ``rank``."""
    frequency_window = Window.partitionBy("column_name").orderBy(desc("n"), "category")
    # Spark applies the rank limit before the shuffle, so each task sends at most k rows per column.
    return (
        count_categories(df, columns)
        .filter(col("category").isNotNull())
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= k)
    )


def filter_to_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep rows in the column's ``k`` most frequent categories, adding ``n`` and ``rank``."""
    top_df = top_categories(df, [column], k).select(
        col("category").alias(column), "n", "rank"
    )
    return df.join(broadcast(top_df), column)


def top_category_box_stats(
    df: DataFrame, columns: Columns, k_by_column: Mapping[str, int], target: str
) -> DataFrame:
    """Compute box plot statistics of ``target`` for each column's k most frequent categories."""
    column_names = lit(list(k_by_column))
    max_k = max(k_by_column.values())
    position = array_position(column_names, col("column_name")).cast("int")
    # Use integer box IDs to avoid carrying column and category names through the sort.
    boxes_df = materialize(
        top_categories(df, columns, max_k)
        .filter(col("rank") <= element_at(lit(list(k_by_column.values())), position))
        .select(*CATEGORY_KEY, (position * max_k + col("rank")).alias("box"))
    )
    values_df = lookup(
        unpivot_categories(df, columns, [target]), boxes_df, CATEGORY_KEY
    )
    return boxes_df.join(box_stats(values_df, ["box"], target), "box").drop("box")


def find_unseen_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Columns
) -> DataFrame:
    """Return the categories, including null, that appear in ``test_df`` but not in ``train_df``.

    Each row includes the category's test row count, the number of unseen categories in its column,
    and which dataset has the higher cardinality in that column.
    """
    counts_df = (
        unpivot_categories(
            union_with_sample_tag(train_df, test_df), columns, ["sample"]
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            count_if(col("sample") == LABELLED).alias("n_train_rows"),
            count_if(col("sample") == SCORING).alias("n_test_rows"),
        )
    )
    in_train = col("n_train_rows") > 0
    in_test = col("n_test_rows") > 0
    higher_cardinality_side = when(
        count_if(in_train) >= count_if(in_test), "train"
    ).otherwise("test")
    column_stats_df = counts_df.groupBy("column_name").agg(
        count_if(~in_train).alias("n_unseen"),
        higher_cardinality_side.alias("richer_side"),
    )
    return (
        counts_df.filter(~in_train)
        .join(broadcast(column_stats_df), "column_name")
        .drop("n_train_rows")
    )
