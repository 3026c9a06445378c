"""Unit tests for operators, using small inputs and hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from forecourt.functions import text
from forecourt.models.baseline import MedianBaseline, compute_median_prices
from forecourt.models.stored_network import StoredNetwork
from forecourt.operators import (
    categories,
    cleaning,
    corpus,
    encoding,
    histograms,
    pictures,
    prices,
    profiling,
    quantiles,
    splits,
)
from forecourt.operators.training_sets import TrainingSets
from forecourt.plans import preparation
from forecourt.sources.tables import (
    TABLE_SCHEMAS,
    to_ddl,
    read_listings,
    create_small_df,
)
from tests.support import write_table


def assert_rows(actual_df, *expected):
    """Assert that the rows match, ignoring order and rounding numbers to six decimal places."""

    def normalize_row(row):
        return repr(
            [round(float(v), 6) + 0 if isinstance(v, int | float) else v for v in row]
        )

    assert sorted(map(normalize_row, actual_df.collect())) == sorted(
        map(normalize_row, expected)
    )


def make_single_column_df(spark, values, schema):
    return create_small_df(spark, zip(values), schema)


@pytest.fixture
def numbers(spark):
    return make_single_column_df(spark, [1, 2, 3, 10, None], "x double").withColumn(
        "group", lit("g")
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    defaults = {"vladelzy": "1", "brand": "A"}
    train_rows = [
        defaults | {"sell_id": 3, "mileage": 10, "price": 100.0, "vladenie": "2 года"},
        defaults | {"sell_id": 1, "mileage": 500, "price": 300.0, "brand": "B"},
        defaults | {"sell_id": 2, "mileage": 500, "price": 200.0, "vladelzy": None},
    ]
    test_rows = [defaults | {"sell_id": 4, "mileage": 7, "brand": None}]
    data_dir = tmp_path_factory.mktemp("worked")
    write_table(data_dir, "train_listings", train_rows)
    write_table(data_dir, "test_listings", test_rows)
    return str(data_dir)


def test_baseline_falls_back_to_median_prediction_for_unmatched_rows(spark):
    schema = "model_info string, productiondate int, price double"
    train_rows = [
        ("A", 2015, 1_000_500),
        ("A", 2015, 1_200_500),
        ("B", 2016, 2_000_900),
    ]
    train_df = create_small_df(spark, train_rows, schema)
    test_df = create_small_df(spark, [*train_rows, ("C", 2017, None)], schema)
    assert_rows(
        compute_median_prices(train_df),
        ("A", 2015, 2, 1_100_500),
        ("B", 2016, 1, 2_000_900),
    )
    scored_df = MedianBaseline().fit(train_df).transform(test_df)
    assert_rows(
        scored_df.select("model_info", "matched", "prediction"),
        *[("A", True, 1_100_000)] * 2,
        ("B", True, 2_000_000),
        ("C", False, 1_100_000),
    )


def test_quartiles_box_stats_outliers_and_median_imputation(numbers):
    summary_df = quantiles.describe(numbers, ["group"], "x")
    assert_rows(
        summary_df,
        ("g", 4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10, -2.75, 9.25, False, True),
    )
    assert_rows(
        quantiles.box_stats(numbers, ["group"], "x"), ("g", 4, 1.75, 2.5, 4.75, 1, 3, 1)
    )
    assert_rows(
        quantiles.box_outliers(numbers, ["group"], "x"), ("g", 10, -2.75, 9.25, "high")
    )
    imputed_df = quantiles.fill_with_medians(numbers, ["x"]).drop("group")
    assert_rows(imputed_df, (1, 0), (2, 0), (3, 0), (10, 0), (2.5, 1))


def test_histograms(numbers):
    counts_df = histograms.count_values(numbers, [], ["x"])
    fixed_width_df = histograms.fixed_width_histograms(counts_df, [], {"x": 4})
    assert_rows(fixed_width_df, ("x", 0, 1, False, 3), ("x", 2, 9, True, 1))
    assert_rows(
        histograms.log_histograms(counts_df, [], {"x": (1, 1)}),
        ("x", -1, "under", None, 1),
        ("x", 0, "bin", math.log(2), 2),
        ("x", 1, "over", math.log(2) + 1, 1),
    )
    assert_rows(
        histograms.raw_and_log_histograms(counts_df, ["x"], bins=2),
        ("x", "raw", 0, 1, 3),
        ("x", "raw", 1, 5.5, 1),
        ("x", "log", 0, math.log(2), 3),
        ("x", "log", 1, math.log(22) / 2, 1),
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 2, 7), (2, 1, 7), (3, 6, None), (None, 9, 8)]
    corr_df = profiling.compute_correlations(
        create_small_df(spark, rows, "a int, b int, c int"), "abc"
    )
    upper_triangle_df = corr_df.filter(
        "form = 'raw' AND measure_a <= measure_b AND measure_a < 'c'"
    ).drop("form")
    assert_rows(
        upper_triangle_df,
        ("a", "a", 3, 1),
        ("a", "b", 3, 2 / math.sqrt(7)),
        ("a", "c", 2, None),
        ("b", "b", 4, 1),
        ("b", "c", 3, 5 / math.sqrt(38 * 2 / 3)),
    )


def test_column_profiles(spark):
    train_df = create_small_df(
        spark, [("a", 1.0), ("a", math.nan), (None, None)], "t string, x double"
    )
    train_profile, test_profile = map(
        profiling.profile_columns,
        (train_df, make_single_column_df(spark, "abc", "t string")),
    )
    assert_rows(
        train_profile,
        ("t", "string", 3, 2, 1, 1, "binary"),
        ("x", "double", 3, 1, 2, 1, "binary"),
    )
    assert_rows(profiling.null_counts(train_df), ("t", 1), ("x", 2))
    comparison_df = profiling.compare_profiles(train_profile, test_profile)
    assert_rows(
        comparison_df, ("t", True, True, 1, 3, True), ("x", True, False, 1, None, None)
    )
    classes = [
        profiling.cardinality_class(lit(n)) for n in (0, 1, 2, 3, 20, 21, 50, 51)
    ]
    expected = (
        None,
        *["binary"] * 2,
        *["categorical"] * 2,
        *["large_categorical"] * 2,
        "other",
    )
    assert spark.range(1).select(classes).head() == expected


def test_category_ranking_and_unseen_categories(spark):
    df = make_single_column_df(
        spark, ["b", "c", "a", None, None, None, "b"], "t string"
    )
    ranks_df = categories.rank_categories(categories.count_categories(df, ["t"]))
    assert_rows(
        ranks_df.select("category", "n", "rank"), ("b", 2, 1), ("a", 1, 2), ("c", 1, 3)
    )
    assert_rows(
        categories.top_categories(df, ["t"], 2), ("t", "b", 2, 1), ("t", "a", 1, 2)
    )
    assert_rows(
        categories.filter_to_top_categories(df, "t", 1), ("b", 2, 1), ("b", 2, 1)
    )
    train_df = make_single_column_df(spark, "ab", "t string")
    test_df = make_single_column_df(spark, ["b", "c", None], "t string")
    unseen_df = categories.find_unseen_categories(train_df, test_df, ["t"])
    assert_rows(unseen_df, ("t", "c", 1, 2, "test"), ("t", None, 1, 2, "test"))


def test_z_scores_and_label_encoding(spark, numbers):
    stats_df = encoding.compute_scaler_statistics(numbers, ["x"])
    assert_rows(stats_df, ("x", 4, 4, 3.535534))
    scaled_df = numbers.withColumns(encoding.z_score_columns(stats_df)).select(
        "x", "z_x"
    )
    assert_rows(scaled_df.filter("x = 10 OR x IS NULL"), (10, 1.697056), (None, 0))
    encoded_df = encoding.label_encode(
        make_single_column_df(spark, ["b", "a", None, "b"], "t string"), ["t"], ["t"]
    )
    expected = (
        ("b", 1, 0.904534),
        ("a", 0, -0.301511),
        (None, -1, -1.507557),
        ("b", 1, 0.904534),
    )
    assert_rows(encoded_df.drop("column_name"), *expected)


def test_combines_and_cleans_listings(spark, folder):
    train_df, test_df = read_listings(spark, folder)
    columns = ["sample", "sell_id", "mileage", "price"]
    valid_rows = (1, 3, 10, 100), (1, 1, 99_999, 300), (0, 4, 100_000, 0)
    assert_rows(
        cleaning.combine_listings(train_df, test_df).select(columns),
        *valid_rows,
        (1, 2, 99_999, 200),
    )
    cleaned_df = cleaning.clean_listings(train_df, test_df)
    assert not {"description", "name", "vladenie", "rul"}.intersection(
        cleaned_df.columns
    )
    ownership_df = cleaned_df.select("sell_id", "months", "has_ownership")
    assert_rows(ownership_df, (3, 24, 1), (1, 0, 0), (4, 0, 0))
    extremes_df = cleaning.extreme_rows(train_df, ["mileage"], ["price"]).select(
        "sell_id", "extreme"
    )
    assert_rows(extremes_df, (1, "max_mileage"), (2, "max_mileage"), (3, "min_price"))
    numeric_columns = cleaning.columns_of_type(
        train_df, NumericType, exclude=["sell_id", "price"]
    )
    assert numeric_columns == [
        "mileage",
        "modeldate",
        "numberofdoors",
        "productiondate",
    ]
    assert_rows(preparation.owned_listing_numbers(spark, folder), (10, None, None, 24))
    assert_rows(
        preparation.first_listings(spark, folder, 2), (1, None, 0), (2, None, 0)
    )


def test_splits_and_training_sets(spark, folder, tmp_path):
    holdout_df = splits.with_holdout(spark.range(1, 31), "id").filter(
        "split = 'holdout'"
    )
    assert [row["id"] for row in holdout_df.collect()] == [7, 15]
    training_sets = TrainingSets.build(*read_listings(spark, folder), str(tmp_path))
    brand_slots_df = training_sets.encoding.layout.filter(
        "column_name = 'brand'"
    ).select("category", "slot")
    assert_rows(brand_slots_df, (None, 1), ("A", 2), ("B", 3))
    assert_rows(
        training_sets.rows.select(
            "split", "sell_id", "price", "z_months", F.slice("hot_slots", 1, 3)
        ),
        ("train", 3, 100, math.sqrt(2), [0, 2, 4]),
        ("train", 1, 300, -math.sqrt(0.5), [0, 3, 4]),
        ("score", 4, None, -math.sqrt(0.5), [0, 1, 4]),
    )


def test_error_metrics(spark):
    df = create_small_df(
        spark, [(110, 100), (150, 200), (5, 0), (None, 9)], "p double, label double"
    )
    metrics_df = df.agg(*prices.error_aggregates(col("p"), col("label")))
    assert_rows(metrics_df, (2, 2, 0.175, 30, 36.055513))


def test_cleans_descriptions(spark):
    schema = "sample int, sell_id bigint, description string"
    stopwords_df = make_single_column_df(spark, ["очень"], "word string")
    lemma_rows = [("шины", "шинка", 2), ("шины", "шина", 1)]
    lemmas_df = create_small_df(spark, lemma_rows, to_ddl(TABLE_SCHEMAS["lemmas"]))
    texts = [
        (1, 1, "Оооочень ХОРОШИЙ класс, 2008 г.в.!!!"),
        (1, 2, "Шины: класс; диски"),
    ]
    texts = create_small_df(spark, texts, schema)
    lemmatized_df = corpus.with_lemma_text(texts, stopwords_df, lemmas_df)
    assert_rows(
        lemmatized_df.select("lemma_text"), ("хороший класс",), ("шина класс диски",)
    )
    tokenized_df = lemmatized_df.withColumn("words", text.tokenize(col("lemma_text")))
    out_of_band_df = corpus.out_of_band_words(tokenized_df, (2, 3))
    assert_rows(out_of_band_df, ("класс", 2, 1, "common"), ("диски", 1, 4, "rare"))
    cleaned_df = corpus.clean_corpus(texts, stopwords_df, lemmas_df, (2, 3))
    assert_rows(cleaned_df, (1, 1, "хороший", 1), (1, 2, "шина", 1))


def test_missing_photos_and_grid_features(spark):
    rows = [(1, 2, 4, 1, bytes([0, 10, 20, 40, 1, 2, 3, 4])), (2, 2, 2, 1, b"cut")]
    photos_df = create_small_df(spark, rows, to_ddl(TABLE_SCHEMAS["photos"]))
    missing_df = pictures.missing_photos(
        spark.range(1, 4).toDF("sell_id"), photos_df, ["sell_id"]
    )
    assert_rows(missing_df, (2, "unreadable"), (3, "absent"))
    grid_df = pictures.grid_features(photos_df.filter("sell_id = 1"), cells=2)
    means_df = grid_df.select("cell_row", "cell_col", "n_pixels", "mean_g")
    assert_rows(means_df, (0, 0, 2, 5), (0, 1, 2, 30), (1, 0, 2, 1.5), (1, 1, 2, 3.5))


def test_filter_activations_apply_relu_before_average_pooling(spark):
    grey_pixels = bytes([0, 0, 0, 0, 0, 255, 51, 0, 0, 0, 0, 0])
    photos_df = create_small_df(
        spark, [(1, 3, 4, 1, grey_pixels)], to_ddl(TABLE_SCHEMAS["photos"])
    )
    kernel_rows = [("photo", 1, "1,1,0", "spot", 2), ("photo", 1, "bias", "spot", -1)]
    weights_df = create_small_df(
        spark, kernel_rows, to_ddl(TABLE_SCHEMAS["model_weights"])
    )
    assert_rows(
        pictures.compute_filter_activations(photos_df, weights_df), (1, "spot", 0.5)
    )


@pytest.mark.parametrize("max_cells", [1000, 0], ids=["matrices", "joins"])
def test_stored_network_predictions(spark, folder, max_cells):
    connections = [
        (0, "mileage", "centre", 100),
        (0, "mileage", "spread", 200),
        (1, "mileage", "u", 1),
        (1, "brand=B", "u", 3),
        (2, "u", "v", 2),
        (3, "v", "price", 1000),
        (3, "bias", "price", 15_000),
    ]
    rows = [("price", *connection) for connection in connections]
    weights_df = create_small_df(spark, rows, to_ddl(TABLE_SCHEMAS["model_weights"]))
    network = StoredNetwork(weights_df, "price", max_cells)
    scored_df = network.transform(read_listings(spark, folder)[0])
    assert_rows(
        scored_df, (3, 15_000, 20_000), (2, 19_000, 20_000), (1, 25_000, 20_000)
    )
