"""Tests for model training: holdout accuracy, saved artifacts and resuming interrupted runs."""

import csv
import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, lit, when

from forecourt.models import designs
from forecourt.models.designs import QUICK_BUDGET
from forecourt.models.run import TrainingRun
from forecourt.models.stages import NetworkRegressor
from forecourt.models.trees import BoostedTrees, BoostedTreesModel, TreeSettings
from forecourt.operators.prices import BLENDS, MODELS
from forecourt.operators.text_vectors import TextVectorizer
from forecourt.plans import descriptions, pricing, training, trials
from forecourt.plans.descriptions_sql import CLEAN_CORPUS
from forecourt.plans.preparation_sql import TRAINING_SETS
from forecourt.plans.pricing_sql import BASELINE_HOLDOUT_MAPE
from forecourt.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    run_sql,
    to_sorted_tuples,
    write_table,
)

TEST_BUDGET = replace(
    QUICK_BUDGET,
    narrower=16,
    epochs=2,
    refit_epochs=1,
    trees=TreeSettings(depth=2, max_trees=2),
)


@pytest.fixture(scope="module")
def run_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def errors(spark, medium_dir, run_folder):
    """Fit all models once and return MAPE by model. Jobs given `run_folder` reuse these models."""
    rows = trials.full_valuation_run(spark, medium_dir, output_dir=run_folder).collect()
    return {row["model_name"]: row["mape"] for row in rows}


@pytest.fixture
def nothing_is_fitted(errors, monkeypatch):
    monkeypatch.setattr(NetworkRegressor, "_fit_stage", None)
    monkeypatch.setattr(BoostedTrees, "_fit", None)


def holdout_mape(scored_df):
    holdout_df = scored_df.where("split = 'holdout' AND price > 0")
    return holdout_df.agg(avg(F.abs(col("prediction") / col("price") - 1))).head()[0]


def read_price_file(run_dir, name):
    prices = {}
    for part_file in run_dir.glob(f"*/prices/name={name}/*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["sell_id", "price"]
        prices |= {
            int(sell_id): float(price) if price else None for sell_id, price in rows
        }
    return prices


def test_each_additional_input_lowers_holdout_error(errors):
    assert (
        errors["multimodal"]
        < errors["text"]
        < errors["dense"]
        < 0.5 * errors["baseline"]
    )
    assert (
        errors["text"] < 0.9 * errors["dense"]
        and errors["trees"] < 0.5 * errors["baseline"]
    )
    for blend, members in BLENDS.items():
        assert errors[blend] <= np.mean([errors[member] for member in members])


def test_dense_network_outperforms_trees(errors):
    assert errors["dense"] < errors["trees"]


def test_all_models_predict_plausible_prices(medium_dir, run_folder, errors):
    asking_prices = [
        row["price"] for row in read_rows(medium_dir, "train_listings") if row["price"]
    ]
    for model in MODELS:
        predictions = [
            row["prediction"] for row in read_rows(run_folder / model, "predictions")
        ]
        assert min(predictions) > min(asking_prices) / 2 > 0
        assert read_rows(run_folder / model, "holdout_errors")[0]["n_at_floor"] == 0


def test_submission_package_matches_run_output(spark, medium_dir, run_folder, errors):
    submission_df = pricing.submission_package(spark, medium_dir, run_dir=run_folder)
    blend_df = submission_df.where("file_name = 'blend_all_rounded.csv'").select(
        "sell_id", "price"
    )
    assert dict(blend_df.collect()) == read_price_file(run_folder, "blend_all_rounded")


def test_price_files_cover_template_and_blends_average_members(
    medium_dir, run_folder, errors
):
    template_ids = {
        row["sell_id"] for row in read_rows(medium_dir, "submission_template")
    }
    for suffix, column in (("", "prediction"), ("_rounded", "rounded")):
        prices_by_model = {
            model: read_price_file(run_folder, model + suffix) for model in MODELS
        }
        for model, prices in prices_by_model.items():
            rows = read_rows(run_folder / model, "predictions")
            predictions = {
                row["sell_id"]: row[column] for row in rows if row["split"] == "score"
            }
            assert prices == {
                sell_id: predictions.get(sell_id) for sell_id in template_ids
            }
        for blend, members in BLENDS.items():
            member_prices = {
                sell_id: [prices_by_model[model][sell_id] for model in members]
                for sell_id in template_ids
            }
            means = {
                key: None if None in values else np.mean(values)
                for key, values in member_prices.items()
            }
            assert read_price_file(run_folder, blend + suffix) == pytest.approx(means)


@pytest.mark.usefixtures("nothing_is_fitted")
class TestFromSavedModels:
    def test_full_run_resumes_without_refitting(
        self, spark, medium_dir, run_folder, errors
    ):
        rows = training.full_valuation_run(
            spark, medium_dir, run_folder, QUICK_BUDGET
        ).collect()
        assert {row["model_name"]: row["mape"] for row in rows} == pytest.approx(errors)

    def test_rejects_mismatched_settings(self, spark, medium_dir, run_folder):
        with pytest.raises(ValueError, match="other settings"):
            training.dense_network_submission(
                spark, medium_dir, run_folder, QUICK_BUDGET, seed=1
            )

    def test_each_stage_starts_from_best_weights_of_previous_stage(
        self, spark, medium_dir, run_folder
    ):
        stages = training.staged_refit(
            spark, medium_dir, run_folder, QUICK_BUDGET
        ).collect()
        assert tuple(row["start_rate"] for row in stages) == designs.TEXT_RATES
        for previous, current in pairwise(stages):
            assert current["start_val_mape"] == pytest.approx(
                previous["best_val_mape"], rel=1e-9
            )

    def test_saved_model_uses_best_epoch(self, spark, medium_dir, run_folder):
        epochs = training.training_history(
            spark, medium_dir, run_folder, QUICK_BUDGET
        ).collect()
        (best,) = (row for row in epochs if row["is_best"])
        assert [row["epoch"] for row in epochs] == list(
            range(1, QUICK_BUDGET.epochs + 1)
        )
        assert best["val_mape"] == min(row["val_mape"] for row in epochs)
        run = TrainingRun(spark, medium_dir, run_folder, QUICK_BUDGET)
        scored_df = run.sets.rows.join(
            run.dense().predictions(), ["split", "sell_id", "price"]
        )
        assert holdout_mape(scored_df) == pytest.approx(best["val_mape"], rel=1e-5)

    def test_boosting_curve_metrics_match_spark_predictions(
        self, spark, medium_dir, run_folder
    ):
        curve = training.boosting_curve(
            spark, medium_dir, run_folder, QUICK_BUDGET
        ).collect()
        (best,) = (row for row in curve if row["is_best"])
        assert [row["n_trees"] for row in curve] == list(range(1, len(curve) + 1))
        assert 10 < len(curve) == best["n_trees"] + QUICK_BUDGET.trees.patience
        assert best["mape"] == min(row["mape"] for row in curve) < curve[0]["mape"]
        _, model, examples_df = TrainingRun(
            spark, medium_dir, run_folder, QUICK_BUDGET
        ).trees()
        holdout_df = examples_df.where("split = 'holdout' AND price > 0")
        scored_df = model.transform(holdout_df)
        assert "Python" not in physical_plan(scored_df)
        scored_pdf = scored_df.toPandas()
        scored_pdf = scored_pdf.loc[scored_pdf.index.repeat(scored_pdf["copies"])]
        abs_errors = abs(scored_pdf["prediction"] - scored_pdf["price"])
        expected = (
            (abs_errors / scored_pdf["price"]).mean(),
            (abs_errors**2).mean() ** 0.5,
            abs_errors.mean(),
        )
        assert best[1:4] == pytest.approx(expected)

    def test_reloaded_model_reproduces_predictions(
        self, spark, medium_dir, run_folder, errors
    ):
        scored_df = training.model_store_round_trip(
            spark, medium_dir, run_folder, QUICK_BUDGET
        )
        assert scored_df.where(
            "NOT abs(reloaded_prediction / prediction - 1) <= 1e-7"
        ).isEmpty()
        assert holdout_mape(scored_df) == pytest.approx(errors["dense"])

    def test_age_has_higher_feature_importance_than_color(
        self, spark, medium_dir, run_folder
    ):
        importances = dict(
            training.attribute_importance(
                spark, medium_dir, run_folder, QUICK_BUDGET
            ).collect()
        )
        assert len(importances) == 21 and sum(importances.values()) == pytest.approx(1)
        assert (
            importances["productiondate"] + importances["log_productiondate"]
            > 5 * importances["color"]
        )


def test_interrupted_run_resumes_from_failed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    original_fit_stage = NetworkRegressor._fit_stage
    attempted_stages = []

    def fail_once_in_stage_3(regressor, session, shards, stage_number, passes):
        attempted_stages.append(stage_number)
        if attempted_stages == [1, 2, 3]:
            raise RuntimeError("stopped by the test")
        return original_fit_stage(regressor, session, shards, stage_number, passes)

    expected = training.staged_refit(spark, tiny_dir, budget=TEST_BUDGET)
    monkeypatch.setattr(NetworkRegressor, "_fit_stage", fail_once_in_stage_3)
    with pytest.raises(RuntimeError, match="stopped"):
        training.staged_refit(spark, tiny_dir, tmp_path, TEST_BUDGET)
    assert_same_rows(
        training.staged_refit(spark, tiny_dir, tmp_path, TEST_BUDGET), expected
    )
    assert attempted_stages == [1, 2, 3, 3, 4, 5, 6]


def test_boosting_stops_early_and_saves_best_iteration(spark, tiny_dir, tmp_path):
    settings = TreeSettings(
        depth=2, rate=0.6, max_trees=1000, patience=2, block_trees=3
    )
    budget = replace(QUICK_BUDGET, trees=settings)
    curve = training.boosting_curve(spark, tiny_dir, tmp_path, budget).collect()
    assert [row["is_best"] for row in curve][-3:] == [True, False, False]
    saved_model = BoostedTreesModel.load_files(spark, f"{tmp_path}/trees/model")
    assert len(saved_model.ensemble.trees) == len(curve) - 2


def test_trees_split_on_rare_slot(spark):
    is_rare = col("id") < 6
    examples_df = spark.range(20_000).select(
        lit("train").alias("split"),
        when(is_rare, 9e6).otherwise(1e6).alias("price"),
        lit(1).alias("copies"),
        array_repeat(lit(0.0), 11).alias("numbers"),
        array(when(is_rare, 2).otherwise(0)).alias("hot_slots"),
    )
    model = BoostedTrees(slots=3, settings=TreeSettings(depth=1, max_trees=1)).fit(
        examples_df
    )
    assert (
        model.transform(examples_df)
        .where("abs(prediction / price - 1) > 1e-6")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "job",
    [
        training.boosted_trees_submission,
        training.multimodal_submission,
        training.clean_text_submission,
    ],
)
def test_edge_case_listings_get_finite_predictions(spark, awkward_dir, job):
    scored_df = job(spark, awkward_dir, budget=TEST_BUDGET)
    non_train_sql = f"SELECT DISTINCT split, sell_id, price FROM ({TRAINING_SETS}) WHERE split <> 'train'"
    assert_same_rows(
        scored_df.select("split", "sell_id", "price"),
        run_sql(non_train_sql, awkward_dir),
    )
    for row in scored_df.collect():
        assert math.isfinite(row["prediction"]) and row["rounded"] == round(
            row["prediction"], -4
        )


def test_holdout_prices_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    split_rows = run_sql(TRAINING_SETS, tiny_dir).to_pylist()
    holdout_ids = {row["sell_id"] for row in split_rows if row["split"] == "holdout"}
    listings = read_rows(tiny_dir, "train_listings")
    for row in listings:
        if row["sell_id"] in holdout_ids and row["price"]:
            row["price"] = 1.0
    write_table(tmp_path, "train_listings", listings)
    write_table(tmp_path, "test_listings", read_rows(tiny_dir, "test_listings"))
    original_history, modified_history = (
        TrainingRun(spark, data_dir, budget=replace(TEST_BUDGET, epochs=1))
        .text()
        .model.epochs(spark)
        for data_dir in (tiny_dir, tmp_path)
    )
    assert_same_rows(
        original_history.select("stage", "mape"),
        modified_history.select("stage", "mape"),
    )
    assert to_sorted_tuples(original_history.select("val_mape")) != to_sorted_tuples(
        modified_history.select("val_mape")
    )


def test_clean_text_submission_uses_cleaned_descriptions(spark, small_dir):
    scored_df = trials.clean_text_submission(spark, small_dir)
    assert (
        holdout_mape(scored_df)
        < 0.6 * run_sql(BASELINE_HOLDOUT_MAPE, small_dir)["mape"][0].as_py()
    )
    corpus_sql = f"SELECT sample = 0, sell_id, clean_text FROM ({CLEAN_CORPUS})"
    input_texts_df = scored_df.select(col("split") == "score", "sell_id", "clean_text")
    assert set(to_sorted_tuples(input_texts_df)) <= set(
        to_sorted_tuples(run_sql(corpus_sql, small_dir))
    )


def test_description_vectors_reduce_holdout_error(spark, medium_dir):
    vectors_pdf = (
        descriptions.description_vectors(spark, medium_dir)
        .where("sample = 1")
        .toPandas()
    )
    listings_pdf = run_sql(
        f"FROM ({TRAINING_SETS}) WHERE price > 0", medium_dir
    ).to_pandas()
    listings_pdf = listings_pdf.merge(vectors_pdf, on="sell_id", validate="many_to_one")
    is_train = listings_pdf["split"] == "train"
    target = np.log(listings_pdf["price"])
    numeric_features = listings_pdf.filter(like="z_").assign(constant=1.0).to_numpy()

    def compute_holdout_mse(features):
        coefficients, *_ = np.linalg.lstsq(features[is_train], target[is_train])
        return ((features @ coefficients - target)[~is_train] ** 2).mean()

    combined_features = np.hstack([numeric_features, np.stack(listings_pdf["vector"])])
    assert compute_holdout_mse(combined_features) < 0.97 * compute_holdout_mse(
        numeric_features
    )


def test_vectors_ignore_case_and_punctuation(spark, tmp_path):
    texts = ["Не битая, не крашеная", "не БИТАЯ не-крашеная!", "другое", " ?! ", None]
    listings = [
        {"sell_id": sell_id, "description": text} for sell_id, text in enumerate(texts)
    ]
    write_table(tmp_path, "train_listings", listings * 2)
    write_table(tmp_path, "test_listings", [])
    rows = (
        descriptions.description_vectors(spark, tmp_path).orderBy("sell_id").collect()
    )
    first, second, other, *empty_text_vectors = (row["vector"] for row in rows)
    assert [row["n_words"] for row in rows] == [4, 4, 1, 0, 0]
    assert first == second != other and empty_text_vectors == [[0.0] * 256] * 2


def test_vectorizer_keeps_all_predictive_words_and_ignores_unknown_words(spark):
    rows = [
        ([f"w{n % 200}"], [math.sin(n)], 1e6 * (1 + n % 2 / 2)) for n in range(8000)
    ]
    listings_df = create_small_df(
        spark, rows, "words array<string>, numbers array<double>, price double"
    )
    model = TextVectorizer().fit(listings_df)
    assert model.telling_words.count() == 200
    texts = [(["w1", "w199"],), (["w1", "unheard", "w199"],), (["unheard"],)]
    vectors_df = model.transform(create_small_df(spark, texts, "words array<string>"))
    known, mixed, unknown = vectors_df.collect()
    assert known["vector"] == mixed["vector"] != unknown["vector"] == [0.0] * 256


def test_topics_match_leading_singular_vectors_despite_repeated_terms(spark):
    rng = np.random.default_rng(0)
    term_probs = np.repeat(
        [[0.5] * 20 + [0.02] * 20, [0.02] * 20 + [0.3] * 20], 150, axis=0
    )
    doc_terms = rng.random(term_probs.shape) < term_probs
    rows = [
        ([f"w{n:02d}" for n in np.flatnonzero(mask)] * 50, [0.0], None)
        for mask in doc_terms
    ]
    texts_df = create_small_df(
        spark, rows, "words array<string>, numbers array<double>, price double"
    )
    model = TextVectorizer(size=4, terms=64, shared_terms=8).fit(
        texts_df.repartition(20)
    )
    actual = np.array(
        [row["vector"][2:] for row in model.transform(texts_df).collect()]
    )

    tfidf = doc_terms * np.log(301 / (doc_terms.sum(axis=0) + 0.5))
    _, _, singular_vectors = np.linalg.svd(
        tfidf / np.sqrt(doc_terms.sum(axis=1, keepdims=True))
    )
    expected = (
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True) @ singular_vectors[:2].T
    )
    assert abs(actual) == pytest.approx(abs(expected), abs=0.005)
    assert (
        TextVectorizer(4, 64, 8).fit(texts_df.coalesce(1)).topics == model.topics
    ).all()


def test_detects_word_with_injected_price_effect(spark, tmp_path):
    listings = [
        {
            "sell_id": sell_id,
            "vladelzy": "1",
            "description": f"машина слово{sell_id % 7} {'ржавая' * (sell_id % 20 == 0)}",
            "price": (8e5 if sell_id % 20 == 0 else 1e6) * (1 + math.sin(sell_id) / 5),
        }
        for sell_id in range(2000)
    ]
    write_table(tmp_path, "train_listings", listings)
    write_table(tmp_path, "test_listings", [])
    (actual,) = descriptions.price_telling_words(spark, tmp_path).collect()
    assert (actual["word"], actual["price_effect"]) == (
        "ржавая",
        pytest.approx(-0.19, abs=0.02),
    )
