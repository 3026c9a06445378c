"""Jobs that train the price models.

Jobs train full-size models unless given a smaller ``budget``, which is logged and recorded in the
run's ``settings.json``. Holdout prices are used only for learning rate scheduling, early stopping
and model selection. When rerun with the same ``output_dir`` and input files, a job resumes from its
last checkpointed epoch or block of trees.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, struct, when

from forecourt.functions.draws import SEED, assign_fold
from forecourt.models.designs import (
    FULL_BUDGET,
    LARGE_VIEW,
    USUAL_VIEW,
    NETWORK_VARIANTS,
    Budget,
    NetworkVariant,
)
from forecourt.models.network import NetworkModel
from forecourt.models.photo_encoders import Backbone, load_backbone
from forecourt.models.run import ALL_SPLITS, FittedModel, TrainingRun, holdout_errors
from forecourt.models.stages import ImageConfig
from forecourt.operators import prices
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.joins import lookup
from forecourt.operators.prices import BLEND_COLUMNS, BLENDS, MODELS
from forecourt.operators.reshape import aggregate_to_rows
from forecourt.operators.splits import HOLDOUT, SCORE, TRAIN, with_model_split
from forecourt.operators.training_sets import EXAMPLE_KEY
from forecourt.session import run_concurrently
from forecourt.sources.price_files import read_price_files, write_price_files
from forecourt.sources.storage import materialize, save_table
from forecourt.sources.tables import (
    LISTING_COLUMNS,
    read_table,
    save_and_count,
    create_small_df,
)


def boosted_trees_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train boosted trees on tabular features, score the other listings and write price files."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.submit(run.trees())


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Return holdout MAPE, RMSE and MAE by tree count, and flag the best count."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.trees().model.curve_table(spark)


def attribute_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Return boosted tree feature importances, to decide which attributes are worth collecting."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.trees().model.importances(run.sets.encoding.layout)


def dense_network_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train a dense network on tabular features and write price files using its best weights."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.submit(run.dense())


def training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train the dense network and return the learning rate and train/holdout MAPE per epoch."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.dense().model.epochs(spark).drop("stage")


def model_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Save the dense network and its encoding as one pipeline, reload it and rescore listings."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    fitted = run.dense()
    listings = with_model_split(clean_listings(*run.listings), seed=seed)
    # Skip the first pipeline stage because the listings are already cleaned.
    _, *stages = run.exported(fitted).model.stages
    rescored = PipelineModel(stages).transform(
        listings.filter(col("split") != TRAIN).distinct()
    )
    reloaded = rescored.select(
        *EXAMPLE_KEY, col("prediction").alias("reloaded_prediction")
    )
    return fitted.predictions().drop("rounded").join(reloaded, EXAMPLE_KEY)


def text_tabular_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train a network on tabular features and descriptions in six stages and write price files."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.submit(run.text())


def staged_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train the text network at decreasing learning rates and report each stage's start and end."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.text().model.stages(spark)


def multimodal_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    backbone_file: str | None = None,
) -> DataFrame:
    """Train a network on tabular, text and image features in stages and write price files."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.submit(
        run.multimodal(backbone_file and Backbone.read(spark, backbone_file))
    )


def augmented_backbone_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    backbone_file: str | None = None,
) -> DataFrame:
    """Train the multimodal network on augmented photos embedded by a frozen pretrained backbone.

    Every listing is scored without augmentation. ``photo_vector`` is the embedding used in the
    first epoch, which for a training listing comes from an augmented photo.
    """
    backbone = load_backbone(spark, data_dir, backbone_file)
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    fitted, views = run.augmented(backbone)
    scored = run.submit(fitted, ALL_SPLITS).join(
        views.first_pass(USUAL_VIEW), EXAMPLE_KEY, "left"
    )
    photo_vector = col("photo").alias("photo_vector")
    return scored.select(
        *EXAMPLE_KEY, "price", "has_photo", photo_vector, "prediction", "rounded"
    )


def large_photo_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    backbone_file: str | None = None,
    view: ImageConfig = LARGE_VIEW,
) -> DataFrame:
    """Train the augmented multimodal network, then fine-tune on larger, lightly augmented photos.

    The light network variant is never used. ``earlier_prediction`` comes from the previous stage at
    its own image size, and price files are written for both stages. ``train_vector`` is a training
    photo's embedding in the final stage's first epoch. For other listings, ``photo_vector`` is the
    embedding of the unaugmented photo.
    """
    backbone = load_backbone(spark, data_dir, backbone_file)
    run = TrainingRun(spark, data_dir, output_dir, replace(budget, light=False), seed)
    fitted, views = run.augmented(backbone, "large_photos", view)
    folder = f"{run.folder}/{fitted.name}"
    checkpoint = NetworkModel.load_files(
        spark, f"{folder}/stage_{len(fitted.model.histories) - 1}"
    )
    previous = FittedModel(
        "before_large_photos", checkpoint, views.examples(USUAL_VIEW.size)
    )

    def submit_previous_stage() -> DataFrame:
        scored = materialize(previous.predictions(ALL_SPLITS))
        save_table(
            holdout_errors(scored), f"{run.folder}/{previous.name}", "holdout_errors"
        )
        run.write_prices(scored, previous.name)
        return scored.select(
            *EXAMPLE_KEY, col("prediction").alias("earlier_prediction")
        )

    previous_scored, final_scored, embeddings = run_concurrently(
        spark,
        submit_previous_stage,
        lambda: run.submit(run.exported(fitted), ALL_SPLITS),
        lambda: views.first_pass(view),
    )
    joined = final_scored.join(previous_scored, EXAMPLE_KEY)
    is_train = col("split") == TRAIN
    return joined.join(embeddings, EXAMPLE_KEY, "left").select(
        *EXAMPLE_KEY,
        "price",
        "has_photo",
        when(~is_train, col("photo")).alias("photo_vector"),
        when(is_train, col("photo")).alias("train_vector"),
        "earlier_prediction",
        "prediction",
    )


def network_design_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    designs: Sequence[NetworkVariant] = NETWORK_VARIANTS,
) -> DataFrame:
    """Train several variants of the text network and write price files for the best one.

    Variants are based on the standard network, never the light one. The variant with the lowest
    holdout MAPE is selected, with ties broken by name. It is saved with its encodings as a single
    pipeline, which produces the ``best_design`` prices. ``design_errors`` compares all variants.
    """
    names = [design.name for design in designs]
    if not names or len(set(names)) < len(names):
        raise ValueError("Give at least one design, and each its own name")
    run = TrainingRun(spark, data_dir, output_dir, replace(budget, light=False), seed)
    fitted = dict(zip(names, run.text_variations(designs), strict=True))

    def evaluate_design(name: str) -> tuple[DataFrame, float | None]:
        df = run.evaluate(fitted[name])
        return df, holdout_errors(df).head()["mape"]

    results = run_concurrently(
        spark, *(partial(evaluate_design, name) for name in names)
    )
    scored, errors = (dict(zip(names, values, strict=True)) for values in zip(*results))
    best_name = min(names, key=lambda name: (errors[name] or 0.0, name))
    scored[best_name] = materialize(run.exported(fitted[best_name]).predictions())
    run.write_prices(scored[best_name], "best_design")
    metric_rows = [(name, errors[name], name == best_name) for name in names]
    metrics = create_small_df(
        spark, metric_rows, "design string, val_mape double, is_best boolean"
    )
    design_dfs = (df.withColumn("design", lit(name)) for name, df in scored.items())
    predictions = reduce(DataFrame.unionByName, design_dfs).drop("rounded")
    return lookup(
        predictions,
        save_table(metrics.coalesce(1), run.folder, "design_errors"),
        ["design"],
    )


def asking_price_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    folds: int = 5,
    low: float = 0.5,
    high: float = 2.0,
) -> DataFrame:
    """Flag price outliers among labelled listings using out-of-fold boosted tree predictions.

    Listings are assigned to ``folds`` by a hash of their ID. Each fold is scored by a model that
    used only the other folds for training and early stopping. A price is "low" or "high" if its
    ``ratio`` to the prediction is beyond the corresponding threshold. Writes ``flagged_listings``,
    with all attributes, and ``fold_errors``.
    """
    if folds < 2 or not 0 <= low <= high:
        raise ValueError(
            "An audit needs two folds or more, and limits with 0 <= low <= high"
        )
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    fold = assign_fold(col("sell_id"), folds, seed)
    price = col("price")

    def score_fold(fold_id: int) -> DataFrame:
        _, model, examples = run.trees(
            f"trees_without_{fold_id}_of_{folds}", fold != fold_id
        )
        fold_examples = examples.filter((fold == fold_id) & (col("split") != SCORE))
        return model.transform(fold_examples).withColumn("fold", fold)

    fold_dfs = run_concurrently(
        spark, *(partial(score_fold, fold_id) for fold_id in range(folds))
    )
    predictions = reduce(DataFrame.union, fold_dfs)
    ratio = when(price > 0, price / col("prediction"))
    verdict = (
        when(ratio.isNull(), "no_price")
        .when(ratio > high, "high")
        .when(ratio < low, "low")
    )
    classified = predictions.withColumns(
        {"ratio": ratio, "verdict": verdict.otherwise("plausible")}
    )
    audit = materialize(
        classified.select(
            "sell_id", "split", "fold", "price", "prediction", "ratio", "verdict"
        )
    )
    outliers = materialize(
        audit.filter(col("verdict").isin("low", "high")).drop("price")
    )
    flagged = lookup(
        run.listings[0].select(*LISTING_COLUMNS), outliers, ["sell_id"]
    ).distinct()
    errors = audit.groupBy("fold").agg(
        *prices.error_aggregates(col("prediction"), when(price > 0, price))
    )
    save_and_count(
        spark, {"flagged_listings": flagged, "fold_errors": errors}, run.folder
    )
    return audit


def clean_text_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Train the text network on cleaned, lemmatized descriptions and write price files."""
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    return run.submit(run.clean_text())


def full_valuation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
    backbone_file: str | None = None,
) -> DataFrame:
    """Train all five models, write price files and blends, and compare them on one holdout set."""
    for name in ("photos", "submission_template"):
        read_table(spark, data_dir, name)
    backbone = backbone_file and Backbone.read(spark, backbone_file)
    run = TrainingRun(spark, data_dir, output_dir, budget, seed)
    predictions = run_concurrently(
        spark,
        run.baseline,
        lambda: run.submit(run.trees()),
        lambda: run.submit(run.dense()),
        lambda: run.submit(run.text()),
        lambda: run.submit(run.multimodal(backbone)),
    )
    scored = dict(zip(("baseline", *MODELS), predictions, strict=True))
    _, comparison = run_concurrently(
        spark,
        lambda: _write_blends(spark, run.folder),
        lambda: save_table(_compare_models(scored), run.folder, "comparison"),
    )
    return comparison


def _write_blends(spark: SparkSession, folder: str) -> None:
    """Write blends computed from the saved price files, so they match the published prices."""
    names = [*MODELS, *prices.rounded_prices()]
    submitted = read_price_files(
        spark, [f"{folder}/{model}" for model in MODELS], names
    )
    blends = submitted.withColumns(
        prices.blended_prices() | prices.blended_prices("_rounded")
    )
    write_price_files(blends, f"{folder}/blends", BLEND_COLUMNS)


def _compare_models(scored: dict[str, DataFrame]) -> DataFrame:
    """Compute MAPE per model and blend on the priced holdout listings scored by every model."""

    def select_holdout(name: str) -> DataFrame:
        holdout = scored[name].filter((col("split") == HOLDOUT) & (col("price") > 0))
        return holdout.select("sell_id", "price", col("prediction").alias(name))

    def mape(column: str) -> Column:
        return avg(prices.relative_error(col(column), col("price")))

    joined = reduce(
        partial(DataFrame.join, on=["sell_id", "price"]), map(select_holdout, scored)
    )
    metrics = [
        struct(
            lit(name).alias("model_name"),
            count("*").alias("n_scored"),
            mape(name).alias("mape"),
            mape(f"{name}_rounded").alias("rounded_mape"),
        )
        for name in (*scored, *BLENDS)
    ]
    candidates = prices.with_blends(joined).withColumns(
        prices.rounded_prices(["baseline"])
    )
    return aggregate_to_rows(candidates, metrics)
