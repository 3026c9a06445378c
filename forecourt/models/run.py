"""Orchestrate a training run: load its inputs, fit its models and write its outputs.

The output folder holds the training sets, the encodings, and one subfolder per model. Artifacts
that an earlier run completed with the same input files and settings are loaded, not recomputed.
"""

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from forecourt.functions.draws import SEED
from forecourt.functions.numbers import round_price
from forecourt.models import designs
from forecourt.models.baseline import MedianBaseline, MedianBaselineModel
from forecourt.models.designs import FULL_BUDGET, USUAL_VIEW, Budget, NetworkVariant
from forecourt.models.network import OUTPUT_FLOOR_KEY, NetworkModel
from forecourt.models.photo_encoders import Backbone, ColourGridEncoder, PhotoInput
from forecourt.models.photo_views import PhotoFeatureExtractor
from forecourt.models.saved import SavedRun
from forecourt.models.shards import StageInputs
from forecourt.models.stages import (
    ModelSpec,
    NetworkRegressor,
    ShardCache,
    TrainedNetwork,
    ImageConfig,
)
from forecourt.models.trees import BoostedTrees
from forecourt.operators import examples, prices
from forecourt.operators.cleaning import combine_listings, filter_known_owners
from forecourt.operators.corpus import clean_corpus
from forecourt.operators.partitions import spread
from forecourt.operators.pictures import read_partitioned_pictures
from forecourt.operators.splits import (
    HOLDOUT,
    SCORE,
    TRAIN,
    with_holdout,
    with_model_split,
)
from forecourt.operators.text_vectors import TextVectorizer, TextVectorModel
from forecourt.operators.training_sets import EXAMPLE_KEY, TrainingSets
from forecourt.session import computed_once, run_concurrently
from forecourt.sources import storage
from forecourt.sources.photo_store import PhotoStore
from forecourt.sources.price_files import write_price_files
from forecourt.sources.storage import is_done, mark_done, materialize, save_table
from forecourt.sources.tables import read_table

log = logging.getLogger(__name__)

UNSEEN = (HOLDOUT, SCORE)
ALL_SPLITS = (TRAIN, HOLDOUT, SCORE)


class FittedModel(NamedTuple):
    """A fitted model, its name within the run, and the examples in the model's input format."""

    name: str
    model: Model
    examples: DataFrame

    def predictions(self, splits: Sequence[str] = UNSEEN) -> DataFrame:
        """Return the ``prediction`` and ``rounded`` price of each listing in the given splits."""
        scored_df = self.model.transform(
            self.examples.filter(col("split").isin(*splits))
        )
        extra_cols = [
            name for name in ("has_photo", "clean_text") if name in scored_df.columns
        ]
        rounded = round_price(col("prediction")).alias("rounded")
        return scored_df.select(
            *EXAMPLE_KEY, "price", *extra_cols, "prediction", rounded
        )


class TrainingRun:
    """Builds each model's examples on demand and fits the model on them.

    With ``labelled_only``, no test listings are required: the run only fits models for later use.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        budget: Budget = FULL_BUDGET,
        seed: int = SEED,
        labelled_only: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.budget = budget
        self.seed = seed
        table_names = (
            ["train_listings"] if labelled_only else ["train_listings", "test_listings"]
        )
        train_df, *test_dfs = (
            read_table(spark, data_dir, name) for name in table_names
        )
        self.listings = train_df, (
            test_dfs[0] if test_dfs else train_df.drop("price").limit(0)
        )
        self.folder = storage.resolve_output_folder(spark, output_dir, "training_run")
        self.saved = SavedRun(spark, self.folder)
        self._claim(self.folder, table_names, budget=asdict(budget), seed=seed)
        if budget != FULL_BUDGET:
            log.warning("This run fits reduced models: %s", budget)

    @computed_once
    def sets(self) -> TrainingSets:
        """The encoded listings shared by all learned models."""
        if TrainingSets.exist(self.spark, self.folder):
            return TrainingSets.load(self.spark, self.folder)
        return TrainingSets.build(*self.listings, self.folder, self.seed)

    @computed_once
    def attribute_examples(self) -> DataFrame:
        """Each listing's encoded attributes."""
        return materialize(self.sets.examples())

    @computed_once
    def text_examples(self) -> DataFrame:
        """Encoded attributes plus the description ``vector``. The fitted vectorizer is saved."""
        listings_df = examples.split_listings(*self.listings, self.seed)
        examples_df = self._with_vectors(listings_df, "description", self.folder)
        return materialize(examples_df.drop("description"))

    @computed_once
    def photos(self) -> PhotoStore:
        """The photo store, bucketed for joins with the examples."""
        return PhotoStore.find(self.spark, self.data_dir)

    def baseline(self) -> DataFrame:
        """Fit the median baseline on raw listings, or load it, and score the holdout set."""
        listings_df = with_holdout(self.listings[0], seed=self.seed)
        folder = self.saved.model_folder("baseline")
        if not is_done(self.spark, folder):
            MedianBaseline().fit(listings_df.filter(col("split") == TRAIN)).save(folder)
            mark_done(self.spark, folder)
        model = MedianBaselineModel.load(self.spark, folder)
        scored_df = model.transform(listings_df.filter(col("split") == HOLDOUT))
        return scored_df.select(*EXAMPLE_KEY, "price", "prediction").distinct()

    def trees(
        self, name: str = "trees", condition: Column | None = None
    ) -> FittedModel:
        """Fit or load boosted trees on the attributes. ``condition`` filters the rows to fit on."""
        folder = self.saved.model_folder(name)
        examples_df = self.attribute_examples
        if is_done(self.spark, folder):
            return FittedModel(name, self.saved.model(name), examples_df)
        work_dir = f"{self.folder}/{name}"
        booster = BoostedTrees(
            self._slots, self.budget.trees, self.seed, work_dir, self._first_slots
        )
        model = booster.fit(
            examples_df if condition is None else examples_df.filter(condition)
        )
        model.save_files(self.spark, folder)
        mark_done(self.spark, folder)
        return FittedModel(name, model, examples_df)

    def dense(self) -> FittedModel:
        """Fit a dense network on the attributes."""
        spec = designs.build_dense_spec(self._slots, self.budget)
        return self._fit("dense", spec, self.attribute_examples)

    def text(self) -> FittedModel:
        """Fit a network on attributes and descriptions."""
        return self._fit(
            "text",
            designs.build_text_spec(self._slots, self.budget),
            self.text_examples,
        )

    def text_variations(self, variants: Sequence[NetworkVariant]) -> list[FittedModel]:
        """Fit variants of the text network concurrently on a shared set of shards."""
        df = self.text_examples
        base_spec = designs.build_text_spec(self._slots, self.budget)

        def fit_variant(variant: NetworkVariant) -> FittedModel:
            name = f"designs/{variant.name}"
            regressor = NetworkRegressor(
                variant.of(base_spec), f"{self.folder}/{name}", self.seed
            )
            model = regressor.fit_shards(self.spark, shard_cache)
            return FittedModel(
                name, save_network(self.spark, model, regressor.folder), df
            )

        with closing(
            ShardCache(lambda _: StageInputs(df), base_spec, self.seed)
        ) as shard_cache:
            return run_concurrently(
                self.spark, *(partial(fit_variant, variant) for variant in variants)
            )

    def clean_text(self) -> FittedModel:
        """Fit the text network on cleaned and lemmatized descriptions."""
        folder = f"{self.folder}/clean_text"
        table_names = ["stopwords", "lemmas"]
        lookup_dfs = [
            read_table(self.spark, self.data_dir, name) for name in table_names
        ]
        self._claim(folder, table_names)
        cleaned_df = clean_corpus(
            spread(examples.split_listings(*self.listings, self.seed)), *lookup_dfs
        )
        examples_df = materialize(self._with_vectors(cleaned_df, "clean_text", folder))
        return self._fit(
            "clean_text", designs.build_text_spec(self._slots, self.budget), examples_df
        )

    def multimodal(self, backbone: Backbone | None = None) -> FittedModel:
        """Fit a network on attributes, descriptions and photos, including listings with no photo.

        Photos are encoded with the pretrained ``backbone`` if given, otherwise as a colour grid.
        """
        encoder = backbone or ColourGridEncoder()
        folder = f"{self.folder}/multimodal"

        def encode_photos() -> tuple[PhotoInput, DataFrame]:
            self._claim(folder, ["photos"], backbone_sha256=encoder.digest)
            photos_df = read_partitioned_pictures(
                self.spark, self.data_dir, encoder.size
            )
            return PhotoInput.fit(encoder, photos_df)

        text_df, (photo_input, vectors_df) = run_concurrently(
            self.spark, lambda: self.text_examples, encode_photos
        )
        examples_df = photo_input.save_files(self.spark, folder).attach(
            text_df, vectors_df
        )
        spec = designs.build_multimodal_spec(self._slots, encoder.width, self.budget)
        return self._fit("multimodal", spec, examples_df)

    def augmented(
        self,
        backbone: Backbone,
        name: str = "augmented",
        final_config: ImageConfig = USUAL_VIEW,
    ) -> tuple[FittedModel, PhotoFeatureExtractor]:
        """Fit the multimodal network, augmenting photos each epoch before the backbone runs.

        The last stage uses ``final_config``. Returns the model and its photo feature extractor.
        """
        folder = f"{self.folder}/{name}"
        self._claim(folder, ["photos"], backbone_sha256=backbone.digest)
        text_df, store = run_concurrently(
            self.spark, lambda: self.text_examples, lambda: self.photos
        )
        extractor = PhotoFeatureExtractor(text_df, store, backbone, self.seed)
        extractor.unaltered(final_config.size)[0].save_files(self.spark, folder)
        spec = designs.build_multimodal_spec(
            self._slots, backbone.width, self.budget, USUAL_VIEW, final_config
        )
        return (
            self._fit(
                name,
                spec,
                extractor.examples(final_config.size),
                inputs=extractor.inputs,
            ),
            extractor,
        )

    def exported(self, fitted: FittedModel) -> FittedModel:
        """Export a model and its encodings to ``pipeline`` in the model's folder, and reload it.

        The returned examples are the raw listings, joined to their photos if the model needs them.
        """
        pipeline_path = f"{self.folder}/{fitted.name}/pipeline"
        if not is_done(self.spark, pipeline_path):
            self.saved.pipeline(fitted.name).write().overwrite().save(pipeline_path)
            mark_done(self.spark, pipeline_path)
        listings_df = filter_known_owners(combine_listings(*self.listings))
        examples_df = spread(
            with_model_split(listings_df, seed=self.seed).dropDuplicates(EXAMPLE_KEY)
        )
        if "has_photo" in fitted.examples.columns:
            examples_df = self.photos.left_join(materialize(examples_df))
        return FittedModel(fitted.name, PipelineModel.load(pipeline_path), examples_df)

    def evaluate(
        self, fitted: FittedModel, splits: Sequence[str] = UNSEEN
    ) -> DataFrame:
        """Write a model's predictions and holdout errors, and return the predictions.

        Scoring uses the model reloaded from storage, since that is the artifact that ships. The
        errors table also has ``n_at_floor``, the number of predictions at a network's price floor.
        """
        folder = f"{self.folder}/{fitted.name}"
        saved_model = self.saved.model(fitted.name)
        if not isinstance(fitted.model, PipelineModel):
            fitted = fitted._replace(model=saved_model)
        scored_df = save_table(fitted.predictions(splits), folder, "predictions")
        floor = (
            saved_model.weights[OUTPUT_FLOOR_KEY].item()
            if isinstance(saved_model, NetworkModel)
            else 0.0
        )
        n_at_floor = scored_df.select(count_if(col("prediction") < floor + 1)).scalar()
        errors_df = holdout_errors(scored_df).withColumn("n_at_floor", n_at_floor)
        log.info(
            "%s: %s",
            fitted.name,
            save_table(errors_df, folder, "holdout_errors").head(),
        )
        return scored_df

    def submit(self, fitted: FittedModel, splits: Sequence[str] = UNSEEN) -> DataFrame:
        """:meth:`evaluate` a model, and write its raw and rounded price files."""
        scored_df = self.evaluate(fitted, splits)
        self.write_prices(scored_df, fitted.name)
        return scored_df

    def write_prices(self, scored_df: DataFrame, name: str) -> None:
        """Write materialized predictions as raw and rounded price files in subfolder ``name``."""
        template_df = read_table(self.spark, self.data_dir, "submission_template")
        file_names = {"prediction": name, "rounded": f"{name}_rounded"}
        submission_df = prices.join_to_template(
            template_df, scored_df.filter(col("split") == SCORE)
        )
        renamed_df = submission_df.select("sell_id", *file_names).withColumnsRenamed(
            file_names
        )
        write_price_files(renamed_df, f"{self.folder}/{name}", [*file_names.values()])

    @computed_once
    def _slots(self) -> int:
        return self.sets.encoding.layout.count()

    @computed_once
    def _first_slots(self) -> list[int]:
        min_slots = (
            self.sets.encoding.layout.groupBy("column_name").min("slot").collect()
        )
        return sorted(slot for _, slot in min_slots)

    def _claim(self, folder: str, tables: Sequence[str], **settings) -> None:
        fingerprint = storage.fingerprint(self.spark, self.data_dir, tables)
        storage.record_or_validate_settings(
            self.spark, folder, settings | {"tables": tables, "files": fingerprint}
        )

    def _with_vectors(
        self, listings_df: DataFrame, text_col: str, folder: str
    ) -> DataFrame:
        """Build examples with text vectors, reusing or saving the vectorizer in ``folder``."""
        text_df = examples.build_text_examples(
            listings_df, self.sets.encoding, text_col
        )
        if TextVectorModel.exists(self.spark, folder):
            vector_model = TextVectorModel.load_files(self.spark, folder)
        else:
            train_df = text_df.filter(col("split") == TRAIN)
            vector_model = (
                TextVectorizer(text=text_col)
                .fit(train_df)
                .save_files(self.spark, folder)
            )
        return examples.with_text_vectors(text_df, vector_model, text_col)

    def _fit(self, name: str, spec: ModelSpec, df: DataFrame, **options) -> FittedModel:
        regressor = NetworkRegressor(
            spec, f"{self.folder}/{name}", self.seed, **options
        )
        return FittedModel(
            name, save_network(self.spark, regressor.fit(df), regressor.folder), df
        )


def save_network(
    spark: SparkSession, model: TrainedNetwork, folder: str
) -> TrainedNetwork:
    """Save a network's best weights to ``model`` and its per-epoch metrics to ``history``."""
    model.save_files(spark, f"{folder}/model")
    mark_done(spark, f"{folder}/model")
    save_table(model.epochs(spark).coalesce(1), folder, "history")
    return model


def holdout_errors(
    scored_df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute error metrics for ``prediction_col`` over the holdout rows with a positive price."""
    holdout_df = scored_df.filter((col("split") == HOLDOUT) & (col("price") > 0))
    return holdout_df.agg(*prices.error_aggregates(col(prediction_col), col("price")))
