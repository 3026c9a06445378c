"""Score listings in any Spark session using the artifacts of a completed training run."""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.models.network import NetworkModel
from forecourt.models.photo_encoders import PhotoInput
from forecourt.models.pipelines import (
    DescriptionTokenizer,
    ListingParser,
    NumberAssembler,
)
from forecourt.models.trees import BoostedTreesModel
from forecourt.operators import examples
from forecourt.operators.encoding import FeatureEncoding
from forecourt.operators.prices import MODELS
from forecourt.operators.text_vectors import TextVectorModel
from forecourt.operators.training_sets import with_numbers
from forecourt.sources.storage import (
    read_recorded_settings,
    is_done,
    load_table,
    materialize,
)


class SavedRun:
    """Read-only access to the encodings and models in a run's folder. Nothing is refitted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    @property
    def seed(self) -> int:
        """The seed used for the run's holdout split."""
        return read_recorded_settings(self.spark, self.folder)["seed"]

    def model_folder(self, name: str) -> str:
        """Return the path where the named model is saved."""
        return f"{self.folder}/{name}/model"

    def finished_models(self) -> list[str]:
        """List which of the four learned models are saved. Raise ``ValueError`` if none are."""
        if not (
            names := [
                name for name in MODELS if is_done(self.spark, self.model_folder(name))
            ]
        ):
            raise ValueError(f"{self.folder} holds no finished model")
        return names

    def model(self, name: str) -> Model:
        """Load the named model."""
        model_cls = BoostedTreesModel if name.startswith("trees") else NetworkModel
        return model_cls.load_files(self.spark, self.model_folder(name))

    def pipeline(self, name: str) -> PipelineModel:
        """Combine the named model and its encodings into a self-contained Spark ML pipeline.

        The pipeline adds ``prediction`` to raw listings. Models that use photos also read the
        columns of the ``photos`` table, which may be null.
        """
        if name == "clean_text":
            raise ValueError(
                "Cleaning descriptions takes the whole corpus, not one row at a time"
            )
        model = self.model(name)
        input_cols = model.network.inputs if isinstance(model, NetworkModel) else []
        stages = [ListingParser(), self._encoding(), NumberAssembler()]
        if "photo" in input_cols:
            stages.insert(0, PhotoInput.load_files(self.spark, f"{self.folder}/{name}"))
        if "vector" in input_cols:
            stages += [DescriptionTokenizer(), self._text_vectors()]
        return PipelineModel([*stages, model])

    def predictions(self, name: str) -> DataFrame:
        """Load the predictions that the named model produced during the run."""
        return load_table(self.spark, f"{self.folder}/{name}", "predictions")

    def text_examples(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Build and materialize text examples from raw listings using the run's saved encodings."""
        listings_df = examples.split_listings(train_df, test_df, self.seed)
        text_df = examples.build_text_examples(listings_df, self._encoding())
        vector_model = self._text_vectors()
        return materialize(
            examples.with_text_vectors(text_df, vector_model).drop("description")
        )

    def with_prices(
        self,
        listings_df: DataFrame,
        model_names: Sequence[str],
        photos_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add one prediction column per model to listings that already have derived features.

        The text model also needs ``description``. The multimodal model additionally needs
        ``photos_df``, whose non-image columns form the join key, and adds ``has_photo``.
        """
        df = with_numbers(self._encoding().transform(listings_df))
        if {"text", "multimodal"}.intersection(model_names):
            df = examples.with_text_vectors(df, self._text_vectors())
        if "multimodal" in model_names:
            photo_input = PhotoInput.load_files(self.spark, f"{self.folder}/multimodal")
            df = photo_input.attach(
                df, materialize(photo_input.encoder.transform(photos_df))
            )
        for name in model_names:
            df = self.model(name).transform(df).withColumnRenamed("prediction", name)
        return df

    def _encoding(self) -> FeatureEncoding:
        return FeatureEncoding.load_files(self.spark, self.folder)

    def _text_vectors(self) -> TextVectorModel:
        return TextVectorModel.load_files(self.spark, self.folder)
