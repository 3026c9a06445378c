"""Spark ML persistence for stages whose state is tables and arrays rather than parameters."""

import json
from typing import Self

from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from forecourt.sources.storage import read_bytes, write_bytes

# Spark ML reads a saved stage's class name from this file.
_METADATA_PATH = "metadata/part-00000"


class Persistent(MLWritable, MLReadable):
    """Mixin that adds Spark ML ``save`` and ``load`` so a stage persists in a ``PipelineModel``.

    Stateful stages override :meth:`save_files` and :meth:`load_files`. A training run calls those
    directly and uses its own directory layout.
    """

    def save_files(self, spark: SparkSession, folder: str) -> Self:
        """Write the state and return a stage that no longer depends on its original lineage."""
        return self

    @classmethod
    def load_files(cls, spark: SparkSession, folder: str) -> Self:
        """Load a stage from the files written by :meth:`save_files`."""
        return cls()

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, stage: Persistent):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        spark, stage = self.sparkSession, self._stage
        stage.save_files(spark, path)
        metadata = {
            "class": _qualified_class_name(type(stage)),
            "uid": stage.uid,
            "sparkVersion": spark.version,
        }
        write_bytes(spark, f"{path}/{_METADATA_PATH}", json.dumps(metadata).encode())


class _Reader(MLReader):
    def __init__(self, kind: type[Persistent]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Persistent:
        metadata = json.loads(read_bytes(self.sparkSession, f"{path}/{_METADATA_PATH}"))
        if metadata["class"] != _qualified_class_name(self._kind):
            raise ValueError(
                f"{path} holds a {metadata['class']}, not a {_qualified_class_name(self._kind)}"
            )
        stage = self._kind.load_files(self.sparkSession, path)
        stage.uid = metadata["uid"]
        return stage


def _qualified_class_name(kind: type) -> str:
    return f"{kind.__module__}.{kind.__name__}"
