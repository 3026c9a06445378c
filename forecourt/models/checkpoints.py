"""Atomically written checkpoints for resuming a training stage after any completed epoch."""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from forecourt.models.adam import State
from forecourt.sources import storage


class Checkpoints:
    """Stores weights, Adam moments and learning rate history in ``folder``, one file per epoch.

    Each file is written under a temporary name and renamed once complete. The previous checkpoint
    is then deleted, but only if this instance wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._own = None

    def save(self, epoch: int, history: tuple, state: State) -> None:
        """Save the state after an epoch. ``history`` must be JSON-serializable."""
        buffer = io.BytesIO()
        path = f"{self._folder}/epoch_{epoch:06d}.npz"
        np.savez(buffer, history=json.dumps(history), **state)
        storage.write_bytes(self._spark, f"{path}.partial", buffer.getvalue())
        storage.publish(self._spark, f"{path}.partial", path)
        if self._own:
            storage.delete_owned_path(self._spark, self._own)
        self._own = path

    def latest(self) -> tuple[list, State] | None:
        """Load the history and state of the latest checkpoint from any run, if there is one."""
        if not (files := storage.glob_files(self._spark, self._folder, "epoch_*.npz")):
            return None
        checkpoint = dict(
            np.load(io.BytesIO(storage.read_bytes(self._spark, max(files))))
        )
        return json.loads(checkpoint.pop("history").item()), checkpoint
