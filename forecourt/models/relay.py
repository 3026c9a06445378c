"""Passes training state from one job's last task to the next job's tasks, bypassing the driver."""

import io
import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from forecourt.models.adam import State


def write_state(state: State, folder_uri: str) -> State | str:
    """Write the state to a new file in a shared folder and return the file's URI.

    ``folder_uri`` must include its scheme. Tasks cannot use Spark's file systems, so this uses
    PyArrow. If the write fails, the state itself is returned.
    """
    buffer = io.BytesIO()
    uri = f"{folder_uri}/{uuid.uuid4().hex}.npz"
    np.savez(buffer, **state)
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file:
            file.write(buffer.getbuffer())
    except (OSError, pa.ArrowException):
        return state
    return uri


def read_state(state_or_uri: State | str) -> State:
    """Load the state from a URI returned by :func:`write_state`, or return an inline state as is."""
    if not isinstance(state_or_uri, str):
        return state_or_uri
    filesystem, path = _resolve_filesystem(state_or_uri)
    with filesystem.open_input_stream(path) as file:
        return dict(np.load(io.BytesIO(file.read())))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{quote(rest, '/:@')}")
