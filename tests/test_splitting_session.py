"""Tests that a session cloned to read smaller input splits inherits its parent's configuration."""

from forecourt.session import build_session
from forecourt.sources.storage import (
    materialize,
    get_checkpoint_folder,
    get_session_with_min_splits,
)


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    df = materialize(spark.range(1000, numPartitions=1))
    original_dir = get_checkpoint_folder(spark)
    try:
        build_session(settings={"spark.checkpoint.dir": str(tmp_path)})
        cloned_session = get_session_with_min_splits(df, 50)
        assert cloned_session is not spark and get_checkpoint_folder(
            cloned_session
        ) == str(tmp_path)
    finally:
        build_session(settings={"spark.checkpoint.dir": original_dir})
