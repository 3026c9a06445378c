"""I/O helpers for tables and small files on storage shared by all executors."""

import json
import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from fnmatch import fnmatch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

log = logging.getLogger(__name__)

# Unique per process, so everything under this folder belongs to the current run.
_INTERMEDIATES = f"intermediates-{uuid.uuid4().hex}"
_DONE_MARKER = "_SUCCESS"
_HEAVY_GROUP_BYTES = 8 << 20
_folder_lock = threading.Lock()
_scratch_folder = ContextVar("scratch_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique job path under the checkpoint folder."""
    folder = str(
        output_dir or f"{get_checkpoint_folder(spark)}/{job}-{uuid.uuid4().hex}"
    ).rstrip("/")
    log.info("%s writes to %s", job, folder)
    return folder


def require_distinct_folders(
    spark: SparkSession, output_dir: str, data_dir: str
) -> None:
    """Raise if the output folder is the input folder. For jobs that reuse input table names."""
    if qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError(f"The output would replace the input in {data_dir}")


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all partitions, regardless of the session config."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``folder/name.parquet``, overwriting any existing table, and read it back."""
    path = table_path(folder, name)
    overwrite_writer(df).options(**options).parquet(
        path, partitionBy=list(partition_by)
    )
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, which may be a single file or a folder of part files."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def intermediate_folder(spark: SparkSession) -> str:
    """Return the folder for temporary files that are not needed after this process exits."""
    return f"{get_checkpoint_folder(spark)}/{_INTERMEDIATES}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path in the active :func:`scratch` folder or else the intermediate folder."""
    return f"{_scratch_folder.get() or intermediate_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, large_column: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    The result survives executor loss, has no lineage, and has a known size.
    ``large_column`` names a column with megabyte-sized values. By default Parquet buffers 100 rows
    before checking the row group size, and readers hold a whole row group in memory.
    """
    spark, options = df.sparkSession, {}
    path = f"{new_intermediate_path(spark)}.parquet"
    if large_column:
        options = {
            "parquet.block.size": _HEAVY_GROUP_BYTES,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
            f"parquet.enable.dictionary#{large_column}": False,
            f"parquet.column.statistics.enabled#{large_column}": False,
        }
    # Override the session's codec with Snappy to keep the on-disk size close to the in-memory size.
    df.write.options(**options).parquet(path, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the ``with`` block."""
    folder = f"{intermediate_folder(spark)}/{uuid.uuid4().hex}"
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        delete_owned_path(spark, folder)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` without triggering a Spark job.

    A source of unknown size is treated as very large.
    """
    return sum(int(source.stats().sizeInBytes()) for source in _get_plan_leaves(df))


def count_input_rows(df: DataFrame) -> int:
    """Return the total row count of the source tables of ``df``, reading only Parquet footers."""
    spark = df.sparkSession
    plan_to_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    return sum(
        plan_to_dataset(spark._jsparkSession, source).count()
        for source in _get_plan_leaves(df)
    )


def get_session_with_min_splits(df: DataFrame, min_splits: int) -> SparkSession:
    """Return a session that reads the files of ``df`` in roughly ``min_splits`` or more splits.

    If the current session yields too few, configure a copy so concurrent jobs are unaffected.
    """
    spark = df.sparkSession
    if min_splits <= df.rdd.getNumPartitions():
        return spark
    new_session = spark.newSession()
    # A session builder can apply settings to a running session that ``conf.set`` rejects.
    sql_conf = new_session._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value:
            sql_conf.setConfString(key, value)
    new_session.conf.set(
        "spark.sql.files.maxPartitionBytes", get_input_bytes(df) // min_splits + 1
    )
    return new_session


def delete_intermediates(spark: SparkSession) -> None:
    """Delete all data materialized by this process, invalidating DataFrames that depend on it."""
    delete_owned_path(spark, intermediate_folder(spark))


def delete_owned_path(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder or file that the caller created in this process."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def fingerprint(spark: SparkSession, folder: str, names: Sequence[str]) -> int:
    """Hash the named tables' file metadata to detect added, removed or rewritten files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(folder, name) for name in names])
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).head()[0]


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, such as model weights, to any file system Spark supports."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a file written by :func:`write_bytes`."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a staged file within the same file system, overwriting any file at ``location``."""
    (fs, source), (_, target) = _get_fs_and_path(spark, draft), _get_fs_and_path(
        spark, location
    )
    if fs.isDirectory(target):
        raise ValueError(f"{location} is a folder")
    if not fs.rename(source, target):
        # HDFS only supports overwriting on rename through the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source, target, options)


def glob_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder whose file names match a glob pattern, without recursing."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return [f"{folder}/{name}" for name in names if fnmatch(name, pattern)]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return a file's size in bytes, or None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.exists(path) else None


def record_or_validate_settings(
    spark: SparkSession, folder: str, settings: dict
) -> None:
    """Save a run's settings in its folder, raising if it was started with different settings."""
    location = f"{folder}/settings.json"
    content = json.dumps(settings, sort_keys=True).encode()
    # Compare by prefix because an interrupted write can leave a truncated file.
    if file_size(spark, location) and not content.startswith(
        read_bytes(spark, location)
    ):
        raise ValueError(
            f"{folder} holds a run with other settings or input; choose a new folder"
        )
    write_bytes(spark, location, content)


def read_recorded_settings(spark: SparkSession, folder: str) -> dict:
    """Read the settings saved in a folder by :func:`record_or_validate_settings`."""
    return json.loads(read_bytes(spark, f"{folder}/settings.json"))


def mark_done(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete with a ``_SUCCESS`` file, as Spark's own writers do."""
    write_bytes(spark, f"{folder}/{_DONE_MARKER}", b"")


def is_done(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from Spark or :func:`mark_done`."""
    return file_size(spark, f"{folder}/{_DONE_MARKER}") is not None


def list_done_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    fs, path = _get_fs_and_path(spark, f"{pattern}/{_DONE_MARKER}")
    return [
        marker.getPath().getParent().getName() for marker in fs.globStatus(path) or []
    ]


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
