"""Input table schemas and readers that validate against them."""

from collections.abc import Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently
from forecourt.sources.storage import load_table, save_table, table_path

_BATCH_BYTES_PER_CORE = 512 << 20

LISTING_COLUMNS = {
    "sell_id": "bigint",
    "bodytype": "string",
    "brand": "string",
    "color": "string",
    "description": "string",
    "enginedisplacement": "string",
    "enginepower": "string",
    "fueltype": "string",
    "mileage": "bigint",
    "modeldate": "int",
    "model_info": "string",
    "name": "string",
    "numberofdoors": "int",
    "price": "double",
    "productiondate": "int",
    "vehicleconfiguration": "string",
    "vehicletransmission": "string",
    "vladelzy": "string",  # number of owners
    "vladenie": "string",  # ownership duration
    "pts": "string",  # title document
    "privod": "string",  # drivetrain
    "rul": "string",  # steering side
}

_PRICE_LINE_COLUMNS = {
    "sell_id": "bigint",
    "model_name": "string",
    "price": "double",
    "written_at": "timestamp",
}

TABLE_SCHEMAS = {
    "train_listings": LISTING_COLUMNS,
    "test_listings": {
        name: dtype for name, dtype in LISTING_COLUMNS.items() if name != "price"
    },
    "submission_template": {"sell_id": "bigint", "price": "double"},
    "photos": {
        "sell_id": "bigint",
        "height": "int",
        "width": "int",
        "channels": "int",
        "pixels": "binary",
    },
    "photo_files": {
        "file_path": "string",
        "written_at": "timestamp",
        "content": "binary",
    },
    "archives": {"archive_id": "bigint", "file_name": "string", "content": "binary"},
    "submitted_prices": _PRICE_LINE_COLUMNS,
    "backtest_prices": _PRICE_LINE_COLUMNS,
    "stopwords": {"word": "string", "lang": "string"},
    "lemmas": {"word": "string", "lemma": "string", "choice": "int"},
    "model_weights": {
        "model_name": "string",
        "layer": "int",
        "from_unit": "string",
        "to_unit": "string",
        "weight": "double",
    },
    "image_networks": {"model_name": "string", "content": "binary"},
}


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def validate_schema(
    df: DataFrame, expected_types: Mapping[str, str], label: str
) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against :data:`TABLE_SCHEMAS`. Extra columns are allowed."""
    return validate_schema(load_table(spark, data_dir, name), TABLE_SCHEMAS[name], name)


def read_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled training listings and the unlabelled test listings."""
    train = read_table(spark, data_dir, "train_listings")
    return train, read_table(spark, data_dir, "test_listings")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, using its schema from :data:`TABLE_SCHEMAS`.

    A backlog is split into size-limited micro-batches, so a restart reprocesses at most one.
    """
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # A literal path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def save_and_count(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write tables concurrently and return each ``table_name`` with the ``n_rows`` read back."""

    def save(name: str) -> tuple[str, int]:
        return name, save_table(tables[name], folder, name).count()

    counts = run_concurrently(spark, *(partial(save, name) for name in tables))
    return create_small_df(spark, counts, "table_name string, n_rows bigint")


def create_small_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid a job on Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
