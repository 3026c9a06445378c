"""Ingestion jobs for zip archives, the CSV files they contain, and JPEG files.

Invalid input is quarantined with a reason instead of failing the job. Each job overwrites its own
tables, so rerunning after an interruption creates no duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, lit, md5, struct, when

from forecourt.operators.cleaning import union_with_sample_tag
from forecourt.operators.joins import lookup
from forecourt.session import run_concurrently
from forecourt.sources import archives, jpeg, listing_csv
from forecourt.sources.csv_chunks import CHUNK_BYTES
from forecourt.sources.large_zip import BYTES_PER_TASK, LargeZip
from forecourt.sources.photo_store import PhotoStore
from forecourt.sources.photos import is_readable, read_photos
from forecourt.sources.storage import (
    materialize,
    resolve_output_folder,
    require_distinct_folders,
    save_table,
)
from forecourt.sources.tables import (
    LISTING_COLUMNS,
    TABLE_SCHEMAS,
    read_listings,
    read_table,
    save_and_count,
)

# Maps each input table to its source CSV file.
DELIVERED_TABLES = {
    "train_listings": listing_csv.TRAIN_FILE,
    "test_listings": listing_csv.TEST_FILE,
    "submission_template": listing_csv.TEMPLATE_FILE,
}


def archive_unpack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part_bytes: int = archives.PART_BYTES,
) -> DataFrame:
    """Extract the archives, flattening member paths, and return a manifest of the extracted files.

    The ``members`` table holds every member's bytes, in numbered parts, under ``verdict=unpacked``,
    and each unreadable archive with its ``problem`` under ``verdict=quarantined``.
    """
    folder = resolve_output_folder(spark, output_dir, "archive_unpack")
    unpacked = archives.unpack(read_table(spark, data_dir, "archives"), part_bytes)
    status = when(col("problem").isNull(), "unpacked").otherwise("quarantined")
    members = save_table(
        unpacked.withColumn("verdict", status), folder, "members", ["verdict"]
    )
    return members.select("archive_id", "path", "size_bytes", "content_md5").dropna()


def listing_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Load the archived CSV files into typed tables, and return the listings.

    Writes ``delivered_listings``, ``delivered_template`` and ``quarantined_records``.
    """
    folder = resolve_output_folder(spark, output_dir, "listing_csv_ingest")
    archives_df = read_table(spark, data_dir, "archives")
    records = materialize(listing_csv.archived_records(archives_df, chunk_bytes))
    template = listing_csv.good_records(records, listing_csv.TEMPLATE_FILE)
    listings, *_ = run_concurrently(
        spark,
        lambda: save_table(
            listing_csv.good_listings(records), folder, "delivered_listings"
        ),
        lambda: save_table(template, folder, "delivered_template"),
        lambda: save_table(
            records.dropna(subset="problem"), folder, "quarantined_records"
        ),
    )
    return listings


def photo_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the JPEG files and report each one's size and mean colour.

    Writes ``decoded_photos``, with each listing's latest photo, and ``quarantined_files``.
    """
    folder = resolve_output_folder(spark, output_dir, "photo_ingest")
    files = read_table(spark, data_dir, "photo_files")
    inspected = materialize(jpeg.inspect_files(files))
    decoded = jpeg.decode_photo_files(files, jpeg.get_latest_photo_files(inspected))
    run_concurrently(
        spark,
        lambda: save_table(decoded, folder, "decoded_photos"),
        lambda: save_table(
            jpeg.get_invalid_files(inspected), folder, "quarantined_files"
        ),
    )
    return inspected.drop("written_at", "too_large")


def photo_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the JPEG files into a copy of ``photos`` and return each listing's merge action.

    A listing's latest readable file replaces its stored photo, so the merge is idempotent. The new
    table is bucketed by listing so that downstream joins do not need to shuffle it.
    """
    folder = resolve_output_folder(spark, output_dir, "photo_store_merge")
    require_distinct_folders(spark, folder, data_dir)
    files = read_table(spark, data_dir, "photo_files")
    updates = materialize(
        jpeg.get_latest_photo_files(materialize(jpeg.inspect_files(files)))
    )
    unchanged = lookup(
        read_photos(spark, data_dir),
        updates.select("sell_id"),
        ["sell_id"],
        "left_anti",
    )
    photos = read_table(spark, data_dir, "photos")
    merged = unchanged.unionByName(jpeg.decode_photo_files(files, updates))
    PhotoStore.write(merged, photos.count() + updates.count(), folder)
    existing = photos.filter(is_readable())
    return jpeg.get_merge_actions(
        existing.select("sell_id", "height", "width").distinct(), updates
    )


def archive_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ``archives`` table into the downstream jobs' input tables and return row counts.

    Writes ``train_listings``, ``test_listings``, ``submission_template`` and ``photos``, plus
    ``quarantined_records`` and ``quarantined_files``. Listings are deduplicated by ``sell_id``,
    keeping the record with the highest ``archive_id``.
    """
    folder = resolve_output_folder(spark, output_dir, "archive_import")
    require_distinct_folders(spark, folder, data_dir)
    return _import_archives(read_table(spark, data_dir, "archives"), folder)


def zip_folder_import(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load a folder's zip files into the input tables, keeping each listing's latest version."""
    return _import_archives(archives.read_archive_folder(spark, data_dir), output_dir)


def large_zip_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Load a full dataset in parallel from the single large zip file at ``data_dir``.

    Writes valid records to ``train_listings``, ``test_listings`` and ``submission_template``, all
    other members to ``photo_files``, and errors to ``quarantined_records`` and
    ``quarantined_files``. Returns each listing with an ``in_template`` flag and the ``photo_md5``
    of its ``img/<sell_id>.jpg`` file.
    """
    folder = resolve_output_folder(spark, output_dir, "large_zip_import")
    archive = LargeZip(spark, data_dir, bytes_per_task)

    def load_records() -> None:
        records = materialize(listing_csv.zipped_records(archive, chunk_bytes))
        tables = {
            name: listing_csv.good_records(records, file).drop("archive_id")
            for name, file in DELIVERED_TABLES.items()
        }
        tables["quarantined_records"] = records.dropna(subset="problem")
        save_and_count(spark, tables, folder)

    def load_files() -> DataFrame:
        members = archive.members.filter(~listing_csv.is_listing_file(col("path")))
        files = save_table(archive.files(members), folder, "photo_files")
        save_table(
            files.select("file_path", "problem").dropna(), folder, "quarantined_files"
        )
        return materialize(files.select("file_path", md5("content").alias("photo_md5")))

    _, checksums = run_concurrently(spark, load_records, load_files)
    template_ids = (
        read_table(spark, folder, "submission_template").select("sell_id").distinct()
    )
    template = materialize(template_ids.withColumn("in_template", lit(True)))
    listings = union_with_sample_tag(*read_listings(spark, folder))
    with_paths = listings.withColumn(
        "file_path", format_string("img/%d.jpg", "sell_id")
    )
    enriched = lookup(
        lookup(with_paths, template, ["sell_id"], "left"),
        checksums,
        ["file_path"],
        "left",
    )
    columns = ["sample", *LISTING_COLUMNS, "in_template", "photo_md5"]
    return enriched.fillna({"in_template": False}).select(*columns)


def unpacked_folder_import(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load a folder with the three CSV files and ``img/<sell_id>.jpg`` into the input tables."""
    tables = {
        name: listing_csv.read_csv(spark, f"{data_dir}/{file}", file)
        for name, file in DELIVERED_TABLES.items()
    }
    files = jpeg.read_photo_folder(spark, f"{data_dir}/img")
    return save_and_count(spark, tables | _build_photo_tables(files), output_dir)


def _import_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    def extract_listing_tables() -> dict[str, DataFrame]:
        records = materialize(listing_csv.archived_records(archives_df))
        tables = {"quarantined_records": records.dropna(subset="problem")}
        for name, file in DELIVERED_TABLES.items():
            latest = F.max(struct("archive_id", *TABLE_SCHEMAS[name])).alias("latest")
            deduplicated = (
                listing_csv.good_records(records, file).groupBy("sell_id").agg(latest)
            )
            tables[name] = deduplicated.select("latest.*").drop("archive_id")
        return tables

    def extract_photo_tables() -> dict[str, DataFrame]:
        files = archives.photo_files(archives_df).select(
            concat_ws("/", "archive_id", "file_path").alias("file_path"),
            col("archive_id").alias("written_at"),
            "content",
        )
        return _build_photo_tables(materialize(files))

    spark = archives_df.sparkSession
    listings, photos = run_concurrently(
        spark, extract_listing_tables, extract_photo_tables
    )
    return save_and_count(spark, listings | photos, folder)


def _build_photo_tables(files: DataFrame) -> dict[str, DataFrame]:
    inspected = materialize(jpeg.inspect_files(files))
    photos = jpeg.decode_photo_files(files, jpeg.get_latest_photo_files(inspected))
    return {"photos": photos, "quarantined_files": jpeg.get_invalid_files(inspected)}
