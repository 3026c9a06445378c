"""Compare photo jobs with reference implementations on data with unreadable and duplicate rows."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.functions import pixels
from forecourt.operators.pictures import LARGE_SIZE, map_pictures, repartition_by_pixels
from forecourt.sources.photos import deduplicate_photos, read_photos
from forecourt.sources.tables import read_table
from tests import by_hand
from tests.by_hand import digest, row_to_image
from tests.support import physical_plan, read_rows, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def stored(awkward_dir):
    return by_hand.read_stored_images(awkward_dir)


def read_prepared_images(directory, table_name, key=lambda row: row["sell_id"]):
    """Read a table's images into a dict using a plain Parquet reader."""
    return {key(row): row_to_image(row) for row in read_rows(directory, table_name)}


def assert_step_frequencies_match_probabilities(rows, policy):
    names = [step.name for step in policy]
    assert all(
        row["applied"] == [name for name in names if name in row["applied"]]
        for row in rows
    )
    for step in policy:
        frequency = np.mean([step.name in row["applied"] for row in rows])
        standard_error = math.sqrt(
            step.probability * (1 - step.probability) / len(rows)
        )
        assert abs(frequency - step.probability) < 4 * standard_error, step.name


def test_partition_count_scales_with_output_pixels(spark, awkward_dir):
    photos_df = read_photos(spark, awkward_dir)
    small_df, large_df = (
        repartition_by_pixels(photos_df, count, LARGE_SIZE)
        for count in (100, 10_000_000)
    )
    assert small_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert large_df.rdd.getNumPartitions() > 3000


def test_map_pictures_consumes_all_batches_before_yielding(spark, monkeypatch):
    def generate_batches():
        for value in range(3):
            dimensions = {"height": [1, 1], "width": [1, 1], "channels": [1, 1]}
            yield pa.record_batch(dimensions | {"pixels": [None, bytes([value])]})

    empty_df = spark.range(0).drop("id")
    batches = generate_batches()
    monkeypatch.setattr(
        type(empty_df), "mapInArrow", lambda df, func, schema: func(batches)
    )
    results = map_pictures(
        empty_df, lambda images, rows: {"blue": images[:, 0, 0, 0]}, {"blue": "int"}
    )
    first = next(results)
    assert next(batches, None) is None
    assert pa.concat_batches([first, *results])["blue"].to_pylist() == [
        None,
        None,
        None,
        0,
        1,
        2,
    ]


def test_deduplication_does_not_shuffle_pixels(spark, awkward_dir):
    deduplicated_df = deduplicate_photos(read_table(spark, awkward_dir, "photos"))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        run_sql("SELECT DISTINCT * FROM photos", awkward_dir)
    )
    assert "hashpartitioning" not in physical_plan(deduplicated_df)


def test_large_store_deduplication_shuffles_only_duplicate_keys(
    spark, small_dir, as_if_large
):
    deduplicated_df = deduplicate_photos(read_table(spark, small_dir, "photos"))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        run_sql("SELECT DISTINCT * FROM photos", small_dir)
    )
    assert (
        "hashpartitioning"
        not in physical_plan(deduplicated_df).rpartition("\n   +- ")[2]
    )
    shuffled_df = deduplicated_df.withColumn("task", spark_partition_id()).filter(
        "task < 8"
    )
    duplicate_ids = run_sql(
        "SELECT sell_id FROM photos GROUP BY 1 HAVING count(*) > 1", small_dir
    )
    assert (
        set(to_sorted_tuples(shuffled_df.select("sell_id")))
        <= set(to_sorted_tuples(duplicate_ids))
        != set()
    )
