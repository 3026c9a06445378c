"""Tests for splitting a large file across tasks. All inputs and corruption are synthetic."""

import csv
import hashlib
import io
import random
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.plans import pricing
from forecourt.sources import photo_store, price_files, storage
from forecourt.sources.photo_store import PhotoStore
from forecourt.sources.tables import read_table, create_small_df
from tests.support import write_table

MULTILINE_TEXT = ' Первая строка,\r\n"вторая" \\ 3\n4,"\r '
RECORDS = [
    {"sell_id": n, "description": MULTILINE_TEXT * (n % 4), "price": n / 7}
    for n in range(600)
]


def test_single_price_files_round_trip_sorted_with_line_numbers(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    prices = [
        (n * 37 % 301 - 9, None if n % 5 == 0 else (-n) ** 5 / 7) for n in range(301)
    ]
    prices_df = create_small_df(
        spark, prices, "sell_id bigint, dense double"
    ).repartition(5)
    price_files.write_single_files(prices_df, tmp_path, ["dense"], lines_per_block=16)
    header, *lines, trailing = (
        (tmp_path / "dense.csv").read_bytes().decode().split("\n")
    )
    written = [
        (int(sell_id), float(price) if price else None)
        for sell_id, price in csv.reader(lines)
    ]
    assert (header, written, trailing) == ("sell_id,price", sorted(prices), "")
    expected = [
        ("dense.csv", line_number, *row)
        for line_number, row in enumerate(written, start=2)
    ]
    assert (
        sorted(price_files.read_single_files(spark, tmp_path, ["dense"]).collect())
        == expected
    )


def test_price_files_are_written_atomically_and_overwritten_on_rerun(
    spark, tiny_dir, empty_dir, tmp_path, monkeypatch
):
    def read_outputs():
        return {file.name: file.read_text() for file in tmp_path.glob("[!.]*")}

    def fail_on_second_file(session, temp_path, target_path, publish=storage.publish):
        if not target_path.endswith("/trees.csv"):
            raise RuntimeError("stopped by the test")
        publish(session, temp_path, target_path)

    pricing.submission_package(spark, tiny_dir, tmp_path)
    before = read_outputs()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "publish", fail_on_second_file)
        pricing.submission_package(spark, empty_dir, tmp_path)
    assert (
        len(before) == 12
        and read_outputs() == before | {"trees.csv": "sell_id,price\n"} != before
    )
    assert pricing.submission_package(spark, empty_dir, tmp_path).isEmpty()
    assert read_outputs() == dict.fromkeys(before, "sell_id,price\n")


def test_highly_compressed_images_are_partitioned_by_decoded_size(
    spark, tmp_path, monkeypatch
):
    image = {"height": 100, "width": 100, "channels": 1, "pixels": bytes(10_000)}
    write_table(tmp_path, "photos", [{"sell_id": n} | image for n in range(400)])
    path = tmp_path / "photos.parquet"
    conf_key = "spark.sql.files.maxPartitionBytes"
    pq.write_table(pq.read_table(path), path, row_group_size=10, write_statistics=False)
    original_write = PhotoStore.write
    original_value = spark.conf.get(conf_key)
    partition_sizes = []

    def spy_write(images_df, *args):
        counts_df = images_df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(count for _, count in counts_df.collect())
        return original_write(images_df, *args)

    monkeypatch.setattr(PhotoStore, "write", spy_write)
    monkeypatch.setattr(photo_store, "_PIXEL_BYTES_PER_SPLIT", 200_000)
    store = PhotoStore.copy_of(spark, tmp_path, tmp_path / "store")
    assert (
        sum(partition_sizes) == store.pictures.count() == 400
        and max(partition_sizes) <= 60
    )
    assert store.spark is spark and spark.conf.get(conf_key) == original_value


def get_exchange_and_sort_columns(df):
    """Return the names of all columns that the physical plan shuffles, broadcasts or sorts."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() in ("Exchange", "BroadcastExchange", "Sort"):
            columns.update(node.schema().fieldNames())
    return columns
