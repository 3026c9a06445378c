"""Tests for job side outputs, output locations and input validation."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.operators.cleaning import replace_maximum, union_with_sample_tag
from forecourt.operators.corpus import tokenize_texts
from forecourt.operators.prices import BLEND_COLUMNS
from forecourt.operators.training_sets import TrainingSets
from forecourt.operators.vocabulary import SequenceEncoding
from forecourt.plans import (
    descriptions,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    pricing,
    pricing_sql,
    training,
)
from forecourt.sources.price_files import read_price_files, write_price_files
from forecourt.sources.storage import load_table, materialize, get_checkpoint_folder
from forecourt.sources.tables import SchemaError, read_listings, create_small_df
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_table


def test_report_rerun_overwrites_previous_output(
    spark, tiny_dir, awkward_dir, tmp_path
):
    exploration.exploration_report(spark, tiny_dir, tmp_path)
    sections = dict(
        exploration.exploration_report(spark, awkward_dir, tmp_path).collect()
    )
    assert len(sections) == 11
    for section in sections:
        expected = run_sql(getattr(exploration_sql, section.upper()), awkward_dir)
        assert_same_rows(load_table(spark, tmp_path, section), expected)


def test_valid_and_quarantined_listings_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(preparation.InvalidListingsError, match="no_photo"):
        preparation.listing_validation(spark, awkward_dir, tmp_path, strict=True)
    checked_df = load_table(spark, tmp_path, "checked_listings")
    listings_df = union_with_sample_tag(*read_listings(spark, awkward_dir))
    assert_same_rows(checked_df.drop("problems", "verdict"), listings_df)
    verdicts_df = checked_df.selectExpr("verdict", "size(problems) > 0").distinct()
    assert to_sorted_tuples(verdicts_df) == [("quarantined", True), ("sound", False)]


def test_price_files_use_decimal_notation_and_round_trip(spark, tmp_path):
    values = [None, -0.1, 1 / 3, 12_345_678.912345678, 4e7, -98_765_432.1]
    prices_df = create_small_df(
        spark, enumerate(values), "sell_id bigint, model double"
    )
    write_price_files(
        prices_df.withColumnRenamed("model", "stale"), tmp_path, ["stale"]
    )
    write_price_files(prices_df.coalesce(1), tmp_path, ["model"])
    (csv_path,) = tmp_path.glob("prices/*/*.csv")
    lines = csv_path.read_text().splitlines()
    assert lines[0] == "sell_id,price" and {"0,", "4,40000000.0"} < set(lines)
    assert to_sorted_tuples(read_price_files(spark, [tmp_path], ["model"])) == list(
        enumerate(values)
    )


def test_blends_are_written_with_missing_prices_report(spark, awkward_dir, tmp_path):
    blends_df = pricing.blend_submissions(spark, awkward_dir, tmp_path)
    assert_same_rows(read_price_files(spark, [tmp_path], BLEND_COLUMNS), blends_df)
    query = f"SELECT sell_id, model_name FROM ({pricing_sql.EXPORT_SUBMISSIONS}) WHERE price IS NULL"
    assert_same_rows(
        load_table(spark, tmp_path, "missing_prices"), run_sql(query, awkward_dir)
    )


def test_training_sets_are_saved_with_their_encoding(spark, awkward_dir, tmp_path):
    result_df = preparation.training_sets(spark, awkward_dir, tmp_path)
    saved = TrainingSets.load(spark, tmp_path)
    assert_same_rows(saved.rows.select(result_df.columns), result_df)
    for table, query in (
        (saved.encoding.layout, preparation_sql.ONE_HOT_LAYOUT),
        (saved.encoding.statistics, preparation_sql.SCALER_STATISTICS),
    ):
        assert_same_rows(table, run_sql(query, awkward_dir))


def test_saved_vocabulary_encodes_new_text_within_size_limit(spark, tmp_path):
    write_table(tmp_path, "test_listings", [{"sell_id": 9, "description": "b a, b"}])
    write_table(tmp_path, "train_listings", [{"sell_id": 1, "description": "c a d"}])
    encoded_df = descriptions.description_sequences(
        spark, tmp_path, tmp_path, cap=4, length=2
    )
    assert to_sorted_tuples(encoded_df) == [(0, 9, 3, [2, 1]), (1, 1, 2, [3, 2])]
    unseen_df = tokenize_texts(
        create_small_df(spark, [("D C x B",)], "description string")
    )
    assert SequenceEncoding.load(spark, tmp_path, 4).transform(unseen_df).head()[
        "ids"
    ] == [0, 0, 3, 1]


def test_replace_maximum_keeps_values_within_threshold(spark):
    df = create_small_df(spark, [(10,), (500,), (500,)], "mileage int")
    assert to_sorted_tuples(replace_maximum(df, "mileage", 99)) == [(10,), (99,), (99,)]
    assert to_sorted_tuples(
        replace_maximum(df, "mileage", 99, above=500)
    ) == to_sorted_tuples(df)


@pytest.mark.parametrize(
    "job", [exploration.exploration_report, training.full_valuation_run]
)
def test_schema_mismatches_are_reported_before_writing_output(spark, tmp_path, job):
    for name in ("test_listings", "photos", "submission_template"):
        write_table(tmp_path, name, [])
    pq.write_table(pa.table({"sell_id": ["1"]}), tmp_path / "train_listings.parquet")
    with pytest.raises(
        SchemaError, match="sell_id should be bigint but is string.* is missing"
    ):
        job(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
