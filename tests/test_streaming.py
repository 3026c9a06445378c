"""Streams end with the same tables however rows arrive and wherever a run is stopped."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.sources.tables import create_small_df
from forecourt.streaming import jobs, jobs_sql
from forecourt.streaming.sinks import StreamTable
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_table

STREAMED_TABLES = {
    jobs.stream_listing_store: "train_listings",
    jobs.stream_baseline_scoring: "test_listings",
    jobs.stream_network_scoring: "test_listings",
    jobs.stream_description_sequences: "test_listings",
    jobs.stream_unseen_categories: "test_listings",
    jobs.stream_blend: "submitted_prices",
    jobs.stream_error_metrics: "backtest_prices",
}


def simulate_file_arrivals(source, folder, name, parts):
    """Copy the other tables at once, then let the named one arrive in shuffled parts."""
    shutil.copytree(source, folder, ignore=shutil.ignore_patterns(f"{name}.parquet"))
    (folder / f"{name}.parquet").mkdir()
    table = pq.read_table(f"{source}/{name}.parquet")
    order = random.Random(5).sample(range(len(table)), len(table))
    for part in range(parts):
        pq.write_table(
            table.take(order[part::parts]), folder / f"{name}.parquet/{part}.parquet"
        )
        yield


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_stop_between_writing_and_committing_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    data, output = tmp_path / "in", tmp_path / "out"
    arrivals = simulate_file_arrivals(awkward_dir, data, STREAMED_TABLES[job], parts=3)
    write = StreamTable.write

    def write_then_stop(table, rows, number):
        write(table, rows, number)
        raise RuntimeError("stopped by the test")

    next(arrivals)
    job(spark, data, output)
    next(arrivals)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTable, "write", write_then_stop)
        job(spark, data, output)
    next(arrivals)
    expected = run_sql(getattr(jobs_sql, job.__name__.upper()), awkward_dir)
    assert_same_rows(job(spark, data, output), expected)
    assert_same_rows(job(spark, data, output), expected)


def test_the_vocabulary_stays_the_same_after_a_restart(spark, awkward_dir, tmp_path):
    data, output = tmp_path / "in", tmp_path / "out"
    for _ in simulate_file_arrivals(awkward_dir, data, "test_listings", parts=2):
        sequences = jobs.stream_description_sequences(spark, data, output)
        write_table(
            data, "train_listings", [{"sell_id": 1, "description": "другие слова"}]
        )
    assert_same_rows(
        sequences, run_sql(jobs_sql.STREAM_DESCRIPTION_SEQUENCES, awkward_dir)
    )


def test_reads_start_at_the_last_snapshot_and_skip_unfinished_batches(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    assert table.read() is None
    for number in range(8):
        change = {[None, "a", "b", "c"][number % 4]: None if number == 5 else number}
        table.write(
            create_small_df(spark, change.items(), "key string, value int"), number
        )
        before, expected = expected, expected | change
        assert dict(to_sorted_tuples(table.read())) == expected
    folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders == {"batch=5", "batch=6", "batch=7"}
    (tmp_path / "changes/batch=7/_SUCCESS").unlink()
    assert dict(to_sorted_tuples(table.read())) == before


def test_a_long_stream_keeps_few_of_its_own_folders_and_all_of_earlier_runs(
    spark, tmp_path
):
    earlier, later = (
        StreamTable(spark, str(tmp_path), ["key"], snapshot_every=3) for _ in "ab"
    )
    for number in range(15):
        rows = create_small_df(spark, [(number % 4, number)], "key int, value int")
        (later if number else earlier).write(rows, number)
    kept = {int(path.name.partition("=")[2]) for path in tmp_path.glob("*/batch=*")}
    assert kept == {0, 11, 12, 13, 14}
    assert dict(to_sorted_tuples(later.read())) == {0: 12, 1: 13, 2: 14, 3: 11}
