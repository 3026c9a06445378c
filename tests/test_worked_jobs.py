"""End-to-end job tests, using small inputs and hand-computed expected results."""

import hashlib
import math
from datetime import datetime

import pytest

from forecourt.plans import descriptions, evaluation, preparation
from tests.support import to_sorted_tuples, write_table

EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 1, 2)


def digest(sell_id):
    return hashlib.md5(f"42:{sell_id}".encode()).hexdigest()


HOLDOUT_IDS = [key for key in range(100) if int(digest(key)[:8], 16) % 100 < 13]
TRAIN_IDS = [key for key in range(100) if key not in HOLDOUT_IDS]


def listing(sell_id, **values):
    return {"sell_id": sell_id, "vladelzy": "1"} | values


@pytest.fixture(scope="module")
def backtest_dir(tmp_path_factory):
    """Backtest data where only listing 1 has a label and a current prediction from all four models."""
    listings = [
        *[listing(1, price=100_000.0, brand="A", productiondate=2015)] * 2,
        listing(2, price=200_000.0, brand="A"),
        listing(3, price=0.0, brand="B"),
    ]
    predictions = [
        (1, "trees", 999_000.0, EARLY),
        (1, "trees", 60_000.0, LATE),
        (1, "dense", 105_000.0, LATE),
        (1, "dense", 90_000.0, LATE),
        (1, "text", 115_000.0, LATE),
        (1, "text", math.nan, LATE),
        *[(1, "multimodal", 104_000.0, EARLY)] * 2,
        (2, "trees", 240_000.0, EARLY),
        (2, "dense", 200_000.0, EARLY),
        (2, "multimodal", 100_000.0, EARLY),
        (2, "text", 200_000.0, EARLY),
        (2, "text", None, LATE),
        *(
            (3, model, 50_000.0, EARLY)
            for model in ("trees", "dense", "text", "multimodal")
        ),
    ]
    columns = ("sell_id", "model_name", "price", "written_at")
    data_dir = tmp_path_factory.mktemp("backtest")
    write_table(data_dir, "train_listings", listings)
    write_table(
        data_dir, "backtest_prices", (dict(zip(columns, row)) for row in predictions)
    )
    return str(data_dir)


def test_blend_evaluation_uses_only_listings_scored_by_all_models(spark, backtest_dir):
    rows = evaluation.blend_evaluation(spark, backtest_dir).collect()
    assert [row.n_scored for row in rows] == [1] * 8
    assert {row.candidate: row.mape for row in rows} == pytest.approx(
        {
            "trees": 0.4,
            "dense": 0.05,
            "text": 0.15,
            "multimodal": 0.04,
            "blend_all": 0.04,
            "blend_nets": 0.08,
            # Half-even rounding gives per-model predictions of 60, 100, 120 and 100 thousand.
            "blend_all_rounded": 0.05,
            "blend_nets_rounded": 1 / 15,
        }
    )


def test_reports_errors_for_each_non_null_segment(spark, backtest_dir):
    assert to_sorted_tuples(evaluation.error_by_segment(spark, backtest_dir)) == [
        ("dense", "brand", "A", 2, 1, pytest.approx(0.025)),
        ("dense", "productiondate", "2015", 1, 1, pytest.approx(0.05)),
        ("multimodal", "brand", "A", 2, 1, pytest.approx(0.27)),
        ("multimodal", "productiondate", "2015", 1, 1, pytest.approx(0.04)),
        ("text", "brand", "A", 1, 1, pytest.approx(0.15)),
        ("text", "productiondate", "2015", 1, 1, pytest.approx(0.15)),
        ("trees", "brand", "A", 2, 1, pytest.approx(0.3)),
        ("trees", "productiondate", "2015", 1, 0, pytest.approx(0.4)),
    ]


@pytest.mark.parametrize(("count", "held_out"), [(100, 13), (101, 14)])
def test_exact_holdout_size_rounds_up_and_ignores_duplicates(
    spark, tmp_path, either_size, count, held_out
):
    write_table(tmp_path, "train_listings", map(listing, [*range(count), 0, 0, 7]))
    rows = (
        preparation.holdout_split_exact(spark, str(tmp_path)).orderBy("place").collect()
    )
    expected_splits = ["holdout"] * held_out + ["train"] * (count - held_out)
    assert rows == list(
        zip(sorted(range(count), key=digest), range(1, count + 1), expected_splits)
    )


def test_train_fit_encoding_does_not_leak_holdout_or_test_data(spark, tmp_path):
    train_rows = [
        listing(TRAIN_IDS[0], numberofdoors=2, brand="B"),
        listing(TRAIN_IDS[1], numberofdoors=4, brand="C"),
        listing(HOLDOUT_IDS[0], numberofdoors=5, brand="A"),
    ]
    write_table(tmp_path, "train_listings", train_rows)
    write_table(tmp_path, "test_listings", [listing(500, brand="C", color="red")])
    encoded_df = preparation.training_sets_train_fit(spark, str(tmp_path))
    # Brands B and C map to one-hot slots 1 and 2, and a null colour maps to slot 3.
    assert to_sorted_tuples(
        encoded_df.select("split", "sell_id", "z_numberofdoors", "hot_slots")
    ) == [
        ("holdout", HOLDOUT_IDS[0], 2.0, [0, *range(3, 11)]),
        ("score", 500, 0.0, [0, 2, *range(4, 11)]),
        ("train", TRAIN_IDS[0], -1.0, [0, 1, *range(3, 11)]),
        ("train", TRAIN_IDS[1], 1.0, [0, *range(2, 11)]),
    ]


def test_descriptions_are_encoded_by_frequency_rank_after_cleaning(spark, tmp_path):
    # These words occupy the top 99 frequency ranks, which cleaning removes.
    common_words = " ".join(
        [f"common{a}{b}" for a in "abcdefghi" for b in "jklmnopqrst"] * 300
    )
    train_rows = [
        listing(TRAIN_IDS[0], description=f"Wheels, {common_words} with rust"),
        listing(HOLDOUT_IDS[0], description="rust " + "wheel " * 256),
        listing(TRAIN_IDS[1], description="engine " * 3, vladelzy=None),
    ]
    test_rows = [listing(500, description="Rust; engine!"), listing(501)]
    write_table(tmp_path, "train_listings", train_rows)
    write_table(tmp_path, "test_listings", test_rows)
    write_table(tmp_path, "stopwords", [{"word": "with", "lang": "english"}])
    write_table(tmp_path, "lemmas", [{"word": "wheels", "lemma": "wheel", "choice": 1}])
    # The listing with a null owner count is dropped from the output, but its words are still
    # counted, so "engine" ranks above "rust".
    assert to_sorted_tuples(descriptions.clean_sequences(spark, str(tmp_path))) == [
        ("holdout", HOLDOUT_IDS[0], 257, [1] * 256),
        ("score", 500, 2, [0] * 254 + [3, 2]),
        ("score", 501, 0, [0] * 256),
        ("train", TRAIN_IDS[0], 2, [0] * 254 + [1, 3]),
    ]
