"""Tests for model selection across text network variants."""

import json
from dataclasses import replace

import pytest

from forecourt.models import stages
from forecourt.models.designs import QUICK_BUDGET, NetworkVariant
from forecourt.plans import training
from forecourt.plans.preparation_sql import TRAINING_SETS
from forecourt.plans.pricing_sql import BASELINE_HOLDOUT_MAPE
from tests.support import read_rows, run_sql

DESIGNS = [
    NetworkVariant("plain"),
    NetworkVariant("deep", joint_layers=3, normalized=False),
]


def test_search_reuses_shards_and_writes_submission_for_best_design(
    spark, small_dir, tmp_path, monkeypatch
):
    shard_calls, shards_cls = [], stages.Shards
    monkeypatch.setattr(
        stages, "Shards", lambda *args: shard_calls.append(args) or shards_cls(*args)
    )
    budget = replace(QUICK_BUDGET, epochs=8, refit_epochs=1)
    results = training.network_design_search(
        spark, small_dir, tmp_path, budget, designs=DESIGNS
    )
    results = results.toPandas()
    non_train_query = (
        f"SELECT DISTINCT split, sell_id FROM ({TRAINING_SETS}) WHERE split <> 'train'"
    )
    predictions = results.pivot(
        index=["split", "sell_id"], columns="design", values="prediction"
    )
    assert len(shard_calls) == 1 and predictions.shape == (
        len(run_sql(non_train_query, small_dir)),
        2,
    )
    assert (predictions > 0).all(axis=None) and (
        predictions["plain"] != predictions["deep"]
    ).mean() > 0.9

    holdout = results[(results["split"] == "holdout") & (results["price"] > 0)]
    mape_by_design = (
        abs(holdout["prediction"] / holdout["price"] - 1)
        .groupby(holdout["design"])
        .mean()
    )
    assert results["val_mape"].tolist() == pytest.approx(
        mape_by_design[results["design"]].tolist()
    )
    assert results["is_best"].equals(results["design"] == mape_by_design.idxmin())
    assert (
        mape_by_design.min()
        < run_sql(BASELINE_HOLDOUT_MAPE, small_dir)["mape"][0].as_py()
    )

    part_files = tmp_path.glob("best_design/prices/name=best_design/*.csv")
    csv_rows = [
        line.split(",")
        for path in part_files
        for line in path.read_text().splitlines()[1:]
    ]
    assert len(csv_rows) == len(read_rows(small_dir, "submission_template"))
    submitted_prices = {
        int(sell_id): float(price) for sell_id, price in csv_rows if price
    }
    assert submitted_prices == predictions[mape_by_design.idxmin()]["score"].to_dict()
    assert [path.parent.name for path in tmp_path.glob("designs/*/pipeline")] == [
        mape_by_design.idxmin()
    ]
    network = json.loads((tmp_path / "designs/deep/stage_1/settings.json").read_text())[
        "network"
    ]
    assert (network["dropout"]["joint_3"], network["normalized"]) == (0.5, [])
    assert len(read_rows(tmp_path / "designs/deep", "history")) == 13


@pytest.mark.parametrize("designs", [[], DESIGNS * 2])
def test_search_rejects_empty_design_list_or_duplicate_names(spark, tiny_dir, designs):
    with pytest.raises(ValueError, match="its own name"):
        training.network_design_search(spark, tiny_dir, designs=designs)
