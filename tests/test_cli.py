"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import forecourt
from forecourt import cli
from forecourt.models.designs import FULL_BUDGET, QUICK_BUDGET, Budget
from forecourt.models.trees import TreeSettings


def test_budget_defaults_to_full_and_accepts_preset_or_file(tmp_path):
    def parse_budget(*options):
        return (
            cli.build_parser().parse_args(["full_valuation_run", "in", *options]).budget
        )

    budget_path = tmp_path / "budget.json"
    budget_path.write_text('{"epochs": 40, "trees": {"max_trees": 300}}')
    assert (parse_budget(), parse_budget("--budget", "quick")) == (
        FULL_BUDGET,
        QUICK_BUDGET,
    )
    assert parse_budget("--budget", str(budget_path)) == Budget(
        epochs=40, trees=TreeSettings(max_trees=300)
    )
    with pytest.raises(SystemExit):
        parse_budget("--budget", "slow")


def test_every_job_appears_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )
