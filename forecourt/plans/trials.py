"""Trial versions of the training jobs, for testing new data in minutes instead of hours.

Each runs the job of the same name with :data:`forecourt.models.designs.QUICK_BUDGET`. It reads the
same tabular, text and image data, but trains narrower layers for fewer epochs, and fewer, shallower
trees at a higher learning rate. Jobs that augment all photos in every epoch run even fewer epochs.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.designs import QUICK_BUDGET, Budget
from forecourt.plans import reuse, training

FEW_EPOCHS_BUDGET = replace(QUICK_BUDGET, epochs=4, refit_epochs=1)


def _make_trial_job(
    job: Callable[..., DataFrame], budget: Budget = QUICK_BUDGET
) -> Callable[..., DataFrame]:
    @wraps(job)
    def run_trial(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        return job(spark, data_dir, budget=budget, **options)

    return run_trial


boosted_trees_submission = _make_trial_job(training.boosted_trees_submission)
boosting_curve = _make_trial_job(training.boosting_curve)
attribute_importance = _make_trial_job(training.attribute_importance)
dense_network_submission = _make_trial_job(training.dense_network_submission)
training_history = _make_trial_job(training.training_history)
model_store_round_trip = _make_trial_job(training.model_store_round_trip)
text_tabular_submission = _make_trial_job(training.text_tabular_submission)
clean_text_submission = _make_trial_job(training.clean_text_submission)
staged_refit = _make_trial_job(training.staged_refit)
multimodal_submission = _make_trial_job(training.multimodal_submission)
augmented_backbone_submission = _make_trial_job(
    training.augmented_backbone_submission, FEW_EPOCHS_BUDGET
)
large_photo_stage = _make_trial_job(training.large_photo_stage, FEW_EPOCHS_BUDGET)
network_design_search = _make_trial_job(training.network_design_search)
asking_price_audit = _make_trial_job(training.asking_price_audit)
full_valuation_run = _make_trial_job(training.full_valuation_run)
saved_run_scoring = _make_trial_job(reuse.saved_run_scoring)
delivery_pricing = _make_trial_job(reuse.delivery_pricing)
continued_training = _make_trial_job(reuse.continued_training)
