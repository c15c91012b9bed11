"""Run model studies on the stored model table, to avoid rereading the reviews for each study."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import PRODUCT_COL
from launchlens.jobs import training
from launchlens.jobs.curate import INDEX_TABLE
from launchlens.jobs.datasets import MODEL_TABLE
from launchlens.models import clustering, experiments, learning_curves
from launchlens.operators.curation import INDEX_COLUMNS, kept_launches
from launchlens.operators.launch_features import MODEL_COLUMNS
from launchlens.runtime import checkpoint
from launchlens.sources.tables import read_table, write_table

STUDIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "baseline_scores": training.baseline_scores,
    "backtest_scores": training.backtest_scores,
    "linear_contributions": training.linear_contributions,
    "boosted_scores": training.boosted_scores,
    "boosted_importance": training.boosted_importance,
    "stacked_scores": training.stacked_scores,
    "stacked_contributions": training.stacked_contributions,
    "stacked_dependence": training.stacked_dependence,
    "ablation_grid": experiments.ablation_grid,
    "trust_ablation": experiments.trust_ablation,
    "seed_robustness": experiments.seed_robustness,
    "learning_curves": learning_curves.learning_curves,
    "clusters": clustering.cluster_products,
}


def run_study(spark: SparkSession, out_dir: str, study_name: str) -> DataFrame:
    """Run one of ``STUDIES`` on the model table in ``out_dir`` and write the result there as ``study_name``."""
    model_df = read_table(spark, out_dir, MODEL_TABLE, MODEL_COLUMNS)
    launches = kept_launches(read_table(spark, out_dir, INDEX_TABLE, INDEX_COLUMNS))
    return write_table(
        STUDIES[study_name](checkpoint(model_df.join(launches, PRODUCT_COL))),
        out_dir,
        study_name,
    )
