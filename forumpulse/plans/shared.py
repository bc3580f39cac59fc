"""Setup helpers shared by the plan modules."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from forumpulse.model.classifier import TextClassifier
from forumpulse.model.training import fit
from forumpulse.operators.gazetteer import Gazetteer
from forumpulse.scratch import create_scratch_folder
from forumpulse.session import JSON_SETTINGS, set_defaults
from forumpulse.sources.tables import read_table
from forumpulse.sources.training_files import read_examples

Plan = Callable[[SparkSession, str], DataFrame]


def parses_payloads(plan: Plan) -> Plan:
    """Decorate a plan to apply ``JSON_SETTINGS`` as session defaults.

    The settings are not restored afterwards, because Spark reads them when the lazy result is evaluated.
    """

    @wraps(plan)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        set_defaults(spark, JSON_SETTINGS)
        return plan(spark, data_dir)

    return wrapper


def load_gazetteer(spark: SparkSession, data_dir: str) -> Gazetteer:
    """Load the gazetteer from ``data_dir`` for entity matching."""
    return Gazetteer(read_table(spark, data_dir, "gazetteer"))


def importance_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Fit the importance classifier on the training tables in ``data_dir``, then save and reload it."""
    return fit(read_examples(spark, data_dir)).save(
        f"{create_scratch_folder(spark, 'models')}/importance"
    )
