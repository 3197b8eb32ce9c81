"""Customer primacy scoring on Spark: measure the extent to which a bank is each customer's primary bank."""

from mainbank.jobs.close import backfill, close_mapped_month, close_month
from mainbank.jobs.reconcile import reconcile_scores
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.plans.panel import customer_panel, stored_panel
from mainbank.plans.scores import primacy_scores
from mainbank.session import build_session
from mainbank.sinks import ScoreTable
from mainbank.sources import SchemaError, Sources

__all__ = [
    "DEFAULT_MODEL",
    "Model",
    "SchemaError",
    "ScoreTable",
    "Sources",
    "backfill",
    "build_session",
    "close_mapped_month",
    "close_month",
    "customer_panel",
    "primacy_scores",
    "reconcile_scores",
    "stored_panel",
]
