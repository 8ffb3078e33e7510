"""Severity level vocabularies.

Two vocabularies are in use and disagree on level 2: the model's labels call
it moderate, the bulletin's call it abundant.  Both are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model vocabulary for levels 0-3, and its text for anything else.
MODEL_LABELS = ["Ei levää/Hyvä", "Vähäinen levä", "Kohtalainen levä", "Runsasta levää"]
MODEL_UNKNOWN = "Tuntematon riski"

# Report (bulletin) vocabulary for levels 0-3, and its text for anything else.
REPORT_LABELS = ["Ei levää", "Vähäinen määrä levää", "Runsaasti levää", "Erittäin runsaasti levää"]
REPORT_UNKNOWN = "Tuntematon"

# Text shown for an observation without notes.
NO_NOTES = "Ei lisätietoja."


def _label(level: Column, labels: list[str], unknown: str) -> Column:
    expr = F.lit(unknown)
    for value in range(len(labels) - 1, -1, -1):
        expr = F.when(level == value, F.lit(labels[value])).otherwise(expr)
    return F.when(level.isNull(), F.lit(unknown)).otherwise(expr)


def model_label(level: Column) -> Column:
    """The model vocabulary's label of a level."""
    return _label(level, MODEL_LABELS, MODEL_UNKNOWN)


def report_label(level: Column) -> Column:
    """The bulletin vocabulary's label of a level."""
    return _label(level, REPORT_LABELS, REPORT_UNKNOWN)
