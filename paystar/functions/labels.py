"""Decoding of the integer fraud labels into their text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.schemas import FRAUD_LABEL, NOT_FRAUD_LABEL


def decode_label(code: Column | str) -> Column:
    """0 becomes 'Not Fraud', 1 becomes 'Fraud'; any other value or NULL gives NULL.

    A plain CASE expression, so Catalyst folds comparisons against the labels
    into the branches and the whole projection stays in generated code.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == 0, F.lit(NOT_FRAUD_LABEL)).when(c == 1, F.lit(FRAUD_LABEL))


def is_fraud_label(label: Column | str) -> Column:
    """True only where the label is exactly 'Fraud'; NULL never matches."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c == F.lit(FRAUD_LABEL), F.lit(False))
