"""Three-way sentiment labels and percentage formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
THREE_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def threshold_label(score: Column, band: float = 0.05, inclusive: bool = False) -> Column:
    """Label a valence score.

    Strict bounds (scoring): ``> band`` Positive, ``< -band`` Negative.
    Inclusive bounds (evaluation): ``>= band`` / ``<= -band``.
    Null scores give a null label.
    """
    if inclusive:
        pos, neg = score >= band, score <= -band
    else:
        pos, neg = score > band, score < -band
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(pos, POSITIVE).when(neg, NEGATIVE).otherwise(NEUTRAL))


def sign_label(score: Column) -> Column:
    """Label a polarity score by its sign; only exactly zero is Neutral."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL))


def percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """``100 * part / total`` rounded half-to-even; null when total is 0."""
    return F.bround(F.try_divide(F.lit(100.0) * part, total), digits)
