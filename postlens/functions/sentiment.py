"""Turning a polarity score into a sentiment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three sentiment labels.
NEGATIVE, NEUTRAL, POSITIVE = "Negative", "Neutral", "Positive"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)


def sentiment_label(polarity: Column | str) -> Column:
    """``Negative`` below 0, ``Neutral`` at exactly 0 (also -0.0), else ``Positive`` (NaN too).

    Null polarity gives a null label.
    """
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 0, F.lit(NEGATIVE))
        .when(p == 0, F.lit(NEUTRAL))
        .otherwise(F.lit(POSITIVE))
    )
