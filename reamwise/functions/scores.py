"""Survey score classes and the net promoter score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Net promoter classes of a 0-10 likelihood-to-recommend score.
PROMOTER_MIN = 9
PASSIVE_MIN = 7


def nps_group(score: Column) -> Column:
    """'promoter' (9-10), 'passive' (7-8) or 'detractor' (0-6); NULL for no score."""
    return (F.when(score >= PROMOTER_MIN, "promoter")
             .when(score >= PASSIVE_MIN, "passive")
             .when(score.isNotNull(), "detractor"))


def is_promoter(score: Column) -> Column:
    return score >= PROMOTER_MIN


def is_detractor(score: Column) -> Column:
    return score < PASSIVE_MIN


def nps_value(n_promoters: Column, n_detractors: Column, n_scored: Column) -> Column:
    """100 x (promoters - detractors) / scored responses; NULL when none are scored."""
    return F.try_divide((n_promoters - n_detractors).cast("double") * 100.0,
                        n_scored.cast("double"))


def nps_aggregates(score: Column, prefix: str = "n_") -> list[Column]:
    """Counts of scored responses, promoters, passives and detractors."""
    return [
        F.count(score).alias(f"{prefix}scored"),
        F.count_if(is_promoter(score)).alias(f"{prefix}promoters"),
        F.count_if((score >= PASSIVE_MIN) & (score < PROMOTER_MIN)).alias(f"{prefix}passives"),
        F.count_if(is_detractor(score)).alias(f"{prefix}detractors"),
    ]
