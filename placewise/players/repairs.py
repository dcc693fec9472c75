"""Repair ``num_groups`` and ``max_place`` values that are inconsistent with the match size."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from placewise.functions.scalars import floor_divide
from placewise.operators.columns import update_where
from placewise.players.modes import is_mode, mode_family


class CountRule(NamedTuple):
    """Team count repair rule for a mode family.

    A count that differs from the expected count by at least ``repair_from`` is reset to the
    expected count minus ``shortfall``.
    """

    team_size: int
    repair_from: int
    shortfall: int


# Rules per mode family, in order of precedence. The shortfalls are typical of valid matches.
COUNT_RULES = {
    "squad": CountRule(team_size=4, repair_from=8, shortfall=4),
    "duo": CountRule(team_size=2, repair_from=5, shortfall=1),
    "other": CountRule(team_size=1, repair_from=10, shortfall=3),
}

# A gap (max_place - num_groups) at or above the threshold is a data error.
# The default gap is typical of valid matches.
PLACE_GAP_REPAIR_THRESHOLD = 7
DEFAULT_PLACE_GAP = 2


def is_place_repaired() -> Column:
    """Return true for rows changed by the place gap repair in ``repair_counts``."""
    return col("place_gap") >= PLACE_GAP_REPAIR_THRESHOLD


def repair_counts(players: DataFrame) -> DataFrame:
    """Repair ``max_place`` and ``num_groups``. The input must include ``match_rows``.

    First, reset both where the team count deviates too far from ``expected_groups``, recording
    the deviation in ``gap`` and the outcome in ``count_repaired``. Then set ``num_groups`` to
    ``max_place - DEFAULT_PLACE_GAP`` where their remaining difference, ``place_gap``, is too large.
    """
    expected_exprs, reset_exprs = [], []
    for family, rule in COUNT_RULES.items():
        # A mode name containing both squad and duo falls back to the duo rule.
        rule_applies = mode_family() == family if family == "other" else is_mode(family)
        expected_count = floor_divide(col("match_rows"), rule.team_size)
        needs_repair = col("gap") >= rule.repair_from
        expected_exprs.append(when(rule_applies, expected_count))
        reset_exprs.append(
            when(rule_applies & needs_repair, expected_count - rule.shortfall)
        )

    reset_count = col("reset_count")
    max_place = col("max_place")
    return (
        players.withColumn("expected_groups", coalesce(*expected_exprs))
        .withColumn("gap", F.abs(col("expected_groups") - col("num_groups")))
        .withColumn("reset_count", coalesce(*reset_exprs))
        .withColumn("count_repaired", reset_count.isNotNull())
        .transform(
            update_where,
            col("count_repaired"),
            max_place=reset_count,
            num_groups=reset_count,
        )
        .withColumn("place_gap", max_place - col("num_groups"))
        .transform(
            update_where, is_place_repaired(), num_groups=max_place - DEFAULT_PLACE_GAP
        )
        .drop("reset_count")
    )
