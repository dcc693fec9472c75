"""Skill tiers by placement."""

from pyspark.sql import Column

from placewise.functions.missing import known
from placewise.functions.scalars import double, flag
from placewise.schema import LABEL

# Placement thresholds for the top and bottom deciles of players.
SUPERIOR_THRESHOLD = 0.9143
BEGINNER_THRESHOLD = 0.0635


def tier_flags(
    superior_threshold: float | None = SUPERIOR_THRESHOLD,
    beginner_threshold: float | None = BEGINNER_THRESHOLD,
) -> dict[str, Column]:
    """Return the 0/1 flag columns ``superior`` and ``beginner``. Both thresholds are exclusive."""
    return {
        "superior": flag(known(LABEL) > double(superior_threshold)),
        "beginner": flag(known(LABEL) < double(beginner_threshold)),
    }
