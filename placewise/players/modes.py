"""Game modes. Comparisons on ``match_type`` are case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from placewise.functions.scalars import contains_any, flag
from placewise.operators.missing import drop_incomplete

# The six public modes, in third- and first-person view.
STANDARD_MODES = ("solo", "duo", "squad", "solo-fpp", "duo-fpp", "squad-fpp")

# Substrings of match_type that set each flag. A custom mode can set several flags.
MODE_KEYWORDS = {
    "solo": ("solo",),
    "duo": ("duo",),
    "squad": ("squad",),
    "event": ("normal", "crash", "flare"),
}


def is_standard_mode() -> Column:
    """Return true for the six public modes."""
    return col("match_type").isin(*STANDARD_MODES)


def is_mode(name: str) -> Column:
    """Return true where ``match_type`` contains any keyword in ``MODE_KEYWORDS[name]``."""
    return contains_any(col("match_type"), MODE_KEYWORDS[name])


def mode_flags() -> dict[str, Column]:
    """Return a 0/1 indicator column for each entry in ``MODE_KEYWORDS``."""
    return {name: flag(is_mode(name)) for name in MODE_KEYWORDS}


def mode_family() -> Column:
    """Classify the mode by team size as 'squad', 'duo' or 'other', in that order of precedence."""
    return (
        when(is_mode("squad"), "squad").when(is_mode("duo"), "duo").otherwise("other")
    )


def filter_standard_matches(players: DataFrame) -> DataFrame:
    """Keep complete rows from standard modes, since custom game rules would bias the analysis."""
    return drop_incomplete(players).where(is_standard_mode())
