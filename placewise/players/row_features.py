"""Row-level player features. Undefined features are null and are left for callers to impute."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from placewise.functions.scalars import flag
from placewise.players.modes import mode_flags

# Matches on the large maps last at least this many seconds.
LARGE_MAP_SECONDS = 1625


def total_items() -> Column:
    """Return the total number of boost and healing items used."""
    return col("boosts").cast("long") + col("heals")


def total_distance() -> Column:
    """Return the sum of the ride, walk and swim distances, in metres."""
    return col("ride_distance") + col("walk_distance") + col("swim_distance")


def large_map() -> Column:
    """Return 1 if the match duration indicates a large map, 0 if not, and null if unknown."""
    return (col("match_duration") >= LARGE_MAP_SECONDS).cast("int")


def is_crawling() -> Column:
    """Detect a cautious play style that favours survival: high boost use and mid-range combat."""
    return (
        col("boosts").between(8, 10)
        & col("damage_dealt").between(302, 779)
        & col("longest_kill").between(53, 239)
    )


def row_level_features() -> dict[str, Column]:
    """Return mode flags, totals, ratios and play-style flags, keyed by column name."""
    items, distance = total_items(), total_distance()
    skill = col("headshot_kills").cast("long") + col("road_kills")
    return {
        **mode_flags(),
        "total_item": items,
        "total_distance": distance,
        "skill": skill,
        "sniper": col("longest_kill") / 100 * col("weapons_acquired"),
        "distance_over_heals": try_divide(distance, items),
        "distance_over_weapon": try_divide(distance, "weapons_acquired"),
        "distance_over_kills": try_divide(distance, "kills"),
        "kill_streak_rate": try_divide("kill_streaks", "kills"),
        "skill_rate": try_divide(skill, "kills"),
        # Kills per headshot. Not to be confused with headshot_rate, which is headshots per kill.
        "headshotrate": try_divide("kills", "headshot_kills"),
        "large_map": large_map(),
        "crawling": flag(is_crawling()),
    }
