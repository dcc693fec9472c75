"""Game domain logic: modes, ratings, cleaning rules, repairs and feature sets."""
