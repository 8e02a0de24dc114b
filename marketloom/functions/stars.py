"""Column expressions for star ratings in the ``review_score`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

NEGATIVE_SCORES = (1, 2)
POSITIVE_SCORES = (4, 5)


def has_stars(stars: int) -> Column:
    """Return whether the review score equals ``stars``."""
    return col("review_score") == stars


def has_valid_score() -> Column:
    """Return whether the review score is between 1 and 5 inclusive."""
    return col("review_score").between(1, 5)


def star_flags() -> list[Column]:
    """Return 0/1 indicator columns for five-star and one-star reviews; both are 0 for null."""
    return [
        when(has_stars(5), 1).otherwise(0).alias("dim_is_five_star"),
        when(has_stars(1), 1).otherwise(0).alias("dim_is_one_star"),
    ]
