"""Quality tiers of ratings.

Ratings are stored as FLOAT with one decimal. A FLOAT such as 7.1 widens to
7.0999999 as a double, so every comparison here works on integer tenths:
``round(rating * 10)``. A mean is compared as ``sum_tenths > bound * count``,
which is exact where a floating-point average on a tier boundary is not.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tier labels, lowest first, with their rank and the rating a value must be
# strictly above to reach the tier (None: the floor tier).
TIERS = [
    ("bad", 1, None),
    ("average", 2, 6.0),
    ("good", 3, 7.0),
    ("star", 4, 8.0),
]
TIER_LABELS = [t[0] for t in TIERS]
TIER_RANK = {t[0]: t[1] for t in TIERS}


def tenths(rating: Column | str) -> Column:
    """The rating as an integer number of tenths (NULL stays NULL)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.round(r.cast("double") * 10).cast("long")


def classify_sum(sum_tenths: Column, n_rated: Column) -> Column:
    """Tier of the mean ``sum_tenths / n_rated`` (in tenths), compared exactly.

    With no rated value (``n_rated`` 0 or NULL) the tier is the floor tier.
    """
    out = F.lit(TIERS[0][0])
    for label, _, above in TIERS[1:]:
        bound = int(round(above * 10))
        out = F.when((n_rated > 0) & (sum_tenths > F.lit(bound) * n_rated), F.lit(label)).otherwise(out)
    return out


def classify_rating(rating: Column | str) -> Column:
    """Tier of a single rating; a NULL rating gives the floor tier."""
    t = tenths(rating)
    return classify_sum(F.coalesce(t, F.lit(0)), F.when(t.isNotNull(), F.lit(1)).otherwise(F.lit(0)))


def tier_rank(tier: Column | str) -> Column:
    """Rank of a tier label (1 lowest), NULL for anything else."""
    c = F.col(tier) if isinstance(tier, str) else tier
    out = F.lit(None).cast("int")
    for label, rank, _ in TIERS:
        out = F.when(c == F.lit(label), F.lit(rank)).otherwise(out)
    return out
