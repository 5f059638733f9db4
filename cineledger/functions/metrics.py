"""Film metrics derived from the ``budget``, ``revenue``, ``release_year`` and ``vote_average`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.functions.rounding import round_binary

RATIO_SCALE = 3


def profit() -> Column:
    """Return revenue minus budget."""
    return F.col("revenue") - F.col("budget")


def exact_roi() -> Column:
    """Return unrounded ROI as revenue / budget (1 is break-even), or null if the budget is not positive."""
    return F.when(F.col("budget") > 0, F.try_divide("revenue", "budget"))


def roi() -> Column:
    """Return ROI rounded to three decimal places, as shown on the dashboard."""
    return round_binary(exact_roi(), RATIO_SCALE)


def profit_margin() -> Column:
    """Return profit / revenue, rounded to three decimal places."""
    return round_binary(F.try_divide(profit(), "revenue"), RATIO_SCALE)


def budget_tier() -> Column:
    """Return the film's budget tier label."""
    return bucket_label(F.col("budget"), rules.BUDGET_TIERS)


def performance() -> Column:
    """Classify a film as flop, profitable or hit. Uses rounded ROI, so 1.0004 is still a flop."""
    return bucket_label(roi(), rules.PERFORMANCE_BANDS)


def decade_start() -> Column:
    """Return the first year of the release decade."""
    return F.floor(F.col("release_year") / 10) * 10


def decade() -> Column:
    """Return the release decade label, e.g. ``2010s`` for 2017."""
    return F.concat(decade_start().cast("string"), F.lit("s"))


def mean_rating() -> Column:
    """Aggregate stored ratings into an unrounded mean. ``avg`` would limit a decimal result to six places."""
    return F.try_divide(F.sum("vote_average").cast("double"), F.count("vote_average"))


def rating_partials() -> list[Column]:
    """Return the partial aggregates (sum and count) that ``merged_mean_rating`` combines across groups."""
    return [
        F.sum("vote_average").alias("ratings"),
        F.count("vote_average").alias("rated"),
    ]


def merged_mean_rating() -> Column:
    """Merge the partial aggregates from ``rating_partials`` into an overall mean rating."""
    return F.try_divide(F.sum("ratings").cast("double"), F.sum("rated"))


def bucket_label(value: Column, buckets: Sequence[tuple[float | None, str]]) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``value``; ``None`` means unbounded."""
    return F.coalesce(
        *(
            F.when(value.isNotNull() if bound is None else value <= bound, label)
            for bound, label in buckets
        )
    )
