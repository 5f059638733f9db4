"""Catalog validation rules, expressed as predicates over typed film columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineledger import rules
from cineledger.schemas import FILM_ATTRIBUTES


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def is_complete() -> Column:
    """Check that no required column is null."""
    return all_of(F.col(name).isNotNull() for name in rules.REQUIRED_COLUMNS)


def has_budget() -> Column:
    """Check that the budget is positive."""
    return F.col("budget") > 0


def has_revenue() -> Column:
    """Check that the revenue is positive."""
    return F.col("revenue") > 0


def has_budget_and_revenue() -> Column:
    """Check that budget and revenue are both positive."""
    return has_budget() & has_revenue()


def has_votes() -> Column:
    """Check that the vote count meets the minimum for a reliable rating."""
    return F.col("vote_count") >= rules.MIN_VOTES


def meets_minimums() -> Column:
    """Check the store's range constraints on budget, revenue and vote count."""
    return has_budget_and_revenue() & has_votes()


def rating_allowed() -> Column:
    """Check that the rating is null or within the valid range."""
    return _null_or_between("vote_average", *rules.RATING_RANGE)


def is_valid_runtime() -> Column:
    """Check that the runtime is null or within the valid range."""
    return _null_or_between("runtime", *rules.RUNTIME_RANGE)


def year_allowed() -> Column:
    """Check that the release year is null or within the catalog's year range."""
    return _null_or_between("release_year", rules.FIRST_YEAR, rules.LAST_YEAR)


def null_if_invalid_runtime() -> Column:
    """Replace out-of-range runtimes with null. The source service reports an unknown runtime as 0."""
    return F.when(is_valid_runtime(), F.col("runtime"))


def cast_to_stored_type(name: str) -> Column:
    """Cast a film attribute to its storage type; doubles round half away from zero and become null on overflow."""
    return F.col(name).try_cast(FILM_ATTRIBUTES[name])


def fits_store(name: str) -> Column:
    """Check that the attribute is null or within the range of its storage type."""
    return F.col(name).isNull() | cast_to_stored_type(name).isNotNull()


def _null_or_between(name: str, lower_bound: int, upper_bound: int) -> Column:
    return F.col(name).isNull() | F.col(name).between(lower_bound, upper_bound)
