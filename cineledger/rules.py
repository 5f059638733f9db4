"""The catalog's business rules, shared by extraction, cleaning, the store and the update feed."""

# Release years that the catalog covers. The last year is still in progress.
FIRST_YEAR = 2000
LAST_YEAR = 2026
YEARS = range(FIRST_YEAR, LAST_YEAR + 1)

# Validation rules that a film must pass to be retained. All ranges are inclusive.
REQUIRED_COLUMNS = ("tmdb_id", "title", "budget", "revenue", "vote_count")
MIN_VOTES = 100
RATING_RANGE = (0, 10)
RUNTIME_RANGE = (1, 1000)

# Film API limits: maximum pages per listing and attempts per request.
MAX_PAGES = 500
MAX_ATTEMPTS = 3

# An update is late if it lands more than this many hours after it was fetched.
ON_TIME_HOURS = 24

# Dashboard bands as (upper bound, label). Upper bounds are inclusive, even where the label suggests otherwise.
BUDGET_TIERS = (
    (10_000_000, "Low (<$10M)"),
    (50_000_000, "Mid ($10-50M)"),
    (150_000_000, "High ($50-150M)"),
    (None, "Blockbuster (>=$150M)"),
)
HIT = "Hit (>=2x)"
PERFORMANCE_BANDS = (
    (1.0, "Flop (<1x)"),
    (2.0, "Profitable (1-2x)"),
    (None, HIT),
)
