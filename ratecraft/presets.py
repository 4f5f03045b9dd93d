"""Domain constants of the rated game catalog.

Operators are written against column names and parameters; the values below are the
defaults that reproduce the published catalog and its reports.
"""

from __future__ import annotations

# Integration: ids below this value are legacy entries that are never enriched.
MIN_APP_ID = 1_500_000

# Release-year window of the published catalog (inclusive).
PERIOD_FIRST_YEAR = 2022
PERIOD_LAST_YEAR = 2026

# Curation keeps items with strictly more votes than this.
MIN_VOTES_EXCLUSIVE = 100
# The published rules state the vote floor as inclusive.
MIN_VOTES_RULE = 100

# Normal quantile used by the Wilson lower bound (95% two-sided).
WILSON_Z = 1.96

# Divisor from cents to currency units.
CENTS_PER_UNIT = 100

# Curation gate: a kept price must lie in [0, PRICE_CEILING).
PRICE_CEILING = 1000.0

# Detail release-date patterns, tried in this order after white space is collapsed.
RELEASE_DATE_PATTERNS = ("d MMM, yyyy", "MMM d, yyyy", "yyyy-M-d")

# The owner bucket whose lower bound is censored (reported as zero by the listing source).
CENSORED_OWNER_BUCKET = "0 .. 20,000"

# Price bands: right-closed upper edges and labels, in business order.
PRICE_BAND_EDGES = (0.0, 10.0, 30.0)
PRICE_BAND_LABELS = ("Free", "<$10", "$10-30", ">$30")

# Popularity tiers by owner midpoint: inclusive upper edges and labels, in order.
POPULARITY_TIER_EDGES = (75_000, 350_000, 1_500_000)
POPULARITY_TIER_LABELS = (
    "1. Very Low (<20k)",
    "2. Low (20k-100k)",
    "3. Medium (100k-500k)",
    "4. High (500k-2M)",
    "5. Very High (>2M)",
)

# Prefix of the 0/1 tag indicator columns.
TAG_PREFIX = "genre_"

# Core columns of the curated catalog, in stored order; indicators follow, sorted.
CURATED_CORE_COLUMNS = (
    "appid", "name", "release_date", "year", "developer", "publisher", "price",
    "is_free", "discount", "price_group", "positive_ratings", "negative_ratings",
    "rating_ratio", "wilson_score", "owners_min", "owners_max", "owners_midpoint",
    "owners_min_known", "ccu", "genres",
)

# Columns that must never reach the curated catalog: source duplicates, unused
# listing fields and the computed vote total.
FORBIDDEN_COLUMNS = (
    "developer_x", "developer_y", "publisher_x", "publisher_y", "score_rank",
    "userscore", "store_name", "store_price", "initialprice", "total_ratings",
)
# Name fragments (any case) of playtime statistics that are dropped during curation.
FORBIDDEN_FRAGMENTS = ("playtime", "median", "average")

# Spark type -> code-book type family.
TYPE_FAMILIES = {
    "bigint": "int64",
    "int": "int64",
    "smallint": "int64",
    "tinyint": "int64",
    "double": "float64",
    "float": "float64",
    "string": "string",
    "date": "date",
    "boolean": "bool",
}
LIST_FAMILY = "list"

# Declared missingness mechanism of curated columns; anything else is MCAR.
MISSINGNESS_MNAR = ("owners_min", "owners_midpoint")

# Significance level of every test report.
ALPHA = 0.05

# Effect-size label thresholds.
COHENS_D_THRESHOLDS = (0.5, 0.8)
ETA_SQUARED_THRESHOLDS = (0.06, 0.14)
CORRELATION_THRESHOLDS = (0.1, 0.3, 0.5)

# Minimum group sizes of the dashboard tests.
MIN_GROUP_SAMPLE = 30

# Numeric catalog columns summarised by the describe report.
DESCRIBE_COLUMNS = (
    "price", "rating_ratio", "wilson_score", "positive_ratings", "negative_ratings",
    "owners_midpoint", "ccu", "discount",
)

# Sample sizes and seed used by the distribution views.
SAMPLE_SEED = 42
NORMALITY_SAMPLE = 3000
QQ_SAMPLE = 1000
SCATTER_SAMPLE = 2000
