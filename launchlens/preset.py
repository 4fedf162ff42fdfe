"""Domain constants of the launch study: column groups, weights, bin sets.

Operators take these as parameters; nothing else in the package hard-codes
a domain column name or threshold.
"""

from __future__ import annotations

# Composite launch score: (metric, weight, how the metric is normalised).
# "ratio" is used as stored, "cap" divides by the cap and saturates at 1,
# "inverse" scores 1 - value.  Weights sum to 100.
SCORE_COMPONENTS = (
    ("positive_ratio", 30.0, "ratio", None),
    ("reviews_24h", 20.0, "cap", 500.0),
    ("peak_ccu_24h", 20.0, "cap", 5000.0),
    ("median_playtime_24h", 15.0, "cap", 3.0),
    ("refund_rate", 15.0, "inverse", None),
)

# Bin sets: right-closed (lo, hi] edges and one label per bin.
TIER_EDGES = (0.0, 30.0, 50.0, 70.0, 85.0, 100.0)
TIER_LABELS = ("Flop", "Below Avg", "Average", "Good", "Elite")

PRICE_EDGES = (-0.01, 0.01, 9.99, 19.99, 29.99, 59.99)
PRICE_SCRIPT_EDGES = (0.0, 0.01, 9.99, 19.99, 29.99, 59.99)
PRICE_LABELS = ("F2P", "$1-10", "$10-20", "$20-30", "$30-60")

PRICE_FINE_EDGES = (-0.01, 0.01, 4.99, 9.99, 14.99, 19.99, 29.99, 59.99)
PRICE_FINE_LABELS = ("F2P", "$1-5", "$5-10", "$10-15", "$15-20", "$20-30", "$30-60")

EXPERIENCE_EDGES = (0.0, 1.0, 3.0, 6.0, 10.0, 30.0)
EXPERIENCE_LABELS = ("0-1", "2-3", "4-6", "7-10", "11+")

# Tag rules: a flag is true when the tag list holds any of these whole tags.
TAG_FLAG_RULES = {
    "has_multiplayer": ("Multiplayer", "Co-op", "Online Co-op", "PvP"),
    "has_early_access": ("Early Access",),
    "has_controller_support": ("Controller Support",),
}

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Pre-launch features of the readiness model, in design-matrix order.
MODEL_FEATURES = (
    "price_usd", "is_f2p", "has_launch_discount", "launch_discount_pct", "n_tags",
    "has_early_access", "has_multiplayer", "has_controller_support",
    "developer_prior_titles", "developer_years_active", "developer_avg_prior_rating",
    "developer_is_established", "wishlists", "has_demo", "marketing_score",
    "genre_encoded",
)

# First-day outcome metrics; never model features.
OUTCOME_METRICS = (
    "reviews_24h", "positive_ratio", "peak_ccu_24h", "review_velocity_per_hour",
    "refund_rate", "median_playtime_24h",
)

# Features correlated with the score: pre-launch signals then outcomes.
CORRELATION_FEATURES = MODEL_FEATURES[:-1] + OUTCOME_METRICS

# Metrics compared between the top cohort and the rest.
COMPARE_METRICS = (
    "price_usd", "developer_prior_titles", "developer_years_active",
    "developer_avg_prior_rating", "wishlists", "marketing_score",
) + OUTCOME_METRICS

# Yes/no traits whose prevalence is compared between cohorts.
COHORT_FLAGS = (
    "is_f2p", "has_launch_discount", "has_early_access", "has_multiplayer",
    "has_demo", "has_controller_support", "developer_is_established",
)

# Columns summarised by numeric_describe.
DESCRIBE_COLUMNS = (
    "price_usd", "wishlists", "reviews_24h", "positive_ratio", "peak_ccu_24h",
    "refund_rate", "median_playtime_24h", "score",
)

# Readiness model: boosted regression trees with squared loss.
GBT_PARAMS = {
    "n_trees": 300,
    "max_depth": 5,
    "learning_rate": 0.05,
    "subsample": 0.8,
    "min_rows_per_leaf": 10,
    "seed": 42,
}

TOP_QUANTILE = 0.9
N_FOLDS = 5
N_STRATA = 5
FOLD_SEED = 42
