"""Study configuration: launch windows and the thresholds used to select and label products."""

from dataclasses import dataclass

PRODUCT_COL = "parent_asin"
VARIANT_COL = "asin"
LABEL_COL = "success_label"
# Reviews have no unique id, so this composite key identifies duplicate deliveries of the same review.
REVIEW_KEY = ("user_id", "asin", "timestamp")

STARS = (1, 2, 3, 4, 5)
SEED = 42

# Features come from days 0 to 27 after a product's first review and outcomes from days 28 to 55.
# The windows are fixed because they are encoded in column names such as reviews_28d.
EARLY_DAYS = 28
LAST_OUTCOME_DAY = 55
# The variant study covers days 0 to 90.
LAST_VARIANT_DAY = 90

# Time-based split: train on launch cohorts up to and including this year, and test on later ones.
LAST_TRAINING_YEAR = 2020

# Floating-point tolerance for comparing a mean with a threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LaunchRules:
    """Eligibility criteria and success thresholds for product launches."""

    min_early_reviews: int = 3
    # By default the observation period ends at midnight at the start of the cutoff day, excluding that day.
    observe_whole_cutoff_day: bool = False
    success_rating: float = 3.5
    max_rating_drift: float = 0.5


@dataclass(frozen=True)
class VariantRules:
    """Eligibility criteria for the 90-day variant study and thresholds for its two success tiers."""

    first_launch_year: int = 2013
    mass_market_reviews: int = 10
    mass_market_rating: float = 4.0
    niche_reviews: int = 3
    niche_quantile: float = 0.75
