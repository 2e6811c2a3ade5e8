"""Business constants of the promotion analytics.

Every value here is a default; operators take them as keyword arguments so a
caller can override any of them without touching the code.
"""

from __future__ import annotations

# Label of the scope that pools every region.
ALL_REGIONS = "All Regions"

# Promotion mechanics and the discount each one stands for; NONE is off promotion.
MECHANIC_DISCOUNTS = {"PCT10": 0.10, "PCT15": 0.15, "PCT20": 0.20, "BOGO": 0.33}
VALID_MECHANICS = ("NONE", "PCT10", "PCT15", "PCT20", "BOGO")

# Discount depths offered by the tuner, the leaflet pricer and the learning arms.
DISCOUNT_ARMS = (0.10, 0.15, 0.20)

# One-way halo pairs: promoting the source category credits this share of the
# target category's margin (before damping).
HALO_PAIRS = (
    ("Snacks", "Beverages", 0.05),
    ("Rice", "Oils", 0.05),
    ("Bakery", "Breakfast", 0.04),
)

# Share of a category's margin assumed cannibalised by a promotion (before damping).
CANNIBALIZATION_RATES = {
    "Rice": 0.12,
    "Oils": 0.10,
    "Pasta": 0.11,
    "Snacks": 0.16,
    "Beverages": 0.15,
    "Dairy": 0.09,
    "Cleaning": 0.12,
    "Produce": 0.06,
    "Bakery": 0.10,
    "Breakfast": 0.11,
}
DEFAULT_CANNIBALIZATION_RATE = 0.10

# Damping applied to both halo and cannibalization.
SPILLOVER_DAMPING = 0.1

# Elasticity: minimum rows for a fit, and the prior used when there is no fit.
ELASTICITY_MIN_ROWS = 12
ELASTICITY_PRIOR = -1.2

# Baselines: number of most recent unpromoted rows that form the baseline.
BASELINE_RECENT_ROWS = 8

# Uplift routing thresholds and scoring window.
UPLIFT_MIN_ROWS = 500
UPLIFT_MIN_ARM = 150
UPLIFT_RECENT_WEEKS = 8
UPLIFT_PROXY_MIN_CONTROL_ROWS = 5
UPLIFT_PROXY_DISCOUNT = 0.15
UPLIFT_BAND = 0.2
BOOTSTRAP_REPLICATES = 20
BOOTSTRAP_SEED = 42
BOOTSTRAP_MIN_ROWS = 5

# Forest settings of the t-learner.
FOREST_TREES = 100
FOREST_MIN_ROWS_PER_LEAF = 2
FOREST_MAX_DEPTH = 10
FOREST_SEED_TREATED = 42
FOREST_SEED_CONTROL = 43

# Impact measurement.
SEASON_LENGTH = 52

# Data quality: a price cut strictly above this share without a promotion flag.
MARKDOWN_THRESHOLD = 0.10

# Leaflet.
LEAFLET_DEFAULT_DISCOUNT = 0.10

# Discount learning.
EPSILON = 0.15
LEARNING_SEED = 42
LEARNING_WEEKS = 12
PRIOR_TOP_SKUS = 10

# Recommendations shown on screen; the export keeps every row.
RECOMMENDATIONS_SHOWN = 25
TOP_CAPTURE_SKUS = 10

# Week 1 starts on this Monday; week ids are W followed by three digits.
FIRST_WEEK_START = "2024-01-01"
