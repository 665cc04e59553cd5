"""Default analysis parameters, shared by every operator, and the ranges that jobs allow."""

GROSS_MARGIN = 0.75
GROSS_MARGIN_RANGE = (0.50, 0.95)
MIN_COVERAGE = 0.20
SEGMENT_COLUMN = "acquisition_channel"
REVENUE_MODEL = "subscription"
REVENUE_MODELS = ("subscription", "blended")
REACTIVATION_WINDOW = 3
REACTIVATION_WINDOW_RANGE = (1, 6)

# Bootstrap and scenario sizes.
PAYBACK_BOOTSTRAP_REPLICATES = 300
KM_BOOTSTRAP_REPLICATES = 400
# The dashboard draws fewer Kaplan-Meier replicates than the library default.
KM_DASHBOARD_REPLICATES = 300
BOOTSTRAP_SEED = 42
BOOTSTRAP_ALPHA = 0.05
SCENARIO_COUNT = 1000
SCENARIO_COUNT_RANGE = (200, 3000)
SCENARIO_SEED = 42
CAC_SHOCK = 0.20
RETENTION_SHIFT_POINTS = 5.0

# Survival fit confidence: at least this many customers, at most this censored share.
MIN_FIT_CUSTOMERS = 30
MAX_CENSORED_SHARE = 0.70
# Lifetime extrapolation: horizon multiple of observed tenure, absolute cap, residual survival allowed.
HORIZON_MULTIPLE = 3
HORIZON_CAP = 240
MAX_RESIDUAL_SURVIVAL = 0.05
# A segment paying back later than this many months is reported as lagging.
LAGGING_PAYBACK_MONTHS = 20

# Seed of the assumed acquisition economics draws.
ASSUMED_ECONOMICS_SEED = 7
# Anchor month of account snapshots: the month the snapshot was taken.
SNAPSHOT_ANCHOR = "2024-01-01"

# Text columns of the canonical customer table that can serve as segments.
CUSTOMER_SEGMENT_COLUMNS = ("acquisition_channel", "initial_plan", "country", "payment_method")


def check_range(name: str, value: float, allowed: tuple[float, float]) -> None:
    """Refuse a parameter outside its allowed range."""
    low, high = allowed
    if not low <= value <= high:
        raise ValueError(f"{name} must be {low} to {high}, got {value}")
