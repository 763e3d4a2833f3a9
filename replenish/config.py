"""Names and defaults shared across the library."""

# Layout of the order timestamp in the raw export, e.g. "3/7/2016 9:05".
ORDER_TS_LAYOUT = "M/d/yyyy H:mm"

# Headers of the published CSV export.
PUBLISHED_HEADERS = {
    "order_item_id": "Order Item Id",
    "order_ts": "order date (DateOrders)",
    "category_name": "Category Name",
    "quantity": "Order Item Quantity",
    "sales": "Sales",
    "discount_rate": "Order Item Discount Rate",
    "late_delivery_risk": "Late_delivery_risk",
}

# The twelve model inputs, in the order the tree model sees them.
MODEL_INPUTS = (
    "category_code",
    "day_of_week",
    "is_weekend",
    "month",
    "week_of_year",
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_mean_30",
    "avg_discount_rate",
    "late_delivery_risk",
)
TARGET = "quantity"

# Feature windows, counted in rows of a category's own series.
LAGS = (1, 7, 14, 30)
ROLLING_WINDOWS = (7, 30)

# Training-set selection: top categories by total quantity, then busy days only.
TOP_CATEGORIES = 15
MIN_DAILY_QUANTITY = 15

# Chronological split: the cutoff sits at 0-based position floor(NUM * (n - 1) / DEN).
TRAIN_FRACTION = (4, 5)

# Blend weights of the tree model; the seasonal model gets 1 - w. Tree-alone is not in the grid.
BLEND_WEIGHTS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)

# Relative tolerance under which two blend errors count as equal (smallest weight wins).
BLEND_TIE_TOLERANCE = 1e-9

# Floor of the MAPE denominator: machine epsilon of a double, 2 ** -52.
MAPE_EPSILON = 2.0 ** -52

# Inventory defaults.
DEFAULT_LEAD_TIME_DAYS = 7
DEFAULT_SERVICE_LEVEL = 0.95
DEFAULT_ORDER_COST = 50.0
DEFAULT_HOLDING_COST = 2.0
MIN_PLAN_DAYS = 10
DAYS_PER_YEAR = 365

# Service level -> z score of the normal distribution, as tabulated; other levels fall back.
SERVICE_LEVEL_Z = ((0.90, 1.28), (0.95, 1.65), (0.97, 1.88), (0.99, 2.33))
FALLBACK_Z = 1.65

# Status values carried instead of failing a job on one bad series or request.
OK = "ok"
NOT_FOUND = "not_found"
INSUFFICIENT_HISTORY = "insufficient_history"
UNSEEN_CATEGORY = "unseen_category"
NO_OVERLAP = "no_overlap"
INVALID_PARAMETERS = "invalid_parameters"

# Sample of rows explained by Shapley attributions.
EXPLAIN_SAMPLE_ROWS = 2000
SAMPLE_SEED = 42
