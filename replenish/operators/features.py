"""Calendar, lag and rolling-mean features of the daily panel, and the model's training set.

All windows are partitioned by category and ordered by date, so a series never
sees another category's values, and they count rows, not calendar days: a gap
of days without orders is skipped over. One sort per category serves every
window column. A category's series has at most one row per day, so a window
partition stays small however many order lines the category has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import LAGS, MIN_DAILY_QUANTITY, MODEL_INPUTS, ROLLING_WINDOWS, TOP_CATEGORIES
from replenish.functions.dates import calendar_columns
from replenish.operators.profile import top_by_quantity
from replenish.operators.ranking import dense_position

CALENDAR = ("year", "month", "day", "day_of_week", "week_of_year", "is_weekend")


def _series_window(category: str = "category", date: str = "order_date"):
    return Window.partitionBy(category).orderBy(date)


def lag_columns(target: str = "quantity", lags=LAGS, category: str = "category",
                date: str = "order_date") -> list[Column]:
    """``lag_k`` = the target k rows earlier in the same series, as a double."""
    w = _series_window(category, date)
    return [F.lag(target, k).over(w).cast("double").alias(f"lag_{k}") for k in lags]


def rolling_mean_columns(target: str = "quantity", windows=ROLLING_WINDOWS,
                         category: str = "category", date: str = "order_date") -> list[Column]:
    """``rolling_mean_k`` = mean of the k rows before the current one; NULL until k rows precede.

    A partial frame never yields a shorter average: the count guard turns it into NULL.
    """
    w = _series_window(category, date)
    out = []
    for k in windows:
        frame = w.rowsBetween(-k, -1)
        out.append(
            F.when(F.count(target).over(frame) == k, F.avg(target).over(frame))
            .alias(f"rolling_mean_{k}")
        )
    return out


def calendar_features(daily: DataFrame) -> DataFrame:
    return daily.select("category", "order_date", *calendar_columns("order_date"))


def lag_features(daily: DataFrame) -> DataFrame:
    return daily.select("category", "order_date", "quantity", *lag_columns())


def rolling_means(daily: DataFrame) -> DataFrame:
    return daily.select("category", "order_date", "quantity", *rolling_mean_columns())


def build_features(daily: DataFrame) -> DataFrame:
    """Daily demand plus calendar, lag and rolling features, every row kept; one window node."""
    return daily.select(
        *daily.columns,
        *calendar_columns("order_date"),
        *lag_columns(),
        *rolling_mean_columns(),
    )


def encode_category(daily: DataFrame) -> DataFrame:
    """``category_code`` = 0-based position of the name in ascending binary order."""
    return dense_position(daily, "category", "category_code").select("category", "category_code")


def attach_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join category codes; the code table has one row per category and is broadcast.

    A category the table lacks keeps a NULL code.
    """
    return df.join(F.broadcast(codes.select("category", "category_code")), "category", "left")


def keep_top_categories(daily: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """Rows of the ``top`` categories by total quantity (a broadcast semi-join on k names)."""
    ranked = top_by_quantity(daily, top)
    return daily.join(F.broadcast(ranked.select("category")), "category", "left_semi")


def min_volume_filter(daily: DataFrame, min_quantity: int = MIN_DAILY_QUANTITY) -> DataFrame:
    """Busy days only: rows with quantity >= ``min_quantity``."""
    return daily.where(F.col("quantity") >= min_quantity)


def drop_incomplete(df: DataFrame, columns=("quantity", *MODEL_INPUTS)) -> DataFrame:
    """Rows where every listed column is known."""
    return df.dropna(subset=list(columns))


def training_rows(daily: DataFrame, top: int = TOP_CATEGORIES,
                  min_quantity: int = MIN_DAILY_QUANTITY) -> DataFrame:
    """Steps 1-2 of the training set: top categories by total quantity, then busy days only.

    The ranking uses all daily rows; the day filter follows it, so lags and means
    computed afterwards count the remaining rows only.
    """
    return min_volume_filter(keep_top_categories(daily, top), min_quantity)


def training_set_with_codes(daily: DataFrame, top: int = TOP_CATEGORIES,
                            min_quantity: int = MIN_DAILY_QUANTITY) -> tuple[DataFrame, DataFrame]:
    """The model's training rows and the category codes to save with the model.

    Codes are assigned among the categories left after the day filter and before
    incomplete rows are dropped, so a category may hold a code but keep no row.
    """
    rows = training_rows(daily, top, min_quantity)
    codes = encode_category(rows)
    feats = build_features(rows)
    out = drop_incomplete(attach_codes(feats, codes))
    ordered = [
        "category", "order_date", "quantity", "sales", "avg_discount_rate", "late_delivery_risk",
        "category_code", *CALENDAR, "lag_1", "lag_7", "lag_14", "lag_30",
        "rolling_mean_7", "rolling_mean_30",
    ]
    return out.select(*ordered), codes


def training_set(daily: DataFrame, top: int = TOP_CATEGORIES,
                 min_quantity: int = MIN_DAILY_QUANTITY) -> DataFrame:
    return training_set_with_codes(daily, top, min_quantity)[0]


SERVING_COLUMNS = (
    "category", "order_date", "quantity", "day_of_week", "is_weekend", "month", "week_of_year",
    "lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_30",
    "avg_discount_rate", "late_delivery_risk",
)
COMPLETE_INPUTS = ("lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_30")


def fill_covariates(df: DataFrame) -> DataFrame:
    """Unknown same-day covariates become 0 when serving."""
    return df.fillna(0.0, subset=["avg_discount_rate", "late_delivery_risk"])


def latest_feature_row(daily: DataFrame) -> DataFrame:
    """Each category's most recent complete feature row over its full, unfiltered history.

    Complete means every lag and rolling input is known, i.e. at least 30 rows
    precede it. The latest row per category is picked with ``max_by`` in a
    grouped aggregate, which keeps one candidate per partition map-side.
    """
    feats = fill_covariates(build_features(daily)).dropna(subset=list(COMPLETE_INPUTS))
    packed = F.struct(*[c for c in SERVING_COLUMNS if c != "category"])
    latest = feats.groupBy("category").agg(F.max_by(packed, F.col("order_date")).alias("r"))
    return latest.select("category", "r.*").select(*SERVING_COLUMNS)
