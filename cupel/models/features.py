"""Discrete transaction features: hashed categorical columns and binned numeric columns.

Bin edges are fixed, so they need no fitting and cannot leak information from held-out rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, pmod, when, xxhash64

from cupel.functions.numbers import finite_or_null
from cupel.functions.times import HOUR, time_bucket_index
from cupel.schema import AGE_BAND, AMOUNT, DURATION, LOGINS, PATTERN, REGION, TIME, TYPE

BINNED_FEATURES = ("amount", "logins", "duration")
CATEGORICAL_FEATURES = {
    "type": TYPE,
    "region": REGION,
    "pattern": PATTERN,
    "age_band": AGE_BAND,
}


def log_magnitude(col_name: str) -> Column:
    """Return ln(1 + |x|) for the column, or null if the value is not finite."""
    return log1p(F.abs(finite_or_null(col(col_name).cast("double"))))


def _bin_index(log_value: Column, bins_per_unit: int) -> Column:
    return floor(log_value * bins_per_unit)


def discretize_features() -> dict[str, Column]:
    """Return an integer expression per feature, null where missing. The upstream score and category are excluded."""
    return {
        "hour": pmod(time_bucket_index(col(TIME), HOUR), lit(24)),
        "amount": _bin_index(log_magnitude(AMOUNT), 2),
        "logins": _bin_index(log_magnitude(LOGINS), 4),
        "duration": _bin_index(log_magnitude(DURATION), 3),
        **{
            feature: when(col(name).isNotNull(), xxhash64(name))
            for feature, name in CATEGORICAL_FEATURES.items()
        },
    }
