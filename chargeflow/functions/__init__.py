"""Column-expression helpers shared by the operators."""

from chargeflow.functions.expressions import (
    null_safe_join_condition,
    relative_change,
    series_pair,
    time_bucket,
)

__all__ = ["null_safe_join_condition", "relative_change", "series_pair", "time_bucket"]
