"""Helpers shared by the models, reports and checks: exact rounding and partition counts."""

from cartwise.functions.partitions import partitions_for
from cartwise.functions.rounding import (
    round_mean,
    round_ratio,
    rounded_avg,
    scaled_rounded_avg,
    to_units,
)

__all__ = ["partitions_for", "round_mean", "round_ratio", "rounded_avg", "scaled_rounded_avg", "to_units"]
