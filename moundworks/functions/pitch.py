"""Derived pitch columns: mirrored measurements, approach angle, outcome text and run value."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    atan,
    coalesce,
    col,
    degrees,
    element_at,
    lit,
    lower,
    sqrt,
    try_divide,
    when,
)

# Distance in feet from the start of tracking (50 ft) to the front of the 17-inch plate, to six decimal places.
FLIGHT_DISTANCE = 48.583333

WHIFF_CALL = "swinging strike"


class ValueRule(NamedTuple):
    """Assigns `value` to a pitch when `column` is LIKE `pattern` or, if there is no pattern, is true."""

    column: str
    pattern: str | None
    value: str

    def matches(self) -> Column:
        column = col(self.column)
        return (column.like(self.pattern) if self.pattern else column).eqNullSafe(True)


# Run value of each outcome. The first matching rule applies, so play results take precedence over calls.
RUN_VALUE_RULES = (
    ValueRule("play_text", "%home_run%", "0.140"),
    ValueRule("play_text", "%triple%", "0.100"),
    ValueRule("play_text", "%double%", "0.075"),
    ValueRule("play_text", "%single%", "0.050"),
    ValueRule("call_text", "%hit by pitch%", "0.045"),
    ValueRule("call_text", "%ball%", "0.025"),
    ValueRule("call_text", "%foul%", "-0.005"),
    ValueRule("call_text", "%called strike%", "-0.025"),
    ValueRule("call_text", "%swinging strike%", "-0.040"),
    ValueRule("is_in_play", None, "0.015"),
    ValueRule("is_strike", None, "-0.018"),
)
DEFAULT_RUN_VALUE = "0.000"


def mirror_by_handedness(
    col_name: str, hand_col: str = "p_throws", mirrored_hand: str = "L"
) -> Column:
    """Normalize a horizontal measurement to a right-hander's perspective. Unknown handedness keeps the sign."""
    return when(col(hand_col) == mirrored_hand, -col(col_name)).otherwise(col(col_name))


def coalesce_lowercase(*col_names: str) -> Column:
    """Return the first non-null value in lowercase, or an empty string if all are null."""
    return lower(coalesce(*col_names, lit("")))


def text_flag(col_name: str, phrase: str) -> Column:
    """Return 1 if the column contains `phrase`, otherwise 0."""
    return col(col_name).contains(phrase).eqNullSafe(True).cast("int")


def approach_angle(
    vy0: str = "vy0",
    vz0: str = "vz0",
    ay: str = "ay",
    az: str = "az",
    distance: float = FLIGHT_DISTANCE,
) -> Column:
    """Compute the vertical approach angle at the plate in degrees, assuming constant acceleration.

    Return null if a measurement is missing or the trajectory never reaches the plate.
    """
    speed_squared = col(vy0) * col(vy0) - 2 * col(ay) * distance
    speed_at_plate = sqrt(speed_squared)
    flight_time = try_divide(-speed_at_plate - col(vy0), col(ay))
    vz_at_plate = col(vz0) + col(az) * flight_time
    return when(
        speed_squared > 0, degrees(atan(try_divide(vz_at_plate, speed_at_plate)))
    )


def first_matching_rule(rules: Sequence[ValueRule] = RUN_VALUE_RULES) -> Column:
    """Return the 1-based index of the first matching rule, or `len(rules) + 1` if none matches."""
    match_indices = [when(rule.matches(), index) for index, rule in enumerate(rules, 1)]
    return coalesce(*match_indices, lit(len(rules) + 1))


def get_rule_value(
    rule_index: Column,
    rules: Sequence[ValueRule] = RUN_VALUE_RULES,
    default: str = DEFAULT_RUN_VALUE,
) -> Column:
    """Look up the exact decimal value for an index returned by `first_matching_rule`."""
    values = [*(rule.value for rule in rules), default]
    return element_at(array(*(lit(Decimal(value)) for value in values)), rule_index)


def run_value(
    rules: Sequence[ValueRule] = RUN_VALUE_RULES, default: str = DEFAULT_RUN_VALUE
) -> Column:
    """Return the run value of the first matching rule. Lower is better for the pitcher."""
    return get_rule_value(first_matching_rule(rules), rules, default)
