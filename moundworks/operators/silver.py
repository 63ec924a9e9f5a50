"""Transform flattened events into silver pitches: data quality rules, derived features, and audits of both."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from moundworks.errors import require_columns
from moundworks.functions import pitch
from moundworks.functions.values import all_of, count_true
from moundworks.schema import SILVER_COLUMNS, TARGET

# Data quality rules: required non-null measurements and allowed handedness values.
REQUIRED_COLUMNS = (
    "pitch_type",
    "release_speed",
    "spin_rate",
    "pfx_x",
    "pfx_z",
    "extension",
)
ALLOWED_VALUES = {"p_throws": ("R", "L"), "stand": ("R", "L")}
VALIDATED_COLUMNS = (*REQUIRED_COLUMNS, *ALLOWED_VALUES)

DERIVED_COLUMNS = ("pfx_x_hnorm", "release_x_hnorm", "vaa", TARGET, "is_whiff")
SOURCE_COLUMNS = (
    *(name for name in SILVER_COLUMNS if name not in DERIVED_COLUMNS),
    "is_pitch",
    "is_in_play",
    "is_strike",
)


def filter_pitch_events(events: DataFrame) -> DataFrame:
    """Drop non-pitch events, such as pickoffs and mound visits, and events where `is_pitch` is null."""
    return events.filter(col("is_pitch"))


def build_quality_rules(
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    allowed_values: Mapping[str, Sequence[str]] = ALLOWED_VALUES,
) -> dict[str, Column]:
    """Map each validated column to the predicate a pitch must satisfy. Predicates never evaluate to null."""
    return {
        **{name: col(name).isNotNull() for name in required_columns},
        **{
            name: col(name).isNotNull() & col(name).isin(*values)
            for name, values in allowed_values.items()
        },
    }


def passes_quality_gate(
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    allowed_values: Mapping[str, Sequence[str]] = ALLOWED_VALUES,
) -> Column:
    return all_of(build_quality_rules(required_columns, allowed_values).values())


def filter_valid_pitches(events: DataFrame) -> DataFrame:
    """Return the pitches with the measurements and handedness values required for silver."""
    return filter_pitch_events(events).filter(passes_quality_gate())


def with_features(pitches: DataFrame) -> DataFrame:
    """Add the derived columns, plus the `call_text` and `play_text` used to classify outcomes."""
    return pitches.withColumns(
        {
            "call_text": pitch.coalesce_lowercase(
                "call_description", "pitch_description"
            ),
            "play_text": pitch.coalesce_lowercase("play_event_type", "play_event"),
        }
    ).withColumns(
        {
            "pfx_x_hnorm": pitch.mirror_by_handedness("pfx_x"),
            "release_x_hnorm": pitch.mirror_by_handedness("release_x"),
            "vaa": pitch.approach_angle(),
            TARGET: pitch.run_value(),
            "is_whiff": pitch.text_flag("call_text", pitch.WHIFF_CALL),
        }
    )


def to_silver(events: DataFrame) -> DataFrame:
    """Filter flattened events to valid pitches, derive features and target, and select the silver columns in order."""
    require_columns(events, SOURCE_COLUMNS, "the silver table")
    return with_features(filter_valid_pitches(events)).select(*SILVER_COLUMNS)


def summarize_rejections(events: DataFrame) -> DataFrame:
    """Count, per season and quality rule, the pitches that fail the rule and those that fail only that rule."""
    failure_flags = {name: ~rule for name, rule in build_quality_rules().items()}
    pattern_counts = (
        filter_pitch_events(events)
        .groupBy("season", *(flag.alias(name) for name, flag in failure_flags.items()))
        .agg(count("*").alias("n"))
        .withColumn("rules_failed", count_true(col(name) for name in failure_flags))
    )

    def count_pitches_where(condition: Column) -> Column:
        return F.sum(col("n") * condition.cast("int"))

    return (
        pattern_counts.unpivot(
            ["season", "n", "rules_failed"], list(failure_flags), "rule_name", "fails"
        )
        .groupBy("season", "rule_name")
        .agg(
            F.sum("n").alias("pitches"),
            count_pitches_where(col("rules_failed") == 0).alias("passed"),
            count_pitches_where(col("fails")).alias("failed"),
            count_pitches_where(col("fails") & (col("rules_failed") == 1)).alias(
                "failed_alone"
            ),
        )
    )


def summarize_rule_usage(events: DataFrame) -> DataFrame:
    """Report, per play result, which run-value rule applies and how often it overrides a later rule.

    Rules match on substrings, so this report exposes cases such as a double play valued as a double.
    """
    n_matching_rules = count_true(rule.matches() for rule in pitch.RUN_VALUE_RULES)
    return (
        with_features(filter_valid_pitches(events))
        .groupBy("play_text", pitch.first_matching_rule().alias("rule_number"))
        .agg(
            count("*").alias("pitches"),
            count_if(n_matching_rules > 1).alias("overridden"),
        )
        .withColumn(TARGET, pitch.get_rule_value(col("rule_number")))
        .select("play_text", "rule_number", TARGET, "pitches", "overridden")
    )
