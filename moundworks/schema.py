"""Pitch table names and schemas, and defaults shared by all jobs."""

SEED = 42
TRAIN_SEASON = 2024
SCORING_SEASON = 2025

# Pitch types used for modeling: four-seam fastballs and sinkers.
FASTBALL_TYPES = ("FF", "SI")

BRONZE_TABLE = "bronze_games"
SILVER_TABLE = "silver_pitches"
PREDICTIONS_TABLE = "pitch_predictions"

PITCH_KEY = ("game_pk", "at_bat_index", "pitch_number")
IDENTITY_COLUMNS = (
    *PITCH_KEY,
    "season",
    "game_date",
    "pitcher_id",
    "pitcher_name",
    "pitch_type",
)

# Model inputs, in the order the models expect.
BASIC_INPUTS = ("release_speed", "spin_rate", "pfx_x_hnorm", "pfx_z", "extension")
NUMERIC_INPUTS = (
    "release_speed",
    "spin_rate",
    "spin_direction",
    "pfx_x_hnorm",
    "pfx_z",
    "release_x_hnorm",
    "release_z",
    "extension",
    "vaa",
)
HAND_INPUTS = ("p_throws", "stand")
MODEL_INPUTS = (*NUMERIC_INPUTS, *HAND_INPUTS)

TARGET = "pitch_rv"
PREDICTED = "predicted_run_value"
ACTUAL = "actual_run_value"

# The columns of the silver pitch table, in order.
SILVER_COLUMNS = (
    *IDENTITY_COLUMNS,
    *HAND_INPUTS,
    "release_speed",
    "spin_rate",
    "spin_direction",
    "pfx_x",
    "pfx_z",
    "pfx_x_hnorm",
    "release_x",
    "release_x_hnorm",
    "release_z",
    "extension",
    "plate_x",
    "plate_z",
    "vx0",
    "vy0",
    "vz0",
    "ax",
    "ay",
    "az",
    "vaa",
    "pitch_rv",
    "is_whiff",
    "call_code",
    "call_description",
    "pitch_description",
    "play_event",
    "play_event_type",
    "pre_balls_count",
    "pre_strikes_count",
    "file_path",
    "file_batch_time",
)

# Canonical schema for the subset of pitch columns published as CSV.
PITCH_TABLE_TYPES = {
    "game_pk": "bigint",
    "at_bat_index": "int",
    "pitch_number": "int",
    "season": "int",
    "game_date": "date",
    "pitcher_id": "bigint",
    "pitcher_name": "string",
    "pitch_type": "string",
    **dict.fromkeys(NUMERIC_INPUTS, "double"),
    **dict.fromkeys(HAND_INPUTS, "string"),
    TARGET: "decimal(3,3)",
    "plate_x": "double",
    "plate_z": "double",
    "pre_balls_count": "int",
    "pre_strikes_count": "int",
    "file_path": "string",
    "file_batch_time": "timestamp",
}
