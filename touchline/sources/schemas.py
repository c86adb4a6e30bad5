"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)

# Tactics score columns that are summed to compute team strength.
ATTRIBUTES = (
    "buildupplayspeed",
    "buildupplaypassing",
    "chancecreationpassing",
    "chancecreationcrossing",
    "defenceaggression",
    "defenceteamwidth",
)

# Feature columns for all models, in the same order as the model weights.
FEATURES = (
    "home_advantage",
    "rating_difference",
    "form_difference",
    "h2h_home_win_rate",
    "recent_goal_diff",
)
_FEATURE_FIELDS = dict.fromkeys(FEATURES, DOUBLE) | {"home_advantage": INT}

# Match columns other than the match ID.
MATCH_FIELDS = {
    "match_date": TIMESTAMP,
    "home_team_api_id": LONG,
    "away_team_api_id": LONG,
    "home_team_goal": INT,
    "away_team_goal": INT,
}


def struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "match_records": struct(id=LONG, **MATCH_FIELDS),
    "teams": struct(team_api_id=LONG, team_long_name=STRING),
    "team_attributes": struct(
        team_api_id=LONG, **dict.fromkeys(ATTRIBUTES, INT), rated_on=TIMESTAMP
    ),
    "match_updates": struct(
        update_id=LONG,
        sent_at=TIMESTAMP,
        match_id=LONG,
        **MATCH_FIELDS,
        withdrawn=BOOLEAN,
        remark=STRING,
    ),
    "cohorts": struct(cohort_name=STRING, target_teams=ArrayType(STRING)),
    "scenarios": struct(
        scenario_id=LONG, requested_at=TIMESTAMP, model_name=STRING, **_FEATURE_FIELDS
    ),
    "match_features": struct(
        match_api_id=LONG,
        match_date=TIMESTAMP,
        home_team=STRING,
        away_team=STRING,
        **_FEATURE_FIELDS,
        match_outcome=INT,
    ),
    "saved_models": struct(
        model_name=STRING,
        feature_mean=VECTOR,
        feature_scale=VECTOR,
        layers=ArrayType(struct(weights=ArrayType(VECTOR), bias=VECTOR)),
    ),
    "forecasts": struct(
        forecast_id=LONG,
        issued_at=TIMESTAMP,
        model_name=STRING,
        match_id=LONG,
        prediction=INT,
        probability=VECTOR,
    ),
    "search_trials": struct(
        search_id=LONG,
        generation=INT,
        candidate=INT,
        c=DOUBLE,
        max_iter=INT,
        cv_accuracy=DOUBLE,
    ),
}
