"""Explicit schemas of the input tables.

Jobs never infer types: each table is read with the schema declared here, so a
changed or corrupt file fails at the scan instead of surfacing as wrong
results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()

SERVICE_REQUESTS = _struct(
    ("unique_id", S), ("created_date", TS), ("closed_date", TS),
    ("resolution_action_updated_date", TS), ("resolution_description", S),
    ("complaint_type", S), ("descriptor", S), ("status", S),
    ("open_data_channel_type", S), ("agency", S), ("agency_name", S), ("bbl", S),
    ("incident_address", S), ("city", S), ("borough", S), ("community_board", S),
    ("incident_zip", S), ("latitude", D), ("longitude", D), ("extracted_at", TS),
)

# Game log: per-side team statistics, in file order.
GAME_SIDE_STATS = [
    "at_bats", "hits", "doubles", "triples", "homeruns", "rbi", "sacrifice_hits",
    "sacrifice_flies", "hit_by_pitch", "walks", "intentional_walks", "strikeouts",
    "stolen_bases", "caught_stealing", "grounded_into_double",
    "first_catcher_interference", "left_on_base", "pitchers_used",
    "individual_earned_runs", "team_earned_runs", "wild_pitches", "balks",
    "putouts", "assists", "errors", "passed_balls", "double_plays", "triple_plays",
]

# Game log: people credited in each game, in file order (each has _id and _name).
GAME_ROLE_PEOPLE = [
    "hp_umpire", "first_base_umpire", "second_base_umpire", "third_base_umpire",
    "lf_umpire", "rf_umpire", "v_manager", "h_manager", "winning_pitcher",
    "losing_pitcher", "saving_pitcher",
]


def _game_log_schema() -> StructType:
    fields: list[tuple[str, object]] = [
        ("date", I), ("number_of_game", I), ("day_of_week", S), ("v_name", S),
        ("v_league", S), ("v_game_number", I), ("h_name", S), ("h_league", S),
        ("h_game_number", I), ("v_score", I), ("h_score", I), ("length_outs", I),
        ("day_night", S), ("completion", S), ("forefeit", S), ("protest", S),
        ("park_id", S), ("attendance", I), ("length_minutes", I),
        ("v_line_score", S), ("h_line_score", S),
    ]
    for side in ("v", "h"):
        fields += [(f"{side}_{stat}", I) for stat in GAME_SIDE_STATS]
    for role in GAME_ROLE_PEOPLE:
        fields += [(f"{role}_id", S), (f"{role}_name", S)]
    fields += [("winning_rbi_batter_id", S), ("winning_rbi_batter_id_name", S)]
    for side in ("v", "h"):
        fields += [(f"{side}_starting_pitcher_id", S), (f"{side}_starting_pitcher_name", S)]
    for side in ("v", "h"):
        for slot in range(1, 10):
            fields += [(f"{side}_player_{slot}_id", S), (f"{side}_player_{slot}_name", S),
                       (f"{side}_player_{slot}_def_pos", D)]
    fields += [("additional_info", S), ("acquisition_info", S)]
    return _struct(*fields)


GAME_LOG = _game_log_schema()

PERSON_CODES = _struct(
    ("id", S), ("last", S), ("first", S), ("player_debut", S), ("mgr_debut", S),
    ("coach_debut", S), ("ump_debut", S),
)

SOCCER_MATCHES = _struct(
    ("id", L), ("country_id", L), ("league_id", L), ("season", S), ("stage", I),
    ("date", S), ("match_api_id", L), ("home_team_api_id", L),
    ("away_team_api_id", L), ("home_team_goal", I), ("away_team_goal", I),
)

SOCCER_TEAMS = _struct(
    ("id", L), ("team_api_id", L), ("team_fifa_api_id", L),
    ("team_long_name", S), ("team_short_name", S),
)

AB_EXPOSURES = _struct(
    ("seq", L), ("user_id", L), ("timestamp", TS), ("group", S),
    ("landing_page", S), ("converted", I),
)

AB_COUNTRIES = _struct(("user_id", L), ("country", S))

SURVEY_RESPONSES = _struct(
    ("ID", S), ("Age", D), ("AttendedBootcamp", D), ("CountryLive", S),
    ("JobRoleInterest", S), ("MoneyForLearning", D), ("MonthsProgramming", D),
)

APPOINTMENTS = _struct(
    ("PatientId", S), ("AppointmentID", L), ("Gender", S), ("ScheduledDay", S),
    ("AppointmentDay", S), ("Age", I), ("Neighbourhood", S), ("Scholarship", I),
    ("Hipertension", I), ("Diabetes", I), ("Alcoholism", I), ("Handcap", I),
    ("SMS_received", I), ("No_show", S),
)

MESSAGES = _struct(
    ("message_id", L), ("handle_id", L), ("is_from_me", I), ("text", S), ("date", L),
)

LIKED_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S))),
    ("music", _struct(("track", S), ("artist", S))),
)

LIKED_VIDEOS = _struct(
    ("request_id", L), ("account_id", L), ("page_number", I), ("fetched_at", TS),
    ("items", ArrayType(LIKED_ITEM, True)),
)

TRACK_CATALOG = _struct(("uri", S), ("track", S), ("artist", S), ("rank", I))

INPUT_SCHEMAS: dict[str, StructType] = {
    "service_requests": SERVICE_REQUESTS,
    "game_log": GAME_LOG,
    "person_codes": PERSON_CODES,
    "soccer_matches": SOCCER_MATCHES,
    "soccer_teams": SOCCER_TEAMS,
    "ab_exposures": AB_EXPOSURES,
    "ab_countries": AB_COUNTRIES,
    "survey_responses": SURVEY_RESPONSES,
    "appointments": APPOINTMENTS,
    "messages": MESSAGES,
    "liked_videos": LIKED_VIDEOS,
    "track_catalog": TRACK_CATALOG,
}
