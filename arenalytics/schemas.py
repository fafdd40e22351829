"""Declared schemas of the raw inputs and column orders of the built tables."""

from pyspark.sql import types as T

RAW_EVENTS = "raw_events"
RAW_INSTALLS = "raw_installs_attribution_table"
RAW_SPEND = "raw_marketing_spend_table"

STG_EVENTS = "stg_events"
STG_INSTALLS = "stg_installs_attribution_table"
STG_SPEND = "stg_marketing_spend_table"
FCT_GAMES = "fct_games"
DAILY_PLAYER = "daily_player"
FCT_ROOMS = "fct_rooms"
FCT_ROAS = "fct_marketing_roas_cohort"


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def fields(spec: str) -> T.StructType:
    """Nullable fields from ``"name type, name type, ..."``."""
    pairs = [item.strip().split(" ") for item in spec.split(", ")]
    return T.StructType([T.StructField(n, _type(t), True) for n, t in pairs])


RAW_EVENTS_SCHEMA = fields(
    "timestamp_utc string, date_utc string, event_name string, player_id string, level int, "
    "balance_before bigint, country_code string, tournament_id string, room_id string, "
    "entry_fee bigint, coins_spent bigint, players_capacity int, play_duration double, "
    "score bigint, position int, reward bigint, coins_claimed bigint, purchase_id string, "
    "product_id string, price_usd decimal(10,2), loaded_at timestamp"
)
RAW_INSTALLS_SCHEMA = fields(
    "install_date string, install_country string, player_id string, media_source string"
)
RAW_SPEND_SCHEMA = fields("date_utc string, media_source string, country string, spend double")

STAGED_EVENTS_SCHEMA = fields(
    "timestamp_utc timestamp_ntz, date_utc date, event_name string, player_id string, level int, "
    "balance_before bigint, country_code string, tournament_id string, room_id string, "
    "entry_fee bigint, coins_spent bigint, players_capacity int, play_duration double, "
    "score bigint, position int, reward bigint, coins_claimed bigint, purchase_id string, "
    "product_id string, price_usd decimal(10,2), stg_created_date timestamp"
)
STAGED_INSTALLS_SCHEMA = fields(
    "install_date date, media_source string, install_country string, player_id string, "
    "stg_created_date timestamp"
)
STAGED_SPEND_SCHEMA = fields(
    "install_date date, media_source string, country string, spend decimal(10,2)"
)

GAMES_SCHEMA = fields(
    "date_utc date, player_id string, joined_time timestamp_ntz, submit_time timestamp_ntz, "
    "room_close_time timestamp_ntz, play_duration double, balance_before bigint, "
    "balance_after_claim bigint, tournament_id string, room_id string, entry_fee bigint, "
    "players_capacity int, actual_players_in_room bigint, score bigint, position int, "
    "reward bigint, did_claim_reward int, claim_time timestamp_ntz, fct_created_date timestamp"
)
PLAYER_DAYS_SCHEMA = fields(
    "date_utc date, player_id string, balance_day_start bigint, balance_day_end bigint, "
    "matches_played bigint, total_matches_duration double, matches_won_reward bigint, "
    "matches_claimed bigint, coins_sink_tournaments bigint, coins_source_tournaments bigint, "
    "max_score bigint, avg_score double, max_position int, avg_position double, "
    "max_reward_won_streak int, max_losing_streak int, revenue decimal(20,2), "
    "coins_source_purchases bigint"
)
ROOMS_SCHEMA = fields(
    "room_id string, tournament_id string, players_capacity int, entry_fee bigint, "
    "room_open_time timestamp_ntz, room_closing_time timestamp_ntz, actual_players bigint, "
    "total_coins_sink bigint, total_coins_rewards bigint, avg_play_duration double, "
    "room_open_duration double, is_closed int, is_full int"
)
ROAS_SCHEMA = fields(
    "install_date date, media_source string, country string, days_since_install int, "
    "cumulative_revenue decimal(30,2), total_spend decimal(20,2), roas_percentage decimal(10,1), "
    "fct_created_date timestamp"
)

# Audit columns that record when a row was built rather than what it says.
AUDIT_COLUMNS = ("stg_created_date", "fct_created_date")
