"""Event vocabulary of the client telemetry.

Event names are case-sensitive; any other name is kept and flows into the
tables that do not filter on the name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that carry meaning, as the game client sends them.
JOIN = "tournamentJoined"
FINISH = "tournamentFinished"
CLOSE = "tournamentRoomClosed"
CLAIM = "tournamentRewardClaimed"
PURCHASE = "purchase"
REFUND = "purchaseRefund"
SESSION = "sessionStart"
APP_ERROR = "appError"

GAME_EVENTS = (JOIN, FINISH, CLOSE, CLAIM)


def is_event(name: str, column: str = "event_name") -> Column:
    """True where the event name equals ``name`` exactly."""
    return F.col(column) == F.lit(name)
