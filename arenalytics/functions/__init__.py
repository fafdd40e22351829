"""Named column expressions shared by every table and report."""

from arenalytics.functions.events import (
    APP_ERROR, CLAIM, CLOSE, FINISH, JOIN, PURCHASE, REFUND, SESSION, GAME_EVENTS,
    is_event,
)
