"""The fact tables made row by row in plain Python from staged rows, to compare the library's builds with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

JOIN, FINISH, CLOSE, CLAIM = "tournamentJoined", "tournamentFinished", "tournamentRoomClosed", "tournamentRewardClaimed"


def grouped(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def known(rows: list[dict], column: str, event: str | None = None) -> list:
    """Values of a column that are not NULL, of rows of one event if it is named."""
    return [r[column] for r in rows if r[column] is not None and event in (None, r.get("event_name"))]


def total(rows: list[dict], column: str, event: str):
    """Sum over one event's rows, where other rows give 0 and nothing but NULLs gives NULL."""
    values = [r[column] if r["event_name"] == event else 0 for r in rows]
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def mean(values: list):
    return sum(values) / len(values) if values else None


def games(events: list[dict]) -> list[dict]:
    seated = {
        room: {r["player_id"] for r in rows if r["event_name"] == JOIN} - {None}
        for (room,), rows in grouped(events, "room_id").items()
    }
    played = [r for r in events if r["event_name"] in (JOIN, FINISH, CLOSE, CLAIM)]
    out = []
    for key, rows in grouped(played, "date_utc", "player_id", "tournament_id", "room_id").items():
        latest = {name: max(known(rows, "timestamp_utc", name), default=None) for name in (JOIN, FINISH, CLOSE, CLAIM)}
        if latest[JOIN] is None:
            continue
        game = dict(zip(("date_utc", "player_id", "tournament_id", "room_id"), key, strict=True))
        for column in ("entry_fee", "players_capacity", "play_duration", "score", "position", "reward"):
            game[column] = max(known(rows, column), default=None)
        before = max(known(rows, "balance_before", JOIN), default=None)
        claims = [r for r in rows if r["event_name"] == CLAIM]
        after = max((r["balance_before"] + r["coins_claimed"] for r in claims if r["balance_before"] is not None), default=None)
        if after is None and None not in (before, game["entry_fee"]):
            after = before - game["entry_fee"]
        out.append(game | {
            "joined_time": latest[JOIN], "submit_time": latest[FINISH], "room_close_time": latest[CLOSE], "claim_time": latest[CLAIM],
            "balance_before": before, "balance_after_claim": after, "did_claim_reward": int(bool(claims)),
            "actual_players_in_room": None if key[3] is None else len(seated[key[3]]),
        })
    return out


def player_days(events: list[dict]) -> list[dict]:
    def moment(row: dict) -> tuple:
        balance = row["balance_before"]
        return row["timestamp_utc"] or dt.datetime.max, balance is not None, balance or 0

    out = []
    for (date, player), rows in grouped(events, "date_utc", "player_id").items():
        won = [r for r in rows if r["reward"] > 0]
        out.append({
            "date_utc": date, "player_id": player,
            "balance_day_start": min(rows, key=moment)["balance_before"], "balance_day_end": max(rows, key=moment)["balance_before"],
            "matches_played": len(set(known(rows, "room_id", JOIN))), "matches_claimed": len(set(known(rows, "room_id", CLAIM))),
            "matches_won_reward": len(set(known(won, "room_id", CLAIM))),
            "total_matches_duration": total(rows, "play_duration", FINISH),
            "coins_sink_tournaments": total(rows, "entry_fee", JOIN), "coins_source_tournaments": total(rows, "coins_claimed", CLAIM),
            "revenue": total(rows, "price_usd", "purchase"), "coins_source_purchases": total(rows, "coins_spent", "purchase"),
            "max_score": max(known(rows, "score"), default=None), "avg_score": mean(known(rows, "score")),
            "max_position": min(known(rows, "position"), default=None), "avg_position": mean(known(rows, "position")),
            "max_reward_won_streak": 0, "max_losing_streak": 0,
        })
    return out


def rooms(events: list[dict]) -> list[dict]:
    out = []
    for (room,), rows in grouped([r for r in events if r["room_id"] is not None], "room_id").items():
        opened = min(known(rows, "timestamp_utc", JOIN), default=None)
        closed = max(known(rows, "timestamp_utc", CLOSE), default=None)
        players, capacity = len(set(known(rows, "player_id", JOIN))), max(known(rows, "players_capacity"), default=None)
        out.append({
            "room_id": room, "tournament_id": max(known(rows, "tournament_id"), default=None), "players_capacity": capacity,
            "entry_fee": max(known(rows, "entry_fee"), default=None), "room_open_time": opened, "room_closing_time": closed,
            "actual_players": players, "total_coins_sink": total(rows, "entry_fee", JOIN),
            "total_coins_rewards": total(rows, "reward", CLAIM), "avg_play_duration": mean(known(rows, "play_duration", FINISH)),
            "room_open_duration": None if None in (opened, closed) else (closed - opened) / dt.timedelta(minutes=1),
            "is_closed": int(any(r["event_name"] == CLOSE for r in rows)), "is_full": int(capacity is not None and players >= capacity),
        })
    return out


def cohorts(events: list[dict], installs: list[dict], spend: list[dict]) -> list[dict]:
    of_player = grouped(installs, "player_id", "install_country")
    revenue: dict[tuple, dict[int, Decimal]] = defaultdict(lambda: defaultdict(Decimal))
    for event in events:
        if None in (event["price_usd"], event["player_id"], event["country_code"], event["date_utc"]):
            continue
        for install in of_player.get((event["player_id"], event["country_code"]), ()):
            if install["install_date"] is not None and install["install_date"] <= event["date_utc"]:
                cohort = install["install_date"], install["media_source"], event["country_code"]
                revenue[cohort][(event["date_utc"] - install["install_date"]).days] += event["price_usd"]
    spent = grouped(spend, "install_date", "media_source", "country")
    out = []
    for cohort, by_age in revenue.items():
        lines = known(spent.get(cohort, []), "spend")
        cost, so_far = (sum(lines) if lines else None), Decimal(0)
        for age in sorted(by_age):
            so_far += by_age[age]
            share = (so_far * 100 / cost).quantize(Decimal("0.1"), ROUND_HALF_UP) if cost and cost > 0 else None
            out.append(dict(zip(("install_date", "media_source", "country"), cohort, strict=True)) | {
                "days_since_install": age, "cumulative_revenue": so_far, "total_spend": cost, "roas_percentage": share,
            })
    return out
