"""Small hand-made tables for rule tests (all names and numbers are made up)."""

from __future__ import annotations

import datetime as dt

_INT = {"match_id", "inning", "over", "ball", "batsman_runs", "extra_runs", "total_runs", "wide_runs",
        "noball_runs", "bye_runs", "legbye_runs", "penalty_runs", "is_wicket"}

DEFAULTS = {
    "match_id": 1, "inning": 1, "over": 1, "ball": 1, "batting_team": "Alpha", "bowling_team": "Beta",
    "batsman": "A One", "non_striker": "B Two", "bowler": "Z Bowler", "batsman_runs": 0, "extra_runs": 0,
    "total_runs": 0, "wide_runs": 0, "noball_runs": 0, "bye_runs": 0, "legbye_runs": 0, "penalty_runs": 0,
    "extra_type": None, "is_wicket": 0, "player_dismissed": None, "dismissal_kind": None, "fielder": None,
    "batsman_hand": "Right", "received_at": dt.datetime(2020, 1, 1), "season": "2020", "venue": "Ground",
    "match_winner": "Alpha", "team1": "Alpha", "team2": "Beta", "toss_winner": "Alpha", "toss_decision": "bat",
}


def over_sequence(runs_list, wicket_at=None, **common):
    """Consecutive legal deliveries of one bowler: over 1 balls 1-6, then over 2 ..."""
    rows = []
    for i, r in enumerate(runs_list):
        row = {"over": i // 6 + 1, "ball": i % 6 + 1, "runs": r, **common}
        if wicket_at is not None and i in wicket_at:
            row.update(is_wicket=1, player_dismissed=common.get("batsman", "A One"), dismissal_kind="bowled")
        rows.append(row)
    return rows
