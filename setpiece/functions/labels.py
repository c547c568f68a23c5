"""Conditional labels. Every branch is explicit, so a null input gives null
unless a rule says otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setpiece.config import DIRECT_CONTACT_TYPES


def result(goals_for: Column, goals_against: Column) -> Column:
    """'Win', 'Loss' or 'Draw' from one side's view; null if a score is null."""
    return (
        F.when(goals_for > goals_against, "Win")
        .when(goals_for < goals_against, "Loss")
        .when(goals_for == goals_against, "Draw")
    )


def points(goals_for: Column, goals_against: Column) -> Column:
    """League points: 3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).when(goals_for < goals_against, 0)


def focal_result(home: Column, away: Column, home_result: Column, away_result: Column, focal: str) -> Column:
    return F.when(home == focal, home_result).when(away == focal, away_result)


def opposition(home: Column, away: Column, focal: str) -> Column:
    """The other team; a match without the focal team yields its home team."""
    return F.when(home == focal, away).otherwise(home)


def length_class(pass_length: Column, long_m: float) -> Column:
    return F.when(pass_length > long_m, "Long").when(pass_length <= long_m, "Short")


def delivery_side(y: Column, split_y: float) -> Column:
    return F.when(y < split_y, "Left").when(y >= split_y, "Right")


def phase(possession_team: Column, focal: str) -> Column:
    return F.when(possession_team == focal, "Offensive").when(possession_team != focal, "Defensive")


def contact_outcome(first_pass_outcome: Column) -> Column:
    """Outcome of the delivery: lost when incomplete or out, won when completed."""
    return F.when(first_pass_outcome.isin("Incomplete", "Out"), "Lost").when(first_pass_outcome.isNull(), "Won")


def contact_target(second_type: Column, third_type: Column) -> Column:
    """1-based place of the first contact in the sequence, from the 2nd and 3rd types."""
    return (
        F.when((second_type == "Ball Receipt*") & (third_type == "Pressure"), 4)
        .when(second_type == "Ball Receipt*", 3)
        .when(second_type == "Pressure", 4)
        .when(second_type.isin(*DIRECT_CONTACT_TYPES), 2)
    )


def shot_class(outcome: Column) -> Column:
    """Outcome class of a shot; unknown outcomes such as 'Saved to Post' give null."""
    return (
        F.when(outcome.isin("Saved", "Post"), "On Target")
        .when(outcome == "Goal", "Goal")
        .when(outcome.isin("Off T", "Wayward", "Saved Off Target"), "Off Target")
        .when(outcome == "Blocked", "Blocked")
    )


def possession_outcome(last_shot_class: Column) -> Column:
    return F.when(last_shot_class.isNull(), "No shot").otherwise("Shot")


def yes_no(condition: Column) -> Column:
    """'YES' for true, 'NO' for false, null for unknown."""
    return F.when(condition, "YES").when(~condition, "NO")


# Right-closed minute edges per period and the bucket label each closes.
MINUTE_BUCKETS = {
    1: ((15, "0 - 15"), (30, "15 - 30"), (45, "30 - 45")),
    2: ((60, "45 - 60"), (75, "60 - 75"), (90, "75 - 90")),
}
# Label for minutes past the last edge of a period.
STOPPAGE_LABELS = {1: "+45", 2: "+90"}


def minute_bucket(period: Column, minute: Column) -> Column:
    expr = None
    for p, edges in MINUTE_BUCKETS.items():
        for edge, label in edges:
            cond = (period == p) & (minute <= edge)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        expr = expr.when((period == p) & (minute > edges[-1][0]), STOPPAGE_LABELS[p])
    return expr


def player_side(possession_team: Column, teammate: Column, focal: str, focal_label: str, opp_label: str) -> Column:
    """Side of a frame player from the focal team's view."""
    same = (possession_team == focal) == teammate
    return F.when(same, focal_label).when(~same, opp_label)


def possession_side(possession_team: Column, focal: str, focal_label: str, opp_label: str) -> Column:
    return F.when(possession_team == focal, focal_label).otherwise(opp_label)


def player_role(keeper: Column, actor: Column) -> Column:
    return F.when(keeper, "Keeper").when(actor, "Taker").when(~actor, "Player")


def box_balance(focal_count: Column, opp_count: Column) -> Column:
    return (
        F.when(focal_count > opp_count, "Superiority")
        .when(focal_count == opp_count, "Balance")
        .when(focal_count < opp_count, "Inferiority")
    )


def opponent_tier(points_per_match: Column) -> Column:
    p = points_per_match
    return (
        F.when((p >= 0) & (p <= 1), "Tier 3")
        .when((p > 1) & (p <= 2), "Tier 2")
        .when((p > 2) & (p <= 3), "Tier 1")
    )
