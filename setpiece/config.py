"""Parameters of the corner analysis, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field

# Club the shipped season archive is built around; a session setting overrides it.
DEFAULT_FOCAL_TEAM = "Wupperfeld SC"
FOCAL_TEAM_SETTING = "setpiece.focalTeam"

# Team names whose 'ö' the provider delivers as U+FFFD, with the repaired spelling.
DEFAULT_NAME_REPAIRS = (
    ("Borussia H�henstein", "Borussia Höhenstein"),
    ("FC K�hlerwald", "FC Köhlerwald"),
)

# Second-event types after which the delivery itself is the first contact.
DIRECT_CONTACT_TYPES = (
    "Goal Keeper",
    "Duel",
    "Ball Recovery",
    "Foul Committed",
    "Pass",
    "Clearance",
)


@dataclass(frozen=True)
class CornerConfig:
    """Everything that steers the corner analysis.

    focal_team is the club whose view the labels take; the other fields are
    pitch geometry (metres, x 0-120 toward the opponent goal, y 0-80) and
    labels.
    """

    focal_team: str
    focal_label: str = "FOCAL"
    opponent_label: str = "OPP"
    long_delivery_m: float = 10.0
    side_split_y: float = 40.0
    attacking_x: float = 80.0
    zone_x_range: tuple[float, float, int] = (80.0, 120.0, 10)
    zone_y_range: tuple[float, float, int] = (0.0, 80.0, 15)
    box_min_x: float = 102.0
    box_y_range: tuple[float, float] = (18.0, 62.0)
    name_repairs: tuple[tuple[str, str], ...] = field(default=DEFAULT_NAME_REPAIRS)

    def zone_edges(self, axis: str) -> list[float]:
        lo, hi, n = self.zone_x_range if axis == "x" else self.zone_y_range
        step = (hi - lo) / n
        return [lo + i * step for i in range(n + 1)]


def config_for(spark=None, focal_team: str | None = None) -> CornerConfig:
    """Config for an explicit focal team, else the session setting, else the default."""
    if focal_team is None and spark is not None:
        focal_team = spark.conf.get(FOCAL_TEAM_SETTING, None)
    return CornerConfig(focal_team=focal_team or DEFAULT_FOCAL_TEAM)
