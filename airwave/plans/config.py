"""Run parameters of a report run.

A report run covers one season and an update period; these defaults describe
the 2024/2025 season's October run.  Every job takes its parameters
explicitly, so another run passes its own ``RunConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass

from airwave.functions.text import SEASON


@dataclass(frozen=True)
class RunConfig:
    season: str = SEASON
    season_start: str = "2024-08-16"
    season_end: str = "2025-05-27"
    # the month the guide and magazine jobs request
    period_start: str = "2024-10-01"
    period_end: str = "2024-10-31"
    # the weekly update of the summaries
    update_start: str = "2024-10-21"
    update_end: str = "2024-10-27"
    # history snapshot that the period rolls forward from
    history_as_of: str = "2024-09-30"
    guide_league: str = "EPL"
    guide_channel: str = "CCTV Football Channel"
    magazine_channel: str = "CCTV Sports Plus"
    magazine_leagues: tuple[str, ...] = ("GER", "ESP", "EPL")
    empty_episode_league: str = "GER"
    edited_league: str = "EPL"
    reach_league: str = "Ligue 1"
    replace_league: str = "EPL"
    winter_as_of: str = "2025-02-28"
    guide_as_of: str = "2025-06-01 02:00:00"
    fixture_codes: tuple[str, ...] = ("epl", "esp", "ger", "fra", "ita")
    first_round: int = 1
    last_round: int = 38
    expected_leagues: tuple[str, ...] = ("EPL", "La Liga", "Bundesliga", "Ligue 1", "Serie A")
    # leagues with a match report of their own
    report_leagues: tuple[str, ...] = ("EPL", "La Liga", "Bundesliga", "Ligue 1")

    @property
    def fixture_season(self) -> str:
        """The season as the addresses of fixture pages write it."""
        return self.season.replace("/", "-")


DEFAULT = RunConfig()
