"""End-to-end jobs over a folder of stored tables.

Each job takes a session and the folder holding the input tables (Parquet,
one file or folder per table) and returns a DataFrame; run parameters come
from a ``RunConfig``.  Jobs that write (request sheets, partitioned reports,
snapshots, summary sets) write below the session's shared checkpoint folder
and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.operators import (
    edited, exports, fixtures, guide, magazine, report, season, spans, summary, winter)
from airwave.operators import request_status as requests
from airwave.plans.config import DEFAULT, RunConfig
from airwave.session import checkpoint_root, materialize, run_folder, stored_once
from airwave.sources import export_store as export_files
from airwave.sources import pages as page_src
from airwave.sources import sinks
from airwave.sources.tables import Tables
from airwave.sources.workbooks import unpack_workbooks


# ---- shared building blocks --------------------------------------------------

def _programme(t: Tables) -> DataFrame:
    return exports.clean_programme_export(t.export_grid)


def _crosstab(t: Tables) -> DataFrame:
    return exports.clean_crosstab_export(t.export_grid)


def _slots_export(t: Tables) -> DataFrame:
    return exports.clean_slot_export(t.export_grid)


def _rated(t: Tables, cfg: RunConfig = DEFAULT) -> DataFrame:
    return spans.rated_airings(_programme(t), _crosstab(t), cfg.season)


def _fixtures(t: Tables, cfg: RunConfig = DEFAULT) -> DataFrame:
    return fixtures.build_fixtures(t.web_pages, t.team_aliases, t.team_names, cfg.fixture_season)


def _matched(t: Tables, cfg: RunConfig = DEFAULT) -> DataFrame:
    return report.matched_airings(_rated(t, cfg), _fixtures(t, cfg), t.team_aliases, t.team_names)


def _report(t: Tables, cfg: RunConfig = DEFAULT) -> DataFrame:
    return report.match_report(_matched(t, cfg))


def _guide_slots(t: Tables, cfg: RunConfig) -> DataFrame:
    return guide.build_guide_slots(t.web_pages, t.manual_guide, t.keyword_rules, cfg.guide_as_of,
                                   cfg.guide_channel)


def _kept(t: Tables, cfg: RunConfig) -> DataFrame:
    return summary.keep_live_or_first(summary.headline_metrics(_report(t, cfg)))


def _with_sheet(lines: DataFrame, league: str | None = None) -> DataFrame:
    """Store request lines and write them as headerless sheets, one per league."""
    lines = stored_once(lines, "request-lines")
    sinks.write_request_sheet(lines if league is None else lines.withColumn("league", F.lit(league)),
                              run_folder(lines.sparkSession, "request-sheets"))
    return lines


# ---- ratings exports ----------------------------------------------------------

def clean_programme_export(spark: SparkSession, path: str) -> DataFrame:
    return _programme(Tables(spark, path))


def clean_crosstab_export(spark: SparkSession, path: str) -> DataFrame:
    return _crosstab(Tables(spark, path))


def clean_slot_export(spark: SparkSession, path: str) -> DataFrame:
    return _slots_export(Tables(spark, path))


def ingest_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The export sheets of all stored workbooks as one cell grid."""
    return unpack_workbooks(Tables(spark, path).workbooks.select("path", "content"),
                            [layout.sheet for layout in exports.LAYOUTS.values()])


def export_store(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Bring the store of cleaned exports up to date and return its rows.

    ``store`` names a folder that later runs go on with; without one the run starts a new store.
    """
    folder = store or run_folder(spark, "export-store")
    export_files.update_export_store(Tables(spark, path).workbooks, folder)
    return export_files.stored_exports(spark, folder)


def detect_header_rows(spark: SparkSession, path: str) -> DataFrame:
    return exports.detect_header_rows(Tables(spark, path).export_grid)


def tag_report_files(spark: SparkSession, path: str) -> DataFrame:
    return exports.tag_report_files(Tables(spark, path).export_grid)


def market_rejects(spark: SparkSession, path: str) -> DataFrame:
    return exports.market_rejects(Tables(spark, path).export_grid)


def metrics_long(spark: SparkSession, path: str) -> DataFrame:
    return exports.metrics_long(_programme(Tables(spark, path)))


def airing_intervals(spark: SparkSession, path: str) -> DataFrame:
    return spans.airing_intervals(_programme(Tables(spark, path)))


def unknown_channels(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return report.unknown_channels(_programme(t), _slots_export(t), t.channel_codes)


# ---- day spans ----------------------------------------------------------------

def find_day_spans(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return spans.find_day_spans(_programme(Tables(spark, path)), cfg.season)


def unpaired_airings(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return spans.unpaired_airings(_programme(Tables(spark, path)), cfg.season)


def override_span_metrics(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return spans.override_span_metrics(_programme(t), _crosstab(t), cfg.season)


def rated_airings(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _rated(Tables(spark, path), cfg)


def span_requests(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return _with_sheet(spans.span_requests(_programme(t), t.channel_codes, cfg.season))


def drop_lead_in_day(spark: SparkSession, path: str) -> DataFrame:
    return spans.drop_lead_in_day(_programme(Tables(spark, path)))


def write_request_sheet(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the span request lines, one headerless sheet per league, and read them back."""
    t = Tables(spark, path)
    out = run_folder(spark, "request-sheets")
    sinks.write_request_sheet(spans.span_requests(_programme(t), t.channel_codes, cfg.season), out)
    return sinks.read_request_sheet(spark, out)


# ---- guide channel ------------------------------------------------------------

def extract_guide_entries(spark: SparkSession, path: str) -> DataFrame:
    return guide.extract_guide_entries(Tables(spark, path).web_pages)


def guide_gap_dates(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return guide.guide_gap_dates(t.web_pages, t.manual_guide)


def guide_coverage(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return guide.guide_coverage(t.web_pages, t.manual_guide, cfg.season_start, cfg.season_end)


def select_backfill(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return guide.select_backfill(guide.guide_gap_dates(t.web_pages, t.manual_guide), t.manual_guide)


def latest_page_fetch(spark: SparkSession, path: str) -> DataFrame:
    return page_src.latest_page_fetch(Tables(spark, path).web_pages)


def parse_guide_titles(spark: SparkSession, path: str) -> DataFrame:
    return guide.parse_guide_titles(guide.extract_guide_entries(Tables(spark, path).web_pages))


def build_guide_slots(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write and return the slots; dates that nobody has typed in yet are listed beside them."""
    t = Tables(spark, path)
    football = t.web_pages.filter(F.col("url").contains(guide.FOOTBALL_GUIDE))
    guide.unfilled_gaps(guide.guide_gap_dates(football, t.manual_guide)) \
        .write.parquet(run_folder(spark, "guide-dates-to-type-in"))
    return stored_once(_guide_slots(t, cfg), "guide-slots")


def split_at_day_boundary(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return guide.split_at_day_boundary(_guide_slots(Tables(spark, path), cfg))


def guide_requests(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    lines = guide.guide_requests(_guide_slots(t, cfg), t.channel_codes, cfg.guide_league, cfg.season,
                                 cfg.period_start, cfg.period_end)
    return _with_sheet(lines, cfg.guide_league)


def guide_airings(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return guide.guide_airings(_guide_slots(t, cfg), _slots_export(t), cfg.guide_league,
                               cfg.guide_league, cfg.season, cfg.period_start, cfg.period_end)


# ---- fixtures -----------------------------------------------------------------

def extract_fixture_rows(spark: SparkSession, path: str) -> DataFrame:
    return fixtures.extract_fixture_rows(Tables(spark, path).web_pages)


def fill_fixture_dates(spark: SparkSession, path: str) -> DataFrame:
    rows = fixtures.extract_fixture_rows(Tables(spark, path).web_pages)
    return fixtures.fill_fixture_dates(rows).select("page_id", "row_no", "date_text", "date")


def build_fixtures(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the fixture list and return it."""
    return stored_once(_fixtures(Tables(spark, path), cfg), "fixtures")


def fixture_timeslot(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return fixtures.fixture_timeslot(_fixtures(Tables(spark, path), cfg))


def page_manifest(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return fixtures.page_manifest(Tables(spark, path).web_pages, list(cfg.fixture_codes),
                                  cfg.fixture_season, cfg.first_round, cfg.last_round)


def unmapped_teams(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    rows = fixtures.extract_fixture_rows(page_src.latest_pages(fixtures.fixture_pages(t.web_pages)))
    return report.unmapped_teams(rows, _rated(t, cfg), t.team_aliases)


# ---- match report -------------------------------------------------------------

def match_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the report by league and the rejected airings with their reason; return the report."""
    matched = stored_once(_matched(Tables(spark, path), cfg), "matched-airings")
    report.match_rejects(matched).write.parquet(run_folder(spark, "match-rejects"))
    rows, folder = report.match_report(matched), run_folder(spark, "match-report")
    sinks.write_partitioned(rows, folder, "league")
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def match_rejects(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return report.match_rejects(_matched(Tables(spark, path), cfg))


def withheld_leagues(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return report.withheld_leagues(report.match_rejects(_matched(Tables(spark, path), cfg)))


def _season_report(t: Tables, cfg: RunConfig) -> DataFrame:
    """Airings of both sources with their fixture or reject reason."""
    shown = season.guide_channel_airings(
        _guide_slots(t, cfg), exports.clean_slot_export(t.slot_grid), cfg.report_leagues, cfg.season,
        cfg.season_start, cfg.season_end)
    return season.season_report(_rated(t, cfg), shown, _fixtures(t, cfg), t.team_aliases, t.team_names)


def season_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """All airings of the season; released reports and rejects are written beside the result."""
    rows = season.with_release(stored_once(_season_report(Tables(spark, path), cfg), "season-airings"))
    season.write_season_report(rows, run_folder(spark, "season-report"))
    return rows


def match_coverage(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return season.match_coverage(_fixtures(t, cfg), _season_report(t, cfg), cfg.report_leagues)


def parse_airing_titles(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return report.parse_airing_titles(_programme(t), t.keyword_rules)


def round_report_metrics(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return report.round_report_metrics(_report(t, cfg), t.precision_spec).select(
        "file", "row_no", "metrics")


def _metric_names(t: Tables) -> list[tuple[str, str]]:
    """Metric columns of the delivery layout: the header names of the programme exports.

    Bounded by the export layout (targets × metrics), not by the data.
    """
    headers = exports.metric_headers(t.export_grid.filter(F.col("sheet") == exports.PROGRAMME.sheet),
                                     exports.PROGRAMME)
    names = headers.select(F.posexplode("names").alias("pos", "h")).groupBy("h.target", "h.name") \
        .agg(F.min("pos").alias("pos")).orderBy("pos", "target", "name").collect()
    return [(r["target"], r["name"]) for r in names]


def format_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    rounded = report.round_report_metrics(_report(t, cfg), t.precision_spec)
    return report.format_report(rounded, _metric_names(t))


def sort_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return report.sort_report(_report(Tables(spark, path), cfg))


def reach_requests(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return _with_sheet(report.reach_requests(_report(t, cfg), t.channel_codes, cfg.reach_league, cfg.season_start,
                                             cfg.period_end), cfg.reach_league)


def request_status(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The season's rating requests with their status; a sheet asks again for the open ones."""
    t = Tables(spark, path)
    asked = requests.season_requests(_programme(t), _guide_slots(t, cfg), t.magazine_log, cfg.report_leagues,
                                     cfg.season, cfg.magazine_channel)
    answers = requests.answered_keys(_crosstab(t), exports.clean_slot_export(t.slot_grid))
    rows = stored_once(requests.request_status(asked, answers, t.channel_codes), "request-status")
    sinks.write_request_sheet(rows.filter("status = 'open'").select("league", "line").distinct(),
                              run_folder(spark, "request-sheets"))
    return rows.drop("line").distinct()


def replace_league_partition(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Store the report by league, rewrite one league with its period rows, read it back."""
    t = Tables(spark, path)
    rows = materialize(_report(t, cfg).select("file", "row_no", "league", "date"))
    out = run_folder(spark, "report-by-league")
    sinks.write_partitioned(rows, out, "league")
    rewrite = rows.filter(F.col("date").between(F.lit(cfg.period_start).cast("date"),
                                                F.lit(cfg.period_end).cast("date")))
    table = "report_by_league_" + os.path.basename(out).replace("-", "_")
    sinks.replace_partition(spark, rewrite, out, "league", cfg.replace_league, table)
    return spark.read.parquet(out).select("file", "row_no", "league", "date")


def roll_forward_history(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Roll the report snapshot forward from the history date to the end of the period."""
    t = Tables(spark, path)
    rows = materialize(_report(t, cfg).select("file", "row_no", "league", "market", "channel", "date",
                                         "start_ts"))
    out = run_folder(spark, "report-history")
    key = ["league", "market", "channel", "date", "start_ts"]
    history = rows.filter(F.col("date") < F.lit(cfg.period_start).cast("date"))
    period = rows.filter(F.col("date").between(F.lit(cfg.period_start).cast("date"),
                                               F.lit(cfg.period_end).cast("date")))
    sinks.roll_forward(spark, out, history, cfg.history_as_of, key)
    sinks.roll_forward(spark, out, period, cfg.period_end, key)
    stored = spark.read.parquet(out)
    return stored.filter(F.col("as_of") == F.lit(cfg.period_end).cast("date")).select(
        "as_of", "file", "row_no", "league", "market", "channel", "date", "start_ts")


# ---- summaries ----------------------------------------------------------------

def league_summary(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.league_summary(_report(Tables(spark, path), cfg))


def subset_summary(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.subset_summary(_report(Tables(spark, path), cfg))


def period_summaries(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.period_summaries(_report(Tables(spark, path), cfg), cfg.update_start,
                                    cfg.season_start, cfg.update_end)


def complete_league_summary(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.complete_league_summary(summary.league_summary(_report(Tables(spark, path), cfg)),
                                           list(cfg.expected_leagues))


def keep_live_or_first(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _kept(Tables(spark, path), cfg).select(
        "file", "row_no", "league", "round", "channel", "detail", "air_type", "start_ts")


def channel_breakdown(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.channel_breakdown(_kept(Tables(spark, path), cfg))


def blank_repeated_labels(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.blank_repeated_labels(summary.channel_breakdown(_kept(Tables(spark, path), cfg)))


def live_share_by_league(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.live_share_by_league(summary.channel_breakdown(_kept(Tables(spark, path), cfg)))


def audience_profile(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.audience_profile(_report(Tables(spark, path), cfg))


def live_match_audience(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.live_match_audience(_report(Tables(spark, path), cfg))


def first_run_audience(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.first_run_audience(_report(Tables(spark, path), cfg))


def top_live_match_per_round(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    rep = stored_once(summary.headline_metrics(_report(Tables(spark, path), cfg)), "headline-report")
    return summary.top_live_match_per_round(summary.live_match_audience(rep), rep)


def top_first_run_match_per_round(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return summary.top_first_run_match_per_round(summary.first_run_audience(_report(Tables(spark, path), cfg)))


def top_match_per_league(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    winners = summary.top_first_run_match_per_round(summary.first_run_audience(_report(Tables(spark, path), cfg)))
    return summary.top_match_per_league(winners)


def _summary_tables(t: Tables, cfg: RunConfig) -> dict[str, DataFrame]:
    rep = stored_once(summary.headline_metrics(_report(t, cfg)), "headline-report")
    breakdown = summary.channel_breakdown(summary.keep_live_or_first(rep))
    labels = summary.blank_repeated_labels(breakdown)
    first_run = summary.first_run_audience(rep)
    winners = summary.top_first_run_match_per_round(first_run)
    return {
        "period_summaries": summary.period_summaries(rep, cfg.update_start, cfg.season_start,
                                                     cfg.update_end),
        "channel_breakdown": breakdown.join(labels, "ord", "left"),
        "top_live_match_per_round": summary.top_live_match_per_round(
            summary.live_match_audience(rep), rep),
        "top_first_run_match_per_round": winners,
        "top_match_per_league": summary.top_match_per_league(winners),
    }


def summary_pack(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The five summary tables of a run as one long table: table name and the row as JSON."""
    tables = _summary_tables(Tables(spark, path), cfg)
    parts = [df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report_set(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Write the five summary tables in place of the last set of the same update; read back their counts."""
    out = f"{checkpoint_root(spark).rstrip('/')}/report-sets/{cfg.season_start}_{cfg.update_end}"
    sinks.write_report_set(_summary_tables(Tables(spark, path), cfg), out)
    return sinks.report_set_counts(spark, out)


# ---- hand-edited reports ------------------------------------------------------

def _edited_rows(spark: SparkSession, path: str, cfg: RunConfig) -> DataFrame:
    """Season rows of every stored edition, unpacked once for all later steps."""
    rows = edited.edited_rows(Tables(spark, path).workbooks)
    return stored_once(edited.within(rows, cfg.season_start, cfg.season_end), "edited-reports")


def read_edited_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One league's rows of a period as each client last edited them."""
    rows = _edited_rows(spark, path, cfg)
    newest = edited.newest_edition(edited.first_files(rows.filter(F.col("league") == cfg.edited_league)))
    return edited.within(newest, cfg.period_start, cfg.period_end)


def report_edition_changes(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return edited.edition_changes(_edited_rows(spark, path, cfg))


def client_summaries(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    rows = edited.edited_rows(Tables(spark, path).workbooks)
    return edited.client_summaries(stored_once(
        rows.filter(F.col("date") >= F.lit(cfg.season_start).cast("date")), "edited-reports"))


# ---- magazine -----------------------------------------------------------------

def magazine_requests(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return _with_sheet(magazine.magazine_requests(t.magazine_log, t.channel_codes, cfg.magazine_channel,
                                                  cfg.period_start, cfg.period_end), magazine.EPISODE)


def magazine_report(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The show's rows per league; titles that still need a translation are listed beside them."""
    t = Tables(spark, path)
    magazine.untranslated_titles(t.magazine_log, t.title_dictionary) \
        .write.parquet(run_folder(spark, "titles-to-translate"))
    return magazine.magazine_report(t.magazine_log, _slots_export(t), t.title_dictionary,
                                    cfg.magazine_channel, cfg.magazine_leagues, cfg.period_start,
                                    cfg.period_end)


def fan_out_segments(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return magazine.fan_out_segments(Tables(spark, path).magazine_log, cfg.magazine_leagues) \
        .select("code", "row_no")


def drop_empty_episodes(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return magazine.drop_empty_episodes(Tables(spark, path).magazine_log, cfg.empty_episode_league)


def rated_magazine(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The rated show per league; log rows without a rating are listed beside the result."""
    t = Tables(spark, path)
    rows = stored_once(magazine.rated_magazine(
        t.magazine_log, exports.clean_slot_export(t.slot_grid), t.title_dictionary, t.precision_spec,
        cfg.magazine_channel, cfg.magazine_leagues), "rated-magazine")
    magazine.unrated_rows(rows).write.parquet(run_folder(spark, "unrated-magazine-rows"))
    return rows


def untranslated_titles(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return magazine.untranslated_titles(t.magazine_log, t.title_dictionary)


# ---- winter sports ------------------------------------------------------------

def ski_schedule(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return winter.ski_schedule(t.web_pages, t.event_codes, cfg.season)


def curling_schedule(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, path)
    return winter.curling_schedule(t.web_pages, t.zone_list, cfg.season)


def winter_calendar(spark: SparkSession, path: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """All races and games held so far; event pages still to be fetched go to a table beside it."""
    t = Tables(spark, path)
    winter.events_to_fetch(winter.extract_event_links(t.web_pages)) \
        .write.parquet(f"{run_folder(spark, 'winter')}/events_to_fetch")
    return winter.winter_calendar(winter.ski_schedule(t.web_pages, t.event_codes, cfg.season),
                                  winter.curling_schedule(t.web_pages, t.zone_list, cfg.season),
                                  t.event_codes, cfg.winter_as_of)


def extract_event_links(spark: SparkSession, path: str) -> DataFrame:
    return winter.extract_event_links(Tables(spark, path).web_pages)


# ---- streams ------------------------------------------------------------------

def guide_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest the stored guide fetches as a stream; return distinct entries of closed days."""
    from airwave.streaming import guide_ingest
    run = run_folder(spark, "guide-stream")
    stream = guide_ingest.page_stream(spark, f"{path}/web_pages.parquet")
    guide_ingest.run_guide_ingest(stream, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return guide_ingest.closed_entries(spark, os.path.join(run, "out"))


def closed_guide_days(spark: SparkSession, path: str) -> DataFrame:
    """Guide entries as they stood once their day was over, delivered by a stream day by day."""
    from airwave.streaming import closed_days, guide_ingest
    run = run_folder(spark, "closed-guide-days")
    stream = guide_ingest.page_stream(spark, f"{path}/web_pages.parquet")
    closed_days.run_closed_days(stream, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return closed_days.closed_days(spark, os.path.join(run, "out"))
