"""Audience summaries over the match report.

"The four measures" are ``nn`` (rows), ``total_time`` (summed seconds / 86400),
``cul_tvr`` and ``cul_rch`` (sums of the All 4 years + TVR(000) and Rch(000)
metrics; reach is summed gross, not deduplicated).

Plan shape: every summary is a hash aggregate with map-side partial
aggregation, so a hot league or channel is pre-aggregated before the
shuffle.  Windows run either over one match on one channel (tiny groups) or
over already-aggregated rows, never over the report by league alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.metrics import HEADLINE_TARGET, REACH, TVR, metric_value
from airwave.schemas import MEASURE, METRIC

BUNDESLIGA_CCTV = "Bundesliga only CCTVs"
# Display order of leagues in the channel breakdown.
BREAKDOWN_LEAGUE_ORDER = ["EPL", "Ligue 1", "Bundesliga", "La Liga", "Serie A"]
EXPECTED_LEAGUES = ["EPL", "La Liga", "Bundesliga", "Ligue 1", "Serie A"]
EXCLUDED_FROM_MATCH_TABLES = "Ligue 1"


def headline_metrics(report: DataFrame) -> DataFrame:
    """The report with only the metrics that the summaries add up, a small part of each block.

    Summaries that compare or store whole rows then move a few values a row.
    """
    return report.withColumn("metrics", F.filter(
        "metrics", lambda m: (m["target"] == HEADLINE_TARGET) & m["name"].isin(TVR, REACH)))


def four_measures() -> list:
    """Aggregate expressions of the four measures."""
    tvr = metric_value(F.col("metrics"), name=TVR)
    rch = metric_value(F.col("metrics"), name=REACH)
    return [F.count(F.lit(1)).alias("nn"),
            (F.sum(F.col("dur_s").cast("double")) / F.lit(86400.0)).alias("total_time"),
            F.coalesce(F.sum(tvr), F.lit(0)).cast(MEASURE).alias("cul_tvr"),
            F.coalesce(F.sum(rch), F.lit(0)).cast(MEASURE).alias("cul_rch")]


def tvr_sum() -> F.Column:
    return F.coalesce(F.sum(metric_value(F.col("metrics"), name=TVR)), F.lit(0)).cast(MEASURE)


def league_summary(report: DataFrame) -> DataFrame:
    """The four measures per league present in the report."""
    return report.groupBy("league").agg(*four_measures())


def _labels() -> F.Column:
    """Labels a row counts under: its league, plus the Bundesliga CCTV subset."""
    cctv = (F.col("league") == "Bundesliga") & F.coalesce(F.col("channel").contains("CCTV"), F.lit(False))
    return F.filter(F.array(F.col("league"), F.when(cctv, F.lit(BUNDESLIGA_CCTV))),
                    lambda x: x.isNotNull())


def subset_summary(report: DataFrame) -> DataFrame:
    """The four measures per league and for the overlapping 'Bundesliga only CCTVs' label."""
    return report.withColumn("label", F.explode(_labels())).groupBy("label").agg(*four_measures())


def period_summaries(report: DataFrame, update_start: str, season_start: str,
                     period_end: str) -> DataFrame:
    """Subset summaries for the update period and for the season so far (same end date)."""
    d = F.col("date")
    end = F.lit(period_end).cast("date")
    periods = F.filter(F.array(
        F.when(d.between(F.lit(update_start).cast("date"), end), F.lit("update")),
        F.when(d.between(F.lit(season_start).cast("date"), end), F.lit("overall"))),
        lambda x: x.isNotNull())
    return (report.withColumn("period", F.explode(periods))
            .withColumn("label", F.explode(_labels()))
            .groupBy("period", "label").agg(*four_measures()))


def complete_league_summary(summary: DataFrame, leagues: list[str] = EXPECTED_LEAGUES) -> DataFrame:
    """Pad a league summary with null measures for each expected league that is absent."""
    expected = summary.sparkSession.createDataFrame([(x,) for x in leagues], "league string")
    return expected.join(summary, "league", "full")


def keep_live_or_first(report: DataFrame) -> DataFrame:
    """Per league, round, channel and match: every live row, and a non-live row only if first."""
    showing = Window.partitionBy("league", "round", "channel", "detail").orderBy(
        "start_ts", "file", "row_no")
    ranked = report.withColumn("_rn", F.row_number().over(showing))
    kept = ranked.filter((F.col("air") == "Live") | (F.col("_rn") == 1))
    return kept.withColumn("air_type", F.when(F.col("air") == "Live", F.lit("Live"))
                           .otherwise(F.lit("Delay"))).drop("_rn")


def _league_rank(order: list[str]) -> F.Column:
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("league"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))


def channel_breakdown(kept: DataFrame) -> DataFrame:
    """The four measures by league, air type and channel, with a display order ``ord``.

    The order runs over the aggregated rows: at most leagues × 2 × channels, a
    size set by the league and channel lists rather than by the airings, so a
    single ordered window over them is the cheapest plan.
    """
    agg = kept.groupBy("league", "air_type", "channel").agg(*four_measures())
    display = Window.orderBy(_league_rank(BREAKDOWN_LEAGUE_ORDER), "league",
                             F.when(F.col("air_type") == "Live", 0).otherwise(1),
                             F.col("cul_tvr").desc(), F.col("channel").asc_nulls_last())
    return agg.withColumn("ord", F.row_number().over(display).cast("int"))


def blank_repeated_labels(breakdown: DataFrame) -> DataFrame:
    """League, and air type within league, shown only on their first row by ``ord``."""
    first_league = F.min("ord").over(Window.partitionBy("league"))
    first_air = F.min("ord").over(Window.partitionBy("league", "air_type"))
    return breakdown.select(
        "ord", F.when(F.col("ord") == first_league, F.col("league")).alias("league_label"),
        F.when(F.col("ord") == first_air, F.col("air_type")).alias("air_label"))


def live_share_by_league(breakdown: DataFrame) -> DataFrame:
    """Live and delayed TVR per league and the live share of the total."""
    live = F.coalesce(F.sum(F.when(F.col("air_type") == "Live", F.col("cul_tvr"))), F.lit(0)).cast(MEASURE)
    delay = F.coalesce(F.sum(F.when(F.col("air_type") == "Delay", F.col("cul_tvr"))), F.lit(0)).cast(MEASURE)
    out = breakdown.groupBy("league").agg(live.alias("live_tvr"), delay.alias("delay_tvr"))
    total = F.col("live_tvr") + F.col("delay_tvr")
    return out.withColumn("live_share", F.when(total != 0, F.col("live_tvr").cast("double")
                                               / total.cast("double")))


def live_match_audience(report: DataFrame, exclude: str = EXCLUDED_FROM_MATCH_TABLES) -> DataFrame:
    """Live airings and their summed TVR per league, round and match."""
    live = report.filter((F.col("air") == "Live") & ~F.col("league").eqNullSafe(exclude))
    return live.groupBy("league", "round", "detail").agg(F.count(F.lit(1)).alias("nn"),
                                                         tvr_sum().alias("cul_tvr"))


def first_run_audience(report: DataFrame, exclude: str = EXCLUDED_FROM_MATCH_TABLES) -> DataFrame:
    """TVR of each match's first showing per channel, summed per league, round and match."""
    rows = report.filter(~F.col("league").eqNullSafe(exclude))
    tvr = metric_value(F.col("metrics"), name=TVR)
    firsts = rows.groupBy("league", "round", "detail", "channel").agg(
        F.min_by(tvr, F.struct("start_ts", "file", "row_no")).alias("tvr"))
    return firsts.groupBy("league", "round", "detail").agg(
        F.count(F.lit(1)).alias("nn"),
        F.coalesce(F.sum("tvr"), F.lit(0)).cast(MEASURE).alias("cul_tvr"))


def top_per_group(df: DataFrame, keys: list[str], tie_col: str) -> DataFrame:
    """Row of highest ``cul_tvr`` per group; ties go to the smallest ``tie_col``."""
    best = Window.partitionBy(*keys).orderBy(F.col("cul_tvr").desc(), F.col(tie_col).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(best)).filter(F.col("_rn") == 1).drop("_rn")


def top_live_match_per_round(live_audience: DataFrame, report: DataFrame) -> DataFrame:
    """Each round's top live match, with the dates, weekdays and timeslots it aired live."""
    top = top_per_group(live_audience, ["league", "round"], "detail")
    when_live = report.filter(F.col("air") == "Live").select(
        "league", "round", "detail", "date", F.date_format("date", "EEEE").alias("weekday"),
        "timeslot").distinct()
    return top.join(when_live, ["league", "round", "detail"], "left").select(
        "league", "round", "detail", "date", "weekday", "timeslot", "nn", "cul_tvr")


def top_first_run_match_per_round(first_run: DataFrame) -> DataFrame:
    """Each round's match of highest first-showing TVR."""
    return top_per_group(first_run, ["league", "round"], "detail").select(
        "league", "round", "detail", "nn", "cul_tvr")


def top_match_per_league(round_winners: DataFrame) -> DataFrame:
    """Each league's most-watched first-run round winner (ties: smallest round)."""
    return top_per_group(round_winners, ["league"], "round").select(
        "league", "round", "detail", "nn", "cul_tvr")


def audience_profile(report: DataFrame) -> DataFrame:
    """Airings and audience of every audience group by league and air type.

    ``share`` is the group's part of the audience of all viewers; groups overlap.
    """
    # One entry for each group that an airing lists, and one for each value that is added up.
    listed = F.transform(F.array_distinct(F.transform("metrics", lambda m: m["target"])), lambda target: F.struct(
        target.alias("target"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast(METRIC["value"].dataType).alias("value"), F.lit(True).alias("lists")))
    valued = F.transform(F.filter("metrics", lambda m: m["name"].isin(TVR, REACH)), lambda m: F.struct(
        m["target"].alias("target"), m["name"].alias("name"), m["value"].alias("value"), F.lit(False).alias("lists")))
    rows = report.select("league", "air", F.explode(F.concat(listed, valued)).alias("m")) \
        .filter(F.col("m.target").isNotNull())
    groups = rows.groupBy("league", "air", F.col("m.target").alias("target")).agg(
        F.count_if("m.lists").alias("nn"),
        *[F.coalesce(F.sum(F.when(F.col("m.name") == name, F.col("m.value"))), F.lit(0)).cast(MEASURE).alias(alias)
          for name, alias in ((TVR, "tvr"), (REACH, "rch"))])
    every = F.max(F.when(F.col("target") == HEADLINE_TARGET, F.col("tvr"))).over(Window.partitionBy("league", "air"))
    return groups.withColumn("share", F.when(every != 0, F.col("tvr").cast("double") / every.cast("double")))
