"""Joins against the small lookup tables: channels, teams, keyword rules, precision.

Lookups do not grow with the facts.  The joins are written as ordinary
equi-joins so the planner can broadcast them after checking their size
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by AQE) and
fall back to a shuffle join when a lookup turns out large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.text import trim_all


def team_directory(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """``(alias, team_name)``: an alias with several codes takes the smallest code."""
    codes = aliases.groupBy("alias").agg(F.min("team_code").alias("team_code"))
    return codes.join(teams, "team_code", "left").select("alias", F.col("name").alias("team_name"))


def resolve_team(df: DataFrame, directory: DataFrame, name_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: English name of the team whose alias equals the trimmed ``name_col``."""
    d = directory.select(F.col("alias").alias(f"_{out_col}_alias"),
                         F.col("team_name").alias(out_col))
    return df.join(d, trim_all(F.col(name_col)) == F.col(f"_{out_col}_alias"), "left").drop(
        f"_{out_col}_alias")


def attach_channel_code(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``code`` by exact channel name; unknown channels get null."""
    return df.join(channels.select("channel", "code"), "channel", "left")


def first_keyword_value(df: DataFrame, text_col: str, rules: DataFrame, kind: str,
                        out_col: str) -> DataFrame:
    """Add ``out_col``: value of the first rule of ``kind`` (by ord) whose keyword occurs in the text.

    The rules of one kind are folded into one sorted array (one row, keyed by
    kind) and attached by an equi-join on the kind, so the test is one
    ``filter`` over that array instead of a nested-loop join of texts and rules.
    """
    key = f"_{out_col}_kind"
    folded = (rules.filter(F.col("kind") == kind)
              .groupBy(F.col("kind").alias(key))
              .agg(F.array_sort(F.collect_list(F.struct("ord", "keyword", "value")))
                   .alias(f"_{out_col}_rules")))
    joined = df.withColumn(key, F.lit(kind)).join(folded, key, "left").drop(key)
    text = F.col(text_col)
    hit = F.filter(F.col(f"_{out_col}_rules"), lambda r: F.instr(text, r["keyword"]) > 0)
    return joined.withColumn(out_col, F.get(hit, 0)["value"]).drop(f"_{out_col}_rules")


def keyword_values(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Add ``competition`` and ``season`` from the keyword rules of each kind."""
    df = first_keyword_value(df, text_col, rules, "competition", "competition")
    return first_keyword_value(df, text_col, rules, "season", "season")
