"""The summary jobs against a plain pandas reading of their rules, over a stored match report."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from airwave.operators import report as report_ops
from airwave.operators import summary
from airwave.plans.config import DEFAULT
from airwave.sources.tables import Tables
from airwave.plans import jobs
from tests.compare import normalize
from tests.conftest import table_folder

TARGET = "All 4 years +"
ORDER = ["EPL", "Ligue 1", "Bundesliga", "La Liga", "Serie A"]


def pick(metrics, name):
    for m in metrics or []:
        if m["target"] == TARGET and m["name"] == name:
            return None if m["value"] is None else float(m["value"])
    return None


@pytest.fixture(scope="module")
def report_frames(spark):
    folder = table_folder("sf0.1")
    t = Tables(spark, folder)
    rep = jobs._report(t).checkpoint(eager=True)
    pdf = pd.DataFrame([r.asDict() for r in rep.collect()])
    pdf["tvr"] = [pick(m, "TVR(000)") for m in pdf["metrics"]]
    pdf["rch"] = [pick(m, "Rch(000)") for m in pdf["metrics"]]
    return rep, pdf


def measures(g):
    return pd.Series({"nn": len(g), "total_time": g["dur_s"].sum() / 86400.0,
                      "cul_tvr": g["tvr"].sum(min_count=1) if g["tvr"].notna().any() else 0.0,
                      "cul_rch": g["rch"].sum(min_count=1) if g["rch"].notna().any() else 0.0})


def rows(df, cols):
    return Counter(tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect())


def prows(pdf, cols):
    return Counter(tuple(normalize(None if pd.isna(v) else v) for v in rec) for rec in
                   pdf[cols].itertuples(index=False, name=None))


def test_league_and_subset_summaries(report_frames):
    rep, pdf = report_frames
    cols = ["league", "nn", "total_time", "cul_tvr", "cul_rch"]
    want = pdf.groupby("league").apply(measures, include_groups=False).reset_index()
    assert rows(summary.league_summary(rep), cols) == prows(want, cols)
    bund = pdf[(pdf["league"] == "Bundesliga") & pdf["channel"].str.contains("CCTV", regex=False)]
    sub = pd.concat([want.rename(columns={"league": "label"}),
                     pd.DataFrame([measures(bund)]).assign(label="Bundesliga only CCTVs")])
    cols2 = ["label", "nn", "total_time", "cul_tvr", "cul_rch"]
    assert rows(summary.subset_summary(rep), cols2) == prows(sub[cols2], cols2)


def test_period_summaries(report_frames):
    rep, pdf = report_frames
    parts = []
    for period, start in [("update", DEFAULT.update_start), ("overall", DEFAULT.season_start)]:
        d = pdf[(pdf["date"].astype(str) >= start) & (pdf["date"].astype(str) <= DEFAULT.update_end)]
        for label, g in list(d.groupby("league")) + [("Bundesliga only CCTVs", d[
                (d["league"] == "Bundesliga") & d["channel"].str.contains("CCTV", regex=False)])]:
            if len(g):
                parts.append(measures(g).to_dict() | {"period": period, "label": label})
    cols = ["period", "label", "nn", "total_time", "cul_tvr", "cul_rch"]
    got = summary.period_summaries(rep, DEFAULT.update_start, DEFAULT.season_start, DEFAULT.update_end)
    assert rows(got, cols) == prows(pd.DataFrame(parts), cols)


def kept_rows(pdf):
    out = []
    for _, g in pdf.groupby(["league", "round", "channel", "detail"]):
        g = g.sort_values(["start_ts", "file", "row_no"])
        for i, (_, r) in enumerate(g.iterrows()):
            if r["air"] == "Live" or i == 0:
                out.append(r.to_dict() | {"air_type": "Live" if r["air"] == "Live" else "Delay"})
    return pd.DataFrame(out)


def test_channel_breakdown_order_and_labels(report_frames):
    rep, pdf = report_frames
    kept = kept_rows(pdf)
    assert rows(summary.keep_live_or_first(rep), ["file", "row_no", "air_type"]) == \
        prows(kept, ["file", "row_no", "air_type"])
    agg = kept.groupby(["league", "air_type", "channel"]).apply(measures, include_groups=False).reset_index()
    agg["lr"] = [ORDER.index(x) if x in ORDER else len(ORDER) for x in agg["league"]]
    agg["ar"] = (agg["air_type"] != "Live").astype(int)
    agg = agg.sort_values(["lr", "league", "ar", "cul_tvr", "channel"],
                          ascending=[True, True, True, False, True]).reset_index(drop=True)
    agg["ord"] = range(1, len(agg) + 1)
    cols = ["league", "air_type", "channel", "nn", "total_time", "cul_tvr", "cul_rch", "ord"]
    breakdown = summary.channel_breakdown(summary.keep_live_or_first(rep))
    assert rows(breakdown, cols) == prows(agg, cols)
    share = agg.groupby("league").apply(lambda g: pd.Series({
        "live_tvr": g.loc[g["air_type"] == "Live", "cul_tvr"].sum(),
        "delay_tvr": g.loc[g["air_type"] == "Delay", "cul_tvr"].sum()}), include_groups=False).reset_index()
    total = share["live_tvr"] + share["delay_tvr"]
    share["live_share"] = [lv / tt if tt != 0 else None for lv, tt in zip(share["live_tvr"], total)]
    cols = ["league", "live_tvr", "delay_tvr", "live_share"]
    assert rows(summary.live_share_by_league(breakdown), cols) == prows(share, cols)


def test_match_audiences_and_winners(report_frames):
    rep, pdf = report_frames
    nf = pdf[pdf["league"] != "Ligue 1"]
    live = nf[nf["air"] == "Live"].groupby(["league", "round", "detail"]).apply(
        lambda g: pd.Series({"nn": len(g), "cul_tvr": g["tvr"].sum()}), include_groups=False).reset_index()
    cols = ["league", "round", "detail", "nn", "cul_tvr"]
    assert rows(summary.live_match_audience(rep), cols) == prows(live, cols)
    firsts = nf.sort_values(["start_ts", "file", "row_no"]).groupby(
        ["league", "round", "detail", "channel"]).head(1)
    first_run = firsts.groupby(["league", "round", "detail"]).apply(
        lambda g: pd.Series({"nn": len(g), "cul_tvr": g["tvr"].sum()}), include_groups=False).reset_index()
    assert rows(summary.first_run_audience(rep), cols) == prows(first_run, cols)
    winners = first_run.sort_values(["cul_tvr", "detail"], ascending=[False, True]) \
        .groupby(["league", "round"]).head(1)
    got_winners = summary.top_first_run_match_per_round(summary.first_run_audience(rep))
    assert rows(got_winners, cols) == prows(winners, cols)
    top = winners.sort_values(["cul_tvr", "round"], ascending=[False, True]).groupby("league").head(1)
    assert rows(summary.top_match_per_league(got_winners), cols) == prows(top, cols)
    best_live = live.sort_values(["cul_tvr", "detail"], ascending=[False, True]).groupby(["league", "round"]).head(1)
    slots = nf[nf["air"] == "Live"][["league", "round", "detail", "date", "timeslot"]].drop_duplicates()
    slots["weekday"] = pd.to_datetime(slots["date"]).dt.day_name()
    want = best_live.merge(slots, on=["league", "round", "detail"])
    cols2 = ["league", "round", "detail", "date", "weekday", "timeslot", "nn", "cul_tvr"]
    got = summary.top_live_match_per_round(summary.live_match_audience(rep), rep)
    assert rows(got, cols2) == prows(want, cols2)


def test_every_airing_is_reported_or_rejected_once(spark, report_frames):
    rep, _ = report_frames
    t = Tables(spark, table_folder("sf0.1"))
    matched = jobs._matched(t)
    rejected = report_ops.match_rejects(matched)
    rated = jobs._rated(t)
    keys = ["file", "row_no"]
    assert rows(rep, keys) + rows(rejected, keys) == rows(rated, keys)
