"""The streaming jobs: incremental runs, restarts and agreement with the batch rules.

Guide pages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from airwave.operators import guide
from airwave.schemas import WEB_PAGES
from airwave.streaming import closed_days, cut_programmes, day_audience, guide_ingest
from tests.builders import metrics


def guide_page(day: str, entries: list[tuple[str, str]]) -> str:
    items = "".join(f'<p class="normal" title="x"><span class="epgtime">{t}</span><span>{title}</span></p>'
                    for t, title in entries)
    return f'<html><body><div id="liveepg">{items}</div></body></html>'


def land(spark, folder, rows):
    """Add one Parquet file of page rows to the landing folder."""
    spark.createDataFrame(rows, WEB_PAGES).coalesce(1).write.mode("append").parquet(folder)


def fetch(pid, day, at, entries):
    return (pid, f"https://tvguide.example.test/epg/football/{day}", at, guide_page(day, entries))


def run(spark, src, out, ck):
    stream = guide_ingest.page_stream(spark, src, files_per_batch=1)
    guide_ingest.run_guide_ingest(stream, out, ck)
    return {(str(r.date), r.time, r.title) for r in guide_ingest.closed_entries(spark, out).collect()}


def test_guide_ingest_keeps_closed_days_across_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, src, [
        fetch(1, "20241021", dt.datetime(2024, 10, 21, 8), [("09:00", " 英超?第9轮?甲队-乙队 "),
                                                            ("10:00", "英超?第9轮?甲队-乙队")]),
        fetch(2, "20241022", dt.datetime(2024, 10, 22, 8), [("", "当前没有节目安排")])])
    land(spark, src, [
        fetch(3, "20241022", dt.datetime(2024, 10, 23, 9), [("11:00", "西甲?第9轮?丙队-丁队")]),
        fetch(4, "20241023", dt.datetime(2024, 10, 23, 9), [("12:00", "德甲?第9轮?戊队-己队")])])
    first = run(spark, src, out, ck)
    assert first == {("2024-10-21", "09:00", "英超?第9轮?甲队-乙队"), ("2024-10-21", "10:00", "英超?第9轮?甲队-乙队"),
                     ("2024-10-22", "11:00", "西甲?第9轮?丙队-丁队")}
    # a restart with nothing new changes nothing
    assert run(spark, src, out, ck) == first
    # a late fetch of an old day adds nothing new; a later fetch closes 2024-10-23
    land(spark, src, [
        fetch(5, "20241021", dt.datetime(2024, 10, 25, 9), [("09:00", "英超?第9轮?甲队-乙队")])])
    again = run(spark, src, out, ck)
    assert again == first | {("2024-10-23", "12:00", "德甲?第9轮?戊队-己队")}
    stored = spark.read.parquet(os.path.join(out, "entries"))
    assert stored.count() == stored.select("date", "time", "title").distinct().count()


def test_guide_ingest_agrees_with_batch_extraction(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [fetch(i, f"202410{10 + i}", dt.datetime(2024, 10, 10 + i, 9),
                  [("09:00", f"英超?第{i}轮?甲队-乙队"), ("21:30", "欧冠?丙队-丁队")]) for i in range(1, 6)]
    land(spark, src, rows)
    got = run(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    batch = guide.extract_guide_entries(spark.createDataFrame(rows, WEB_PAGES)).collect()
    assert len(got) == 2 * 4 and all(g[0] <= "2024-10-14" for g in got)
    assert {t.title for t in batch} >= {g[2] for g in got}


def test_day_audience_counts_after_midnight_for_the_day_before(spark, tmp_path):
    schema = day_audience.AIRING_STREAM_SCHEMA
    rows = [("f", 1, "CCTV-5", dt.datetime(2024, 10, 26, 20, 0), metrics("1.5")),
            ("f", 2, "CCTV-5", dt.datetime(2024, 10, 27, 1, 30), metrics(None)),
            ("f", 3, "CCTV-5", dt.datetime(2024, 10, 27, 2, 0), metrics("2")),
            ("f", 4, "CCTV-5", None, metrics("9"))]
    src = str(tmp_path / "landing")
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[2:], schema).coalesce(1).write.mode("append").parquet(src)
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    day_audience.run_day_audience(day_audience.airing_stream(spark, src, files_per_batch=1), out, ck)
    got = {(str(r.bdate), r.nn, r.cul_tvr) for r in day_audience.stored_day_audience(spark, out).collect()}
    assert got == {("2024-10-26", 2, Decimal("1.5")), ("2024-10-27", 1, Decimal("2"))}


def test_pages_stored_as_one_file_or_as_a_folder_give_the_same_entries(spark, tmp_path):
    rows = [fetch(i, f"2024101{i}", dt.datetime(2024, 10, 10 + i, 9), [("09:00", f"英超?第{i}轮?甲队-乙队")])
            for i in range(1, 4)]
    folder = str(tmp_path / "web_pages.parquet")
    land(spark, folder, rows)
    single = next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    found = [run(spark, src, str(tmp_path / f"out{i}"), str(tmp_path / f"ck{i}"))
             for i, src in enumerate((folder, single))]
    assert found[0] == found[1] and len(found[0]) == 2


def airing(day, start, end, title="t", channel="CCTV-5"):
    first = dt.datetime(2024, 10, 1) + dt.timedelta(day - 1)
    def clock(text):
        hours, minutes, seconds = map(int, text.split(":"))
        return first + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)
    return ("EPL", "National", channel, title, first.date(), start, end, clock(start), clock(end))


def test_cut_programmes_join_as_airings_arrive(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    days = [[airing(1, "23:00:00", "26:00:00"), airing(1, "22:00:00", "26:00:00", title=None),
             airing(1, "23:00:00", "26:00:00"), airing(1, "02:00:00", "03:00:00"), airing(1, "20:00:00", "21:00:00")],
            [airing(2, "02:00:00", "02:30:00"), airing(2, "02:00:00", "02:20:00"), airing(2, "02:00:00", "26:00:00", title=None),
             airing(2, "24:00:00", "26:00:00", channel="CCTV-1"), airing(2, "02:00:00", "02:20:00", channel="CCTV-1")],
            [airing(3, "02:00:00", "04:00:00", title=None), airing(2, "02:00:00", "02:30:00")]]
    for rows in days:       # the stream stops after each day and goes on from its checkpoint
        spark.createDataFrame(rows, cut_programmes.AIRINGS).write.mode("append").parquet(folder)
        cut_programmes.run_cut_programmes(spark, folder, out, checkpoint)
    cut_programmes.run_cut_programmes(spark, folder, out, checkpoint)
    got = sorted(((r.title, r.channel, r.date.day, r.start_ts, r.end_ts)
                  for r in cut_programmes.cut_programmes(spark, out).collect()), key=str)
    at = lambda day, hour, minute=0: dt.datetime(2024, 10, day, hour, minute)
    assert got == [("t", "CCTV-1", 2, at(3, 0), None), ("t", "CCTV-5", 1, at(1, 23), at(2, 2, 30)),
                   (None, "CCTV-5", 1, at(1, 22), at(3, 2)), (None, "CCTV-5", 2, at(2, 2), at(3, 4))]


def test_state_of_cut_programmes_does_not_grow_with_the_days(spark, tmp_path):
    kept = []
    for week in range(3):
        rows = [airing(7 * week + day, "23:00:00", "26:00:00", title=f"t{n}") for day in range(1, 8) for n in range(5)]
        spark.createDataFrame(rows, cut_programmes.AIRINGS).write.mode("append").parquet(str(tmp_path / "in"))
        kept.append(cut_programmes.run_cut_programmes(spark, *(str(tmp_path / n) for n in ("in", "out", "checkpoint"))))
    assert max(kept) <= 4 * 5
    assert cut_programmes.cut_programmes(spark, str(tmp_path / "out")).count() == 21 * 5


def test_closed_days_come_once_and_leave_the_state(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")

    def arrive(*rows):
        land(spark, src, list(rows))
        held = closed_days.run_closed_days(guide_ingest.page_stream(spark, src), out, ck)
        return held, sorted((r.date.day, r.time, r.title, r.n_fetched)
                            for r in closed_days.closed_days(spark, out).collect())

    def listing(pid, day, fetched, *titles):
        return fetch(pid, f"202410{day}", dt.datetime(2024, 10, fetched, 9), [("09:00", t) for t in titles])

    # Day 21 twice, and day 30 ahead of its time, which neither counts nor closes anything.
    held, got = arrive(listing(1, 21, 21, "A"), listing(2, 21, 21, " A ", "B"), listing(3, 30, 21, "early"))
    assert (held, got) == (2, [])
    held, got = arrive(listing(4, 22, 22, "C"))
    first = [(21, "09:00", "A", 2), (21, "09:00", "B", 1)]
    assert (held, got) == (1, first)
    # Late fetches of a closed day change nothing, known entry or new.
    held, got = arrive(listing(5, 21, 23, "A", "late"), listing(6, 22, 23, "C"))
    assert (held, got) == (1, first)
    for day in range(23, 29):
        held, got = arrive(listing(day, day, day, f"show {day}"))
        assert held == 1
    assert got == first + [(22, "09:00", "C", 2)] + [(d, "09:00", f"show {d}", 1) for d in range(23, 28)]
