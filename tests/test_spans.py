"""Programmes cut by the 02:00 boundary: pairing, stitching and request lines."""

from __future__ import annotations

from decimal import Decimal

from airwave.operators import exports, spans
from airwave.schemas import EXPORT_GRID
from tests.builders import airing_cells, programme_grid

CH = "Guangdong TV Sports Channel"
TITLE = "2024/2025赛季德甲第9轮"


def span_pair(spark, second_channel=CH, repeat_first=False):
    rows = [airing_cells("GUANGDONG(all)", TITLE, "甲队VS乙队", CH, "2024-10-23", "25:22:08",
                         "00:37:52", "26:00:00", tvr="5", rch="6")]
    if repeat_first:
        rows.append(list(rows[0]))
    rows.append(airing_cells(None, TITLE, "甲队VS乙队", second_channel, "2024-10-24", "02:00:00",
                             "00:14:08", "02:14:08", tvr="7", rch="8"))
    rows.append(airing_cells(None, TITLE, "丙队VS丁队", CH, "2024-10-24", "20:00:00", "01:50:00",
                             "21:50:00"))
    return programme_grid(spark, "GER_w1.xlsx", rows)


def crosstab(spark, key="2024-10-23 " + CH):
    rows = [["Export", None, None, None, None], [None] * 5,
            [None, None, None, "All 4 years +", None],
            ["地区", "Title", "摘要", "TVR(000)", "Rch(000)"],
            ["GUANGDONG(all)", key, None, "9.5", "20"]]
    return exports.clean_crosstab_export(spark.createDataFrame(
        [("GER_x.xlsx", "交互分析", i, r) for i, r in enumerate(rows)], EXPORT_GRID))


def channels(spark):
    return spark.createDataFrame([(CH, 89), ("CCTV-5", 5)], "channel string, code int")


def test_span_pair_is_stitched_with_re_measured_metrics(spark):
    airings = exports.clean_programme_export(span_pair(spark))
    out = spans.rated_airings(airings, crosstab(spark)).orderBy("row_no").collect()
    assert len(out) == 2
    stitched = out[0]
    assert (str(stitched.date), stitched.start, stitched.end, stitched.dur, stitched.is_stitched) == (
        "2024-10-23", "25:22:08", "02:14:08", "00:52:00", True)
    assert [m.value for m in stitched.metrics] == [Decimal("9.5"), Decimal(20)]
    assert out[1].is_stitched is False


def test_span_without_crosstab_row_has_null_metrics(spark):
    airings = exports.clean_programme_export(span_pair(spark))
    out = spans.rated_airings(airings, crosstab(spark, key="2024-10-22 " + CH)) \
        .filter("is_stitched").collect()
    assert len(out) == 1 and out[0].metrics is None


def test_span_request_lines(spark):
    airings = exports.clean_programme_export(span_pair(spark))
    out = sorted(r.line for r in spans.span_requests(airings, channels(spark)).collect())
    assert out == [f"20241023 0089 252208 255959 2024-10-23 {CH}",
                   f"20241024 0089 020000 021408 2024-10-23 {CH}"]


def test_halves_on_different_channels_do_not_pair(spark):
    airings = exports.clean_programme_export(span_pair(spark, second_channel="GDTV Guangdong"))
    found = spans.find_day_spans(airings).collect()
    assert {r.paired for r in found} == {False}
    assert spans.rated_airings(airings, crosstab(spark)).count() == 3
    assert spans.unpaired_airings(airings).count() == 3


def test_exact_repeat_of_a_half_counts_once(spark):
    airings = exports.clean_programme_export(span_pair(spark, repeat_first=True))
    found = {(r.row_no, r.paired, r.chain_pos) for r in spans.find_day_spans(airings).collect()}
    assert found == {(3, True, 1), (5, True, 2)}
    assert {r.row_no for r in spans.unpaired_airings(airings).collect()} == {6}
    assert spans.rated_airings(airings, crosstab(spark)).count() == 2


def test_lead_in_day_keeps_boundary_rows(spark):
    airings = exports.clean_programme_export(span_pair(spark))
    kept = {r.row_no for r in spans.drop_lead_in_day(airings).collect()}
    # the earliest non-boundary date is 2024-10-24: its plain row goes, boundary rows stay
    assert kept == {3, 4}


def cut(description, date, start, end, market="GUANGDONG(all)"):
    return airing_cells(market, TITLE, description, CH, date, start, "01:00:00", end)


def pairs(found):
    """Row numbers of each chain of two or more, in order."""
    chains = {}
    for r in sorted((r for r in found if r.paired), key=lambda r: r.chain_pos):
        chains.setdefault((r.chain_file, r.chain_row_no), []).append(r.row_no)
    return sorted(chains.values())


def test_two_programmes_cut_in_one_night_pair_by_description(spark):
    airings = exports.clean_programme_export(programme_grid(spark, "GER_w1.xlsx", [
        cut("甲队VS乙队", "2024-10-23", "25:00:00", "26:00:00"),
        cut("丙队VS丁队", "2024-10-23", "25:30:00", "26:00:00"),
        cut("丙队VS丁队", "2024-10-24", "02:00:00", "03:00:00"),
        cut("甲队VS乙队", "2024-10-24", "02:00:00", "04:00:00"),
        cut("另一场", "2024-10-24", "25:00:00", "26:00:00"),
        cut(None, "2024-10-25", "02:00:00", "03:00:00")]))
    assert pairs(spans.find_day_spans(airings).collect()) == [[3, 6], [4, 5], [7, 8]]
    assert spans.unpaired_airings(airings).count() == 0


def test_overlapping_files_leave_no_half_with_a_free_partner(spark):
    rows = [cut("甲队VS乙队", "2024-10-23", "25:00:00", "26:00:00"),
            cut("甲队VS乙队", "2024-10-24", "02:00:00", "03:00:00")]
    grid = programme_grid(spark, "GER_w1.xlsx", rows).unionByName(
        programme_grid(spark, "GER_w2.xlsx", rows))
    found = spans.find_day_spans(exports.clean_programme_export(grid)).collect()
    assert [r.paired for r in found] == [True] * 4 and pairs(found) == [[3, 4], [3, 4]]


def test_programme_that_fills_a_whole_day_joins_both_nights(spark):
    airings = exports.clean_programme_export(programme_grid(spark, "GER_w1.xlsx", [
        cut("甲队VS乙队", "2024-10-23", "25:00:00", "26:00:00"),
        cut("甲队VS乙队", "2024-10-24", "02:00:00", "26:00:00"),
        cut("甲队VS乙队", "2024-10-25", "02:00:00", "26:00:00"),
        cut("甲队VS乙队", "2024-10-26", "02:00:00", "03:00:00")]))
    assert pairs(spans.find_day_spans(airings).collect()) == [[3, 4, 5, 6]]


def test_the_export_is_cleaned_once_for_all_steps(spark, tmp_path):
    folder = str(tmp_path / "grid")
    span_pair(spark, repeat_first=True).write.parquet(folder)
    rated = spans.rated_airings(exports.clean_programme_export(spark.read.parquet(folder)), crosstab(spark))
    assert rated.count() == 2
    assert not [file for file in rated.inputFiles() if folder in file]


def test_many_dropped_rows_are_looked_up_without_shuffling_the_airings(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, 'GER_w1.xlsx') AS file", "CAST(id AS int) AS row_no", "'m' AS metrics")
    dropped = rows.filter("row_no % 2 = 1").unionByName(rows.filter("row_no = 1")).select("file", "row_no")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far less than 10,000 rows of file and number take, more than their lists by block.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        kept = spans.without_rows(rows, dropped)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r.row_no for r in kept.collect()) == sorted([*range(0, 20_000, 2), 7])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
