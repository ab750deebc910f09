-- Broadcast date and two-hour live timeslot of every fixture.
SELECT league, match_in_season, date, live_timeslot AS timeslot FROM ({build_fixtures})
