"""Clickstream and catalogue reports on a few made-up rows, with results worked out by hand."""

import datetime as dt

from millrace.analytics import catalogue, clickstream

CLICKS = [
    ("e1", "u1", "s1", "05-Jan-2026 10:00", "page_view", None),
    ("e2", "u1", "s1", "05-Jan-2026 10:07", "purchase", 10.0),
    ("e2", "u1", "s1", "05-Jan-2026 10:07", "purchase", 10.0),
    (None, "u1", "s2", "05-Jan-2026 23:59", "page_view", None),
    ("e3", "u2", "s1", "2026-01-06 09:00:00", "purchase", None),  # another time format: no time
    ("e4", "u2", "s1", "06-Jan-2026 09:30", "checkout", None),
    ("e5", "u2", "s1", "06-Jan-2026 09:31", "purchase", 5.0),
]
TITLES = [
    ("Harbour", "movie", "Drama, Short", 2020, "t1", 7.0, 300, "US, DE"),
    ("Harbour", "movie", "Drama, Short", 2020, "t1", 7.0, 300, "US, DE"),
    ("Tide", "tv", "Drama", 2020, "t2", 8.0, 301, "US"),
    ("Lamp", "movie", "Comedy", 2018, "t3", 6.5, 9999, None),
    ("Rope", "movie", None, 2018, "t4", 9.0, 5000, "US"),
    ("Salt", "movie", "Comedy", 2019, "t5", None, 0, "US"),
    ("Oar", "movie", "Comedy, Drama", 2020, "t6", 8.0, 10000, "US"),
    ("Keel", "movie", "Drama", 2018, "t0", 8.0, 500, "US"),
]


def _rows(df, ordered=False):
    found = [tuple(r) for r in df.collect()]
    return found if ordered else sorted(found, key=str)


def test_clickstream_reports(spark):
    schema = "event_id string, user_id string, session_id string, timestamp string, event_type string, amount double"
    events = clickstream.with_time(spark.createDataFrame(CLICKS, schema))
    assert _rows(clickstream.daily_events(events)) == [(None, 1), (dt.date(2026, 1, 5), 3), (dt.date(2026, 1, 6), 2)]
    assert _rows(clickstream.users_and_sessions(events)) == [(["u1", "u2"], 2)]
    assert _rows(clickstream.sessions_per_user(events)) == [("u1", 2), ("u2", 1)]
    assert _rows(clickstream.events_per_session(events)) == [("u1", "s1", 3), ("u1", "s2", 1), ("u2", "s1", 3)]
    assert _rows(clickstream.purchase_stats(events)) == [(3, 25.0, 8.33)]
    durations = clickstream.session_durations(events)
    seconds = durations.select("user_id", "session_id", "duration_seconds")
    assert _rows(seconds) == [("u1", "s1", 420), ("u1", "s2", 0), ("u2", "s1", 60)]
    assert _rows(clickstream.mean_session_duration(durations)) == [(160.0,)]
    funnel = [("page_view", 2), ("add_to_cart", 0), ("checkout", 1), ("purchase", 2)]
    assert _rows(clickstream.session_funnel(events), ordered=True) == funnel


def test_catalogue_reports(spark):
    schema = (
        "title string, type string, genres string, releaseYear int, imdbId string, imdbAverageRating double, "
        "imdbNumVotes int, availableCountries string"
    )
    clean = catalogue.clean_catalog(spark.createDataFrame(TITLES, schema))
    assert sorted(r.imdbId for r in clean.collect()) == ["t0", "t1", "t2", "t3", "t6"]
    assert _rows(catalogue.types_by_year(clean)) == [(2018, "movie", 2), (2020, "movie", 2), (2020, "tv", 1)]
    assert _rows(catalogue.types_by_year(clean, k=1)) == [(2020, "movie", 2), (2020, "tv", 1)]
    by_genre = [("Drama", 3, 1, 4), ("Comedy", 2, None, None), ("Short", 1, None, None)]
    assert _rows(catalogue.types_by_genre(clean), ordered=True) == by_genre
    ratings = [("Drama", 7.75, 11101), ("Comedy", 7.25, 19999), ("Short", 7.0, 300)]
    assert _rows(catalogue.genre_ratings(clean), ordered=True) == ratings
    assert _rows(catalogue.yearly_output(clean), ordered=True) == [(2020, 3, 7.67), (2018, 2, 7.25)]
    assert _rows(catalogue.output_growth(clean)) == [(2020, 3, 2, 1)]
    assert [r.imdbId for r in catalogue.hidden_gems(clean).collect()] == ["t0", "t2", "t3"]
