"""Catalogue, clickstream, products and retail jobs against DuckDB statements of their results."""

import pytest

from millrace.plans import catalogue, clickstream, products, retail
from tests.oracle import assert_same

CASES = [
    (products, "product_catalog_maintenance"), (products, "top_rated_wines"),
    (products, "beer_price_by_country"), (products, "product_countries"),
    (clickstream, "daily_events"), (clickstream, "users_and_sessions"), (clickstream, "sessions_per_user"),
    (clickstream, "events_per_session"), (clickstream, "purchase_stats"), (clickstream, "session_durations"),
    (clickstream, "mean_session_duration"), (clickstream, "session_funnel"),
    (catalogue, "catalog_cleaning"), (catalogue, "types_by_year"), (catalogue, "types_by_genre"),
    (catalogue, "genre_ratings"), (catalogue, "yearly_output"), (catalogue, "output_growth"),
    (catalogue, "hidden_gems"),
    (retail, "retail_sales_cleaning"), (retail, "retail_missing_profile"), (retail, "restored_items"),
    (retail, "top_categories_by_units"), (retail, "average_ticket_by_payment"),
    (retail, "average_ticket_by_location"), (retail, "spend_by_weekday"), (retail, "spend_by_month"),
    (retail, "top_customers_by_spend"),
]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, mod, name):
    assert assert_same(getattr(mod, name)(spark, sf001), getattr(mod, name.upper() + "_SQL"), sf001) > 0


def test_catalog_profile_within_tolerance(spark, sf001):
    import math

    from tests.oracle import duckdb_rows

    prof = {r.summary: r for r in catalogue.catalog_profile(spark, sf001).collect()}
    assert list(prof) == ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    cleaned = catalogue.cleaned(spark, sf001)
    for col in ("releaseYear", "imdbAverageRating", "imdbNumVotes"):
        _, rows = duckdb_rows(
            catalogue._CLEAN_SQL + f"SELECT COUNT({col}), AVG({col}), STDDEV_SAMP({col}), MIN({col}), MAX({col}) FROM t",
            sf001,
        )
        n, mean, sd, lo, hi = rows[0]
        assert prof["count"][col] == n and prof["min"][col] == lo and prof["max"][col] == hi
        assert math.isclose(prof["mean"][col], mean, rel_tol=1e-9) and math.isclose(prof["stddev"][col], sd, rel_tol=1e-9)
        values = sorted(r[0] for r in cleaned.select(col).dropna().collect())
        for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            v = prof[label][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert below - 0.01 * len(values) - 1 <= target <= at_or_below + 0.01 * len(values) + 1


def test_sales_sample_is_a_repeatable_subset(spark, sf001):
    import math

    a = retail.sales_sample(spark, sf001)
    b = retail.sales_sample(spark, sf001)
    cleaned = retail.sales(spark, sf001)
    n = cleaned.count()
    k = a.count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.exceptAll(cleaned).count() == 0 and a.select("transaction_id").distinct().count() == k
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
