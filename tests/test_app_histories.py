"""App outcomes, studio records and the price index, against plain Python and each other."""

from __future__ import annotations

import datetime

import pytest

from ratecraft.plans import curation, integration, research, tracing
from ratecraft.session import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_outcomes_agree_with_both_catalogs(spark, folder, request):
    base = request.getfixturevalue(folder)
    traced = tracing.trace_app_outcomes(spark, base).collect()
    ids = lambda *kinds: sorted(r.appid for r in traced if r.outcome in kinds)
    of = lambda rows: sorted(r.appid for r in rows.select("appid").collect())
    assert len({r.appid for r in traced}) == len(traced)
    assert ids("published") == of(curation.curate_from_landed_job(spark, base))
    assert ids("published", "quarantined", "too_few_votes") == of(integration.build_raw_catalog_job(spark, base))
    assert ids("no_valid_detail", "not_requested") == of(integration.unmatched_detail_job(spark, base))


def test_each_outcome(spark):
    # Apps made up for the test, one per outcome.
    new = 1_500_000
    listing = [(5, "old", 900, 9, "100"), *((new + i, f"app {i}", 0 if i == 6 else 200, None if i == 7 else 1, "N/A" if i == 5 else "100") for i in range(1, 9))]
    dates = {3: "Coming soon", 4: "2019-06-01", 5: "2023-08-21", 6: "2023-08-21", 7: "2023-08-21", 8: "21 Aug, 2023"}
    found = tracing.app_outcomes(
        spark.createDataFrame(listing, "appid long, name string, positive long, negative long, initialprice string"),
        spark.createDataFrame([(new + i,) for i in (2, 2, 3, 4, 5, 6, 7, 8, 9)] + [(None,)], "appid long"),
        spark.createDataFrame([(new + i, d) for i, d in dates.items()], "appid long, release_date_text string"))
    assert [(r.appid - new if r.appid > new else r.appid, r.outcome) for r in found.orderBy("appid").collect()] == [
        (5, "below_minimum"), (1, "not_requested"), (2, "no_valid_detail"), (3, "no_release_date"), (4, "outside_period"),
        (5, "quarantined"), (6, "too_few_votes"), (7, "too_few_votes"), (8, "published"), (9, "not_listed")]


def plain_index(history: list, last: datetime.date) -> list[tuple]:
    """The index day by day, from every app's price at the end of the day."""
    day, before, index, rows = min(h.valid_from for h in history).date(), {}, 100.0, []
    while day <= last:
        close = datetime.datetime.combine(day + datetime.timedelta(1), datetime.time())
        held = {h.appid: h for h in history if h.valid_from < close and (h.valid_to is None or h.valid_to >= close) and h.price is not None}
        both = held.keys() & before.keys()
        past = sum(before[a] for a in both)
        index *= sum(held[a].price for a in both) / past if past else 1
        before = {a: h.price for a, h in held.items()}
        rows.append((day, len(held), sum((h.discount_percent or 0) > 0 for h in held.values()), sum(before.values()) / len(held) if held else None, index))
        day += datetime.timedelta(1)
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_price_index_of_stored_responses(spark, folder, request):
    responses = read_table(spark, request.getfixturevalue(folder), "detail_responses")
    found = [tuple(r) for r in research.price_index(responses).orderBy("day").collect()]
    expected = plain_index(research.price_history(responses).collect(), found[-1][0])
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3:] for r in found] == [pytest.approx(r[3:]) for r in expected]


def test_price_index_ignores_new_apps_and_fills_gaps(spark):
    # Responses made up for the test: a cut on the 4th, a dear app from the 6th, its price gone on the 7th.
    priced = '{"%d": {"success": true, "data": {"name": "x", "price_overview": {"initial": 1000, "final": %d, "discount_percent": %d}}}}'
    unpriced = '{"%d": {"success": true, "data": {"name": "x"}}}'
    at = lambda day, hour=5: datetime.datetime(2026, 2, day, hour)
    rows = [(1, 200, at(1), priced % (1, 1000, 0)), (1, 200, at(4), priced % (1, 100, 90)), (1, 200, at(4, 9), priced % (1, 500, 50)),
            (2, 200, at(6), priced % (2, 9000, 0)), (2, 200, at(7), unpriced % 2), (1, 200, at(8), priced % (1, 500, 50))]
    responses = spark.createDataFrame(rows + rows[:2], "appid long, status int, fetched_at timestamp, payload string")
    found = research.price_index(responses).orderBy("day").collect()
    assert [(r.day.day, r.apps, r.discounted, r.mean_price, r.price_index) for r in found] == [
        (1, 1, 0, 10, 100), (2, 1, 0, 10, 100), (3, 1, 0, 10, 100), (4, 1, 1, 5, 50), (5, 1, 1, 5, 50), (6, 2, 1, 47.5, 50), (7, 1, 1, 5, 50), (8, 1, 1, 5, 50)]
    assert research.price_index(responses.limit(0)).count() == 0


def test_track_records_against_plain_python(spark):
    day = lambda n: datetime.date(2024, 1, n) if n else None
    rows = [(i, day(i * 7 % 5), (None, "", "A", "a", "A ")[i % 5] if i % 2 else "A", "P" if i % 3 else None, i / 40, 100 + i, i) for i in range(1, 31)]
    apps = spark.createDataFrame(rows, "appid long, release_date date, developer string, publisher string, wilson_score double, positive_ratings long, negative_ratings long")

    def record(row, at):
        past = [r for r in rows if row[at] and r[at] == row[at] and r[1] and row[1] and r[1] < row[1]]
        votes = sum(r[5] + r[6] for r in past)
        return len(past), sum(r[4] * (r[5] + r[6]) for r in past) / votes if past else None, (row[1] - max(r[1] for r in past)).days if past else None

    found = [tuple(r) for r in research.track_records(apps).orderBy("appid").collect()]
    assert found == [pytest.approx((r[0], r[1], *record(r, 2), *record(r, 3)[:2])) for r in rows]
