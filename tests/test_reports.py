"""Effects with few users, relative days, the fact over both sources, and writers."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from subscope.plans import all_sources, eventlog, experiment, lifecycle, segments, subscriptions
from subscope.sources.tables import Tables


def _effects(spark, groups):
    rows = [(g, "ad", float(v)) for g, values in groups.items() for v in values]
    values = spark.createDataFrame(rows, "test_group string, metric string, value double")
    return {r.test_group: r for r in experiment.effects(values).collect()}


def test_effects_equal_direct_calculation(spark):
    groups = {"control": [1, 2, 4, 8], "A4": [3, 5, 9], "A5": [7], "J4": [6, 6]}
    found = _effects(spark, groups)
    for name in ("A4", "J4"):
        arm, control = groups[name], groups["control"]
        effect = statistics.mean(arm) - statistics.mean(control)
        error = (statistics.variance(arm) / len(arm) + statistics.variance(control) / 4) ** 0.5
        row = found[name]
        assert (row.users, row.control_users) == (len(arm), 4)
        assert row[6:] == pytest.approx((effect, error, effect - 1.96 * error, effect + 1.96 * error))
    assert found["A5"].effect == 3.25 and found["A5"][7:] == (None, None, None)


@pytest.mark.parametrize("control", [[], [5]])
def test_effects_with_a_tiny_control_group(spark, control):
    row = _effects(spark, {"A4": [1, 3], "control": control})["A4"]
    assert (row.control_users, row.effect) == ((1, -3.0) if control else (0, None))
    assert row[7:] == (None, None, None)


def test_any_time_of_a_day_gives_the_same_surge(spark, sf001):
    events = Tables(spark, sf001).app_events
    zone = dt.timezone(dt.timedelta(hours=-5))
    times = ["2021-05-02", "2021-05-02T23:59:59", dt.datetime(2021, 5, 2, 12, tzinfo=zone)]
    found = [sorted(map(str, eventlog.error_surge(events, now).collect())) for now in times]
    assert found[0] and found[0] == found[1] == found[2]


def test_both_sources_keep_their_rows(spark, sf001, scratch):
    t = Tables(spark, sf001)
    all_sources.write_all_sources(spark, sf001, f"{scratch}/fact")
    all_sources.write_all_sources(spark, sf001, f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact").select(*all_sources.COLUMNS)
    assert fact.count() == fact.select("source", "entitlement_id", "date").distinct().count()

    direct = subscriptions.unified_daily(t.subscription_days).where("subs_valid_ind = 1")
    same = ["user_id", "provider", "paid_or_free", "plan", "closing_active_ind", "cancelled_subs_ind", "prev_cancelled"]
    wanted = direct.select("subscription_id", "report_date", *same)
    assert wanted.exceptAll(fact.where("source = 'DIRECT'").select("entitlement_id", "date", *same)).count() == 0

    flags = lifecycle.capability_lifecycle_daily(spark, sf001).drop("segment").distinct()
    partner = fact.where("source = 'PARTNER'")
    assert direct.count() + flags.count() == fact.count()
    pairs = partner.join(
        flags, (F.col("entitlement_id") == F.col("user_capability_id")) & (partner.date == flags.date)
    )
    differing = "closing_active_ind <> closing_active or gross_add_ind <> gross_add or reinstate_ind <> reinstate"
    assert pairs.count() == partner.count() and pairs.where(differing).count() == 0
    # A grant becomes eligible once, on the first of its days that counts as such.
    firsts = flags.where("trial_eligible = 1").groupBy("user_capability_id").agg(F.min("date").alias("day"))
    today = partner.where("trial_eligible_today = 1")
    assert today.count() == today.select("entitlement_id").distinct().count() > 0
    early = today.join(firsts, F.col("entitlement_id") == F.col("user_capability_id"))
    assert early.count() == today.count() and early.where("date <> day").count() == 0


def test_partner_mailing_list(spark, sf001):
    found = {tuple(r) for r in all_sources.partner_reinstated_mailing_list(spark, sf001).collect()}
    rows = lifecycle.capability_lifecycle_daily(spark, sf001).where("reinstate = 1 or date = '2021-07-31'").collect()
    active = {r.user_id for r in rows if r.date == dt.date(2021, 7, 31) and r.closing_active}
    emails = {}
    for r in Tables(spark, sf001).viewer_profiles.collect():
        if (r.contact_email or "").strip():
            emails.setdefault(r.user_id, set()).add(r.contact_email.strip().lower())
    assert found == {
        (r.date + dt.timedelta(6 - r.date.weekday()), "ad_free", "Partner", email, "reinstated")
        for r in rows
        if r.reinstate and r.user_id in active
        for email in emails.get(r.user_id, ())
    }


@pytest.mark.parametrize(
    "write, query",
    [
        (subscriptions.write_unified_daily, subscriptions.unified_subscription_daily),
        (segments.write_monthly_viewing, segments.monthly_viewing_per_user),
    ],
)
def test_written_tables_hold_the_report(spark, sf001, scratch, write, query):
    for _ in range(2):
        write(spark, sf001, f"{scratch}/table")
    wanted = query(spark, sf001)
    found = spark.read.parquet(f"{scratch}/table").select(*wanted.columns)
    assert found.count() == wanted.count()
    order = ["user_id", wanted.columns[1], wanted.columns[0]]
    assert found.orderBy(*order).limit(500).collect() == wanted.orderBy(*order).limit(500).collect()
