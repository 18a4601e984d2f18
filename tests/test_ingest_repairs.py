"""Inputs that arrive in pieces or in unexpected shapes; all rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from subscope.plans.social import matrix_long, parse_matrix, social_label_metrics_daily
from subscope.plans.subscriptions import roll_to_pay_conversion
from subscope.sources.tables import SCHEMAS
from subscope.streaming.signups import daily_counts_result, run_daily_signup_counts


def test_daily_counts_of_a_file_split_over_batches(spark, scratch):
    lines = [("a/20210301/export.json", i, "signup", f"p{i}@x.org", "2021-03-01 15:00:00", None) for i in range(4)]
    feed = spark.createDataFrame(lines, "file_name string, line_no long, event string, email string, timestamp string, properties string")
    for part in (0, 1):
        feed.where(F.col("line_no") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/in/signup_feed.parquet")
    assert run_daily_signup_counts(spark, f"{scratch}/in", f"{scratch}/job", max_files=1) >= 2
    assert [tuple(r) for r in daily_counts_result(spark, f"{scratch}/job").collect()] == [(dt.date(2021, 3, 1), 4)]


def test_odd_metric_bodies_are_quarantined(spark):
    profile = json.dumps({"id": "7", "platform": "fb"})
    axes = lambda day: [{"type": "profile", "rows": [profile]}, {"type": "date", "rows": [day]}, {"type": "metric", "rows": ["fans"]}]
    bodies = [
        {"header": axes("2021-03-01"), "data": [[5]]},
        {"header": axes("2021-03-01")[:2], "data": [[5]]},
        {"header": axes("some day"), "data": [[5]]},
    ]
    rows = [(i, None, json.dumps(body)) for i, body in enumerate([*bodies, "no object"])]
    responses = spark.createDataFrame(rows, "response_id long, requested_at timestamp, body string")
    _, bad = parse_matrix(responses)
    assert sorted(r.response_id for r in bad.collect()) == [1, 2, 3]
    assert {r.response_id for r in matrix_long(responses).collect()} <= {0}


def test_grace_is_decided_per_user(spark, scratch):
    """One user converts on one of two subscriptions, another on none."""

    def day(user, subscription, converted):
        row = dict.fromkeys(SCHEMAS["subscription_days"].fieldNames())
        return row | {
            "user_id": user, "subscription_id": subscription, "report_date": dt.date(2021, 1, 31),
            "free_trial_eligible_subs_ind": 1, "free_trial_converted_subs_ind": converted, "closing_active_ind": 1,
        }

    days = [day("u1", "s1", 1), day("u1", "s2", 0), day("u2", "s3", 0)]
    names = SCHEMAS["subscription_days"].fieldNames()
    spark.createDataFrame([tuple(d[n] for n in names) for d in days], SCHEMAS["subscription_days"]).write.parquet(f"{scratch}/subscription_days.parquet")
    spark.createDataFrame([], SCHEMAS["viewer_profiles"]).write.parquet(f"{scratch}/viewer_profiles.parquet")
    total = roll_to_pay_conversion(spark, scratch).where("segment = 'TOTAL'").first()
    assert (total.eligible, total.conv_0, total.grace) == (2, 1, 1)


def test_latest_figure_of_a_label_counts(spark, scratch):
    def response(number, label, metric, value, hour):
        profile = json.dumps({"id": "7", "platform": "fb"})
        header = [{"type": "profile", "rows": [profile]}, {"type": "date", "rows": ["2021-03-01", "2021-03-02"]}, {"type": "metric", "rows": [metric]}]
        known = {
            "response_id": number, "platform": "fb", "endpoint": "aggregated-metrics", "label_id": label,
            "requested_at": dt.datetime(2021, 3, 3, hour), "body": json.dumps({"header": header, "data": [[value, 1]]}),
        }
        return tuple(known.get(name) for name in SCHEMAS["social_responses"].fieldNames())

    rows = [
        response(1, "a", "interactions", 5, 8), response(2, "a", "interactions", 7, 9), response(3, "b", "interactions", 9, 8),
        response(4, "a", "page_posts", 2, 8), response(5, "a", "page_posts", None, 8), response(6, None, "page_posts", 4, 8),
    ]
    spark.createDataFrame(rows, SCHEMAS["social_responses"]).write.parquet(f"{scratch}/social_responses.parquet")
    found = {(r.label_id, r.date.day): (r.interactions, r.page_posts) for r in social_label_metrics_daily(spark, scratch).collect()}
    assert found == {("a", 1): (7, None), ("a", 2): (1, 1), ("b", 1): (9, None), ("b", 2): (1, None)}
    assert social_label_metrics_daily(spark, scratch, ["b"]).count() == 2
