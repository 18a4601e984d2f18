"""Playbacks credited to clicks and labels of social responses, by brute force; and
contact consent in runs of any order."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from subscope.plans import eventlog, social
from subscope.sources.tables import Tables
from subscope.streaming import signups as stream
from tests.conftest import data_root
from tests.test_streaming import feed_parts, stage

__all__ = ["feed_parts"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_playbacks_go_to_the_last_click(spark, folder):
    events = Tables(spark, os.path.join(data_root(), folder)).app_events
    known = {}
    for e in events.withColumn("at", eventlog.event_time(events["timestamp"])).collect():
        if e.at and e.session and e.session.userId is not None:
            known[e.uuid] = e
    clicks = [e for e in known.values() if (e.type, e.subType) == ("interaction", "click")]
    place = {
        e.uuid: None if e.payload.location is None else "|".join(re.split(r"[|/]", e.payload.location.lower())[:2])
        for e in clicks
    }
    result = {p: [sum(x == p for x in place.values()), 0, set()] for p in place.values()}
    for e in known.values():
        if e.type == "playback":
            before = [
                (c.at, c.uuid) for c in clicks
                if c.session.userId == e.session.userId and e.at - dt.timedelta(days=1) <= c.at <= e.at
            ]
            row = result[place[max(before)[1]]] if before else result.setdefault("no click", [0, 0, set()])
            row[1] += 1
            row[2].add(e.session.userId)
    found = {r.place: tuple(r)[1:] for r in eventlog.playback_places(events).collect()}
    assert found == {p: (clicks, playbacks, len(users)) for p, (clicks, playbacks, users) in result.items()}


def test_last_click_bounds(spark):
    """Both ends of the day before a playback count; of equal times the larger id wins."""
    at = dt.datetime(2021, 5, 2, 0, 30)
    day = dt.timedelta(days=1)
    clicks = [("a", "u", at - day, "x"), ("b", "v", at - day - dt.timedelta(microseconds=1), "x"),
              ("c", "w", at, "x"), ("d", "w", at, None)]
    plays = [("p", "u", at), ("q", "v", at), ("r", "w", at)]
    found = eventlog.last_click(
        spark.createDataFrame(plays, "uuid string, user_id string, event_ts timestamp"),
        spark.createDataFrame(clicks, "uuid string, user_id string, event_ts timestamp, place string"),
    )
    assert {tuple(r) for r in found.collect()} == {("p", "u", "a", "x"), ("q", "v", None, None), ("r", "w", "d", None)}


def test_label_list(spark, sf001):
    responses = Tables(spark, os.path.join(os.path.dirname(sf001), "sf0.1")).social_responses
    broken = responses.limit(1).selectExpr("-1 response_id", "'fb' platform", "'fans' endpoint", "null metric",
                                           "'only broken' label_id", "requested_at", "'{\"header' body")
    result = {}
    for r in responses.collect():
        row = result.setdefault(r.label_id, [0, set(), set(), []])
        row[0] += 1
        body = json.loads(r.body)
        if r.endpoint == "posts":
            row[2] |= {p["id"] for p in body["data"]["posts"]}
        else:
            header = [axis["rows"] for axis in body["header"]]
            row[1] |= {(p["id"], p["platform"]) for p in header[0]}
            row[3] += map(dt.date.fromisoformat, header[1])
    wanted = {k: (n, len(p), len(q), min(d, default=None), max(d, default=None)) for k, (n, p, q, d) in result.items()}
    wanted["only broken"] = (1, 0, 0, None, None)
    found = {r.label_id: tuple(r)[1:] for r in social.label_list(responses.unionByName(broken)).collect()}
    assert found == wanted


def test_consent_is_the_same_in_any_order(spark, sf001, feed_parts):
    files, landing, job = feed_parts
    want = sorted(map(tuple, stream.contact_consent_current(spark, sf001).collect()))
    for name, order in (("forward", files), ("backward", files[::-1])):
        for upto in (1, 3, 3):
            stage(order, f"{landing}-{name}", upto)
            stream.run_contact_consent(spark, f"{landing}-{name}", f"{job}-{name}", "signup_feed-*.parquet")
        assert sorted(map(tuple, stream.consent_table(spark, f"{job}-{name}").collect())) == want
        changes = spark.read.parquet(f"{job}-{name}/changes")
        assert changes.where("before = status").count() == 0
        assert changes.where("before is null").count() == len(want)
