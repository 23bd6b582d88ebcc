"""Sessions, credited purchases and alerts against plain recomputations, over several runs. All events are made up for the tests."""

import datetime
import random
import tempfile

import pytest

from cartwheel.plans import activity as plans
from cartwheel.streaming import activity

START = datetime.datetime(2024, 3, 1)
HOUR = datetime.timedelta(hours=1)
TICK = datetime.timedelta(microseconds=1)
DDL = activity.EVENT_DDL


def _made_up_events():
    draw = random.Random(3)
    events = []
    for i in range(900):
        user = 1 if draw.random() < 0.4 else draw.randrange(2, 12)
        at = START + datetime.timedelta(hours=draw.choice([draw.randrange(500), draw.random() * 500]))
        events.append((draw.randrange(700), at, user, draw.choice(["click", "purchase", "view", None])))
    # Exactly as far apart as the limits allow, and one microsecond more.
    for user, gap in ((20, 4 * HOUR), (21, 4 * HOUR + TICK), (22, 24 * HOUR), (23, 24 * HOUR + TICK), (24, 168 * HOUR), (25, 168 * HOUR + TICK)):
        events += [(1000 + user, START, user, "click"), (1100 + user, START + gap, user, "purchase")]
    events += [(1, START, 30, "click"), (2, START, 30, "click"), (3, START, 30, "purchase"), (4, None, 1, "click"), (5, START, None, "click")]
    events += [(6, START + 476 * HOUR, 31, "click"), (7, START + 500 * HOUR, 32, "view"), (8, START + 476 * HOUR + TICK, 33, "click")]
    return events + draw.sample(events, 60)


EVENTS = _made_up_events()


def _whole(events):
    return [e for e in events if e[1] is not None and e[2] is not None]


def _brute_sessions(events):
    found = []
    for user in {e[2] for e in _whole(events)}:
        chain = []
        for event in sorted((e for e in _whole(events) if e[2] == user), key=lambda e: e[1]) + [None]:
            if chain and (event is None or event[1] - chain[-1][1] > 4 * HOUR):
                found.append((user, chain[0][1], chain[-1][1], len({e[0] for e in chain}), len({e[0] for e in chain if e[3] == "purchase"})))
                chain = []
            chain.append(event)
    return sorted(found)


def _feed(spark, folder, events):
    spark.createDataFrame(events, DDL).write.mode("append").parquet(folder)


@pytest.fixture
def folders():
    return [tempfile.mkdtemp(prefix="activity-") for _ in range(3)]


def test_late_events_join_sessions(spark, folders):
    feed, table, checkpoint = folders
    shuffled = random.Random(4).sample(EVENTS, len(EVENTS))
    for part in (shuffled[:300], shuffled[300:310], shuffled[310:] + shuffled[:50]):
        _feed(spark, feed, part)
        activity.start_sessions(activity.event_stream(spark, feed), table, checkpoint).awaitTermination()
        seen = shuffled[: {300: 300, 10: 310}.get(len(part), len(shuffled))]
        assert sorted(map(tuple, activity.current_sessions(spark, table).collect())) == _brute_sessions(seen)


def test_peaks_equal_a_count_at_every_instant(spark):
    sessions = _brute_sessions(EVENTS)
    hours = {}
    for _, first, last, *_ in sessions:
        hour = first.replace(minute=0, second=0, microsecond=0)
        while hour <= last:
            hours.setdefault(hour, []).append((first, last))
            hour += HOUR
    want = []
    for hour, own in hours.items():
        instants = [max(first, hour) for first, _ in own]
        want.append((hour, len(own), max(sum(first <= at <= last for first, last in own) for at in instants)))
    events = spark.createDataFrame(EVENTS, DDL)
    assert sorted(map(tuple, plans.peak_concurrent_sessions(events).collect())) == sorted(want)
    assert plans.peak_concurrent_sessions(events.limit(0)).collect() == []


def _brute_credits(events):
    clicks = {e[:3] for e in _whole(events) if e[3] == "click"}
    found = set()
    for event_id, at, user in {e[:3] for e in _whole(events) if e[3] == "purchase"}:
        best = max(((c[1], c[0]) for c in clicks if c[2] == user and at - 168 * HOUR <= c[1] <= at), default=(None, None))
        found.add((event_id, user, at, best[1], best[0]))
    return found


def test_credit_waits_for_the_slower_stream(spark, folders):
    feeds, table, checkpoint = [f"{folders[0]}/{name}" for name in ("purchases", "clicks")], *folders[1:]
    in_order = sorted(EVENTS, key=lambda e: (e[1] or START, str(e)))
    for feed in feeds:
        _feed(spark, feed, [])
    # Each step lands purchases up to one time and clicks up to another.
    steps, reached = [(500, 0), (500, 300), (600, 1000), (1000, 1000)], (0, 0)
    for step in steps:
        for name, feed, low, high in zip(("purchase", "click"), feeds, reached, step):
            _feed(spark, feed, [e for e in in_order[low:high] if e[3] == name])
        reached = step
        activity.start_attribution(*(activity.event_stream(spark, feed) for feed in feeds), table, checkpoint).awaitTermination()
    got = list(map(tuple, activity.credited_purchases(spark, table).collect()))
    assert len(got) == len(set(got)) and set(got) == _brute_credits(EVENTS)
    # Old clicks are forgotten.
    kept = activity._state_before(spark, f"{table}/clicks", activity.MOMENT_DDL, f"{table}/progress").count()
    assert 0 < kept < len({e[:3] for e in _whole(EVENTS) if e[3] == "click"})


def _brute_alerts(events):
    last, found = max(e[1] for e in _whole(events)), set()
    for user in {e[2] for e in _whole(events)}:
        own = [e for e in _whole(events) if e[2] == user]
        for _, at, _, kind in own:
            bought = any(e[1] == at and e[3] == "purchase" for e in own)
            if kind == "click" and not bought and not any(at < e[1] <= at + 24 * HOUR for e in own) and last >= at + 24 * HOUR:
                found.add((user, at, at + 24 * HOUR))
    return found


def test_silence_after_a_click_alerts_once(spark, folders):
    feed, alerts, checkpoint = folders
    in_order = sorted(EVENTS, key=lambda e: (e[1] or START, str(e)))
    for low, high in ((0, 400), (400, 410), (410, len(in_order))):
        _feed(spark, feed, in_order[low:high])
        activity.start_stalled_purchases(activity.event_stream(spark, feed), alerts, checkpoint).awaitTermination()
        got = list(map(tuple, activity.given_alerts(spark, alerts).collect()))
        assert len(got) == len(set(got)) and set(got) == _brute_alerts(in_order[:high])
    assert (31, START + 476 * HOUR, START + 500 * HOUR) in got and 33 not in {user for user, *_ in got}
