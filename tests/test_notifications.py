"""Alert episodes and the outbox, on built alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reqlens.plans.operations import alert_notifications
from reqlens.sources.store import LogStore
from reqlens.sources.tables import ALERTS

AS_OF = dt.datetime(2025, 12, 31, 12, 0)


def _alerts(spark, rows):
    # made up for the test: (metric, endpoint, value, minutes before AS_OF)
    data = [
        (i, endpoint, metric, None if value is None else Decimal(value), "HIGH",
         None if minutes is None else AS_OF - dt.timedelta(minutes=minutes))
        for i, (metric, endpoint, value, minutes) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ALERTS)


def test_episodes_are_announced_once(spark, scratch_dir):
    rows = [
        ("latency", None, "3.00", 240), ("latency", None, "5.50", 180),  # 60 minutes apart: one episode
        ("latency", None, None, 119),  # 61 minutes later: another one
        ("latency", "/a", "1.00", 60),  # its own episode, still open
        ("latency", None, "9.00", None), ("latency", None, "9.00", -1),  # no time, and later than as_of
        (None, None, "2.00", 61),
    ]
    store = LogStore.create(spark, f"{scratch_dir}/store", {"alerts": _alerts(spark, rows)})
    got = alert_notifications(store, AS_OF).drop("message").collect()
    ago = lambda minutes: AS_OF - dt.timedelta(minutes=minutes)
    assert {tuple(r) for r in got} == {
        ("latency", None, ago(240), ago(180), 2, Decimal("5.50"), False),
        ("latency", None, ago(119), ago(119), 1, None, False),
        ("latency", "/a", ago(60), ago(60), 1, Decimal("1.00"), True),
        (None, None, ago(61), ago(61), 1, Decimal("2.00"), False),
    }
    assert store.table("alert_outbox").count() == 4
    alert_notifications(store, AS_OF)
    assert store.table("alert_outbox").count() == 4
    # a later run announces only the alert that has come due since
    alert_notifications(store, AS_OF + dt.timedelta(minutes=120))
    messages = [r.message for r in store.table("alert_outbox").collect()]
    assert len(messages) == 5 and not any("\n" in m for m in messages)
