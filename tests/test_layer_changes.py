"""Stops between tables and layers, swapped tables, withdrawn dates and the streamed refresh."""

import os
from collections import Counter

import pytest
from vintage.jobs.tables import import_raw
from vintage.plans import refresh
from vintage.sources import tables as tb
from vintage.spec import POPULATION as P
from tests.test_plans import plan

PUBLISHED = ("history", "current", "totals", "ranks", "growth")


class Stop(Exception):
    """Stands for a process that ends here."""


def _names(spark):
    return refresh.layer_tables(tb.job_database(spark, "c"))


def rows(df):
    return Counter(map(tuple, df.collect()))


def published(spark, n):
    return {t: rows(tb.read_table(spark, n[t])) for t in PUBLISHED}


def stop_at(monkeypatch, module, function, call=1):
    """Let ``function`` raise instead of running, at its n-th call."""
    real, calls = getattr(module, function), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stop
        return real(*args, **kwargs)

    monkeypatch.setattr(module, function, stopping)


def test_a_stop_during_the_swap_leaves_a_whole_table(spark, monkeypatch):
    name = f"{tb.job_database(spark, 'c')}.t"
    old, new = (spark.createDataFrame([(v, "a"), (v, "b")], "v int, d string") for v in (1, 2))
    tb.overwrite_table(old, name, ("d",))
    with monkeypatch.context() as m:
        stop_at(m, tb, "_finish_swap", 2)  # after the old table gave up its name
        with pytest.raises(Stop):
            tb.overwrite_table(new, name, ("d",))
    assert not spark.catalog.tableExists(name)
    assert rows(tb.read_table(spark, name)) == rows(new)
    with monkeypatch.context() as m:
        stop_at(m, tb, "_take_name")  # in the middle of finishing
        with pytest.raises(Stop):
            tb.overwrite_table(old, name, ("d",))
    assert tb.table_exists(spark, name)
    assert rows(tb.read_table(spark, name)) == rows(old)
    tb.overwrite_table(new, name, ("d",))
    assert rows(tb.read_table(spark, name)) == rows(new)
    assert [t.name for t in spark.catalog.listTables(name.split(".")[0])] == ["t"]


def test_appends_write_few_files_per_date(spark):
    name = f"{tb.job_database(spark, 'c')}.t"
    tb.append_table(spark.range(4000).selectExpr("id", "id % 10 AS day").repartition(20), name, ("day",))
    files = tb.read_table(spark, name).selectExpr("day", "input_file_name() AS file").distinct()
    assert files.count() == 10


def test_the_raw_table_is_counted_once_per_refresh_and_withdrawal(spark, sf0001, monkeypatch):
    n, asked, frame = _names(spark), [], type(spark.range(1))

    def noted(action):
        real = getattr(frame, action)
        return lambda self: asked.append(plan(self)) or real(self)

    import_raw(spark, sf0001, n["raw"])
    with monkeypatch.context() as m:
        m.setattr(frame, "count", noted("count"))
        refresh.publish_layers(spark, n, P)
    with monkeypatch.context() as m:
        m.setattr(frame, "first", noted("first"))
        refresh.withdraw_snapshot(spark, n, P)
    assert not [text for text in asked if n["raw"] in text]
