"""Silences are the same however landing files are dealt into batches, and alerts come before an entity resumes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelq.streaming import silence
from tests.test_streaming import SCHEMA, T0, _land

LIMIT = dt.timedelta(hours=1)


def plain(landings):
    """Silences of (zone, landing time) pairs in order of landing."""
    zones, found = {}, []
    for zone, at in landings:
        zones.setdefault(zone, []).append(at)
    now = max(at for _, at in landings)
    for zone, own in zones.items():
        for at, following in zip(own, [*own[1:], None]):
            if (following or now) - at > LIMIT:
                found.append((zone, at, at + LIMIT, following))
    return sorted(found)


def rows_of(landings):
    return [(zone, None, 1, 0, None, at, "a") for zone, at in landings]


@pytest.fixture
def landings():
    rng = random.Random(6)
    made = [(1, T0), (1, T0 + LIMIT), (2, T0), (2, T0 + LIMIT + dt.timedelta(microseconds=1)), (3, T0)]
    made += [(rng.choice([4, 4, 4, 5, 6]), T0 + dt.timedelta(minutes=rng.randint(0, 900))) for _ in range(70)]
    return sorted(made, key=lambda r: r[1])


@pytest.mark.parametrize("batches", [1, 4, 11])
def test_silences_do_not_depend_on_batches(spark, scratch, landings, batches):
    schema = spark.createDataFrame([], SCHEMA).schema
    size = -(-len(landings) // batches)
    for at in range(0, len(landings), size):
        _land(spark, rows_of(landings[at:at + size]), f"{scratch}/landing")
        found = silence.stream_silent_zones(spark, f"{scratch}/landing", f"{scratch}/work", schema)
        # After every batch, zones that are silent at that time have their alert already.
        assert sorted(map(tuple, found.collect())) == plain(landings[:at + size])


def test_a_repeated_batch_changes_nothing(spark, scratch, landings, monkeypatch):
    schema = spark.createDataFrame([], SCHEMA).schema
    run = lambda: silence.stream_silent_zones(spark, f"{scratch}/landing", f"{scratch}/work", schema)
    _land(spark, rows_of(landings[:40]), f"{scratch}/landing")
    run()
    _land(spark, rows_of(landings[40:]), f"{scratch}/landing")
    write = silence.overwrite_table

    def stops_after(*args):
        write(*args)
        raise RuntimeError("stopped before the batch was noted as done")

    monkeypatch.setattr(silence, "overwrite_table", stops_after)
    with pytest.raises(Exception, match="stopped before"):
        run()
    monkeypatch.undo()
    assert sorted(map(tuple, run().collect())) == plain(landings)


def test_no_silence(spark, scratch):
    _land(spark, rows_of([(1, T0)]), f"{scratch}/landing")
    schema = spark.createDataFrame([], SCHEMA).schema
    assert silence.stream_silent_zones(spark, f"{scratch}/landing", f"{scratch}/work", schema).count() == 0
