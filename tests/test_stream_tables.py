"""The stream's stored tables survive a batch or a compaction that stops part-way."""

import random

import pytest
from pyspark.sql import functions as F

from berthline.plans import jobs
from berthline.session import fresh_dir
from berthline.streaming import changes, tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stopped_batch_is_replayed_without_loss(spark, small_dir, monkeypatch):
    feed, ports = jobs.feed(spark, small_dir).where("mmsi % 5 = 0"), jobs.ports(spark, small_dir)
    store = tables.StreamedTables(spark, fresh_dir(spark, "stream-test"), ports)
    half = F.pmod(F.xxhash64("mmsi", "base_date_time"), F.lit(2))
    store.apply(feed.where(half == 0), 0, ("positions",))
    before = store.positions().count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the days are written, but never listed
        patch.setattr(changes.ChangeTable, "write", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.apply(feed.where(half == 1), 1, ("positions",))
    assert store.positions().count() == before > 0

    store.apply(feed.where(half == 1), 1, ("positions",))
    store.apply(feed.where(half == 1), 1, ("positions",))
    whole = tables.StreamedTables(spark, fresh_dir(spark, "stream-test"), ports)
    whole.apply(feed, 0, ("positions",))
    assert same(store.positions(), whole.positions())


def test_only_a_missing_table_reads_as_none(spark):
    assert changes.read_table(spark, fresh_dir(spark, "none")) is None
    with pytest.raises(Exception, match="unknown-store"):
        changes.read_table(spark, "unknown-store://nowhere/table")


class Model:
    """A change table as a dictionary of owners, with made-up random changes."""

    def __init__(self, spark):
        self.spark, self.rows, self.chance = spark, {}, random.Random(4)
        self.table = changes.ChangeTable(spark, fresh_dir(spark, "changes"), "owner long, n long", ["owner"])

    def change(self, batch):
        owners = self.chance.sample(range(8), 3)
        rows = {o: [self.chance.randrange(99) for _ in range(self.chance.randrange(3))] for o in owners}
        self.rows |= rows
        self.write(rows, batch)
        return rows

    def write(self, rows, batch):
        flat = self.spark.createDataFrame([(o, n) for o, ns in rows.items() for n in ns], "owner long, n long")
        self.table.write(flat, self.spark.createDataFrame([(o,) for o in rows], "owner long"), batch)

    def check(self):
        held = sorted((r.owner, r.n) for r in self.table.current().collect())
        assert held == sorted((o, n) for o, ns in self.rows.items() for n in ns)


@pytest.mark.parametrize("fold_after", [(), (5,), (0, 1, 2, 3, 4, 5), (2, 2, 5, 5)])
def test_folding_changes_no_row(spark, fold_after):
    model = Model(spark)
    model.check()
    for batch in range(6):
        model.change(batch)
        for _ in range(fold_after.count(batch)):
            model.table.fold()
            model.check()
    model.check()


def test_stop_while_folding_loses_and_revives_nothing(spark, monkeypatch):
    model = Model(spark)
    for batch in range(3):
        model.change(batch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the new version is written, but readers are not switched over
        patch.setattr(model.table, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            model.table.fold()
    model.check()
    model.change(3)
    model.check()
    model.table.fold()
    model.check()


def test_batch_run_again_after_folding_the_earlier_ones(spark):
    model = Model(spark)
    model.change(0)
    kept = dict(model.rows)
    change = model.change(1)  # this batch stops before its end and starts anew
    model.table.fold(before=1)
    assert sorted((r.owner, r.n) for r in model.table.current().collect()) == sorted((o, n) for o, ns in kept.items() for n in ns)
    model.write(change, 1)
    model.check()


def test_reads_do_not_grow_with_past_batches(spark):
    model = Model(spark)
    for batch in range(4):
        model.change(batch)
        model.table.fold()
    model.change(4)
    opened = model.table.current().inputFiles()
    assert len([f for f in opened if "/changes/" in f]) == len([f for f in opened if "/batch=4/" in f]) > 0
    assert len({f.split("/versions/")[1].split("/")[0] for f in opened if "/versions/" in f}) == 1
    model.check()


def test_compacted_calls_and_conflicts_equal_the_batch_tables(spark, small_dir):
    feed, ports = jobs.feed(spark, small_dir), jobs.ports(spark, small_dir)
    days = sorted(r[0] for r in feed.select("feed_date").distinct().collect())
    store = tables.StreamedTables(spark, fresh_dir(spark, "stream-test"), ports)
    for batch, part in enumerate((days[:6], days[6:11], days[11:])):
        store.apply(feed.where(F.col("feed_date").isin(part)), batch)
        if batch != 1:
            store.compact()
    assert same(store.calls(), jobs.port_calls(spark, small_dir))
    assert same(store.conflicts(), jobs.identity_conflicts(spark, small_dir))
    before = store.derived().collect()
    store.compact()
    assert sorted(map(repr, store.derived().collect())) == sorted(map(repr, before))
