"""Streaming ingest: files arriving in waves land exactly once across restarts.

The files are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from feedyard.session import fresh_dir
from feedyard.sources.landing import landing_files
from feedyard.spec import FeedSpec, Field
from feedyard.streaming import ingest
from feedyard.streaming.batches import BatchLog

FIELDS = (
    Field(1, None, "load_file", "string"), Field(2, None, "load_datetime", "timestamp"),
    Field(3, "journalkey", "jrnl_key", "bigint"), Field(4, "debitamount", "lgr_dr_amt", "decimal(20,6)"),
    Field(5, "creditamount", "lgr_cr_amt", "decimal(20,6)"),
)


def _write(root, key, text):
    p = os.path.join(root, key)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "w") as f:
        f.write(text)


def test_waves_restarts_and_running_totals(spark, workdir):
    spec = FeedSpec(name="subledger", fields=FIELDS, landing="gl/sub/", cleanup="delete")
    root = workdir
    target_dir = fresh_dir(spark, "stream-target")
    target = ingest.create_stream_target(spark, spec, target_dir)
    ckpt, totals_dir, totals_ckpt = fresh_dir(spark, "ck"), fresh_dir(spark, "tot"), fresh_dir(spark, "tot-ck")
    os.makedirs(os.path.join(root, "gl/sub"), exist_ok=True)
    waves = [
        [("gl/sub/a.csv", "journalkey,debitamount,creditamount\n1,5.00,\n1,,5.00\n")],
        [("gl/sub/m/b.csv", "creditamount,journalkey,debitamount\n2.5,1,\n,2,7\n")],
        [],
    ]
    for wave in waves:
        for k, t in wave:
            _write(root, k, t)
        q = ingest.start_feed_stream(spark, spec, root, target, ckpt)
        q.awaitTermination()
        rows = ingest.stream_rows(spark, target_dir, spec.ddl() + ", batch_id bigint")
        src, keys, aggs = ingest.journal_balance_state(rows)
        t = ingest.start_running_totals(spark, src, keys, aggs, totals_dir, totals_ckpt)
        t.awaitTermination()
    loaded = spark.table(target)
    assert loaded.count() == 4
    assert loaded.select("load_file").distinct().count() == 2
    bal = {r["jrnl_key"]: r for r in ingest.journal_balance_from_state(ingest.current_totals(spark, totals_dir, ["jrnl_key"])).collect()}
    assert bal[1]["lines"] == 3 and str(bal[1]["difference"]) == "-2.500000" and bal[1]["balanced"] is False
    assert bal[2]["lines"] == 1 and str(bal[2]["debit_total"]) == "7.000000"
    assert loaded.where(F.col("jrnl_key") == 2).first()["lgr_dr_amt"] is not None


def _stream(spark, root):
    spec = FeedSpec(name="subledger", fields=FIELDS, landing="gl/sub/", cleanup="delete")
    location = fresh_dir(spark, "stream-target")
    return spec, location, ingest.create_stream_target(spark, spec, location)


def _take_in(spark, spec, location, folders):
    """Bring the running totals up to date with the target."""
    rows = ingest.stream_rows(spark, location, spec.ddl() + ", batch_id bigint")
    ingest.start_running_totals(spark, *ingest.journal_balance_state(rows), *folders).awaitTermination()


def _totals(spark, spec, location, folders):
    """Lines per journal that the running totals hold after taking in what is new."""
    _take_in(spark, spec, location, folders)
    return {r["jrnl_key"]: r["lines"] for r in ingest.current_totals(spark, folders[0], ["jrnl_key"]).collect()}


def test_each_file_version_is_loaded_by_one_batch(spark, workdir):
    _write(workdir, "gl/sub/a.csv", "journalkey,debitamount,creditamount\n1,5.00,\n1,,5.00\n")
    spec, location, target = _stream(spark, workdir)
    handle, batch = ingest.load_batch(spark, spec, workdir, target), landing_files(spark, workdir, "gl/sub/")
    handle(batch, 0)
    handle(batch, 0)  # the same micro-batch again, as after a restart
    handle(batch, 1)  # the same file in a later batch
    assert spark.table(target).count() == 2
    record = BatchLog(spark, target).loaded_files().collect()
    assert [(r["object_key"], r["rows_read"], r["batch_id"]) for r in record] == [("gl/sub/a.csv", 2, 0)]


def test_a_file_that_arrives_while_a_run_ends_is_loaded_once(spark, workdir):
    _write(workdir, "gl/sub/a.csv", "journalkey\n1\n")
    spec, location, target = _stream(spark, workdir)
    checkpoint = fresh_dir(spark, "ck")
    ingest.start_feed_stream(spark, spec, workdir, target, checkpoint).awaitTermination()
    _write(workdir, "gl/sub/late.csv", "journalkey\n2\n")
    assert ingest.load_missed_files(spark, spec, workdir, target) == 1
    ingest.run_feed_stream(spark, spec, workdir, target, checkpoint)  # its first batch holds late.csv again
    assert sorted(r["jrnl_key"] for r in spark.table(target).collect()) == [1, 2]


@pytest.mark.parametrize("stop", ["entry", "move", "done"])
def test_a_run_that_stops_anywhere_changes_no_total(spark, workdir, monkeypatch, stop):
    """The stop comes before the batch's entry, between two of its moves, or before the entry is closed."""
    _write(workdir, "gl/sub/a.csv", "journalkey\n" + "1\n" * 5)
    _write(workdir, "gl/sub/b.csv", "debitamount,journalkey\n1,2\n")
    spec, location, target = _stream(spark, workdir)
    folders, checkpoint = (fresh_dir(spark, "totals"), fresh_dir(spark, "totals-ck")), fresh_dir(spark, "ck")
    real = BatchLog.complete

    class Stopping:
        def __init__(self, files):
            self.files, self.moved = files, 0

        def __getattr__(self, name):
            return getattr(self.files, name)

        def move(self, source, goal):
            if (stop == "done" and "/done/" in goal) or (stop == "move" and "/batch_id=" in goal and self.moved):
                raise OSError("stopped")
            self.moved += "/batch_id=" in goal
            self.files.move(source, goal)

    def stopping(log, batch, *attempt):
        if attempt:
            raise OSError("stopped")
        log.files = Stopping(log.files)
        real(log, batch)

    monkeypatch.setattr(BatchLog, "commit" if stop == "entry" else "complete", stopping)
    with pytest.raises(Exception, match="stopped"):
        ingest.run_feed_stream(spark, spec, workdir, target, checkpoint)
    monkeypatch.undo()
    _take_in(spark, spec, location, folders)  # readers may look at any time
    for _ in range(2):
        ingest.run_feed_stream(spark, spec, workdir, target, checkpoint)
        assert _totals(spark, spec, location, folders) == {1: 5, 2: 1}
        assert spark.table(target).count() == 6


def test_totals_snapshot_reads_only_later_batches(spark):
    from feedyard.streaming.ingest import BATCH, current_totals, snapshot_totals

    log_dir, snap_dir = fresh_dir(spark, "changelog"), fresh_dir(spark, "snapshots")

    def batch(n, rows):
        spark.createDataFrame(rows, "k string, total bigint").write.mode("overwrite").parquet(f"{log_dir}/{BATCH}={n}")

    batch(0, [("a", 1), ("b", 2)])
    batch(1, [("a", 5)])
    assert snapshot_totals(spark, log_dir, ["k"], snap_dir) == 1
    batch(2, [("b", 7), ("c", 1)])
    want = {"a": 5, "b": 7, "c": 1}
    assert {r["k"]: r["total"] for r in current_totals(spark, log_dir, ["k"]).collect()} == want
    assert {r["k"]: r["total"] for r in current_totals(spark, log_dir, ["k"], snap_dir).collect()} == want
    assert snapshot_totals(spark, log_dir, ["k"], snap_dir) == 2
    batch(3, [("a", 9)])
    got = current_totals(spark, log_dir, ["k"], snap_dir)
    assert {r["k"]: r["total"] for r in got.collect()} == {"a": 9, "b": 7, "c": 1}
    assert got.columns == ["k", "total"]


def test_old_and_resent_files_are_loaded(spark, workdir):
    spec = FeedSpec(name="subledger", fields=FIELDS, landing="gl/sub/", cleanup="delete")
    target = ingest.create_stream_target(spark, spec, fresh_dir(spark, "stream-target"))
    ckpt = fresh_dir(spark, "ck")

    def run():
        ingest.run_feed_stream(spark, spec, workdir, target, ckpt)
        return sorted(r["jrnl_key"] for r in spark.table(target).collect())

    _write(workdir, "gl/sub/new.csv", "journalkey\n1\n")
    assert run() == [1]
    _write(workdir, "gl/sub/old.csv", "journalkey\n2\n")
    os.utime(os.path.join(workdir, "gl/sub/old.csv"), (1_600_000_000, 1_600_000_000))
    assert run() == [1, 2]
    _write(workdir, "gl/sub/new.csv", "journalkey\n3\n4\n")
    assert run() == [1, 2, 3, 4]
    assert run() == [1, 2, 3, 4]
