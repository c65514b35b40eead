"""Loads and merges that later jobs find again, over the small tables."""

from roomledger.operators import loading
from roomledger.operators.deliveries import DeliveryChecks
from roomledger.plans import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_later_job_reads_what_a_load_stored(spark, small_dir):
    students = _rows(jobs.load_delivery(spark, small_dir))
    store = jobs.loaded_tables(spark, small_dir)
    assert _rows(store.read("students")) == students
    assert _rows(store.read("rooms")) == _rows(jobs.load_delivery_rooms(spark, small_dir))
    assert _rows(jobs.table_refresh(spark, small_dir)) == students


def test_a_refresh_checks_one_delivery_at_a_time(spark, small_dir, monkeypatch):
    checked, whole = [], DeliveryChecks.materialized
    monkeypatch.setattr(DeliveryChecks, "materialized", lambda self: checked.append(self.files.select("delivery_id").distinct().count()) or whole(self))
    jobs.table_refresh(spark, small_dir)
    assert len(checked) >= 2 and set(checked) == {1}


def test_loading_again_does_not_repeat_rejects(spark, small_dir):
    jobs.load_delivery(spark, small_dir)
    store = jobs.loaded_tables(spark, small_dir)
    before = loading.stored_rejects(store).count()
    commits = len(store.commits())
    jobs.load_delivery(spark, small_dir)
    assert len(store.commits()) == commits + 1
    assert loading.stored_rejects(store).count() == before


def test_merging_again_applies_nothing_twice(spark, small_dir):
    first = _rows(jobs.incremental_upsert_students(spark, small_dir))
    log = jobs.merge_deliveries(spark, small_dir)
    assert len(log.store.commits()) == 1
    assert _rows(jobs.incremental_upsert_students(spark, small_dir)) == first
    history = jobs.student_version_history(spark, small_dir)
    assert history.count() == history.select("id", "version").distinct().count()
