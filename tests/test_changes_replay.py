"""Batch change jobs against a one-by-one replay of the same calls in plain Python."""

import os

import pytest

import replay_model as M
from bellgrid.plans import change_jobs


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job", ["book_slots", "reschedule_slots"])
def test_slot_jobs_equal_replay(spark, data_root, job):
    for folder in _folders(data_root):
        got = {r.seq: (r.outcome, r.id) for r in getattr(change_jobs, job)(spark, folder).collect()}
        assert got == getattr(M, job)(folder)


@pytest.mark.parametrize("job", ["insert_catalog_rows", "replace_catalog_rows", "delete_unreferenced"])
def test_catalog_jobs_equal_replay(spark, data_root, job):
    for folder in _folders(data_root):
        got = {r.seq: (r.resource, r.outcome, r.id) for r in getattr(change_jobs, job)(spark, folder).collect()}
        assert got == getattr(M, job)(folder)


def test_status_changes_equal_replay(spark, data_root):
    for folder in _folders(data_root):
        got = {r.seq: r.outcome for r in change_jobs.set_slot_status(spark, folder).collect()}
        assert got == M.set_slot_status(folder)[0]


@pytest.mark.parametrize("job", ["submit_absences", "review_absences", "delete_accounts"])
def test_simple_jobs_equal_replay(spark, data_root, job):
    for folder in _folders(data_root):
        got = {r.seq: (r.outcome, r.id) for r in getattr(change_jobs, job)(spark, folder).collect()}
        assert got == getattr(M, job)(folder)


def test_patch_accounts_equal_replay(spark, data_root):
    from bellgrid.operators import changes
    from bellgrid.sources.requests import staged_calls
    from bellgrid.sources.snapshot import read_requests, read_snapshot

    for folder in _folders(data_root):
        snap = read_snapshot(spark, folder)
        accounts, out = changes.patch_accounts(snap, staged_calls(read_requests(spark, folder)), changes.model.RUN_TIME)
        expected_out, expected_rows = M.patch_accounts(folder)
        assert {r.seq: (r.outcome, r.id) for r in out.collect()} == expected_out
        got_rows = {r.id: (r.active, r.role) for r in accounts.collect()}
        assert got_rows == {i: (r["active"], r["role"]) for i, r in expected_rows.items()}


def test_delete_rows_and_teachers_equal_replay(spark, data_root):
    for folder in _folders(data_root):
        got = {r.seq: (r.resource, r.outcome, r.id) for r in change_jobs.delete_rows(spark, folder).collect()}
        assert got == M.delete_rows(folder)
        got = {r.seq: (r.outcome, r.id, r.absences_removed) for r in change_jobs.delete_teachers(spark, folder).collect()}
        assert got == M.delete_teachers(folder)
