"""Staging, sign-ins, parent references and key clashes against the plain-Python model."""

import os

import replay_model as M
from bellgrid.plans import change_jobs, jobs


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_staged_fields_match_the_model(spark, data_root):
    for folder in _folders(data_root):
        got = {r.seq: dict(r.fields) for r in change_jobs.ingest_requests(spark, folder).collect()}
        assert got == {c["seq"]: c["fields"] for c in M.calls(folder)}


def test_logins_match_the_model(spark, data_root):
    for folder in _folders(data_root):
        got = {r.seq: (r.email, r.outcome, r.account_id) for r in jobs.resolve_logins(spark, folder).collect()}
        assert got == M.resolve_logins(folder)


def test_references_and_keys_match_the_model(spark, data_root):
    for folder in _folders(data_root):
        assert {tuple(r) for r in jobs.missing_parents(spark, folder).collect()} == M.missing_parents(folder)
        assert {tuple(r) for r in jobs.duplicate_keys(spark, folder).collect()} == M.duplicate_keys(folder)
