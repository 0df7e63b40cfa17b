"""Validators and conflict checks against the plain-Python model of the same rules."""

import os

import pytest

import replay_model as M
from bellgrid.plans import jobs


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


RESOURCES = {
    "validate_slots": "slots", "validate_programs": "programs", "validate_classes": "classes",
    "validate_subjects": "subjects", "validate_teachers": "teachers", "validate_rooms": "rooms",
    "validate_accounts": "accounts", "validate_absences": "absences",
}


@pytest.mark.parametrize("job", sorted(RESOURCES))
def test_validator_matches_model(spark, data_root, job):
    for folder in _folders(data_root):
        got = {r.seq: (r.valid, list(r.errors)) for r in getattr(jobs, job)(spark, folder).collect()}
        expected = {seq: (not errs, errs) for seq, errs in M.validations(folder, RESOURCES[job]).items()}
        assert got == expected


def test_conflict_checks_match_model(spark, data_root):
    for folder in _folders(data_root):
        got = {(r.seq, r.kind, r.slot_id) for r in jobs.detect_conflicts(spark, folder).collect()}
        assert got == M.check_clashes(folder)
