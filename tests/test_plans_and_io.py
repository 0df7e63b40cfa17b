"""Physical plans of the overlap joins, snapshot versions, staging, export and streams."""

import datetime as dt
import json
import os

import pytest

from bellgrid import model
from bellgrid.operators import conflicts
from bellgrid.plans import change_jobs, jobs
from bellgrid.sources import snapshot
from bellgrid.sources.snapshot import read_snapshot, write_snapshot

from tables import call, make_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s: conflicts.teacher_double_bookings(s),
    lambda s: conflicts.conflicted_slots(s),
    lambda s: conflicts.conflict_pairs(s),
])
def test_overlap_joins_are_keyed_on_the_resource(spark, small, build):
    slots = read_snapshot(spark, small).slots
    plan = _plan(build(slots))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "resource_id" in plan.split("Join", 1)[1].split("\n", 1)[0]


@pytest.mark.parametrize("build", [jobs.conflicted_slots, jobs.conflict_pairs])
def test_repeated_claims_are_never_broadcast(spark, small, build):
    """Claims are small as files and many times larger once repeated in their buckets, so one machine must not hold them all."""
    assert "BroadcastExchange" not in _plan(build(spark, small))


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("build", [jobs.teacher_conflicts, jobs.class_conflicts, jobs.room_conflicts])
def test_clashes_of_calls_are_not_shuffled(spark, small, large_tables, build):
    """Clashes may be far more than slots, so names are looked up before the slots meet the calls."""
    above = _plan(build(spark, small)).split("SortMergeJoin", 1)
    assert "Exchange" not in above[0] and "resource_id" in above[1].split("\n", 1)[0]


def test_names_are_looked_up_only_for_slots_that_a_call_meets(spark, small, large_tables):
    """Most slots are in no call's way; with names they would take several times the room in the shuffle."""
    named, met = _plan(jobs.class_conflicts(spark, small)).split("LeftSemi", 1)
    assert "SortMergeJoin [subject_id" in named and "SortMergeJoin [subject_id" not in met and "stretch" in met


@pytest.mark.parametrize("build", [jobs.detect_conflicts, jobs.check_slot_conflicts])
def test_messages_are_written_before_slots_meet_calls(spark, small, large_tables, build):
    """A slot may clash with very many calls, always with the same message."""
    met = _plan(build(spark, small)).split("stretch", 1)
    assert "salle est" not in met[0] and "salle est" in met[1]


def test_clashes_are_sorted_by_call_only_after_the_shuffle(spark, small, large_tables):
    lists = _plan(jobs.check_slot_conflicts(spark, small)).split("partial_collect_list", 1)[1]
    assert "REPARTITION_BY_COL" in lists.split("SortMergeJoin", 1)[0]


def test_room_clashes_are_listed_where_the_slots_are(spark, small, large_tables):
    """A room may have most of all clashes; they are as many as its calls times its slots."""
    lists, below = _plan(jobs.check_slot_conflicts(spark, small)).split("FlatMapGroupsInArrow", 1)
    assert "Exchange" not in lists and "Join" not in lists and "Exchange" in below


@pytest.mark.parametrize("build", [jobs.conflict_count, jobs.dashboard])
def test_slots_are_not_dealt_out_before_one_clash_is_looked_for(spark, small, build):
    assert "REPARTITION_BY_COL" not in _plan(build(spark, small))


def test_exported_documents_are_compressed(spark, small, tmp_path):
    from bellgrid.sources.export import export_json_lines

    documents = spark.range(3).selectExpr("id", "to_json(struct(id)) AS document")
    assert {(r.id, r.document) for r in export_json_lines(spark, documents, str(tmp_path / "lines")).collect()} == {
        (i, f'{{"id":{i}}}') for i in range(3)}
    assert {path.suffix for path in (tmp_path / "lines").glob("part-*")} == {".gz"}


@pytest.mark.parametrize("build", [jobs.conflict_count, jobs.dashboard])
def test_clashing_slots_are_shuffled_once_for_both_sides(spark, small, build):
    result = build(spark, small)
    result.collect()
    reused = [line for line in _plan(result).split("== Initial Plan ==")[0].split("\n") if "ReusedExchange" in line]
    assert any("dbucket" in line for line in reused)


def test_bodies_are_parsed_once_where_parsed_fields_are_filtered(spark, small):
    plan = _plan(jobs.normalize_slots(spark, small))
    assert plan.count("ArrowEvalPython") == 1


def test_search_for_one_partner_does_not_cut_times_of_day(spark, small):
    assert "tbucket" not in _plan(jobs.conflicted_slots(spark, small))


def test_weekly_occupancy_shuffles_bookings_once_and_not_their_dates(spark, small):
    plan = _plan(jobs.weekly_occupancy(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_load_snapshot_counts_and_rejects_a_missing_column(spark, small, tmp_path):
    counts = {r.table_name: r.row_count for r in jobs_load(spark, small)}
    assert set(counts) == set(model.SNAPSHOT_TABLES) and counts["slots"] > 0
    folder = make_folder(spark)
    spark.read.parquet(f"{folder}/rooms.parquet").drop("capacity").write.parquet(str(tmp_path / "rooms.parquet"))
    with pytest.raises(ValueError, match="capacity"):
        snapshot.read_table(spark, str(tmp_path), "rooms")


def jobs_load(spark, folder):
    return change_jobs.load_snapshot(spark, folder).collect()


def test_write_snapshot_round_trip_and_versions(spark, small, tmp_path):
    snap = read_snapshot(spark, small)
    root = str(tmp_path / "store")
    first, counts = write_snapshot(spark, snap, root)
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        t: snap.table(t).count() for t in model.SNAPSHOT_TABLES}
    smaller = snap.replace(slots=snap.slots.limit(10))
    second, _ = write_snapshot(spark, smaller, root)
    assert snapshot.current_version(spark, root) == second != first
    assert read_snapshot(spark, root).slots.count() == 10
    back = read_snapshot(spark, first)
    assert sorted(back.slots.collect()) == sorted(snap.slots.collect())


def test_staging_keeps_one_row_per_seq_and_quarantines_bad_bodies(spark, small):
    staged = change_jobs.ingest_requests(spark, small)
    raw = spark.read.parquet(os.path.join(small, "requests.parquet"))
    assert staged.count() == raw.select("seq").distinct().count()
    bad = staged.where("not parse_ok").collect()
    assert all(r.fields == {} for r in bad)


def test_export_documents_parse_back(spark, small):
    docs = {r.id: json.loads(r.document) for r in change_jobs.export_timetable_json(spark, small).collect()}
    enriched = {r.id: r for r in jobs.enrich_slots(spark, small).collect()}
    assert set(docs) == set(enriched)
    some = next(iter(docs))
    d, e = docs[some], enriched[some]
    assert d["classe"]["nom"] == e.class_name and d["filiere"]["code"] == e.program_code
    assert d["semaine_debut"] == e.valid_from.isoformat()
    assert d["jour_label"] in model.DAY_NAMES + [model.UNKNOWN_DAY]


def test_streamed_checks_equal_the_batch_answer(spark, small):
    streamed = {r.seq: r for r in change_jobs.stream_conflict_checks(spark, small).collect()}
    batch = {r.seq: r for r in jobs.check_slot_conflicts(spark, small).collect()}
    assert streamed == batch
