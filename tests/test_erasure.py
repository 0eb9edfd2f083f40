"""Erasing visitors: only hits that may be theirs are moved, and hits without a visitor stay."""

from __future__ import annotations

from hitlens.plans.corrections import erase_visitors, maybe_listed, store_hits
from hitlens.schema import STORED_HIT_SCHEMA
from hitlens.sources.day_store import create_store
from hitlens.tables import read_hits


def test_hits_of_unlisted_visitors_stay_where_they_are(spark, small_dir):
    hits = read_hits(spark, small_dir)
    listed = hits.select("id").where("id like '%0'").distinct()
    clear = maybe_listed(hits, listed, "left_anti")
    plan = clear._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert clear.count() + maybe_listed(hits, listed).count() == hits.count()
    assert not clear.where("id like '%0'").count() and clear.count() > hits.where("id not like '%0'").count() * 0.9


def test_hits_without_a_visitor_are_not_erased(spark, scratch):
    names = STORED_HIT_SCHEMA.fieldNames()
    made = [{"app_id": "a", "id": i, "idvisit": "s", "idtscr": t} for i, t in [("v", 1), ("v", 2), ("w", 3), (None, 4), ("w", 90_000)]]
    hits = spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], STORED_HIT_SCHEMA)
    create_store(spark, scratch + "/s")
    store_hits(hits, scratch + "/s")
    ids = spark.createDataFrame([("v",), ("v",), (None,), ("unknown",)], "id string")
    assert [tuple(r) for r in erase_visitors(spark, scratch + "/s", ids).collect()] == [("1970-01-01", "a", 2, 2, 1, 1)]
    assert erase_visitors(spark, scratch + "/s", ids).count() == 0
