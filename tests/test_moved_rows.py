"""Steps over all hits that must not move more of them between tasks than they need."""

from __future__ import annotations

import re

from hitlens.operators.breakdowns import sessions_by_dimensions
from hitlens.operators.sessions import flag_hits
from hitlens.tables import read_hits


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(.*", df._jdf.queryExecution().executedPlan().toString())


def test_stacked_breakdown_rows_stay_with_their_session(spark, small_dir):
    found = exchanges(sessions_by_dimensions(read_hits(spark, small_dir)))
    assert found and not [x for x in found if "dimension" in x and "idvisit" in x]


def test_hits_of_a_session_are_flagged_together(spark):
    hits = [("a", "/", "s", 1200), ("a", "/", "s", 1201), ("b", "/", "s", 1201), ("a", "/x", "s", 9000), ("a", "/", "t", 5), ("a", "/", "n", None)]
    flagged = flag_hits(spark.createDataFrame(hits, "app_id string, path string, idvisit string, idtscr long"))
    assert not [x for x in exchanges(flagged) if "idtscr" in x and "FLOOR" not in x]
    assert sorted((r.idvisit, r.idtscr or 0, r.is_bounce, r.is_entrance, r.is_exit) for r in flagged.collect()) == [
        ("n", 0, 0, 0, 0), ("s", 1200, 0, 1, 0), ("s", 1201, 0, 0, 0), ("s", 1201, 0, 0, 0), ("s", 9000, 0, 0, 1), ("t", 5, 1, 1, 1),
    ]
