"""Physical plans: no Cartesian products, no unpartitioned windows, Python only where needed."""

import re

import pytest

from zoneflow import jobs

PYTHON_STEPS = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Jobs whose work needs Python: the exact polygon test and the WKB codec.
PYTHON_JOBS = {
    "municipality_status", "incomplete_feature_municipalities", "feature_municipality_intersections",
    "migrated_municipality_status", "wkb_export", "wkb_round_trip",
}
JOBS = sorted(PYTHON_JOBS | {
    "migrate_all", "decree_status", "decree_documents", "feature_document_links", "validate_model",
    "validate_migrated_model", "check_unique", "check_references", "check_codes", "feature_document_counts",
    "incomplete_features", "decree_export", "migrated_decree_export", "sorted_listings", "decode_feature_codes",
    "publication_table", "zone_publication_view", "num_docs", "bbox_window_filter", "layer_extent",
})


def _unbounded_nested_loops(plan: str) -> list[str]:
    """Nested-loop joins whose broadcast side is not a single row.

    Comparing a column with a constant code lets the optimizer turn an anti
    join into an existence check against at most one row (``LocalLimit 1``);
    that pairs nothing and is allowed.  The broadcast side is the join's last
    child, printed as ``+- BroadcastExchange`` at the children's indentation.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        col = line.find("BroadcastNestedLoopJoin")
        if col < 0:
            continue
        child = col  # children start where the join's own name starts
        bounded = False
        for j in range(i + 1, len(lines)):
            if len(lines[j]) > child and lines[j][child:].startswith("+- "):
                bounded = "BroadcastExchange" in lines[j] and j + 1 < len(lines) and "LocalLimit 1" in lines[j + 1]
                break
        if not bounded:
            bad.append(line.strip())
    return bad


def _plan(spark, capsys, df) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, capsys, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = _plan(spark, capsys, df)
    assert "CartesianProduct" not in plan and not _unbounded_nested_loops(plan)
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), "a window over all rows runs in one task"
    uses_python = any(step in plan for step in PYTHON_STEPS)
    if name in PYTHON_JOBS:
        assert uses_python or name == "migrate_all"
    else:
        assert not uses_python


def test_window_filter_reads_only_what_it_needs(spark, data_dir, capsys):
    plan = _plan(spark, capsys, jobs.check_url(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(textimweb)" in plan
    assert "ReadSchema: struct<t_id:bigint,textimweb:string>" in plan
