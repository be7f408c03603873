"""Physical plans: the day's filters reach the scans, only needed columns are read, no Python or pairwise joins."""

import contextlib
import io

import pytest

from marquee.plans import daily


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(True)
    return out.getvalue()


@pytest.mark.parametrize("job", [daily.leaderboard_actor, daily.credit_details, daily.leaderboard_actress])
def test_plan_shape(spark, sf001, job):
    df = job(spark, sf001)
    text = plan_text(df)
    assert "Scan parquet" in text
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    scans = [line for line in formatted.splitlines() if line.startswith("PushedFilters")]
    assert scans and all("EqualTo(snapshot_date" in s and "EqualTo(landed_at" in s for s in scans)
    schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert all("primaryTitle" not in s and "characters" not in s for s in schemas)


def _branches(tree: str, operator: str) -> list[list[str]]:
    """Operator names of the two child subtrees of the first ``operator`` node in an explain tree, top down."""
    lines = tree.splitlines()
    at = next(i for i, line in enumerate(lines) if operator in line)
    child_col = lines[at].index("+-") + 3
    left, right, current = [], [], None
    for line in lines[at + 1:]:
        mark = line[child_col:child_col + 2]
        if mark == ":-":
            current = left
        elif mark == "+-":
            current = right
        elif len(line) <= child_col or line[child_col] not in " :":
            break
        current.append(line.strip(" :+-").split("(")[0].split(" ")[0])
    return [left, right]


def _in_order(ops: list[str], wanted: list[str]) -> bool:
    it = iter(ops)
    return all(any(op == w for op in it) for w in wanted)


def test_join_inputs_are_deduplicated_before_their_shuffle(spark, sf001):
    from marquee.plans import credits as C

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = daily.typed_tables(spark, sf001)
        df = C.acting_credits(t["credits"], t["people"])
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        tree = out.getvalue().split("== Physical Plan ==")[-1]
        sides = _branches(tree, "SortMergeJoin")
        assert len(sides) == 2
        for ops in sides:
            # Read top down: a final aggregate above a shuffle above a partial one, before the scan.
            assert _in_order(ops, ["HashAggregate", "Exchange", "HashAggregate", "FileScan"]), ops
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
