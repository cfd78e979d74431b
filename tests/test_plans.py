"""Plan shape: no Python in the scoring path, broadcast dimensions, one shuffle for current posts."""

from postlens.plans.posts import load_scored_matches, load_scored_posts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_in_the_jvm_with_broadcast_lexicon(spark, small):
    plan = plan_text(load_scored_posts(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_one_shuffle_key_for_current_posts_scoring_and_matching(spark, small):
    plan = plan_text(load_scored_matches(spark, small))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "post_id" in exchanges[0]
    assert "NestedLoop" not in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
