"""Ranks of mentioned accounts against the exact solution.  All accounts and posts are made up for the test."""

import random
import re

import numpy as np

from postlens.operators.influence import rank_accounts


def test_scores_equal_the_exact_solution(spark, scratch):
    rng = random.Random(4)
    names = [f"U{i}_é" for i in range(25)]
    posts = [(rng.choice(names[:18]), " ".join(f"x @{rng.choice(names).lower()}!" for _ in range(rng.randint(0, 4)))) for _ in range(200)]
    posts += [("Quiet", None), ("quiet", "@quiet @ @@star")]
    got = {r["account"]: r for r in rank_accounts(spark.createDataFrame(posts, "author string, text string"), f"{scratch}/ranks").collect()}
    said = [(a.lower(), {m.lower() for m in re.findall(r"@(\w+)", t or "")}) for a, t in posts]
    accounts = sorted({a for a, _ in said} | {m for _, found in said for m in found})
    weight = np.zeros((len(accounts), len(accounts)))
    for a, found in said:
        for m in found - {a}:
            weight[accounts.index(a), accounts.index(m)] += 1
    made = weight.sum(axis=1, keepdims=True)
    move = np.where(made > 0, weight / np.maximum(made, 1), 1 / len(accounts))
    exact = np.linalg.solve(np.eye(len(accounts)) - 0.85 * move.T, np.full(len(accounts), 0.15 / len(accounts)))
    assert sorted(got) == accounts
    np.testing.assert_allclose([got[a]["score"] for a in accounts], exact, rtol=1e-3)
    assert [got[a]["n_mentions"] for a in accounts] == weight.sum(axis=0).tolist()


def test_no_posts(spark, scratch):
    assert rank_accounts(spark.createDataFrame([], "author string, text string"), f"{scratch}/none").collect() == []
