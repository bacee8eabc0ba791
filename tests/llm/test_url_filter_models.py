"""The character models against a plain version of them. All URLs are made up for the tests."""

import math
from collections import Counter

import pytest

from vaultline.llm import url_filter as u

GOOD = [f"https://site.org/news/{i}_a?page={i % 7}" for i in range(40)] + ["http://é.org/日本"]
BAD = [f"https://win{i}.biz/casino-{i}/%20&x=1" for i in range(30)]


def plain_score(url):
    seen = {kind: Counter((t := x + u.END)[i - n:i] for x in urls for i in range(1, len(x) + 2) for n in range(1, u.LONGEST + 1) if n <= i)
            for kind, urls in (("good", GOOD), ("bad", BAD))}
    total = {kind: sum(len(x) + 1 for x in urls) for kind, urls in (("good", GOOD), ("bad", BAD))}

    def chance(kind, context, c):
        if not context:
            return (seen[kind][c] + u.PRIOR / u.LETTERS) / (total[kind] + u.PRIOR)
        return (seen[kind][context + c] + u.PRIOR * chance(kind, context[1:], c)) / (seen[kind][context] + u.PRIOR)

    text = url + u.END
    ratios = [math.log(chance("good", text[max(i - u.LONGEST + 1, 0):i], c) / chance("bad", text[max(i - u.LONGEST + 1, 0):i], c))
              for i, c in enumerate(text)]
    return sum(ratios) / len(text)


def test_scores_equal_those_of_a_plain_model(spark):
    labelled = spark.createDataFrame([(x, True) for x in GOOD] + [(x, False) for x in BAD], "url STRING, allowed BOOLEAN")
    model = u.learn(labelled)
    asked = ["https://site.org/news/1_a", "https://site.org/news/9_a", "https://site.org/news/1-a", "", "😀", "casino",
             "https://win3.biz/casino-3/%20&x=1", "x" * 3000, GOOD[3]]
    found = {r.url: r.score for r in u.scores(spark.createDataFrame([(x,) for x in asked + [None]], "url STRING"), model).collect()}
    assert set(found) == set(asked)
    for url in asked:
        assert found[url] == pytest.approx(plain_score(url), abs=1e-9)
    assert len({round(found[x], 12) for x in asked[:3]}) == 3


def test_no_table_of_the_model_is_broadcast(spark):
    labelled = spark.createDataFrame([(x, True) for x in GOOD] + [(x, False) for x in BAD], "url STRING, allowed BOOLEAN")
    found = u.scores(labelled, u.learn(labelled))
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
