"""Quality rules on made-up texts: held-out accuracy, and what happens without labels or words."""

import random

import pytest

from sluice.llm import quality_rules

DOCS = "doc_id long, text string, chars string"


def _text(good, rng):
    words = ["".join(rng.choices("etaoin", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(words).upper() + "!!", " | ".join(words), " ".join(words[:2] * 60), " ".join(f"{w}$$$" for w in words)])


@pytest.fixture(scope="module")
def measured(spark):
    rng = random.Random(5)
    texts = [(i, _text(i % 3 > 0, rng), "x") for i in range(600)] + [(600, None, "x"), (601, "", "x"), (602, "ok " * 50_000, None)]
    return quality_rules.measure(spark.createDataFrame(texts, DOCS)).persist()


def _labels(spark, ids):
    return spark.createDataFrame([(i, int(i % 3 > 0)) for i in ids], "doc_id long, quality int")


def test_held_out_texts_are_told_apart(spark, measured):
    model = quality_rules.train(measured.join(_labels(spark, range(300)), "doc_id"))
    assert 0 < len(model.weights) < 60
    found = dict(measured.select("doc_id", model.score()).collect())
    assert len(found) == 603 and all(0 <= x <= 1 for x in found.values())
    assert sum((found[i] >= 0.7) == (i % 3 > 0) for i in range(300, 600)) >= 290
    assert found[600] == found[601]


def test_rows_are_chosen_by_id_beyond_the_bound(spark, measured):
    how = quality_rules.Training(max_rows=150)
    first, again = (quality_rules.train(measured.repartition(n).join(_labels(spark, range(300)), "doc_id"), how) for n in (2, 2))
    assert first == again


@pytest.mark.parametrize("ids, least, most", [([], 0.5, 0.5), ([1, 2, 4], 0.7, 0.9), ([0, 3, 6], 0.1, 0.3)])
def test_one_kind_of_label_gives_every_text_one_score(spark, measured, ids, least, most):
    labels = _labels(spark, ids) if ids else spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scores = {x[0] for x in measured.select(quality_rules.train(measured.join(labels, "doc_id")).score()).collect()}
    assert len(scores) == 1 and least <= scores.pop() <= most
