"""The income model ranks people it did not learn from, and scores everyone."""

import random

from quarry.plans.income import income_model
from quarry.schemas import TABLE_SCHEMAS


def _people(n, high):
    """Made-up people; ``high`` gives the salary band from a person's age and education."""
    rng = random.Random(1)
    for i in range(n):
        age, education = rng.randrange(18, 80), rng.randrange(1, 17)
        yield (i, age, None, 1, f"level {education}", education, "Single", rng.choice([None, "Sales"]), "Own-child", "White", "Male", 0, 0,
               rng.choice([None, 40]), None, ">50K" if high(age, education, rng) else rng.choice(["<=50K", " >50K"]))


def test_ranks_people_it_did_not_learn_from(spark):
    # Only the middle-aged and educated earn much, which no straight line over age tells apart.
    rows = list(_people(3000, lambda age, education, rng: 35 < age < 60 and education > 8 and rng.random() < 0.9))
    found = {r.person_id: r for r in income_model(spark.createDataFrame(rows, TABLE_SCHEMAS["census_person"])).collect()}
    assert len(found) == len(rows) and all(found[row[0]].high == (row[-1] == ">50K") for row in rows)
    high, other = ([r.probability for r in found.values() if r.high is is_high] for is_high in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in high for b in other) / (len(high) * len(other)) > 0.9
    assert abs(sum(r.probability for r in found.values()) - len(high)) / len(rows) < 0.02


def test_random_salaries_cannot_be_learned(spark):
    """A model that had seen its own people's salaries would rank them above chance."""
    rows = list(_people(1500, lambda age, education, rng: rng.random() < 0.5))
    rows = [(*row[:4], f"only {row[0]}", *row[5:]) for row in rows]
    found = income_model(spark.createDataFrame(rows, TABLE_SCHEMAS["census_person"])).collect()
    high, other = ([r.probability for r in found if r.high is is_high] for is_high in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in high for b in other) / (len(high) * len(other)) < 0.56


def test_few_people(spark):
    schema = TABLE_SCHEMAS["census_person"]
    assert income_model(spark.createDataFrame([], schema)).collect() == []
    for n in (1, 4):
        found = income_model(spark.createDataFrame(list(_people(n, lambda *_: False)), schema)).collect()
        assert len(found) == n and all(0 <= r.probability <= 1 for r in found)
