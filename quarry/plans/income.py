"""The census income model: everyone's probability of earning much, from a model fitted without them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.tables import read_table

FOLDS = 3
# The traits' distinct values and bands, a few hundred, spread over this many columns.
HASHED_COLUMNS = 1 << 13
TRAITS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
# Numbers enter the model in bands of this width, so their effect need not be a straight line.
BAND_WIDTHS = {"age": 5, "education_num": 1, "hours_per_week": 5}
AMOUNTS = ("capital_gain", "capital_loss")


def _features() -> list[Column]:
    """Traits as text; a missing value is a value of its own."""
    missing = F.lit("missing")
    return [*(F.coalesce(name, missing).alias(name) for name in TRAITS),
            *(F.coalesce(F.floor(F.col(name) / width).cast("string"), missing).alias(name) for name, width in BAND_WIDTHS.items()),
            # Amounts are mostly zero and otherwise spread over several orders of magnitude.
            *(F.coalesce(F.floor(2 * F.log10(F.greatest(F.col(name), F.lit(0)) + 1)).cast("string"), missing).alias(name) for name in AMOUNTS)]


def income_model(people: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``person_id``, ``high`` (salary ``>50K``) and the estimated ``probability`` of it.

    People are dealt into folds by a hash of their id, so copies of a person share a fold.  The
    people of a fold are scored by a logistic regression that was fitted on all other folds.
    Where those hold no one, the probability is one half.
    """
    high = F.coalesce(F.col("salary") == ">50K", F.lit(False))
    rows = people.select("person_id", high.alias("high"), high.cast("double").alias("label"),
                         F.pmod(F.xxhash64("person_id"), F.lit(folds)).cast("int").alias("fold"), *_features())
    names = [*TRAITS, *BAND_WIDTHS, *AMOUNTS]
    # Hashing needs no dictionary of values, so nothing of the scored fold reaches the model.
    hashed = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_COLUMNS).transform(rows).select(
        "person_id", "high", "label", "fold", "features")
    sizes = {row.fold: row["count"] for row in rows.groupBy("fold").count().collect()}
    model = LogisticRegression(maxIter=25, regParam=1e-4, standardization=False)
    scored = []
    for fold in range(folds):
        own = hashed.where(F.col("fold") == fold)
        if sum(sizes.values()) > sizes.get(fold, 0):
            # A stored model scores without its training summary, which cannot always be sent to tasks.
            path = f"{work_dir(people.sparkSession, 'income_model')}/model"
            model.fit(hashed.where(F.col("fold") != fold).select("label", "features")).save(path)
            scored.append(LogisticRegressionModel.load(path).transform(own).select("person_id", "high", vector_to_array("probability")[1].alias("probability")))
        else:
            scored.append(own.select("person_id", "high", F.lit(0.5).alias("probability")))
    return reduce(DataFrame.unionByName, scored)


def census_income_model(spark: SparkSession, root: str) -> DataFrame:
    """Everyone's probability of being a high earner, by a model that did not learn from them."""
    return income_model(read_table(spark, root, "census_person"))
