"""One prediction per match from the probabilities of all models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.schema import LABELS
from pitchside.sources.tables import finished_matches, read_match_probas
from pitchside.workspace import staged

FOLDS = 5
#: Probabilities below this count as this much, so that their logarithms stay finite.
LEAST = 1e-9


def stack_model_probas(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's combined home, draw and away probabilities, and how many models gave it any.

    The plain average of a match's models is corrected by a logistic regression on its log odds, learned
    from matches with a known result. Matches are dealt to folds by id and corrected by what the other
    folds teach, so a match's own result never changes its own row. Where those lack one of the three
    results, the average stays as it is.
    """
    models = read_match_probas(spark, folder).where("proba IS NOT NULL")
    averages = models.groupBy("id").agg(
        F.count("*").cast("int").alias("n_models"), *[F.avg(F.get("proba", F.lit(i))).alias(x) for i, x in enumerate(LABELS)])
    known = finished_matches(spark, folder, ["target"]).where(F.col("target").isin(*LABELS))
    floored = {x: F.greatest(F.col(x), F.lit(LEAST)) for x in LABELS}
    label = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("target")) - 1
    rows = staged(averages.join(known, "id", "left").select(
        "id", "n_models", *LABELS, label.cast("double").alias("label"), F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.log(floored["home"] / floored["draw"]).alias("home_odds"), F.log(floored["away"] / floored["draw"]).alias("away_odds")))

    labelled = VectorAssembler(inputCols=["home_odds", "away_odds"], outputCol="features").transform(rows.where("label IS NOT NULL"))
    # At most one row per fold and result.
    seen = {(r["fold"], int(r["label"])) for r in labelled.select("fold", "label").distinct().collect()}
    scores: dict[int, list[Column]] = {}
    for fold in range(FOLDS):
        if {c for f, c in seen if f != fold} == set(range(len(LABELS))):
            fitted = LogisticRegression(family="multinomial", regParam=1e-4).fit(labelled.where(F.col("fold") != fold))
            slopes, start = fitted.coefficientMatrix.toArray().tolist(), fitted.interceptVector.toArray().tolist()
            scores[fold] = [F.lit(b) + F.col("home_odds") * h + F.col("away_odds") * a for (h, a), b in zip(slopes, start)]

    average = [F.log(floored[x]) for x in LABELS]
    learned = F.array(*average)
    for fold, found in scores.items():
        learned = F.when(F.col("fold") == fold, F.array(*found)).otherwise(learned)
    # Scores relative to the greatest can't overflow.
    powers = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    combined = rows.withColumn("scores", learned).withColumn("powers", powers)
    total = F.aggregate("powers", F.lit(0.0), lambda a, x: a + x)
    return combined.select("id", "n_models", *[(F.get("powers", F.lit(i)) / total).alias(x) for i, x in enumerate(LABELS)])
