"""A fitted model of any family with all that scoring needs, saved in one folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import seeded_hash
from pitchside.operators import models as M
from pitchside.operators.boosting import BoostedModel, Ensembles, Fit, Trees
from pitchside.operators.missing import complete_rows, lower_medians
from pitchside.operators.sampling import balanced_by_class
from pitchside.operators.tuning import tree_budget
from pitchside.schema import LABELS
from pitchside.workspace import staged

SETTINGS = "family string, features array<string>, medians map<string, double>"
TREES = "feature array<array<int>>, bin array<array<int>>, left array<array<int>>, value array<array<double>>"
BOOSTED = f"features array<string>, edges array<array<double>>, rounds array<struct<{TREES}>>"


@dataclass
class OutcomeModel:
    """Chances of home win, draw and away win from ``features``; a missing one counts as its median in training."""

    family: str
    features: list[str]
    medians: dict[str, float]
    fitted: RandomForestClassificationModel | BoostedModel

    @classmethod
    def fit(cls, train: DataFrame, family: str, params: Mapping[str, float], features: Sequence[str], balanced: bool) -> OutcomeModel:
        """Learns from the rows of ``train`` (``id``, ``target`` and ``features``) that lack nothing; a
        balanced model first cuts each result to the size of the rarest."""
        names = list(features)
        own = complete_rows(train.where(F.col("target").isin(*LABELS)).select("id", "target", *names), names)
        rows = staged(balanced_by_class(own, seed=M.SEED) if balanced else own)
        medians = {r["column"]: r["median"] for r in lower_medians(rows, names).collect()}
        if not medians:
            raise ValueError("no training row has a result and every feature")
        if family == M.FOREST:
            labelled = rows.withColumn("label", M.label_index())
            return cls(family, names, medians, M.fit_forest(M.assemble(labelled, names), M.ForestSettings.of(dict(params))))
        ready = rows.select(M.label_index().cast("int").alias("label"), F.lit(0).alias("fold"), seeded_hash("id", M.SEED).alias("draw"), *names)
        grown = Ensembles(ready, [Fit(tree_budget(dict(params), len(names)), tuple(range(len(names))))], names)
        try:
            grown.grow(int(params["n_estimators"]))
            return cls(family, names, medians, grown.model(0, len(grown.rounds)))
        finally:
            grown.close()

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.family, self.features, self.medians)], SETTINGS).write.parquet(f"{path}/settings")
        if self.family == M.FOREST:
            self.fitted.save(f"{path}/model")
        else:
            rounds = [tuple(part.tolist() for part in (t.feature, t.bin, t.left, t.value)) for t in self.fitted.rounds]
            spark.createDataFrame([(self.fitted.features, [e.tolist() for e in self.fitted.edges], rounds)], BOOSTED).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        family, features, medians = spark.read.schema(SETTINGS).parquet(f"{path}/settings").first()
        if family == M.FOREST:
            return cls(family, features, medians, RandomForestClassificationModel.load(f"{path}/model"))
        names, edges, rounds = spark.read.schema(BOOSTED).parquet(f"{path}/model").first()
        fitted = BoostedModel([Trees(*map(np.array, t)) for t in rounds], names, [np.array(e, float) for e in edges])
        return cls(family, features, medians, fitted)

    def predict(self, df: DataFrame, id_col: str = "id") -> DataFrame:
        """``id_col`` as text and the chances ``home``, ``draw`` and ``away`` of each row."""
        filled = df.select(F.col(id_col).cast("string").alias(id_col), *[F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])).alias(c) for c in self.features])
        if self.family != M.FOREST:
            return self.fitted.predict(filled, id_col)
        # A result that no training row has gets no chance.
        chances = M.forest_probabilities(self.fitted, M.assemble(filled, self.features))
        return chances.select(id_col, *[F.coalesce(F.col(f"p{i}"), F.lit(0.0)).alias(c) for i, c in enumerate(LABELS)])
