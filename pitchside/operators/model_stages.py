"""Pipeline stages around a model: preparing its training rows and completing its predictions.

They can be saved with a pipeline and loaded in another session, so that training and
scoring jobs apply exactly the same steps.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import argmax_label
from pitchside.operators.priors import UNIFORM, label_shares
from pitchside.operators.sampling import balanced_by_class
from pitchside.operators.stages import LeagueFactorModel, join_lookup
from pitchside.schema import LABELS
from pitchside.workspace import checkpoint_dir


def load_in_new_session(spark: SparkSession, path: str) -> tuple[SparkSession, PipelineModel]:
    """A new session and the pipeline saved at ``path``, loaded through that session."""
    fresh = spark.newSession()
    fresh.createDataFrame([], "id string")  # makes it the active session, through which stages load
    try:
        return fresh, PipelineModel.load(path)
    finally:
        spark.createDataFrame([], "id string")


class CompleteRowsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops rows with a null in any of the listed columns."""

    columns = Param(Params._dummy(), "columns", "columns that must be filled", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.dropna(subset=self.getOrDefault(self.columns))


class ClassBalanceTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Cuts every result to the size of the rarest one (see ``sampling.balanced_by_class``)."""

    seed = Param(Params._dummy(), "seed", "seed of the repeatable choice", TypeConverters.toInt)

    @keyword_only
    def __init__(self, seed: int = 42):
        super().__init__()
        self._setDefault(seed=42)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return balanced_by_class(dataset, "target", self.getOrDefault(self.seed))


class ProbabilityFillEstimator(Estimator):
    """Learns each league's shares of home wins, draws and away wins."""

    def _fit(self, dataset: DataFrame) -> "ProbabilityFillModel":
        checkpoint_dir(dataset.sparkSession)
        shares = label_shares(dataset.where(F.col("league_id").isNotNull()), ["league_id"]).checkpoint(eager=True)
        return ProbabilityFillModel(shares, shares.count())


class ProbabilityFillModel(LeagueFactorModel):
    """Adds ``home``, ``draw`` and ``away``: the vector in ``proba``, else the shares of the
    match's league, else equal shares. The league lookup is saved with the model."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shares = self.lookup.select("league_id", F.struct(*LABELS).alias("_shares"))
        joined = join_lookup(dataset, shares, "league_id", self.lookup_rows)
        filled = {
            label: F.when(F.col("proba").isNotNull(), F.get(F.col("proba"), i))
            .when(F.col("_shares").isNotNull(), F.col("_shares").getField(label))
            .otherwise(F.lit(UNIFORM[i]))
            for i, label in enumerate(LABELS)
        }
        return joined.withColumns(filled).drop("_shares")


class PredictedResultTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Names the likeliest result in ``predicted``, with its fixed position in ``predicted_index``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        named = dataset.withColumn("predicted", argmax_label(list(LABELS), LABELS))
        position = F.array_position(F.array(*[F.lit(label) for label in LABELS]), F.col("predicted"))
        return named.withColumn("predicted_index", (position - 1).cast("int"))
