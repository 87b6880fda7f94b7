"""MLlib pipeline stages for the feature build, with save and load.

The per-match stages are projections; the league stage is an Estimator whose
fitted model holds the league lookup as data. A fitted ``PipelineModel`` of these
stages can be saved, reloaded in another session and applied without refitting.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import features as feat
from pitchside.workspace import checkpoint_dir

# Lookups above this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROWS_MAX = 1_000_000


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_rows: int) -> DataFrame:
    """Left join of a small keyed lookup whose row count is known.

    Broadcast when the count is within :data:`BROADCAST_ROWS_MAX`; otherwise a
    shuffle join, where adaptive execution splits a hot key.
    """
    side = F.broadcast(lookup) if lookup_rows <= BROADCAST_ROWS_MAX else lookup
    return df.join(side, key, "left")


class TeamMoodTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds mood means, mood diffs and mood categories (see ``features.team_mood``)."""

    threshold = Param(Params._dummy(), "threshold", "neutral band for the mood category", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, threshold: float = 0.5):
        super().__init__()
        self._setDefault(threshold=0.5)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.team_mood(dataset, self.getOrDefault(self.threshold))


class TeamResultFormTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds each side's recent result form (see ``features.team_result_form``)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.team_result_form(dataset)


class CupFlagTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Parses the cup flag text to 0, 1 or null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.with_cup_flag(dataset)


class SelectColumnsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the listed columns, in order."""

    columns = Param(Params._dummy(), "columns", "columns to keep", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*self.getOrDefault(self.columns))


class _LeagueParams(Params):
    n_matches_min = Param(Params._dummy(), "n_matches_min", "smallest league kept", TypeConverters.toInt)
    id_col = Param(Params._dummy(), "id_col", "match id column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(n_matches_min=1, id_col="id")


class LeagueFactorEstimator(Estimator, _LeagueParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits per-league home-win and draw shares on one row per match.

    The lookup is written to the checkpoint folder at fit time, so the model holds
    a short, reliable lineage and its row count is known before any join.
    """

    @keyword_only
    def __init__(self, n_matches_min: int = 1, id_col: str = "id"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeagueFactorModel":
        checkpoint_dir(dataset.sparkSession)
        key = self.getOrDefault(self.id_col)
        matches = dataset.select(key, "league_id", "target").distinct()
        lookup = feat.league_factors(matches, self.getOrDefault(self.n_matches_min))
        lookup = lookup.select("league_id", "home_factor", "draw_factor", "n_matches").checkpoint(eager=True)
        model = LeagueFactorModel(lookup, lookup.count())
        model._set(n_matches_min=self.getOrDefault(self.n_matches_min), id_col=key)
        return model


class LeagueFactorModel(Model, _LeagueParams, MLReadable, MLWritable):
    """Attaches ``home_factor`` and ``draw_factor`` by league id; null for unseen or
    small leagues and for a null league."""

    def __init__(self, lookup: DataFrame | None = None, lookup_rows: int | None = None):
        super().__init__()
        self.lookup = lookup
        self.lookup_rows = lookup_rows

    def _transform(self, dataset: DataFrame) -> DataFrame:
        factors = self.lookup.select("league_id", "home_factor", "draw_factor")
        return join_lookup(dataset, factors, "league_id", self.lookup_rows)

    def write(self) -> MLWriter:
        return _LeagueFactorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LeagueFactorModelReader(cls)


class _LeagueFactorModelWriter(MLWriter):
    def __init__(self, instance: LeagueFactorModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext,
                                         extraMetadata={"lookup_rows": self.instance.lookup_rows})
        self.instance.lookup.write.mode("overwrite").parquet(f"{path}/data")


class _LeagueFactorModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> LeagueFactorModel:
        spark = SparkSession.getActiveSession() or self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
        lookup = spark.read.parquet(f"{path}/data")
        model = self.cls(lookup, int(metadata["lookup_rows"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def stage_params(model) -> list[dict]:
    """Stage order and explicitly set parameters of a pipeline, as records."""
    records = []
    for stage in model.stages:
        for param, value in stage.extractParamMap().items():
            if isinstance(value, (list, tuple)):
                value = ",".join(map(str, value))
            records.append({"stage": type(stage).__name__, "param": param.name, "value": str(value)})
    return records
