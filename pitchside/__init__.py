"""pitchside: match-outcome analytics on Spark.

Loads wide football match histories, profiles them, splits them by time,
builds team-form and league features, tests and selects features, handles
missing values, and trains, tunes and compares models that give home, draw
and away probabilities. Every step is a Spark DataFrame or MLlib job.
"""

__version__ = "0.1.0"
