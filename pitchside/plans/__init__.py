"""Query plans: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``{name}.parquet``.
"""
