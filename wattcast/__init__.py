"""wattcast: household energy analytics and forecasting on Apache Spark.

The package turns raw smart-meter deliveries, a daily weather feed, a bank
holiday calendar and demographic household profiles into clean tables,
per-household daily model frames, weather-type clusters, unit-root tests,
seasonal regression-with-ARIMA-errors models, forecasts and reports.

Every job is a DataFrame-to-DataFrame function. Work that Spark's built-in
operators cannot express (k-means, least-squares tests, model fitting) runs
as NumPy kernels inside grouped Spark stages, one household or pool per group.
"""

__version__ = "0.1.0"
