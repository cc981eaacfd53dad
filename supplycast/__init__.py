"""Demand forecasting and stock allocation for health-facility supply chains, on Spark.

The library turns monthly facility stock reports into a clean ledger and a model panel,
builds time-series features with window functions, trains and backtests forests with
Spark MLlib, scores forecasts, and splits scarce stock among facilities so that expected
unmet demand is least. Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
