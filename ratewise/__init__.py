"""ratewise: rating analytics and rating prediction as Spark DataFrame jobs.

The library loads raw rating and film-catalogue files, profiles them with
exact and approximate summaries, makes repeatable stratified splits in which
every held-out user and film also appears in training, fits shrunken film,
user and genre effects, smooths what is left with penalised cubic splines of
release year and rating time, and tunes and compares the models by RMSE.

Every step is a DataFrame plan: Spark partitions, shuffles and aggregates the
rows; only scalars, quantile breaks, knots and small spline sums reach the
Python driver.
"""

__version__ = "0.1.0"
