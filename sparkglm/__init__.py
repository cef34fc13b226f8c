"""Regression analytics on Spark DataFrames.

Clean raw study tables, describe them, fit linear and generalized linear
models, test and select terms, score rows and check the fit.  Row-level work
runs as Spark jobs; only model-sized summaries (p x p matrices) reach the
driver.
"""
