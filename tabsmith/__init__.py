"""tabsmith: profile a table, compare predictive models on it and evaluate model runs, on Spark.

Every function takes and returns Spark DataFrames; work that grows with the rows runs on the
cluster, and only results sized by columns, classes, bins or parameters reach the driver.
"""

__version__ = "0.1.0"
