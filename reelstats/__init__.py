"""Ratings analytics on Spark.

Loads delimited rating logs and a movie catalog into typed DataFrames, ranks and
aggregates them, keeps streaming aggregates current, and writes text reports.
Every operator is a Spark DataFrame expression: the library only builds plans and
the caller chooses the action.
"""

__version__ = "0.1.0"
