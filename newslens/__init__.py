"""newslens: news-archive analytics on Spark.

Ingest dated JSON archives, clean and tokenise article text, find phrases,
fit LDA topic models, tag articles with topics and the people they name,
and report leading topics, people and monthly trends. Every step is a
function from DataFrames to DataFrames built on Spark SQL and Spark ML.
"""

__version__ = "0.1.0"
