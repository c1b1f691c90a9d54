"""marquee: movie-rating analytics on Spark.

Turns raw per-movie rating files and a title catalogue into typed tables and
answers questions over them, the flagship being the contrarian report: for the
users who liked the best-rated movies least, each one's own favourite movie.

Every job is a lazy DataFrame plan built from Spark's built-in expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies, and the work runs on the executors.
"""

__version__ = "0.1.0"
