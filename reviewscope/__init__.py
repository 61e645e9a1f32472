"""reviewscope: review analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, planned by Catalyst and run by
Spark: reading raw review and business feeds, counting and ranking reviews, joining reviews to
business cities, profiling partition layouts, cleaning and merging feeds, sketches, streaming
ingestion and text models. See README.md for the map of modules.
"""

__version__ = "0.1.0"
