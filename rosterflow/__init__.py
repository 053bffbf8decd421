"""rosterflow: a Spark-native workforce ETL and reporting library.

Landed person and company records are banded and enriched, paired by row
position into employee records, stored in a table that is replaced
atomically, and reported as grouped counts and histograms.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
