"""tradestar: a Spark-native ELT and analytics engine for monthly customs trade records.

Monthly CSV extracts are parsed, cleaned and loaded into a raw table; a star schema
(staging, five dimensions, one fact) is rebuilt from it, checked and published, and
read by trade reports.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the work spreads over a cluster.
"""

__version__ = "0.1.0"
