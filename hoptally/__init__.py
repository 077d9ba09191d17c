"""Batch and streaming analytics over follower graphs and text corpora on Spark.

The library computes word frequencies of text corpora and exact two-hop
follower reach of follow graphs (followers plus followers of followers),
with the cleaning, ranking, storage and incremental-update jobs around them.
Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Spark plans, distributes and optimises the work.
"""

__version__ = "0.1.0"
