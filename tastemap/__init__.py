"""tastemap: product-review analytics and recommendations on Apache Spark.

The library turns raw review exports into prepared review tables, product and
user statistics, collaborative-filtering recommendations and title-similarity
lookups. Every function takes and returns Spark DataFrames (or writes tables
to a folder it is given); none of them creates or reconfigures a session.

Sub-packages:

* ``functions``  column expressions shared by every job (id, number, title and
  token rules).
* ``sources``    readers for the review tables and for raw CSV review dumps,
  and the CSV writers of the batch ETL.
* ``operators``  relational building blocks: cleaning, statistics, id
  indexes, ranking, collaborative filtering, title similarity, sketches.
* ``plans``      end-to-end jobs composed from the operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
