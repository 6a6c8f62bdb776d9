"""shelfwise: a two-stage retail recommender built from Spark DataFrame operators.

Purchase logs go in; candidate tables, feature tables, model scores, ranking
metrics and a top-k list per customer come out. Every operator is a function
from DataFrames to a DataFrame, so Catalyst sees whole plans and can prune,
push down and reuse exchanges across them.

Layout:

* ``shelfwise.sources``   -- declared schemas, typed loads, stage tables, files
* ``shelfwise.functions`` -- shared column helpers: top-k, seeded sampling,
  dense ids, vectors, the time horizon of a purchase log
* ``shelfwise.operators`` -- preparation, profiling, candidates, similarity,
  features, labels, collaborative filtering, text, images, sequences,
  ensembles, rankers and metrics
* ``shelfwise.plans``     -- end-to-end jobs over a folder of tables
* ``shelfwise.streaming`` -- Structured Streaming ingest and live popularity
"""

__version__ = "0.1.0"
