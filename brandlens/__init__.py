"""brandlens: brand-mention analytics on Apache Spark.

The library turns a raw feed of social-media statuses into classified posts
(brand, sentiment score and label, ASCII-folded text), reports on them per
brand, date range and topic cluster, and fits per-brand, per-sentiment topic
models.  Every step is a DataFrame-to-DataFrame function, so the
same code serves batch jobs over Parquet or JDBC tables and Structured
Streaming jobs over a message topic.

Sub-packages:

* ``functions``  -- column expressions: folding, dates, tokens, brand tags, scores
* ``sources``    -- readers and writers: feed, parquet tables, JDBC, corpus files
* ``operators``  -- DataFrame operators: feed validation, reports, clusters,
  vocabulary, topic models
* ``plans``      -- end-to-end jobs that read a folder of tables and run a query
* ``streaming``  -- Structured Streaming jobs over the feed
"""

__version__ = "0.1.0"
