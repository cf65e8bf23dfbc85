"""End-to-end jobs.

Each public job takes ``(spark, folder)``: ``folder`` holds the input tables as
``<name>.parquet`` (``feed_messages``, ``posts``, ``cluster_members``,
``cluster_labels``, ``lexicon``, ``modifiers``, ``tracked_brands``).  Jobs that
write tables put them in a fresh folder below the session's
``spark.checkpoint.dir``.
"""
