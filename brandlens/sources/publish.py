"""Publishing raw feed messages, unchanged and unkeyed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandlens.sources.feed import FEED_TOPIC


def publish_values(records: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Write the ``value`` column of ``records`` to a topic or a folder.

    ``fmt="kafka"`` sends each value as a message without a key to the topic
    in ``options`` (default ``Brands``; needs the Spark Kafka connector).  Any
    file format writes the values to ``options["path"]``; Parquet keeps them
    byte for byte, line breaks included.
    """
    values = records.select("value")
    if fmt == "kafka":
        opts = {"topic": FEED_TOPIC, **options}
        values.write.format("kafka").options(**opts).save()
        return
    opts = dict(options)
    path = opts.pop("path")
    values.write.format(fmt).options(**opts).mode("errorifexists").save(path)
