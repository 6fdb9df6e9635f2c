"""Tag arriving articles with the people they name, as they land.

Matching against the gazetteer is row-local (see
:mod:`newslens.operators.entities`), so the stream needs no state; the
Parquet file sink with a checkpoint writes every article exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newslens.operators.entities import Gazetteer, add_persons


def start_add_persons(stream: DataFrame, gazetteer: Gazetteer, table: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    writer = (add_persons(stream, gazetteer).writeStream.format("parquet")
              .outputMode("append").queryName("add_persons")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
