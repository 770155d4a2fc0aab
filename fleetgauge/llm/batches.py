"""How much text a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS = 500
BYTES = 4 << 20
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session's Arrow batches limited to ``ROWS`` rows and about ``BYTES`` bytes.

    Texts can be very long, and a batch is held in memory.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(SETTING)) <= ROWS:
        conf.set(SETTING, str(ROWS))
    if conf.get(BYTES_SETTING, None) is None:
        conf.set(BYTES_SETTING, str(BYTES))
    return docs
