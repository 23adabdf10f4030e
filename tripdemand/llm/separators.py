"""Token counts per document from flat token files without an index.

A token file is a run of fixed-width token ids in which one id ends each
document.  Files are read in blocks wherever they are cut, and each block finds
its separators in one vectorised comparison.  A prefix scan over the blocks then
tells every block how many documents and which separator came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdemand.session import materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 8 << 20


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of the files in a folder, without reading them."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _scan(batches: Iterator[pa.RecordBatch], separator: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, begin, end in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "end"))):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                ids = np.frombuffer(file.read_at(end - begin, begin), f"<u{width}")
            ends = np.flatnonzero(ids == separator) + begin // width
            yield pa.record_batch(
                [pa.array([path]), pa.array([begin]), pa.array([end]), pa.array([ends], pa.list_(pa.int64()))],
                ["path", "begin", "end", "ends"],
            )


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens of every document in flat token files.

    ``files`` has path (a URI or absolute path that executors can open) and
    length in bytes; ids are little-endian and unsigned, of ``width`` 1, 2, 4 or
    8 bytes.  Returns path, document (its number in the file, from 0), start
    (its first token's place in the file) and n_tokens, all long but the path.
    The separator is not counted.  Tokens after a file's last separator are a
    document too, and bytes that do not fill a token at the end are ignored.
    Empty files and rows with a null give no rows.
    """
    step = max(block_bytes // width, 1) * width
    whole = F.floor(F.col("length") / width) * width
    sized = files.select("path", whole.cast("long").alias("length")).where("path is not null and length > 0")
    begins = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))
    blocks = sized.withColumn("begin", F.explode(begins)).withColumn(
        "end", F.least(F.col("begin") + step, F.col("length"))
    )
    scanned = materialize(
        blocks.repartition("path", "begin").mapInArrow(
            lambda batches: _scan(batches, separator, width), "path string, begin long, end long, ends array<long>"
        ),
        "separators",
    )
    # The scan sees one small row per block.
    order = Window.partitionBy("path").orderBy("begin")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stitched = scanned.select("path", "begin", "end", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last"))
    stitched = stitched.select(
        "path",
        "begin",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        (F.lead("begin").over(order).isNull()).alias("final"),
    )
    tokens = (F.col("end") / width).cast("long")
    last = F.coalesce(F.get("ends", F.size("ends") - 1) + 1, F.col("open"))
    tail = F.when(F.col("final") & (last < tokens), F.array(tokens)).otherwise(F.array().cast("array<long>"))
    placed = scanned.join(stitched, ["path", "begin"]).withColumn("stops", F.concat("ends", tail))
    return placed.select(
        "path", "documents", "open", "stops", F.posexplode("stops").alias("i", "stop")
    ).select(
        "path",
        (F.col("documents") + F.col("i")).alias("document"),
        F.coalesce(F.get("stops", F.col("i") - 1) + 1, F.col("open")).alias("start"),
        (F.col("stop") - F.coalesce(F.get("stops", F.col("i") - 1) + 1, F.col("open"))).alias("n_tokens"),
    )
