"""Helpers shared by the corpus operators: tables, stored intermediates, hold-outs, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import settle

__all__ = ["class_sample", "fold", "map_texts", "reach_workers", "read_table", "settle", "shuffle_width"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """Number of slices that hot groups are spread over."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def class_sample(rows: DataFrame, label: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class of ``label``, the same ones each time.

    Classes with fewer rows are taken whole. The number of classes is the number
    of languages or label values, which does not grow with the rows.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < int(1_000_000 * per_class / count) + 1))
    return rows.where(chosen)


def reach_workers(spark: SparkSession) -> None:
    """Let Python workers find this package where it is installed, whatever folder the session started in."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def map_texts(docs: DataFrame, compute: Callable[[list[str]], Sequence], fields: str, chunk: int = 256) -> DataFrame:
    """``doc_id`` and the columns ``fields`` that ``compute`` returns for lists of whole texts.

    Null texts reach ``compute`` as empty ones. Ids pass through untouched.
    """
    reach_workers(docs.sparkSession)
    names = [f.split()[0] for f in fields.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                values = compute([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, values)], ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {fields}")
