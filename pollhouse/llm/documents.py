"""Helpers for reading documents, mapping batch functions over their texts, and filtering them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollhouse.llm.arrays import SLICE_BYTES, to_ragged_bytes, iter_slices_by_size

# Takes non-null texts and returns columns with one value per text.
TextKernel = Callable[[pa.Array], Sequence]

# Per-row overhead added to the text size, so slices of short texts also have a bounded row count.
_ROW_BYTES = 256
_BATCH_BYTES = 7 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("variant")).alias(
        "doc_key"
    )


def doc_sort_key(key_col: str = "doc_key") -> Column:
    """Return a sort key that orders document keys by id, with null ids last."""
    return F.struct(
        F.isnull(f"{key_col}.doc_id").alias("unnamed"), F.col(key_col).alias("doc_key")
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the id string's CRC32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of bounded total ``text`` size, without splitting any text."""
    for batch in batches:
        for row_slice in iter_slices_by_size(
            to_ragged_bytes(batch["text"]).sizes + _ROW_BYTES, slice_bytes
        ):
            yield batch[row_slice]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing text, in batches of a few megabytes.

    Several copies of each batch are held off-heap, so this sets the session's Arrow batch size
    limit. The setting must outlive this call because evaluation is lazy. It does not affect results.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    kernel: TextKernel,
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the columns ``kernel`` computes, whose schema is ``added_ddl``."""
    added_schema = StructType.fromDDL(added_ddl)
    added_fields = to_arrow_schema(added_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            result = batch.drop_columns("text")
            for field, values in zip(added_fields, kernel(batch["text"]), strict=True):
                column = values if isinstance(values, pa.Array) else pa.array(values)
                result = result.append_column(field, column.cast(field.type))
            yield result

    input_df = docs.select(*passthrough_cols, text_or_empty())
    return map_batches(
        input_df,
        apply_kernel,
        StructType(input_df.schema.fields[:-1] + added_schema.fields),
    )


def packed(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and each row nested in a ``doc`` struct, to avoid column name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("doc"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_key`` marked as ``kept``, using one shuffle."""
    kept_keys = decisions.where("kept").select("doc_key")
    return (
        packed(docs)
        .dropDuplicates(["doc_key"])
        .join(kept_keys, "doc_key", "semi")
        .select("doc.*")
    )
