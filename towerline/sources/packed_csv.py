"""Read CSV files whose headers vary between files, rejecting corrupt files entirely.

Spark's CSV reader matches columns by position, returns partial rows from a truncated gzip stream
and can't open ZIP archives. Here, Python tasks decompress and tokenise the files; everything else,
starting with resolving columns by header name, is done with Spark expressions.
"""

import csv
import gzip
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched
from typing import BinaryIO, Literal, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from towerline.functions.text import null_if_empty
from towerline.scratch import staged

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each chunk is one row and Spark reads thousands of rows at a time, so chunks must stay small.
FIELDS_PER_CHUNK = 5_000
FIELDS_PER_BATCH = 200_000

_VALIDATION_READ_CHARS = 1 << 20
_CHUNK_SCHEMA = pa.schema(
    [
        ("problem", pa.string()),
        ("header", pa.list_(pa.string())),
        ("records", pa.list_(pa.list_(pa.string()))),
    ]
)
_CORRUPT_FILE_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)


class _Chunk(NamedTuple):
    problem: str | None
    header: list[str]
    records: tuple[list[str], ...]


def _open_gzip(data: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=io.BytesIO(data))


def _open_zip(data: bytes) -> BinaryIO:
    archive = zipfile.ZipFile(io.BytesIO(data))
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise ValueError(f"holds {len(members)} files instead of one")
    return archive.open(members[0])


_OPENERS = {"plain": io.BytesIO, "gzip": _open_gzip, "zip": _open_zip}


def _open_text(data: bytes, container: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(_OPENERS[container](data), encoding="utf-8-sig", newline="")


def _tokenise(
    data: bytes, container: str, delimiter: str, skip_lines: int
) -> Iterator[_Chunk]:
    """Yield a file's non-blank records in bounded-size chunks, or one empty chunk if it has none.

    The whole file is decompressed and decoded first, so that a corrupt file yields no records.
    """
    try:
        with _open_text(data, container) as stream:
            while stream.read(_VALIDATION_READ_CHARS):
                pass
    except _CORRUPT_FILE_ERRORS as error:
        yield _Chunk(f"damaged: {error}", [], ())
        return
    with _open_text(data, container) as stream:
        for _ in range(skip_lines):
            stream.readline()
        reader = csv.reader(stream, delimiter=delimiter)
        header = next(reader, [])
        record_groups = batched(
            filter(None, reader), FIELDS_PER_CHUNK // (len(header) + 1) + 1
        )
        yield _Chunk(None, header, next(record_groups, ()))
        yield from (_Chunk(None, header, records) for records in record_groups)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], **read_options
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        row_indices, chunks, field_count = [], [], 0
        for row_index, content in enumerate(batch.column("file_bytes")):
            for chunk in _tokenise(content.as_py(), **read_options):
                row_indices.append(row_index)
                chunks.append(chunk)
                field_count += len(chunk.records) * (len(chunk.header) + 1)
                if field_count >= FIELDS_PER_BATCH:
                    yield _append_chunk_columns(metadata.take(row_indices), chunks)
                    row_indices, chunks, field_count = [], [], 0
        if row_indices:
            yield _append_chunk_columns(metadata.take(row_indices), chunks)


def _append_chunk_columns(
    batch: pa.RecordBatch, chunks: list[_Chunk]
) -> pa.RecordBatch:
    for field, values in zip(_CHUNK_SCHEMA, zip(*chunks, strict=True), strict=True):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def read_packed_csv(
    deliveries_df: DataFrame,
    container: Literal["plain", "gzip", "zip"],
    delimiter: str = ",",
    skip_lines: int = 0,
) -> DataFrame:
    """Parse the UTF-8 CSV file in each row's ``file_bytes``.

    Each file produces one or more chunks with its metadata columns, ``header`` and ``records``.
    A corrupt file produces a single chunk with no records and the error message in ``problem``.
    """
    metadata_fields = deliveries_df.drop("file_bytes").schema.fields
    schema = StructType([*metadata_fields, *from_arrow_schema(_CHUNK_SCHEMA).fields])
    unpack = partial(
        _unpack_batches, container=container, delimiter=delimiter, skip_lines=skip_lines
    )
    return deliveries_df.mapInArrow(unpack, schema)


def read_extracts(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read the given columns as strings from gzipped, semicolon-delimited CSV extracts.

    Header case is ignored. Extracts are expected to be complete, so a corrupt one fails the job.
    """
    chunks_df = read_packed_csv(files_df, "gzip", delimiter=";")
    normalized_df = chunks_df.withColumn(
        "header", F.transform("header", lambda name: F.lower(name))
    )
    return select_by_header(
        require_readable(normalized_df), {name: name for name in columns}
    )


def require_readable(chunks_df: DataFrame) -> DataFrame:
    """Read the files eagerly and raise ``ValueError`` if any of them would be skipped."""
    staged_df = staged(chunks_df)
    skipped_file = get_skipped_files(staged_df).first()
    if skipped_file is not None:
        raise ValueError(f"can't read a file: {skipped_file.asDict()}")
    return staged_df


def get_file_metadata_columns(chunks_df: DataFrame) -> list[str]:
    """Return the names of the columns passed through from the input deliveries."""
    return [name for name in chunks_df.columns if name not in _CHUNK_SCHEMA.names]


def with_skip_reason(chunks_df: DataFrame, reason: Column) -> DataFrame:
    """Set a file's skip reason in ``problem``, unless it already has one."""
    return chunks_df.withColumn("problem", F.coalesce("problem", reason))


def flag_missing_headers(
    chunks_df: DataFrame, required_headers: Iterable[str]
) -> DataFrame:
    """Mark files as skipped if any required header is missing."""
    missing_headers = F.array_except(F.lit(list(required_headers)), "header")
    reason = F.concat(F.lit("lacks columns: "), F.array_join(missing_headers, ", "))
    return with_skip_reason(chunks_df, F.when(F.size(missing_headers) > 0, reason))


def get_skipped_files(chunks_df: DataFrame) -> DataFrame:
    """Return one row per skipped file, with the ``reason``."""
    reasons_df = chunks_df.select(
        *get_file_metadata_columns(chunks_df), F.col("problem").alias("reason")
    )
    return reasons_df.where(F.col("reason").isNotNull()).distinct()


def select_by_header(
    chunks_df: DataFrame, header_map: Mapping[str, str], **extra_cols: Column
) -> DataFrame:
    """Return one row per record in the readable files, selecting and renaming by ``header_map``.

    Empty and missing fields are null. ``extra_cols`` may reference ``header`` and ``record``.
    """
    index_cols = {
        f"_at_{name}": (F.array_position("header", header_name) - 1).cast("int")
        for header_name, name in header_map.items()
    }
    field_cols = [
        null_if_empty(F.get("record", f"_at_{name}")).alias(name)
        for name in header_map.values()
    ]
    return (
        chunks_df.where(F.col("problem").isNull())
        .withColumns(index_cols)
        .withColumn("record", F.explode("records"))
        .select(
            *get_file_metadata_columns(chunks_df),
            *field_cols,
            *(col.alias(name) for name, col in extra_cols.items()),
        )
    )
