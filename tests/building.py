"""Builders for small test inputs. All generated names, numbers and files are synthetic."""

import io
import struct
import zipfile
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from towerline.schemas import TABLE_SCHEMAS
from towerline.sources.latency_archives import LATENCY_HEADER_MAP
from towerline.sources.session_decoding import decode_sessions
from towerline.sources.tables import read_table

LATENCY_HEADER = ",".join(LATENCY_HEADER_MAP)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or dicts whose missing columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of a feed."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_zip(*texts: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, text in enumerate(texts):
            archive.writestr(f"export{index}.csv", text)
    return buffer.getvalue()


def make_element_listing(*lines: str) -> bytes:
    """Build an element listing, padded with blank lines to the minimum accepted length."""
    padded = [
        "Equipo;Puerta;Descripcion;Pestana;Zona;Estado",
        *lines,
        *[""] * (9 - len(lines)),
    ]
    return "\n".join(padded).encode()


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value >> 7)
    )


def wire_format(record: dict | None) -> bytes:
    """Serialize a record to protobuf wire format, numbering its fields in order from 1."""
    encoded = b""
    for field_number, value in enumerate((record or {}).values(), start=1):
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 1) + struct.pack("<d", value)
        elif value is not None:
            for payload in (
                [value.encode()] if isinstance(value, str) else map(wire_format, value)
            ):
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def read_decoded_messages(spark: SparkSession, data_dir: str) -> pa.Table:
    """Read the session messages in ``data_dir`` and decode them into records."""
    return (
        decode_sessions(read_table(spark, data_dir, "session_messages"))
        .drop("payload")
        .toArrow()
    )


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts
