"""Decode protobuf session payloads into columns, in Arrow batches, using the protobuf package."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from typing import Any, Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from towerline.operators.costly import spread
from towerline.schemas import SESSION_RECORD_SCHEMA

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pb2 = None

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordSchema:
    """A serialised protobuf ``FileDescriptorSet`` and the full name of its session message.

    Fields are matched to the record's columns ignoring case and underscores, so names such as
    ``SegmentStartTime`` work without changes.
    """

    descriptor_set: bytes
    message: str

    @classmethod
    def standard(cls) -> Self:
        """Build the default schema, numbering the fields of ``SESSION_RECORD_SCHEMA`` in order."""
        _require_protobuf()
        descriptor_set = descriptor_pb2.FileDescriptorSet()
        file_proto = descriptor_set.file.add(name="session.proto", syntax="proto3")
        _add_message_descriptor(
            file_proto, "Session", StructType.fromDDL(SESSION_RECORD_SCHEMA)
        )
        return cls(descriptor_set.SerializeToString(), "Session")

    def message_class(self) -> type:
        _require_protobuf()
        pool = descriptor_pool.DescriptorPool()
        for file_proto in descriptor_pb2.FileDescriptorSet.FromString(
            self.descriptor_set
        ).file:
            pool.Add(file_proto)
        return message_factory.GetMessageClass(pool.FindMessageTypeByName(self.message))


def _require_protobuf() -> None:
    if descriptor_pb2 is None:
        raise ImportError("decoding session messages needs the protobuf package")


def _add_message_descriptor(file_proto: Any, name: str, record: StructType) -> None:
    """Add a message descriptor with an optional scalar or repeated message field per column."""
    field_enums = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        "long": field_enums.TYPE_INT64,
        "double": field_enums.TYPE_DOUBLE,
        "string": field_enums.TYPE_STRING,
    }
    message_proto = file_proto.message_type.add(name=name)
    for field_number, column in enumerate(record.fields, start=1):
        field_proto = message_proto.field.add(name=column.name, number=field_number)
        if isinstance(column.dataType, ArrayType):
            field_proto.label, field_proto.type = (
                field_enums.LABEL_REPEATED,
                field_enums.TYPE_MESSAGE,
            )
            field_proto.type_name = f".{name}_{column.name}"
            _add_message_descriptor(
                file_proto, f"{name}_{column.name}", column.dataType.elementType
            )
        else:
            field_proto.label = field_enums.LABEL_OPTIONAL
            field_proto.type = scalar_types[column.dataType.typeName()]
            field_proto.proto3_optional, field_proto.oneof_index = True, len(
                message_proto.oneof_decl
            )
            message_proto.oneof_decl.add(name=f"_{column.name}")


def _normalize_field_name(name: str) -> str:
    return name.replace("_", "").lower()


def _to_arrow_columns(
    messages: list[Any], descriptor: Any, target_fields: Sequence[pa.Field]
) -> list[pa.Array]:
    """Convert parsed messages to Arrow columns, using null for absent fields."""
    fields_by_name = {
        _normalize_field_name(field.name): field for field in descriptor.fields
    }
    columns = []
    for target_field in target_fields:
        source_field = fields_by_name.get(_normalize_field_name(target_field.name))
        if source_field is None:
            columns.append(pa.nulls(len(messages), target_field.type))
            continue
        name = source_field.name
        if pa.types.is_list(target_field.type):
            repeated_values = [getattr(message, name) for message in messages]
            child_fields = list(target_field.type.value_type)
            child_arrays = _to_arrow_columns(
                list(chain.from_iterable(repeated_values)),
                source_field.message_type,
                child_fields,
            )
            offsets = list(accumulate(map(len, repeated_values), initial=0))
            structs = pa.StructArray.from_arrays(child_arrays, fields=child_fields)
            columns.append(
                pa.ListArray.from_arrays(offsets, structs, type=target_field.type)
            )
        else:
            values = [
                getattr(message, name) or _get_default_if_present(message, source_field)
                for message in messages
            ]
            columns.append(pa.array(values, target_field.type))
    return columns


def _get_default_if_present(message: Any, field: Any) -> Any:
    is_present = field.has_presence and message.HasField(field.name)
    return getattr(message, field.name) if is_present else None


def _decode_batches(
    batches: Iterator[pa.RecordBatch], schema: RecordSchema, record: pa.Schema
) -> Iterator[pa.RecordBatch]:
    message_class = schema.message_class()
    empty_message = message_class()

    def parse_payload(payload: bytes | None) -> Any:
        try:
            return (
                empty_message if payload is None else message_class.FromString(payload)
            )
        except DecodeError:
            return empty_message

    for batch in batches:
        messages = [
            parse_payload(payload) for payload in batch.column("payload").to_pylist()
        ]
        is_decoded = pa.array(
            [message is not empty_message for message in messages], pa.bool_()
        )
        columns = _to_arrow_columns(messages, message_class.DESCRIPTOR, list(record))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, is_decoded, *columns],
            [*batch.schema.names, "decoded", *record.names],
        )


def decode_sessions(
    messages_df: DataFrame, schema: RecordSchema | None = None
) -> DataFrame:
    """Decode ``payload`` into session record columns and add a ``decoded`` success flag."""
    record_struct = StructType.fromDDL(SESSION_RECORD_SCHEMA)
    decode = partial(
        _decode_batches,
        schema=schema or RecordSchema.standard(),
        record=to_arrow_schema(record_struct),
    )
    output_fields = [
        *messages_df.schema.fields,
        StructField("decoded", BooleanType()),
        *record_struct.fields,
    ]
    return spread(messages_df).mapInArrow(decode, StructType(output_fields))
