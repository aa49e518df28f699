"""Type flags (kinds) for feed values and their mapping to warehouse types.

Each kind is a single bit, so ``bit_or`` can aggregate any number of values with map-side partial
aggregation. A column's type is inferred from the resulting ``kinds`` bitmask and from ``digits``,
the maximum number of digits before the decimal point in any of its values.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from flatbed.errors import UnsupportedTypeError

BOOLEAN = 1
SHORT = 2  # integer that fits in 16 bits
INT = 4  # integer that requires 32 bits
LONG = 8  # integer that requires 64 bits
WIDE_INTEGER = 16  # integer wider than 64 bits, up to MAX_DECIMAL_DIGITS digits
NUMBER = 32  # any other number
TIME = 64
DATE = 128
STRING = 256
ARRAY = 512
OBJECT = 1024

INTEGER = SHORT | INT | LONG
ANY_INTEGER = INTEGER | WIDE_INTEGER
ANY_NUMBER = ANY_INTEGER | NUMBER
ANY_KIND = 2 * OBJECT - 1

MAX_DECIMAL_DIGITS = 38
MAX_TEXT_BYTES = 8192
TEXT_TYPE = f"VARCHAR({MAX_TEXT_BYTES})"

# Maps each Spark type to the warehouse type used for new columns.
_SQL_TYPES = {
    BooleanType: "BOOLEAN",
    ByteType: "SMALLINT",
    ShortType: "INTEGER",
    IntegerType: "INTEGER",
    LongType: "BIGINT",
    FloatType: "REAL",
    DoubleType: "DOUBLE PRECISION",
    DateType: "DATE",
    TimestampType: "TIMESTAMP",
    TimestampNTZType: "TIMESTAMP",
    StringType: TEXT_TYPE,
}

# Maps each warehouse type to its Spark storage type. Timestamps are UTC with no time zone.
_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "SMALLINT": ShortType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "REAL": FloatType(),
    "DOUBLE PRECISION": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
    TEXT_TYPE: StringType(),
}


def has_only_kinds_sql(allowed_kinds: int) -> str:
    """Build a SQL predicate that checks ``kinds`` has no flags outside ``allowed_kinds``."""
    return f"((kinds & ~{allowed_kinds}) = 0)"


def some(kind_mask: int) -> str:
    """Build a SQL predicate that checks ``kinds`` has at least one flag from ``kind_mask``."""
    return f"((kinds & {kind_mask}) <> 0)"


def integer_digits_sql(expression: str) -> str:
    """Build SQL that counts digits before the decimal point in a numeric string ``expression``."""
    return f"length(ltrim('-', substring_index({expression}, '.', 1)))"


def integer_kind_sql(expression: str) -> str:
    """Build SQL for the kind flag of a string ``expression`` containing a 64-bit integer."""
    return f"""CASE WHEN BIGINT({expression}) BETWEEN {-(2**15)} AND {2**15 - 1} THEN {SHORT}
                    WHEN BIGINT({expression}) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {INT}
                    ELSE {LONG} END"""


#: SQL that infers the narrowest compatible warehouse type from ``kinds`` and ``digits``.
NARROWEST_TYPE = f"""
    CASE WHEN {has_only_kinds_sql(BOOLEAN)} THEN 'BOOLEAN'
         WHEN {has_only_kinds_sql(INTEGER)} THEN 'BIGINT'
         WHEN {has_only_kinds_sql(ANY_INTEGER)} THEN concat('DECIMAL(', digits, ',0)')
         WHEN {has_only_kinds_sql(ANY_NUMBER)} THEN 'DOUBLE PRECISION'
         WHEN {has_only_kinds_sql(TIME)} THEN 'TIMESTAMP'
         WHEN {has_only_kinds_sql(DATE)} THEN 'DATE'
         ELSE '{TEXT_TYPE}' END"""


def type_for_kind(kind: int) -> str:
    """Return a warehouse type that accepts all values of ``kind``."""
    candidates = "BOOLEAN", "BIGINT", "DOUBLE PRECISION", "TIMESTAMP", "DATE", TEXT_TYPE
    return next(
        sql_type for sql_type in candidates if not kind & ~accepted_kinds(sql_type)
    )


def to_sql_type(name: str, data_type: DataType) -> str:
    """Return a new column's warehouse type. Arrays, maps, structs and binary are unsupported."""
    if isinstance(data_type, DecimalType):
        return f"DECIMAL({data_type.precision},{data_type.scale})"
    if type(data_type) not in _SQL_TYPES:
        raise UnsupportedTypeError(
            f"column {name!r} is {data_type.simpleString()}, which the warehouse can't store"
        )
    return _SQL_TYPES[type(data_type)]


def to_declared_type(name: str, data_type: DataType) -> str:
    """Return the warehouse type of an existing column that Spark reads as ``data_type``."""
    return (
        "SMALLINT" if isinstance(data_type, ShortType) else to_sql_type(name, data_type)
    )


def to_spark_type(sql_type: str) -> DataType:
    decimal_match = re.fullmatch(r"DECIMAL\((\d+), ?(\d+)\)", sql_type)
    if decimal_match:
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    if sql_type not in _SPARK_TYPES:
        raise UnsupportedTypeError(f"unknown warehouse type {sql_type!r}")
    return _SPARK_TYPES[sql_type]


def kind_of(data_type: DataType) -> int:
    """Return the bitmask of possible kinds for a Spark type. Non-scalar types map to ``OBJECT``."""
    match data_type:
        case BooleanType():
            return BOOLEAN
        case IntegralType():
            return INTEGER
        case DecimalType(scale=0):
            return WIDE_INTEGER
        case FractionalType():
            return NUMBER
        case TimestampType() | TimestampNTZType():
            return TIME
        case DateType():
            return DATE
        case StringType():
            return STRING
    return OBJECT


def accepted_kinds(sql_type: str) -> int:
    match to_spark_type(sql_type):
        case StringType():
            return ANY_KIND
        case ShortType():
            return SHORT
        case IntegerType():
            return SHORT | INT
        case DecimalType(scale=0):
            return ANY_INTEGER
        case FractionalType():
            return ANY_NUMBER
        case other:
            return kind_of(other)


def max_integer_digits(sql_type: str) -> int | None:
    """Return the maximum digits before the point for a decimal type, or None for other types."""
    dtype = to_spark_type(sql_type)
    return dtype.precision - dtype.scale if isinstance(dtype, DecimalType) else None
