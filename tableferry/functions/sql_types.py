"""SQL type name mappings and strict parsing of text into SQL types."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tableferry.functions.expressions import first_matching_label, trim

# Key that stores a column's SQL type name in field metadata and JSON Schema.
SQL_TYPE = "x-sql-datatype"

# SQL type names with a Spark equivalent. Other types, such as uuid, are represented as strings.
_SPARK_TYPES = {
    ("boolean", "bool"): BooleanType(),
    ("smallint", "int2"): ShortType(),
    ("integer", "int", "int4"): IntegerType(),
    ("bigint", "int8"): LongType(),
    ("real", "float4"): FloatType(),
    ("double precision", "double", "float", "float8"): DoubleType(),
    ("date",): DateType(),
    ("timestamp", "timestamp without time zone", "timestamp_ntz"): TimestampNTZType(),
    ("timestamp with time zone", "timestamptz"): TimestampType(),
    ("bytea", "binary"): BinaryType(),
}
_DECIMAL_NAMES = ("numeric", "decimal")
_BOUNDED_TEXT_NAMES = ("varchar", "character varying", "char", "character")
MAX_DECIMAL_DIGITS = 38

# Accepted boolean literals (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "off", "0")

_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_INTEGER = r"[+-]?\d+"
_DECIMAL = rf"{_INTEGER}(?:\.\d+)?"
_FLOAT = rf"{_DECIMAL}(?:[eE]{_INTEGER})?|NaN|[+-]?Infinity"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"


@dataclass(frozen=True)
class SqlType:
    """A SQL type such as ``numeric(12,2)``: its name as given, its base name and its sizes."""

    name: str
    base: str
    sizes: tuple[int, ...]

    @classmethod
    def named(cls, name: str) -> SqlType:
        size_match = re.search(r"\(([\d\s,]*)\)", name)
        base = " ".join(re.sub(r"\(.*?\)", " ", name).lower().split())
        return cls(
            name.strip(),
            base,
            tuple(map(int, re.findall(r"\d+", size_match[1]))) if size_match else (),
        )

    @property
    def checked_name(self) -> str:
        """The type name, validated for use in a SQL statement. Raises ``ValueError`` if it is invalid."""
        if not re.fullmatch(r"[\w .]+(\([\d ,]+\))?[\w ]*(\[\])*", self.name):
            raise ValueError(f"{self.name!r} is not a SQL type name.")
        return self.name

    @property
    def spark_type(self) -> DataType:
        """The Spark type that can represent every value of this type."""
        if (
            self.base in _DECIMAL_NAMES
            and self.sizes
            and self.sizes[0] <= MAX_DECIMAL_DIGITS
        ):
            return DecimalType(*self.sizes[:2])
        return next(
            (
                data_type
                for names, data_type in _SPARK_TYPES.items()
                if self.base in names
            ),
            StringType(),
        )

    def convert(self, value: Column, source_type: DataType) -> Column:
        """Convert a value to this type, returning null on failure."""
        if isinstance(source_type, StringType):
            return self.parse(value)
        if not isinstance(self.spark_type, StringType):
            return cast_or_null(value, source_type, self.spark_type)
        if self.base in _DECIMAL_NAMES and isinstance(source_type, NumericType):
            return _format_number(value, source_type)
        return self.parse(
            to_json(value) if is_nested(source_type) else value.cast("string")
        )

    def parse(self, text: Column) -> Column:
        """Parse text as this type, or null if invalid. Whitespace is trimmed except for text and binary types."""
        target_type, trimmed = self.spark_type, trim(text)
        if self.base == "uuid":
            return translate(_match_or_null(trimmed, _UUID), "ABCDEF", "abcdef")
        if self.base in _BOUNDED_TEXT_NAMES and self.sizes:
            return when(length(text) <= self.sizes[0], text)
        if self.base in _DECIMAL_NAMES:
            return _match_or_null(trimmed, _DECIMAL).try_cast(target_type)
        match target_type:
            case IntegralType():
                return _match_or_null(trimmed, _INTEGER).try_cast(target_type)
            case FractionalType():
                return _match_or_null(trimmed, _FLOAT).try_cast(target_type)
            case BooleanType():
                boolean_literals = {True: TRUE_STRINGS, False: FALSE_STRINGS}
                return first_matching_label(
                    {
                        value: _is_full_match(trimmed, "(?i)" + "|".join(literals))
                        for value, literals in boolean_literals.items()
                    }
                )
            case DateType():
                return parse_date(trimmed)
            case TimestampNTZType():
                return parse_utc_timestamp(trimmed, separators="T ")
            case TimestampType():
                return utc_to_instant(parse_utc_timestamp(trimmed, separators="T "))
        return text.cast(target_type)


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType, VariantType))


def _format_number(value: Column, source_type: DataType) -> Column:
    """Format a finite number losslessly, using scientific notation only beyond 18 integer or 20 fractional digits."""
    if not isinstance(source_type, (FloatType, DoubleType)):
        return value.cast("string")
    text = when(F.abs(value) < float("inf"), value.cast("string"))
    decimal_value = text.try_cast(DecimalType(MAX_DECIMAL_DIGITS, 20))
    fixed_point_text = regexp_replace(
        decimal_value.cast("string"), r"\A(-?\d+(?:\.\d*[1-9])?)\.?0*\z", "$1"
    )
    return when(
        text.contains("E") & (decimal_value.cast(source_type) == value),
        fixed_point_text,
    ).otherwise(text)


def cast_or_null(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Apply ``try_cast``, also returning null if a cast to an integer type would truncate a fraction."""
    converted = value.try_cast(target_type)
    may_truncate = isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    )
    return when(converted == value, converted) if may_truncate else converted


def sql_type_name(data_type: DataType) -> str | None:
    """Return the SQL name of a Spark type, or ``None`` for string and nested types."""
    if isinstance(data_type, DecimalType):
        return f"numeric({data_type.precision},{data_type.scale})"
    lookup_type = ShortType() if isinstance(data_type, ByteType) else data_type
    return next(
        (
            names[0]
            for names, spark_type in _SPARK_TYPES.items()
            if spark_type == lookup_type
        ),
        None,
    )


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return _match_or_null(text, _DATE).try_cast("date")


def parse_utc_timestamp(text: Column, separators: str = "T") -> Column:
    """Parse an ISO timestamp and normalize it to UTC, returning null if it is invalid.

    Accepts a valid date and time with up to six fractional digits and an optional ``Z`` or signed
    ``HH:MM`` offset. Timestamps without an offset are treated as UTC.
    """
    pattern = rf"\A({_DATE}[{separators}]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|([+-]{_HOUR_MINUTE}))?\z"
    local_time = regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    offset = coalesce(nullif(regexp_extract(text, pattern, 2), lit("")), lit("00:00"))
    return local_time - offset.cast("interval hour to minute")


def utc_to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, independent of the session time zone."""
    return concat(utc_time.cast("string"), lit("Z")).try_cast("timestamp_ltz")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _match_or_null(text: Column, pattern: str) -> Column:
    return when(_is_full_match(text, pattern), text)
