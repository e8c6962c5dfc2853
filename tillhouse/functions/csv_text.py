"""Parse CSV lines into typed values using stricter rules than Spark's casts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_csv,
    inline,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType

from tillhouse.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIME

CORRUPT_RECORD_COLUMN = "_misfit"

# A doubled quote is the only escape. The parser's second escape character is set to one that no line contains.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\r",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Spark's CSV parser fails the whole job if a line exceeds maxColumns. Lines larger than this could hit that limit,
# so they are truncated after the requested fields before parsing.
_SAFE_LINE_BYTES = 20_000
_FIELD = r'(?>"(?:[^"]++|"")*+"(?![^,])|[^,]*+)'

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class FieldType:
    """A supported CSV field type and the regex its values must match."""

    name: str
    data_type: DataType
    pattern: str | None = None

    def parse(self, column: str) -> str:
        """Return SQL that casts a string column. Malformed or out-of-range values and invalid dates become null."""
        if self.pattern is None:
            return column
        return rf"if({column} RLIKE r'\A{self.pattern}\z', try_cast({column} AS {self.data_type.simpleString()}), NULL)"


# Ordered narrowest first: schema inference picks the first type that parses all of a column's values.
FIELD_TYPES = (
    FieldType("int", INT, _INTEGER),
    FieldType("bigint", BIGINT, _INTEGER),
    FieldType("double", DOUBLE, _DECIMAL),
    FieldType("date", DATE, _DATE),
    FieldType("timestamp", TIME, _TIME),
    FieldType("string", TEXT),
)


def get_field_type(data_type: DataType) -> FieldType:
    """Return the CSV field type for a Spark data type."""
    for field_type in FIELD_TYPES:
        if field_type.data_type == data_type:
            return field_type
    raise ValueError(
        f"CSV files cannot hold a column of type {data_type.simpleString()}"
    )


def field_at(position: int) -> str:
    """Return the column name that `split_fields` uses for the field at a zero-based position."""
    return f"_field_{position}"


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into `num_fields` string columns plus `CORRUPT_RECORD_COLUMN`, set on a field count mismatch.

    Empty fields are null. Expanding through a generator blocks predicate pushdown, which would otherwise
    reparse the line for each filter on the fields.
    """
    schema_ddl = ", ".join(
        f"{name} string"
        for name in [*map(field_at, range(num_fields)), CORRUPT_RECORD_COLUMN]
    )
    # Keep the trailing comma so a truncated line still has an extra field and is flagged as corrupt.
    leading_fields = nullif(
        regexp_extract(line, rf"\A(?:{_FIELD},){{{num_fields}}}+", 0), lit("")
    )
    truncated_line = coalesce(
        when(octet_length(line) > _SAFE_LINE_BYTES, leading_fields), line
    )
    fields = from_csv(
        truncated_line,
        schema_ddl,
        _CSV_OPTIONS | {"maxColumns": str(_SAFE_LINE_BYTES + num_fields + 1)},
    )
    return inline(array(fields))
