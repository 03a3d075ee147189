"""Row script execution over Arrow batches."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa

from tableferry.operators.columns import METADATA_PREFIX
from tableferry.operators.outcomes import (
    BAD_RETURN,
    DETAIL,
    ERROR,
    FILTERED,
    KEPT,
    OUTCOME,
    REJECTED_INPUT,
)
from tableferry.scripting.lineage import FUNCTION_NAME
from tableferry.scripting.values import (
    CONVERSION_ERRORS,
    json_encoder,
    json_kinds,
    encode_json_values,
    json_values,
    native_values,
    to_array,
    with_exact_numbers,
)

Transform = Callable[[dict[str, Any]], Any]

# For scripts with no declared schema: each row's untyped values, and its column names mapped to JSON types.
UNTYPED_VALUES = "_sdc_untyped"
SHAPE = "_sdc_shape"


class ScriptError(ValueError):
    """Raised when a row script can't be loaded."""


def load_script(code: str | Transform) -> Transform:
    """Load a script and return its ``transform`` function. Like any UDF, scripts run as trusted code."""
    if callable(code):
        return code
    namespace: dict[str, Any] = {"__name__": "row_script"}
    try:
        exec(compile(code, "<row script>", "exec", dont_inherit=True), namespace)
    except (Exception, SystemExit) as error:
        raise ScriptError(
            f"The row script doesn't load: {_format_error(error)}"
        ) from error
    if not callable(namespace.get(FUNCTION_NAME)):
        raise ScriptError(f"The row script doesn't define {FUNCTION_NAME}(record).")
    return namespace[FUNCTION_NAME]


def _apply_transform(
    transform: Transform, record: dict[str, Any]
) -> tuple[str, dict[str, Any], str | None]:
    """Transform one record and return its outcome, output row and error message, if any."""
    try:
        result = transform(record)
    except (Exception, SystemExit) as error:
        return ERROR, {}, _format_error(error)
    match result:
        case dict():
            return KEPT, dict(result), None
        case None:
            return FILTERED, {}, None
    return BAD_RETURN, {}, f"The script returned a {type(result).__name__}, not a row."


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}".encode(
        "utf-8", "backslashreplace"
    ).decode("utf-8")


@dataclass(frozen=True)
class TableMapper:
    """A ``mapInArrow`` function that emits one output row per input row, tagged with its outcome.

    Metadata columns bypass the script. So do rows not tagged ``KEPT``, such as deletes:
    their output values are copied from the input columns mapped in ``sources``.
    """

    code: str | Transform
    input_names: list[str]
    output: pa.Schema
    sources: Mapping[str, str]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = load_script(self.code)
        for batch in batches:
            if batch.num_rows:
                yield self._map_batch(batch.rename_columns(self.input_names), transform)

    def _map_batch(self, batch: pa.RecordBatch, transform: Transform) -> pa.RecordBatch:
        input_rows = zip(
            self._records(batch),
            native_values(batch[OUTCOME]),
            native_values(batch[DETAIL]),
        )
        output_rows = (
            (
                _apply_transform(transform, record)
                if outcome == KEPT
                else (outcome, self._copies(record), detail)
            )
            for record, outcome, detail in input_rows
        )
        outcomes, results, details = map(list, zip(*output_rows))

        columns = {
            name: batch[name]
            for name in self.input_names
            if name.startswith(METADATA_PREFIX)
        }
        row_errors: dict[int, str] = {}
        column_types = {
            field.name: field.type
            for field in self.output
            if not field.name.startswith(METADATA_PREFIX)
        }
        returned_names = set().union(*results)
        for name, arrow_type in column_types.items():
            if name not in returned_names:
                columns[name] = pa.nulls(len(results), arrow_type)
                continue
            columns[name], invalid_indexes = to_array(
                [result.get(name) for result in results], arrow_type
            )
            row_errors.update(
                dict.fromkeys(
                    invalid_indexes, f"The value of {name} doesn't fit {arrow_type}."
                )
            )
        untyped_names = set(_data_column_names(returned_names)) - column_types.keys()
        if SHAPE in self.output.names:
            columns[UNTYPED_VALUES], columns[SHAPE] = _encode_untyped(
                results, untyped_names, row_errors
            )
        else:
            for name in sorted(untyped_names, key=str):
                affected_indexes = (
                    index for index, result in enumerate(results) if name in result
                )
                row_errors.update(
                    dict.fromkeys(
                        affected_indexes,
                        f"The script returned the undeclared column {name!a}.",
                    )
                )
        for index, message in row_errors.items():
            outcomes[index], details[index] = BAD_RETURN, message

        columns[OUTCOME], columns[DETAIL] = outcomes, details
        columns[REJECTED_INPUT] = self._rejected_inputs(batch, details)
        return pa.RecordBatch.from_pydict(columns, self.output)

    def _records(self, batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
        names = [
            name for name in self.input_names if not name.startswith(METADATA_PREFIX)
        ]
        convert_column = native_values if callable(self.code) else json_values
        rows = (
            zip(*(convert_column(batch[name]) for name in names))
            if names
            else [()] * batch.num_rows
        )
        return (dict(zip(names, row)) for row in rows)

    def _copies(self, record: dict[str, Any]) -> dict[str, Any]:
        return {output: record[source] for output, source in self.sources.items()}

    def _rejected_inputs(
        self, batch: pa.RecordBatch, details: list[str | None]
    ) -> list[str | None]:
        """Serialize the inputs of newly rejected rows, rereading them because the script may have mutated its copy."""
        inputs = native_values(batch[REJECTED_INPUT])
        rejected_indexes = [
            index
            for index, detail in enumerate(details)
            if detail and inputs[index] is None
        ]
        encode = json_encoder().encode
        for index, record in zip(
            rejected_indexes,
            self._records(batch.take(pa.array(rejected_indexes, pa.int32()))),
        ):
            inputs[index] = encode(with_exact_numbers(record))
        return inputs


def _encode_untyped(
    results: list[dict], untyped_names: set, row_errors: dict[int, str]
) -> tuple[list, list]:
    """Serialize each row's untyped values and schema to JSON, recording serialization failures in ``row_errors``.

    Rows with the same column names are grouped and encoded one column at a time.
    """
    encode = json_encoder().encode
    indexes_by_columns = defaultdict(list)
    for index, result in enumerate(results):
        indexes_by_columns[tuple(result)].append(index)
    json_rows = [None] * len(results)
    row_schemas = [None] * len(results)
    for names, indexes in indexes_by_columns.items():
        columns = {
            str(name): [results[i][name] for i in indexes]
            for name in names
            if name in untyped_names
        }
        row_types = list(zip(*map(json_kinds, columns.values()))) or [()] * len(indexes)
        base_schema = dict.fromkeys(map(str, _data_column_names(names)))
        schema_by_types = {
            types: encode(base_schema | dict(zip(columns, types)))
            for types in set(row_types)
        }
        for index, types in zip(indexes, row_types):
            row_schemas[index] = schema_by_types[types]
        encoded_columns = []
        for name, values in columns.items():
            json_key, (encoded_values, encoding_errors) = encode(
                name
            ), encode_json_values(values)
            encoded_columns.append(
                [f"{json_key}:{json_value}" for json_value in encoded_values]
            )
            row_errors.update(
                {
                    indexes[i]: _format_error(error)
                    for i, error in encoding_errors.items()
                }
            )
        for index, json_fields in zip(indexes, map(",".join, zip(*encoded_columns))):
            json_rows[index] = None if index in row_errors else f"{{{json_fields}}}"
    return json_rows, row_schemas


def _data_column_names(names: Collection) -> list:
    return [name for name in names if not str(name).startswith(METADATA_PREFIX)]


def record_message_mapper(
    code: str | Transform, drop_columns: Collection[str], column_map: Mapping[str, str]
) -> Callable:
    """Build an Arrow UDF body that transforms RECORD lines, returning null for filtered or failed records."""

    def rewrite_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = load_script(code)
        encode = json_encoder(allow_nan=False).encode

        def rewrite_line(line: str) -> str | None:
            try:
                message = json.loads(line)
                raw = (
                    message["record"] if isinstance(message.get("record"), dict) else {}
                )
                record = {
                    column_map.get(name, name): raw[name]
                    for name in _data_column_names(raw)
                    if name not in drop_columns
                }
                outcome, result, _ = _apply_transform(transform, record)
                message["record"] = {
                    name: result[name] for name in _data_column_names(result)
                }
                return encode(message) if outcome == KEPT else None
            except CONVERSION_ERRORS:
                return None

        for lines in batches:
            yield pa.array(
                [line and rewrite_line(line) for line in native_values(lines)],
                pa.string(),
            )

    return rewrite_lines
