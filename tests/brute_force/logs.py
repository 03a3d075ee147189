"""Reference implementations of the jobs that read message logs and sync state."""

import copy
import re
from collections import Counter
from datetime import UTC, date, datetime
from functools import cache
from itertools import pairwise

from tests.brute_force.documents import (
    JSON_TYPE_NAMES,
    WHITESPACE,
    get,
    as_bigint,
    parse_object,
    properties,
    required_columns,
    parse_string_map,
    get_string_list,
    succeeded,
    get_string_or_none,
    type_names,
    parse_bigint,
    without_metadata,
)
from tests.support import ComparableJson, group_by_key


class LogLine:
    def __init__(self, row):
        self.job_id = row.job_id
        self.line_no = row.line_no
        self.text = row.line_text
        self.captured_at = row.captured_at
        self.id = (row.job_id, row.line_no)
        self.message = parse_object(row.line_text)
        self.type = (
            None if self.message is None else get(self.message, "type", str).upper()
        )
        self.stream = (
            None
            if self.message is None
            else get(self.message, "stream", str) or "__default__"
        )
        self.record = get(self.message, "record", dict)
        self.data = without_metadata(self.record)
        self.is_blank = not row.line_text.strip(WHITESPACE)
        self.is_delete = self.record.get("_sdc_deleted_at") is not None
        self.declared = None


@cache
def all_lines(tables):
    """Return the deduplicated, sorted log lines, each annotated with its stream's active SCHEMA message."""
    lines = sorted(
        {line.id: line for line in map(LogLine, tables["tap_lines"])}.values(),
        key=lambda line: line.id,
    )
    active_schemas = {}
    for line in lines:
        line.declared = active_schemas.get((line.job_id, line.stream))
        if line.type == "SCHEMA":
            active_schemas[line.job_id, line.stream] = line.message
    return lines


def get_lines_of_type(tables, *types):
    return [line for line in all_lines(tables) if line.type in types]


def group_nonblank_lines_by_job(tables):
    return group_by_key(
        (line for line in all_lines(tables) if not line.is_blank),
        lambda line: line.job_id,
    )


def group_by_job_and_stream(lines):
    return group_by_key(lines, lambda line: (line.job_id, line.stream))


def group_by_sync_and_stream(tables, lines):
    sync_by_job = {run.job_id: run.sync_id for run in tables["sync_runs"]}
    return group_by_key(
        (line for line in lines if line.job_id in sync_by_job),
        lambda line: (sync_by_job[line.job_id], line.stream),
    )


def sort_by_run_start(tables, lines):
    start_times = {run.job_id: run.started_at for run in tables["sync_runs"]}
    return sorted(
        (line for line in lines if line.job_id in start_times),
        key=lambda line: (start_times[line.job_id], line.id),
    )


def to_comparable_message(message):
    """Wrap a message so comparisons ignore formatting and key order, except for the order of state bookmarks."""
    return ComparableJson(
        [message, list(get(get(message, "value", dict), "bookmarks", dict))]
    )


def read_log_files(tables):
    for job_id, lines in group_nonblank_lines_by_job(tables).items():
        for seq, line in enumerate(lines, start=1):
            yield job_id, seq, line.message is not None, line.type, line.stream, len(
                line.text
            )


def count_log_records(tables):
    for group_key, lines in group_by_job_and_stream(
        get_lines_of_type(tables, "RECORD", "SCHEMA")
    ).items():
        records = [line for line in lines if line.type == "RECORD"]
        line_range = (
            (records[0].line_no, records[-1].line_no) if records else (None, None)
        )
        yield *group_key, len(records), sum(line.is_delete for line in records), len(
            lines
        ) - len(records), *line_range


def observed_columns(tables):
    for group_key, lines in group_by_job_and_stream(
        get_lines_of_type(tables, "RECORD")
    ).items():
        column_sets = {frozenset(line.data) for line in lines}
        yield *group_key, sorted(frozenset.union(*column_sets)), sorted(
            frozenset.intersection(*column_sets)
        ), len(column_sets)


def infer_field_types(tables):
    for group_key, lines in group_by_sync_and_stream(
        tables, get_lines_of_type(tables, "RECORD")
    ).items():
        for field in {name for line in lines for name in line.data}:
            types = [
                JSON_TYPE_NAMES[type(line.data[field])]
                for line in lines
                if field in line.data
            ]
            observed = sorted(set(types) - {"null"})
            inferred = (
                observed[0]
                if len(observed) == 1
                else "number" if observed == ["integer", "number"] else "string"
            )
            yield *group_key, field, len(types), types.count(
                "null"
            ), observed, inferred, types[0].replace("null", "string")


def log_schema_drift(tables):
    def get_column_types(line):
        return {
            name: set(type_names(prop) or [])
            for name, prop in without_metadata(properties(line.message)).items()
        }

    for group_key, lines in group_by_sync_and_stream(
        tables, sort_by_run_start(tables, get_lines_of_type(tables, "SCHEMA"))
    ).items():
        for previous_line, line in pairwise(lines):
            old, new = get_column_types(previous_line), get_column_types(line)
            if old != new:
                type_changes = sorted(
                    name for name in old.keys() & new.keys() if old[name] != new[name]
                )
                yield *line.id, *group_key, sorted(new.keys() - old.keys()), sorted(
                    old.keys() - new.keys()
                ), type_changes


def validate_log_records(tables):
    for line in get_lines_of_type(tables, "RECORD"):
        if line.declared is None:
            yield *line.id, "no_schema", "", line.stream
            continue
        for name, value in line.record.items():
            declared_types = type_names(properties(line.declared).get(name))
            compatible_types = {
                JSON_TYPE_NAMES[type(value)],
                *(["number"] if type(value) is int else []),
            }
            if name not in properties(line.declared):
                yield *line.id, "undeclared", name, line.stream
            elif declared_types is not None and not compatible_types.intersection(
                declared_types
            ):
                yield *line.id, (
                    "null_not_allowed" if value is None else "wrong_type"
                ), name, line.stream
        for name in set(get_string_list(line.declared, "key_properties")):
            if line.record.get(name) is None:
                yield *line.id, "no_key", name, line.stream


def check_required_fields(tables):
    checks = [
        (line, name)
        for line in get_lines_of_type(tables, "RECORD")
        if not line.is_delete
        for name in required_columns(line.declared)
    ]
    for group_key, group in group_by_key(
        checks, lambda check: (check[0].job_id, check[0].stream, check[1])
    ).items():
        missing_count = sum(name not in line.record for line, name in group)
        yield *group_key, len(group), missing_count, sum(
            line.record.get(name) is None for line, name in group
        ) - missing_count


def decode_log_records(tables):
    def try_parse(text, pattern, parser):
        try:
            return parser(text) if re.fullmatch(pattern, text, re.ASCII) else None
        except ValueError:
            return None

    def parse_utc_timestamp(text):
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    date_pattern = r"\d{4}-\d\d-\d\d"
    for line in get_lines_of_type(tables, "RECORD"):
        if line.stream == "public-invoices":
            amount, paid, tags = map(line.record.get, ("amount", "paid", "tags"))
            yield (
                *line.id,
                as_bigint(line.record.get("id")),
                as_bigint(line.record.get("company_id")),
                get_string_or_none(line.record, "status"),
                float(amount) if type(amount) in (int, float) else None,
                paid if isinstance(paid, bool) else None,
                try_parse(
                    get(line.record, "due_on", str), date_pattern, date.fromisoformat
                ),
                (
                    tags
                    if isinstance(tags, list)
                    and all(tag is None or isinstance(tag, str) for tag in tags)
                    else None
                ),
                try_parse(
                    get(line.record, "updated_at", str),
                    date_pattern + r"T\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?",
                    parse_utc_timestamp,
                ),
            )


def with_destination_names(members):
    renames = {"id": "source_id", "company_id": "id", "updated_at": "modified_at"}
    return {
        renames.get(name, name): members[name]
        for name in without_metadata(members)
        if name not in ("email", "memo")
    }


def project_log_records(tables):
    for line in get_lines_of_type(tables, "RECORD"):
        record = with_destination_names(line.record)
        yield *line.id, line.stream, sorted(record), get_string_or_none(
            record, "modified_at"
        ), ComparableJson(record)


def preview_logs(tables):
    for job_id, lines in group_by_key(
        all_lines(tables), lambda line: line.job_id
    ).items():
        preview_lines = [
            line
            for line in lines
            if line.type == "RECORD" and line.record.get("status") != "draft"
        ][:50]
        records = [
            {name: value for name, value in line.data.items() if name != "email"}
            for line in preview_lines
        ]
        yield (
            job_id,
            len(preview_lines),
            [line.line_no for line in preview_lines],
            sorted(set().union(*records)),
            list(map(ComparableJson, records)),
        )


def transform_log(tables):
    for line in (line for line in all_lines(tables) if not line.is_blank):
        message = copy.deepcopy(line.message)
        column_names = None
        key_columns = None
        if line.type == "RECORD":
            message["record"], column_names = line.data, sorted(line.data)
        if line.type == "SCHEMA":
            columns = without_metadata(properties(message))
            if "amount" in columns:
                columns["amount"] = {
                    **get(columns, "amount", dict),
                    "x-sql-datatype": "numeric(12,2)",
                }
            if properties(message):
                message["schema"]["properties"] = columns
            column_names = sorted(columns)
            message["key_properties"] = key_columns = [
                name for name in ("company_id", "id") if name in columns
            ]
        yield *line.id, line.type, column_names, key_columns, (
            line.text.strip(WHITESPACE)
            if message is None
            else to_comparable_message(message)
        )


def transform_log_scripted(tables):
    def transform_schema_message(message, first_id):
        inferred_definition = {
            "type": [JSON_TYPE_NAMES[type(first_id)].replace("null", "string"), "null"]
        }
        schema = {
            name: value
            for name, value in get(message, "schema", dict).items()
            if name != "required"
        }
        schema["properties"] = {
            "source_id": properties(message).get("id", inferred_definition),
            "is_live": {"type": ["boolean", "null"]},
        }
        if "id" in required_columns(message):
            schema["required"] = ["source_id"]
        return {
            **message,
            "schema": schema,
            "key_properties": ["source_id"]
            * ("id" in get_string_list(message, "key_properties")),
        }

    for job_id, lines in group_nonblank_lines_by_job(tables).items():
        output, pending_schemas = [], {}
        for line in lines:
            if line.type == "SCHEMA":
                pending_schemas[line.stream] = line
            elif line.type != "RECORD":
                output.append(
                    (
                        line.line_no,
                        line.type,
                        None,
                        (
                            line.text.strip(WHITESPACE)
                            if line.type is None
                            else to_comparable_message(line.message)
                        ),
                    )
                )
            elif "id" in line.record and line.record.get("status") != "draft":
                if schema_line := pending_schemas.pop(line.stream, None):
                    schema = transform_schema_message(
                        schema_line.message, line.record["id"]
                    )
                    output.append(
                        (
                            schema_line.line_no,
                            "SCHEMA",
                            schema["key_properties"],
                            to_comparable_message(schema),
                        )
                    )
                record = {
                    "source_id": line.record["id"],
                    "is_live": line.record.get("status") == "active",
                }
                output.append(
                    (
                        line.line_no,
                        "RECORD",
                        None,
                        to_comparable_message({**line.message, "record": record}),
                    )
                )
        yield from (
            (job_id, out_no, *line) for out_no, line in enumerate(output, start=1)
        )


def by_value(value):
    if isinstance(value, dict):
        return frozenset((name, by_value(item)) for name, item in value.items())
    return (
        tuple(map(by_value, value))
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def successful_logs(tables):
    """Return each successful run with its log lines, ordered by run start time."""
    lines_by_job = group_by_key(all_lines(tables), lambda line: line.job_id)
    runs = sorted(
        filter(succeeded, tables["sync_runs"]),
        key=lambda run: (run.started_at, run.job_id),
    )
    return [(run, lines_by_job[run.job_id]) for run in runs]


def run_stored_requests(tables):
    def normalize_stream_name(stream):
        return stream.lower().replace(".", "-")

    def get_row_key(members, key_columns):
        return by_value([members.get(name) for name in key_columns])

    requests = {
        request.job_id: request
        for request in tables["sync_requests"]
        if not request.transform_script
    }
    destinations = {}
    for run, lines in successful_logs(tables):
        if not (request := requests.get(run.job_id)):
            continue
        schema = "public" if request.dest_schema is None else request.dest_schema
        rows = destinations.setdefault(
            (request.dest_connection_id, schema, request.dest_table), []
        )
        mode, renames = (request.emit_method or "").strip(
            WHITESPACE
        ).lower(), parse_string_map(request.column_map)
        for line in lines:
            if line.type != "RECORD" or normalize_stream_name(
                line.stream
            ) != normalize_stream_name(request.source_stream):
                continue
            selected_columns = (
                name for name in line.data if name not in (request.drop_columns or ())
            )
            record = {
                renames.get(name, name): line.data[name] for name in selected_columns
            }
            key_columns = request.upsert_key or [
                renames.get(name, name)
                for name in get_string_list(line.declared, "key_properties")
            ]
            if mode == "upsert" and (
                not key_columns or None in map(record.get, key_columns)
            ):
                continue
            if mode == "upsert" and (request.hard_delete or not line.is_delete):
                row_key = get_row_key(record, key_columns)
                rows[:] = [
                    row for row in rows if get_row_key(row[1], key_columns) != row_key
                ]
            if (
                mode in ("replace", "overwrite")
                and not line.is_delete
                and rows
                and rows[0][0][0] != line.job_id
            ):
                rows.clear()
            if not line.is_delete:
                rows.append((line.id, record))
    return [
        (*line_id, *table_key, sorted(row), ComparableJson(row))
        for table_key, rows in destinations.items()
        for line_id, row in rows
    ]


def mirrored_invoices(tables):
    """Return the log line and fields of each sync's non-deleted invoices, and each sync's final bookmark."""

    def matches_schema(name, value, schema_message):
        declared_types = type_names(properties(schema_message).get(name))
        compatible_types = {
            JSON_TYPE_NAMES[type(value)],
            *(["number"] if type(value) is int else []),
        }
        return name in properties(schema_message) and (
            declared_types is None or compatible_types & set(declared_types)
        )

    def get_invoice_lsn(state):
        return parse_bigint(positions(state).get("public-invoices"))

    rows = {}
    bookmarks = {
        saved_state.sync_id: get_invoice_lsn(parse_object(saved_state.state_json))
        for saved_state in tables["saved_states"]
    }
    for run, lines in successful_logs(tables):
        start_lsn = bookmarks.get(run.sync_id)
        for line in lines:
            if (
                line.type == "STATE"
                and get_invoice_lsn(line.message.get("value")) is not None
            ):
                bookmarks[run.sync_id] = get_invoice_lsn(line.message["value"])
            lsn = line.record.get("_sdc_lsn")
            is_replay = type(lsn) is int and start_lsn is not None and lsn <= start_lsn
            if (line.type, line.stream) != ("RECORD", "public-invoices") or is_replay:
                continue
            fields = {
                name: value for name, value in line.data.items() if value is not None
            }
            if as_bigint(fields.get("id")) is not None and all(
                matches_schema(*field, line.declared) for field in fields.items()
            ):
                rows[run.sync_id, fields["id"]] = line, fields
    return {key: row for key, row in rows.items() if not row[0].is_delete}, bookmarks


def load_log_tables(tables):
    successful_job_ids = {run.job_id for run in tables["sync_runs"] if succeeded(run)}
    records = sort_by_run_start(
        tables,
        (
            line
            for line in get_lines_of_type(tables, "RECORD")
            if line.job_id in successful_job_ids and line.declared
        ),
    )
    for group_key, lines in group_by_sync_and_stream(tables, records).items():
        latest_by_key = {}
        for line in lines:
            key = [
                [name, line.record.get(name)]
                for name in get_string_list(line.declared, "key_properties")
            ]
            if all(value is not None for _, value in key):
                latest_by_key[by_value(key) or line.id] = line
        yield from (
            (*line.id, *group_key, sorted(line.data), ComparableJson(line.data))
            for line in latest_by_key.values()
            if not line.is_delete
        )


def stream_log_routing(tables):
    routes = {"RECORD": "records", None: "dead_letter"}
    for job_id, lines in group_nonblank_lines_by_job(tables).items():
        for group_key, routed_lines in group_by_key(
            lines, lambda line: (routes.get(line.type, "control"), line.stream or "")
        ).items():
            yield (
                job_id,
                *group_key,
                len(routed_lines),
                routed_lines[0].line_no,
                routed_lines[-1].line_no,
                sum(len(line.text) for line in routed_lines),
            )


def positions(state):
    """Map each bookmarked stream to its raw LSN, in document order."""
    return {
        stream: bookmark.get("lsn") if isinstance(bookmark, dict) else None
        for stream, bookmark in get(state, "bookmarks", dict).items()
    }


def get_end_position(state):
    return next(
        (
            (stream, parse_bigint(lsn))
            for stream, lsn in positions(state).items()
            if lsn is not None
        ),
        (None, None),
    )


def stream_run_progress(tables):
    for job_id, lines in group_by_key(
        all_lines(tables), lambda line: line.job_id
    ).items():
        states = [
            (line.line_no, get_end_position(line.message.get("value"))[1])
            for line in lines
            if line.type == "STATE"
        ]
        record_count = sum(line.type == "RECORD" for line in lines)
        yield (
            job_id,
            lines[-1].line_no,
            max(line.captured_at for line in lines),
            record_count,
            *(states or [(None, None)])[-1],
        )


def get_confirmed_states(run):
    """Return the values of the STATE messages that the run's target wrote to stdout."""
    messages = map(parse_object, (run.target_stdout or "").split("\n"))
    return [
        get(message, "value", dict)
        for message in messages
        if get(message, "type", str).upper() == "STATE"
    ]


def get_final_state(run):
    return (get_confirmed_states(run) or [{}])[-1]


def last_run_state(tables):
    for run in tables["sync_runs"]:
        state = get_final_state(run)
        yield run.job_id, len(get_confirmed_states(run)), bool(
            state
        ), *get_end_position(state), (
            ComparableJson(state, ordered=True) if state else None
        )


def state_bookmarks(tables):
    for saved_state in tables["saved_states"]:
        state = parse_object(saved_state.state_json)
        for ordinal, (stream, lsn) in enumerate(positions(state).items(), start=1):
            yield saved_state.sync_id, ordinal, stream, parse_bigint(
                lsn
            ), stream == get_end_position(state)[0]


def state_text(text):
    """Wrap a state so comparisons ignore formatting but respect key order. Return unparseable text unchanged."""
    return (
        text
        if parse_object(text) is None
        else ComparableJson(parse_object(text), ordered=True)
    )


def get_sorted_successful_runs(tables):
    return sorted(
        filter(succeeded, tables["sync_runs"]),
        key=lambda run: (run.ended_at, run.job_id),
    )


def commit_states(tables):
    state_store = {
        row.sync_id: (None, row.saved_at, state_text(row.state_json))
        for row in tables["saved_states"]
    }
    for sync_id, run in {
        run.sync_id: run
        for run in get_sorted_successful_runs(tables)
        if get_final_state(run)
    }.items():
        if sync_id not in state_store or run.ended_at > state_store[sync_id][1]:
            state_store[sync_id] = (
                run.job_id,
                run.ended_at,
                ComparableJson(get_final_state(run), ordered=True),
            )
    return [(sync_id, *row) for sync_id, row in state_store.items()]


def bookmark_regressions(tables):
    high_watermarks = {}
    for run in get_sorted_successful_runs(tables):
        for stream, raw_lsn in positions(get_final_state(run)).items():
            if (lsn := parse_bigint(raw_lsn)) is not None:
                max_lsn = high_watermarks[run.sync_id, stream] = max(
                    lsn, high_watermarks.get((run.sync_id, stream), lsn)
                )
                if lsn < max_lsn:
                    yield run.job_id, stream, run.sync_id, lsn, max_lsn


def changes_after_bookmark(tables):
    saved_bookmarks = {
        row.sync_id: positions(parse_object(row.state_json))
        for row in tables["saved_states"]
    }
    for (sync_id, stream), lines in group_by_sync_and_stream(
        tables, get_lines_of_type(tables, "RECORD")
    ).items():
        if lsns := {as_bigint(line.record.get("_sdc_lsn")) for line in lines} - {None}:
            bookmark = parse_bigint(saved_bookmarks.get(sync_id, {}).get(stream))
            is_new_counts = Counter(bookmark is None or lsn > bookmark for lsn in lsns)
            yield sync_id, stream, bookmark, is_new_counts[True], is_new_counts[
                False
            ], max(lsns | {bookmark} - {None})


def check_required(tables):
    invoices = list(decode_log_records(tables))
    for index, name in enumerate(
        ("invoice_id", "company_id", "status", "amount"), start=2
    ):
        yield name, sum(invoice[index] is None for invoice in invoices), len(invoices)


def transform_messages(tables):
    for line in (line for line in all_lines(tables) if not line.is_blank):
        message, column_names, key_columns = copy.deepcopy(line.message), None, None
        if line.type == "RECORD":
            message["record"] = with_destination_names(line.record)
            column_names = sorted(message["record"])
        if line.type == "SCHEMA":
            schema, declared_key = get(message, "schema", dict), list(
                dict.fromkeys(get_string_list(message, "key_properties"))
            )
            source_names = [
                *(name for name in declared_key if name not in properties(message)),
                *properties(message),
            ]
            renames = {
                old: new
                for new, old in with_destination_names(
                    dict(zip(source_names, source_names))
                ).items()
            }
            required = list(
                with_destination_names(
                    dict.fromkeys(get_string_list(schema, "required"))
                )
            )
            schema.pop("required", None)
            schema.update({"required": required} if required else {})
            schema.update(
                {"properties": with_destination_names(properties(message))}
                if properties(message)
                else {}
            )
            column_names = sorted(properties(message))
            is_key_complete = set(declared_key) <= renames.keys()
            message["key_properties"] = key_columns = [
                renames[name] for name in declared_key if is_key_complete
            ]
        yield *line.id, line.type, column_names, key_columns, (
            line.text.strip(WHITESPACE)
            if message is None
            else to_comparable_message(message)
        )
