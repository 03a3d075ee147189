"""Reference implementations of the jobs that read catalogs, sync requests, column metadata and connection configs."""

from itertools import pairwise

from tests.brute_force.documents import (
    WHITESPACE,
    get,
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
from tests.support import group_by_key


def parse_valid_catalogs(tables):
    """Yield each parseable catalog with its stream entries, oldest first."""
    for catalog in sorted(
        tables["catalog_docs"], key=lambda row: (row.discovered_at, row.catalog_id)
    ):
        entries = (parse_object(catalog.catalog_json) or {}).get("streams")
        if isinstance(entries, list):
            yield catalog, entries


def get_stream_id_and_name(entry):
    return get(entry, "tap_stream_id", str), get(entry, "stream", str)


def loose(name):
    return "-".join(name.lower().split("."))


def find_source_entry(request, entries):
    """Return the first entry matching the request's source stream, as a list of at most one element."""
    return [
        entry
        for entry in entries
        if loose(request.source_stream) in map(loose, get_stream_id_and_name(entry))
    ][:1]


def get_primary_type(definition):
    single_type = get_string_or_none(definition, "type")
    return [
        *(name for name in get_string_list(definition, "type") if name != "null"),
        "string" if single_type is None else single_type,
    ][0]


def outputs(request, source_names):
    """Map each output column of a request to its source column."""
    renames = parse_string_map(request.column_map)
    data_columns = without_metadata(dict.fromkeys(source_names))
    return {
        renames.get(name, name): name
        for name in data_columns
        if name not in (request.drop_columns or [])
    }


def get_latest_requests(tables):
    sorted_requests = sorted(
        tables["sync_requests"],
        key=lambda request: (request.requested_at, request.job_id),
    )
    return list({request.sync_id: request for request in sorted_requests}.values())


def source_table(request):
    separator = "-" if "-" in request.source_stream else "."
    schema, found_separator, table = request.source_stream.partition(separator)
    return (
        request.source_connection_id,
        *((schema, table) if found_separator else ("public", schema)),
    )


def dest_table(request):
    return (
        request.dest_connection_id,
        "public" if request.dest_schema is None else request.dest_schema,
        request.dest_table,
    )


def discover_streams(tables):
    for catalog, entries in parse_valid_catalogs(tables):
        for position, entry in enumerate(entries, start=1):
            stream_id, name = get_stream_id_and_name(entry)
            root_items = [
                item
                for item in get(entry, "metadata", list)
                if isinstance(item, dict) and item.get("breadcrumb") == []
            ]
            metadata = get(root_items[0], "metadata", dict) if root_items else {}
            supports_log_based = (
                bool(get(metadata, "valid-replication-keys", list))
                or metadata.get("replication-method") == "LOG_BASED"
            )
            forced_method = get(metadata, "forced-replication-method", str)
            methods = (
                [forced_method]
                if forced_method
                else ["FULL_TABLE", "LOG_BASED"][: 1 + supports_log_based]
            )
            if "public" in stream_id or "public" in name:
                attributes = (
                    get_string_list(entry, "key_properties"),
                    len(properties(entry)),
                    methods,
                    "LOG_BASED" in methods,
                )
                yield catalog.catalog_id, position, catalog.connection_id, name, stream_id, *attributes


def discover_columns(tables):
    for catalog, entries in parse_valid_catalogs(tables):
        for position, entry in enumerate(entries, start=1):
            for ordinal, (name, definition) in enumerate(
                properties(entry).items(), start=1
            ):
                nullable = "null" in get_string_list(definition, "type")
                attributes = (
                    get_primary_type(definition),
                    nullable,
                    name in get_string_list(entry, "key_properties"),
                )
                yield catalog.catalog_id, position, ordinal, get_stream_id_and_name(
                    entry
                )[0], name, *attributes


def catalog_drift(tables):
    def get_stream_schemas(entries):
        return {
            get_stream_id_and_name(entry)[0]: {
                name: ",".join(sorted(set(type_names(prop) or [])))
                for name, prop in properties(entry).items()
            }
            for entry in reversed(entries)
        }

    for connection_id, history in group_by_key(
        parse_valid_catalogs(tables), lambda pair: pair[0].connection_id
    ).items():
        for (old_catalog_id, old_schemas), (new_catalog_id, new_schemas) in pairwise(
            (catalog.catalog_id, get_stream_schemas(entries))
            for catalog, entries in history
        ):
            for stream in old_schemas.keys() ^ new_schemas.keys():
                yield (
                    new_catalog_id,
                    stream,
                    "",
                    connection_id,
                    old_catalog_id,
                    "stream_added" if stream in new_schemas else "stream_removed",
                    None,
                    None,
                )
            for stream in old_schemas.keys() & new_schemas.keys():
                for name in old_schemas[stream].keys() | new_schemas[stream].keys():
                    old_type = old_schemas[stream].get(name)
                    new_type = new_schemas[stream].get(name)
                    if old_type != new_type:
                        change = (
                            "column_added"
                            if old_type is None
                            else (
                                "column_removed" if new_type is None else "type_changed"
                            )
                        )
                        yield new_catalog_id, stream, name, connection_id, old_catalog_id, change, old_type, new_type


def select_streams(tables):
    def get_match_rank(entry, requested_stream):
        stream_id, name = get_stream_id_and_name(entry)
        prefix, separator, suffix = loose(requested_stream).partition("-")
        rule_matches = [
            requested_stream in (stream_id, name),
            loose(requested_stream) in (loose(stream_id), loose(name)),
            stream_id.endswith("-" + loose(requested_stream)),
            prefix in loose(name)
            and loose(name).endswith("-" + (suffix if separator else prefix)),
        ]
        return rule_matches.index(True) + 1 if any(rule_matches) else None

    catalogs = {
        catalog.catalog_id: entries for catalog, entries in parse_valid_catalogs(tables)
    }
    for request in tables["sync_requests"]:
        if (method := request.replication_method.upper()) in (
            "FULL_TABLE",
            "LOG_BASED",
        ):
            entries = catalogs.get(request.catalog_id, [])
            ranks = [get_match_rank(entry, request.source_stream) for entry in entries]
            for position, (entry, rank) in enumerate(zip(entries, ranks), start=1):
                is_unique_best = (
                    bool(rank)
                    and sum(other_rank <= rank for other_rank in ranks if other_rank)
                    == 1
                )
                yield request.job_id, position, get_stream_id_and_name(entry)[
                    0
                ], rank, bool(rank), rank and method, is_unique_best


def get_sources_without_scripts(tables):
    catalogs = {
        catalog.catalog_id: entries for catalog, entries in parse_valid_catalogs(tables)
    }
    for request in tables["sync_requests"]:
        for entry in (
            []
            if request.transform_script
            else find_source_entry(request, catalogs.get(request.catalog_id, []))
        ):
            yield request, entry, outputs(request, properties(entry))


def derive_output_schemas(tables):
    for request, entry, columns in get_sources_without_scripts(tables):
        for output, source in columns.items():
            definition = properties(entry)[source]
            sql_type = parse_string_map(request.output_column_sql_types).get(
                output, get_string_or_none(definition, "x-sql-datatype")
            )
            attributes = (
                get_primary_type(definition),
                get_string_or_none(definition, "format"),
                source in required_columns(entry),
            )
            yield request.job_id, output, source, *attributes, sql_type


def derive_output_keys(tables):
    for request, entry, columns in get_sources_without_scripts(tables):
        if request.upsert_key:
            declared_key, output_key = request.upsert_key, [
                name for name in request.upsert_key if name in columns
            ]
        else:
            declared_key = get_string_list(entry, "key_properties")
            output_key = [
                output
                for name in declared_key
                for output, source in columns.items()
                if source == name
            ]
        status = (
            "none"
            if not output_key
            else "partial" if len(output_key) < len(declared_key) else "complete"
        )
        yield request.job_id, (
            "chosen" if request.upsert_key else "inherited"
        ), output_key, status


def stale_options(tables):
    latest_catalogs = {
        catalog.connection_id: (catalog.catalog_id, entries)
        for catalog, entries in parse_valid_catalogs(tables)
    }
    for request in get_latest_requests(tables):
        catalog_id, entries = latest_catalogs.get(
            request.source_connection_id, (None, [])
        )
        for columns in map(properties, find_source_entry(request, entries)):
            for option, names in {
                "drop_columns": request.drop_columns or [],
                "column_map": parse_string_map(request.column_map),
            }.items():
                for name in set(names) - {None, *columns}:
                    suggestion = min(
                        (
                            column
                            for column in columns
                            if column.lower() == name.lower()
                        ),
                        default=None,
                    )
                    yield request.sync_id, option, name, request.job_id, catalog_id, suggestion


def resolve_connections(tables):
    for connection in tables["db_connections"]:
        config = parse_object(connection.config_json) or {}
        option_specs = [
            ("host", "hostname", "localhost"),
            ("user", "username", "postgres"),
            ("database", "dbname", "postgres"),
        ]
        host, user, database = (
            (get(config, key, str) or get(config, alias, str) or default).strip(
                WHITESPACE
            )
            for key, alias, default in option_specs
        )
        numbers = (
            parse_bigint(config.get(name) or default)
            for name, default in (("port", 5432), ("connect_timeout", 10))
        )
        port, timeout = (
            number if number is not None and -(2**31) <= number < 2**31 else None
            for number in numbers
        )
        ssl_options = [
            get(config, "ssl", dict).get(name)
            for name in ("enabled", "require", "ca_cert", "client_cert", "client_key")
        ]
        requires_ssl = (
            config.get("ssl") is True
            or get(config, "ssl", str).strip(WHITESPACE).lower()
            in ("true", "1", "yes", "on", "require")
            or (any(ssl_options) and not any(flag is False for flag in ssl_options[:2]))
        )
        is_pooled = (
            bool(config.get("pgbouncer"))
            or "transaction" in get(config, "connection_type", str).lower()
        )
        yield (
            connection.connection_id,
            host,
            port,
            user,
            database,
            "require" if requires_ssl else "prefer",
            is_pooled,
            timeout,
        )


def destination_preflight(tables):
    sorted_columns = sorted(
        tables["db_columns"], key=lambda row: (row.ordinal_position, row.column_name)
    )
    columns_by_table = group_by_key(
        sorted_columns,
        lambda row: (row.connection_id, row.table_schema, row.table_name),
    )
    for request in (
        request
        for request in get_latest_requests(tables)
        if not request.transform_script
    ):
        source_columns, dest_columns = (
            {row.column_name: row for row in columns_by_table[get_table(request)]}
            for get_table in (source_table, dest_table)
        )
        yield from (
            (request.sync_id, problem, "")
            for problem, columns in (
                ("no_source", source_columns),
                ("no_destination", dest_columns),
            )
            if not columns
        )
        output_columns = {
            output: source_columns[name]
            for output, name in outputs(request, source_columns).items()
        }
        for name in (
            output_columns.keys() | dest_columns.keys()
            if source_columns and dest_columns
            else ()
        ):
            source_col = output_columns.get(name)
            dest_col = dest_columns.get(name)
            problems = {
                "missing_column": not dest_col,
                "unfilled": not source_col
                and (
                    dest_col.is_nullable,
                    dest_col.column_default,
                    dest_col.is_identity,
                )
                == ("NO", None, "NO"),
                "type_differs": source_col
                and dest_col
                and source_col.udt_name != dest_col.udt_name,
                "may_be_null": source_col
                and dest_col
                and (source_col.is_nullable, dest_col.is_nullable) == ("YES", "NO"),
                "identity_always": source_col
                and dest_col
                and dest_col.identity_generation == "ALWAYS",
            }
            yield from (
                (request.sync_id, problem, name)
                for problem, applies in problems.items()
                if applies
            )


def shortest_path_lengths(start, get_neighbours):
    """Return the shortest path length to every node reachable from `start` in one or more hops."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            neighbour for node in frontier for neighbour in get_neighbours(node)
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def get_downstream_syncs(tables):
    """Map each sync to the syncs that read its destination table."""

    def normalize_case(table):
        return table[0], table[1].lower(), table[2].lower()

    requests_by_source = group_by_key(
        get_latest_requests(tables),
        lambda request: normalize_case(source_table(request)),
    )
    return {
        upstream.sync_id: [
            downstream.sync_id
            for downstream in requests_by_source[normalize_case(dest_table(upstream))]
        ]
        for upstream in get_latest_requests(tables)
    }


def sync_run_order(tables):
    downstream = get_downstream_syncs(tables)
    in_edges = group_by_key(
        ((upstream, sync) for upstream in downstream for sync in downstream[upstream]),
        lambda edge: edge[1],
    )
    reachable = {
        sync: shortest_path_lengths(sync, downstream.get) for sync in downstream
    }
    blocked = {
        descendant
        for sync in downstream
        if sync in reachable[sync]
        for descendant in reachable[sync]
    }

    def get_depth(sync):
        return max(
            (get_depth(upstream) + 1 for upstream, _ in in_edges[sync]), default=0
        )

    return [
        (
            sync,
            len(in_edges[sync]),
            sync in reachable[sync],
            None if sync in blocked else get_depth(sync),
        )
        for sync in downstream
    ]


def downstream_impact(tables):
    downstream = get_downstream_syncs(tables)
    latest_runs = {
        run.sync_id: run
        for run in sorted(
            tables["sync_runs"], key=lambda run: (run.started_at, run.job_id)
        )
    }
    for sync in (
        sync
        for sync, run in latest_runs.items()
        if sync in downstream and not succeeded(run)
    ):
        yield from (
            (sync, affected, hops)
            for affected, hops in shortest_path_lengths(sync, downstream.get).items()
            if affected != sync
        )


def trace_column_copies(tables):
    def make_table_key(connection_id, schema, table):
        return connection_id, f"{schema}.{table}".lower()

    requests_without_scripts = (
        request
        for request in get_latest_requests(tables)
        if not request.transform_script
    )
    requests_by_source = group_by_key(
        requests_without_scripts, lambda request: make_table_key(*source_table(request))
    )

    def get_downstream_columns(column):
        return [
            (*make_table_key(*dest_table(request)), name)
            for request in requests_by_source[column[:2]]
            for name in outputs(request, column[2:])
        ]

    for source in {
        (
            *make_table_key(row.connection_id, row.table_schema, row.table_name),
            row.column_name,
        )
        for row in tables["db_columns"]
    }:
        yield from (
            (*source, *dest, hops)
            for dest, hops in shortest_path_lengths(
                source, get_downstream_columns
            ).items()
            if dest != source
        )
