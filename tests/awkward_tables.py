"""Small input tables that cover many edge cases.

All data is synthetic, including the names, addresses, settings and passwords, and the
deliberately corrupted JSON, scripts and error output.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.jobs.inputs import SCHEMAS

# Midnight job cutoffs (+/- 1 microsecond) and a time in the North American daylight saving time gap.
TIMESTAMPS = [
    datetime(2025, 3, day) + timedelta(microseconds=offset)
    for day in (5, 8, 12, 15, 22, 26)
    for offset in (-1, 0, 1)
]
TIMESTAMPS += [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 1, 59, 59, 995000),
    datetime(2025, 3, 1, 23, 0, 0, 5000),
]

TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    'say "hi"\\',
    "two\nlines\r",
    "é",
    "e\u0301",
    "😀 first",
    "\uffee",
    "x" * 40,
    "😀" * 41,
]
STATUSES = [None, "active", "active", "closed", "draft", "Draft", "active ", ""]
RENTS = [
    None,
    *map(
        Decimal,
        (
            "0.00",
            "-0.01",
            "12.34",
            "99999.94",
            "99999.95",
            "-99999.95",
            "9999999999.99",
        ),
    ),
]
ATTRIBUTES = [
    None,
    "",
    "[1]",
    '"text"',
    "{'floors': 1}",
    '{"floors": 1} trailing',
    '{"floors": NaN}',
    '{"floors": 2, "area": 1, "zone": "north", "Zone": true, "id": "own"}',
    ' {"floors": null, "area": 2.5, "zone": 7, "a.b": null, "meter no": 1e2, "_sdc_x": 1, "location_id": "x"} ',
    '{"big": 123456789012345678901234567890, "docks": [1, null], "hours": {}, "zone": {"a": 1}, "back`tick": ""}',
]

COLUMN_NAMES = [
    "id",
    "Id",
    "company_id",
    "status",
    "amount",
    "email",
    "Email",
    "a.b",
    "größe",
    "GRÖSSE",
    "_sdc_lsn",
    "_SDC_x",
]
COLUMN_NAMES += [
    "source_id",
    "is_live",
    "updated_at",
    "modified_at",
    "😀",
    "\uffee",
    'it\'s "odd"?',
]
PROPERTY_SCHEMAS = [
    {},
    "no object",
    {"type": 5},
    {"type": []},
    {"type": "null"},
    {"type": ["null"]},
    {"type": "integer"},
    {"type": ["integer", "integer"]},
    {"type": ["null", "number"], "multipleOf": 1.0},
    {"type": ["string", "null"], "format": "date-time"},
    {"type": ["null", 3, "string"], "x-sql-datatype": "interval", "format": 1},
    {"type": ["object", "array", "boolean"]},
]
JSON_VALUE_TEXTS = [
    "null",
    "1",
    "1",
    "2",
    "1.0",
    "-0",
    "12.50",
    "1e3",
    '"1"',
    '""',
    "true",
    '"draft"',
    '"active"',
    '"\\u0061ctive"',
]
JSON_VALUE_TEXTS += [
    "9007199254740993",
    "9223372036854775808",
    '"é\\n\\ud83d\\ude00"',
    "[]",
    '["a", null]',
    '["a", 1.0]',
    '"{\\"a\\":1}"',
]
JSON_VALUE_TEXTS += [
    '{"b": 1, "a": {"type": "RECORD", "_sdc_x": 2}}',
    '{"a": {"_sdc_x": 2, "type": "RECORD"}, "b": 1}',
    '"NaN"',
]
NESTED_JSON_TEXTS = [
    "[" * 13 + "1.0" + "]" * 13,
    '{"z": "],", "a": [' * 20 + "1" + "0" * 40 + "]}" * 20,
]
JSON_VALUE_TEXTS += [
    *NESTED_JSON_TEXTS,
    "1" * 40,
    "1" * 39 + "2",
    "12345678901234567890.0",
    "1000",
    "0.01E+5",
]
TIME_TEXTS = [
    "2024-02-29",
    "2025-02-29",
    "0000-01-01",
    "2025-1-01",
    " 2025-01-01",
    "2025-01-01\n",
    "2025-03-09T02:30:00",
]
TIME_TEXTS += [
    "2025-03-09 02:30:00",
    "2025-01-01T24:00:00",
    "2025-01-01T00:00:60Z",
    "2025-01-01T00:00:00.1234567Z",
    "",
]
TIME_TEXTS += [
    "2025-01-01T00:10:00.123456-00:30",
    "2025-01-01T00:00:00.5+23:59",
    "2025-02-30T00:00:00Z",
    "1500-03-01",
]
POSITION_TEXTS = [
    "null",
    "0",
    "5",
    "7",
    "-3",
    '"6"',
    '"007"',
    '"-1"',
    '"0/16B"',
    '"5\\n"',
    "5.0",
    "9007199254740993",
]
POSITION_TEXTS += ["9223372036854775808", '"9223372036854775808"', "true"]
STREAMS = [
    "public-invoices",
    "public-invoices",
    "Public-Invoices",
    "a.b/c=d é",
    "__default__",
]
NON_MESSAGES = [
    "",
    " \t\v\f",
    "\u00a0",
    "INFO RECORD",
    " [1, 2] ",
    "null",
    '"RECORD"',
    "{",
    "{'type': 'RECORD'}",
]
NON_MESSAGES += [
    '{"type":"RECORD"} x',
    '{"type":"RECORD"}{}',
    '{"type":"RECORD"},{}',
    '{"type":"RECORD"}]}',
    '{"type":"STATE","a":01}',
]
OTHER_MESSAGES = [
    "{}",
    '{"type": 5, "stream": 5}',
    '{"type": null}',
    '{"type": " RECORD"}',
    '\f{"type": "metric", "x": {"type": "RECORD"}}\v',
]
TABLE_NAMES = [
    "public-t0",
    "public-t1",
    "Public.T1",
    "t2",
    "t3",
    "sales-t4",
    "sales.t-5",
    "shop-public-t0",
    "public_old-t1",
]
COLUMN_MAPS = [
    None,
    "",
    "[]",
    '{"id":',
    "{}",
    '{"id": "source_id"}',
    '{"id": "status", "status": "id"}',
    '{"id": "status"}',
]
COLUMN_MAPS += [
    '{"status": "id", "EMAIL": "x", "amount": 5}',
    '{"id": "amount", "amount": "_sdc_y"}',
    '{"Größe": "size"}',
]
SCRIPTS = [
    None,
    None,
    None,
    "",
    "def transform(:",
    'def transform(record):\n    return {"a": record["id"], "b": 1}',
]


def write(folder, empty=False, seed=0):
    """Write every input table to the folder."""
    generator = _TableGenerator(random.Random(seed))
    for name in SCHEMAS:
        rows = [] if empty else list(getattr(generator, name)())
        generator.random.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder, name, rows):
    """Write dictionaries as an input table, filling missing columns with null."""
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(table, folder / f"{name}.parquet")


class _TableGenerator:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice

    def some(self, items, max_count):
        return self.random.sample(
            list(dict.fromkeys(items)), self.random.randint(0, max_count)
        )

    def with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def object_text(self, members):
        """Build a JSON object from serialized values with random key order and formatting, omitting None values."""
        parts = [
            json.dumps(name, ensure_ascii=self.pick([True, False]))
            + self.pick([":", " : "])
            + text
            for name, text in members.items()
            if text is not None
        ]
        self.random.shuffle(parts)
        return "{" + self.pick([",", ", "]).join(parts) + "}"

    def location(self, location_id):
        return {
            "location_id": location_id,
            "company_id": self.pick([1, 1, 2, location_id]),
            "parent_id": self.pick(
                [
                    None,
                    999,
                    location_id,
                    location_id - 1,
                    location_id - 1,
                    location_id - 1,
                    location_id + 1,
                ]
            ),
            "site_code": self.pick(
                [None, "", "TBD", "TBD", "tbd", "TBD ", f"S-{location_id}"]
            ),
            "location_name": self.pick(TEXTS),
            "status": self.pick(STATUSES),
            "contact_email": self.pick(
                [
                    None,
                    " \t",
                    "\vÉ@a@Mail.Example\f",
                    "nobody",
                    "\u00a0A@",
                    "\x1cb@mail.example",
                ]
            ),
            "capacity": self.pick([None, 0, -3, 7, 7]),
            "monthly_rent": self.pick(RENTS),
            "latitude": self.pick(
                [None, 0.0, 0.1 + 0.2, 1e-7, 12.0, float("nan"), float("-inf")]
            ),
            "opened_on": self.pick([None, date(1500, 3, 1), date(2025, 3, 31)]),
            "tags": self.pick(
                [None, [], [None], ["b", None, "a", "b", ""], ["😀", "\uffee"]]
            ),
            "address": self.pick(
                [None, {}, {"street": "1 Way", "city": "", "postcode": None}]
            ),
            "attrs_json": ATTRIBUTES[location_id % len(ATTRIBUTES)],
            "notes": self.pick([None, *TEXTS]),
            "updated_at": self.pick([None, *TIMESTAMPS[-4:]]),
            "_sdc_extracted_at": datetime(2025, 3, 15, self.pick([0, 2])),
        }

    def source_locations(self):
        self.snapshot = [
            {**self.location(key), "_sdc_table_version": 1}
            for key in [*range(-2, 90), 2**62 + 1]
        ]
        return self.snapshot

    def dim_locations(self):
        for row in [*self.snapshot[10:], *map(self.location, range(100, 105))]:
            overrides = self.pick(
                [
                    {},
                    {},
                    {},
                    {"company_id": None},
                    {"status": None},
                    self.location(row["location_id"]),
                ]
            )
            yield {
                **row,
                **overrides,
                "id": row["location_id"],
                "site_name": {**row, **overrides}["location_name"],
            }

    def location_changes(self):
        changes, current_rows = [], {}
        for index, timestamp in enumerate(
            sorted(self.random.choices(TIMESTAMPS, k=150))
        ):
            key = self.pick([20, 20, 20, *range(5, 15), 200])
            op = self.pick(["insert", "update", "update", "update", "delete"])
            new_row = self.location(key)
            current_rows[key] = {
                **current_rows.get(key, new_row),
                **{name: new_row[name] for name in self.some(new_row, 4)},
            }
            committed_at = self.pick(
                [timestamp] * 9 + [timestamp + timedelta(days=self.pick([-4, 4]))]
            )
            extracted_at = committed_at + timedelta(
                seconds=self.pick([-1.5, 0.25, 3600, 3600.000001, 90000])
            )
            envelope = {
                "lsn": index + (index > 100) * 2**60,
                "op": op,
                "committed_at": committed_at,
                "_sdc_extracted_at": extracted_at,
            }
            changes.append(
                {
                    **({"location_id": key} if op == "delete" else current_rows[key]),
                    **envelope,
                }
            )
        return self.with_copies(changes)

    def source_companies(self):
        uuid = "0A1B2C3D-0000-4000-8000-00000000000f"
        raw_values = {
            "company_uuid": [
                uuid,
                f" {uuid}\n",
                uuid.replace("-", ""),
                f"{{{uuid}}}",
                "",
            ],
            "employees": [
                "+0033",
                "\t-2147483648 ",
                "2147483648",
                "1.0",
                "1e3",
                "１２",
                "1 2",
                "0" * 30 + "7",
                "",
            ],
            "revenue": [
                "12.345",
                "-12.345",
                "+7",
                "9999999999.994",
                "9999999999.995",
                ".5",
                "5.",
                "1e2",
                "NaN",
                "9" * 50,
            ],
            "is_active": [
                "TRUE",
                " t",
                "Yes",
                "oN",
                "1",
                "False",
                "F",
                "no",
                "OFF",
                "0",
                "y",
                "2",
                "",
            ],
            "founded_on": TIME_TEXTS,
            "signed_up_at": TIME_TEXTS,
        }
        cases = [
            {},
            *({name: text} for name, texts in raw_values.items() for text in texts),
        ]
        return [
            {"company_id": key, "company_name": self.pick(TEXTS), **case}
            for key, case in enumerate(cases)
        ]

    def stock_extracts(self):
        def make_row(day, location_id):
            return {
                "extract_date": date(2025, 3, day),
                "location_id": location_id,
                "sku": self.pick([None, "", "A", "a", "A "]),
                "quantity": self.pick([None, 1, 1, -1]),
                "unit_cost": self.pick([None, Decimal("0.0001")]),
                "counted_at": self.pick([None, None, TIMESTAMPS[0], TIMESTAMPS[1]]),
                "_sdc_batched_at": TIMESTAMPS[0],
            }

        rows = [
            make_row(day, self.pick([None, 1, 2, 3, 4]))
            for day in (3, 10, 24, 31)
            for _ in range(30)
        ]
        return self.with_copies([*rows, make_row(17, None)])

    def schema(self):
        properties = {
            name: self.pick(PROPERTY_SCHEMAS)
            for name in [*self.some(COLUMN_NAMES[:5], 5), *self.some(COLUMN_NAMES, 4)]
        }
        typical_schema = {
            "properties": properties,
            "required": [*self.some(COLUMN_NAMES[:8], 6), "id"],
        }
        return self.pick(
            [typical_schema] * 9
            + [
                {"properties": properties, "required": "id"},
                {"properties": []},
                {},
                "no object",
            ]
        )

    def key(self):
        return self.pick(
            [
                ["id"],
                ["id"],
                ["company_id", "id"],
                ["company_id", "email"],
                ["id", "id"],
                ["is_live"],
                ["source_id"],
                ["_sdc_lsn"],
                [],
                "id",
                None,
            ]
        )

    def state_text(self):
        def make_bookmark():
            return self.pick(
                [self.object_text({"lsn": self.pick(POSITION_TEXTS)})] * 6
                + ["{}", "5", "null"]
            )

        bookmarks = self.object_text(
            {name: make_bookmark() for name in self.some(STREAMS, 4)}
        )
        typical_state = self.object_text(
            {
                "bookmarks": bookmarks,
                "cursor": self.pick([None, None, *NESTED_JSON_TEXTS]),
            }
        )
        return self.pick(
            [typical_state] * 12
            + [
                "{}",
                "[1]",
                "null",
                '{"bookmarks": []}',
                '{"other": 1.0}',
                json.dumps(typical_state),
            ]
        )

    def record_text(self):
        members = {
            name: self.pick(JSON_VALUE_TEXTS)
            for name in [
                *self.some(COLUMN_NAMES, 6),
                *self.some(["paid", "tags", "memo"], 3),
            ]
        }
        members["id"] = self.pick([None, *JSON_VALUE_TEXTS, *JSON_VALUE_TEXTS[1:4] * 6])
        members.update(
            {
                name: json.dumps(self.pick(TIME_TEXTS))
                for name in self.some(["due_on", "updated_at"], 2)
            }
        )
        members["_sdc_lsn"] = self.pick([None, *POSITION_TEXTS])
        members["_sdc_deleted_at"] = self.pick(
            [None] * 5 + ["null", "false", '"2025-03-01"']
        )
        return self.pick(
            [self.object_text(members)] * 16 + [None, "null", "[]", '"{\\"id\\": 1}"']
        )

    def line_text(self):
        stream = self.pick([*map(json.dumps, STREAMS * 2), None, '""', "7"])
        record = {
            "type": self.pick(['"RECORD"', '"record"', '"\\u0052ecord"']),
            "stream": stream,
            "record": self.record_text(),
        }
        schema = {
            "type": self.pick(['"SCHEMA"', '"schema"']),
            "stream": stream,
            "schema": json.dumps(self.schema()),
        }
        schema["key_properties"] = self.pick([json.dumps(self.key())] * 9 + [None])
        state = {
            "type": '"State"',
            "value": self.pick([self.state_text()] * 9 + [None]),
        }
        message = (
            self.pick(["", "", " \t"])
            + self.object_text(self.pick([record] * 6 + [schema, schema, state]))
            + self.pick(["", " "])
        )
        return self.pick(
            [message] * 8 + [self.pick(NON_MESSAGES), self.pick(OTHER_MESSAGES)]
        )

    def tap_lines(self):
        logs = {
            job_id: [self.line_text() for _ in range(self.pick([1, 6, 15, 30]))]
            for job_id in [*range(3, 50), 999]
        }
        logs[1], logs[2] = [self.line_text() for _ in range(400)], NON_MESSAGES
        rows = [
            {
                "job_id": job_id,
                "line_no": 3 * index,
                "captured_at": self.pick(TIMESTAMPS),
                "line_text": text,
            }
            for job_id, texts in logs.items()
            for index, text in enumerate(texts)
        ]
        return self.with_copies(rows)

    def sync_requests(self):
        for job_id in range(1, 260):
            yield {
                "job_id": job_id,
                "sync_id": job_id % 4 if job_id < 60 else self.random.randrange(5, 70),
                "organization_id": job_id % 3,
                "requested_at": self.pick(TIMESTAMPS),
                "source_connection_id": self.pick([1, 1, 2, 3, 4, 5, 6]),
                "dest_connection_id": self.pick([1, 2, 3, 4, 5, 6, 7]),
                "catalog_id": self.pick([None, 999, *range(25)]),
                "source_type": self.pick(
                    [
                        None,
                        " ",
                        "\vPG ",
                        "source-target-redshift",
                        "target-source-pg",
                        "source-",
                        "sqlserver",
                    ]
                ),
                "dest_type": self.pick(
                    [
                        None,
                        "",
                        "Destination-PgVector",
                        "postgresql",
                        "post gres",
                        "ÉCSV",
                    ]
                ),
                "replication_method": self.pick(
                    ["FULL_TABLE", "full_table"] * 4
                    + ["Log_Based", "incremental", "FULL_TABLE ", "", "ß"]
                ),
                "source_stream": self.pick([*TABLE_NAMES, "t0", ""]),
                "dest_schema": self.pick([None, None, "public", "Public", "sales"]),
                "dest_table": self.pick(["t0", "t1", "T1", "t2", "t3", "t4"]),
                "column_map": self.pick(COLUMN_MAPS),
                "drop_columns": self.pick(
                    [
                        None,
                        [],
                        [None, "ID", "ID"],
                        ["id"],
                        ["EMAIL", "status", " amount"],
                    ]
                ),
                "transform_script": self.pick(SCRIPTS),
                "output_column_sql_types": self.pick(
                    [None, "{", '{"id": "uuid", "amount": 5, "status": ""}']
                ),
                "emit_method": self.pick(
                    [None, "", "merge", " Upsert\t", "REPLACE", "\foverwrite"]
                ),
                "upsert_key": self.pick(
                    [None, None, [], [None], ["id", "id"], ["status", "missing"]]
                ),
                "hard_delete": self.pick([None, True, False]),
            }

    def sync_runs(self):
        errors = [
            None,
            "",
            "😀" * 8001 + " Connection RESET",
            "TIMED OUT; could not translate host name",
            "no such table",
        ]
        errors += [
            "INFO x\nBadError: row 7 is odd\n",
            "PASSWORD authentication failed",
            "a timeout",
        ]
        for job_id in [*range(1, 200), 900]:
            started_at = self.pick(TIMESTAMPS[-8:]) + timedelta(
                minutes=self.pick([0, 5, 15])
            )
            states = [
                self.object_text(
                    {
                        "type": self.pick(['"STATE"', '"state"']),
                        "value": self.state_text(),
                    }
                )
                for _ in range(3)
            ]
            stdout_lines = [
                *self.some([*NON_MESSAGES, '{"type":"STATE"}'], 2),
                *self.some(states, 3),
                *self.some(NON_MESSAGES, 1),
            ]
            exit_codes = (
                [0, 0, 0]
                if job_id < 12
                else [self.pick([0] * 16 + [None, 1, -9]) for _ in range(3)]
            )
            yield {
                "job_id": job_id,
                "sync_id": job_id % 4 if job_id < 60 else self.random.randrange(5, 75),
                "organization_id": job_id % 3,
                "started_at": started_at,
                "ended_at": started_at
                + timedelta(
                    seconds=self.pick([-0.005, 0, 0.005, 300, 900, 900.000001, 7200])
                ),
                **dict(
                    zip(("tap_exit", "transformer_exit", "target_exit"), exit_codes)
                ),
                **{
                    f"{stage}_stderr": self.pick(errors)
                    for stage in ("tap", "transformer", "target")
                },
                "target_stdout": self.pick(
                    [self.pick(["\n", "\r\n", " \f\n\v"]).join(stdout_lines)] * 9
                    + [None]
                ),
            }

    def saved_states(self):
        texts = [
            *(self.state_text() for _ in range(40)),
            None,
            "",
            '{"bookmarks": {"s": {"lsn": 1}}',
            '{"bookmarks": {"s": {}}} x',
        ]
        return [
            {"sync_id": key, "saved_at": self.pick(TIMESTAMPS), "state_json": text}
            for key, text in enumerate(texts, start=1)
        ]

    def db_connections(self):
        ssl_values = [
            True,
            False,
            1,
            " Require\t",
            "ON",
            "verify-full",
            {},
            {"enabled": 0, "ca_cert": "x"},
            {"require": "false"},
        ]
        ssl_values += [
            {"enabled": True, "require": False},
            {"client_key": []},
            ["require"],
            None,
        ]
        numbers = [
            None,
            False,
            True,
            0,
            0.0,
            "",
            "0",
            "0080",
            " 80",
            -1,
            80.0,
            2**31,
            "2147483648",
            [],
            [1],
            6543,
        ]
        choices = {
            **dict.fromkeys(
                ("host", "hostname", "user", "username", "database", "dbname"),
                ["", " ", None, 0, " é\v", "db.example"],
            ),
            **dict.fromkeys(("port", "connect_timeout", "pgbouncer"), numbers),
            "ssl": ssl_values,
            "connection_type": [None, "direct", "A TRANSACTION pool", 5],
            "password": ["made-up-password"],
        }
        configs = [
            json.dumps(
                {name: self.pick(choices[name]) for name in self.some(choices, 12)}
            )
            for _ in range(120)
        ]
        texts = [*configs, "[]", '{"host": "a"', '{"host": "a"} x']
        return [
            {"connection_id": key, "organization_id": 1, "config_json": text}
            for key, text in enumerate(texts)
        ]

    def catalog_docs(self):
        settings = [
            {},
            None,
            {"forced-replication-method": "LOG_BASED"},
            {"replication-method": "LOG_BASED", "selected": True},
        ]
        settings += [
            {"forced-replication-method": "", "valid-replication-keys": ["a"]},
            {"valid-replication-keys": "a"},
        ]
        settings += [
            {"forced-replication-method": "CDC", "valid-replication-keys": ["a"]},
            {"replication-method": "log_based"},
        ]

        def make_entry():
            name = self.pick(TABLE_NAMES)
            metadata = [
                {
                    "breadcrumb": self.pick([[], [], ["properties"], None]),
                    "metadata": self.pick(settings),
                }
                for _ in range(2)
            ]
            members = {
                "tap_stream_id": name,
                "stream": self.pick([name, *TABLE_NAMES[:2], 5]),
                "schema": self.schema(),
            }
            members.update(
                key_properties=self.key(),
                metadata=self.pick([metadata, metadata, metadata, [7], {}]),
            )
            omitted_member = self.pick([None] * 12 + list(members))
            typical_entry = {
                member: value
                for member, value in members.items()
                if member != omitted_member
            }
            return self.pick([typical_entry] * 20 + [None, json.dumps(typical_entry)])

        documents = [
            json.dumps(
                {"streams": [make_entry() for _ in range(self.pick([0, 4, 9, 9]))]},
                indent=self.pick([None, 1]),
            )
            for _ in range(22)
        ]
        texts = [
            *documents,
            "",
            "{}",
            '{"streams": {}}',
            "[]",
            documents[0][:-1],
            documents[1] + "]",
            "\f" + documents[2],
        ]
        return [
            {
                "catalog_id": key,
                "connection_id": self.pick([1, 1, 2, 3, 4]),
                "discovered_at": self.pick(TIMESTAMPS[:4]),
                "catalog_json": text,
            }
            for key, text in enumerate(texts)
        ]

    def db_columns(self):
        tables = [
            ("public", "t0"),
            ("public", "t1"),
            ("Public", "T1"),
            ("public", "t2"),
            ("sales", "t4"),
            ("sales.t", "5"),
        ]
        for connection_id in range(1, 7):
            for schema, table in tables:
                for name in dict.fromkeys(
                    [*self.some(COLUMN_NAMES[:5], 5), *self.some(COLUMN_NAMES, 3)]
                ):
                    yield {
                        "connection_id": connection_id,
                        "table_schema": schema,
                        "table_name": table,
                        "column_name": name,
                        "ordinal_position": self.pick([1, 4, 4, 9]),
                        "data_type": "some type",
                        "udt_name": self.pick(["int8", "text"]),
                        "is_nullable": self.pick(["YES", "NO", "NO", "yes"]),
                        "column_default": self.pick([None, None, ""]),
                        "is_identity": self.pick(["YES", "NO", "NO", "no"]),
                        "identity_generation": self.pick(
                            [None, "", "ALWAYS", "BY DEFAULT"]
                        ),
                        "numeric_precision": self.pick([None, 64]),
                    }

    def orders(self):
        for key in range(40):
            yield {
                "o_orderkey": key,
                "o_custkey": self.pick([None, 1, 2]),
                "o_orderstatus": self.pick([None, "O", "F", "P"]),
                "o_totalprice": self.pick([None, 0.0, 1.005, 250000.5, 1e12]),
                "o_orderdate": self.pick([None, *TIMESTAMPS]),
                "o_orderpriority": self.pick([None, "1-URGENT"]),
            }

    def lineitem(self):
        def make_row():
            amounts = {
                name: self.pick([None, 0.0, 0.07, 45.5])
                for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
            }
            flags = {
                "l_returnflag": self.pick([None, "R", "N"]),
                "l_shipdate": self.pick([None, *TIMESTAMPS]),
            }
            return {
                "l_orderkey": self.pick([1, 1, 2, 3]),
                "l_linenumber": self.pick([None, 1, 2]),
                **amounts,
                **flags,
            }

        return self.with_copies([make_row() for _ in range(40)])

    def conversations(self):
        return [
            {
                "conv_id": self.pick([1, 2]),
                "turn": self.pick([None, 0, 1]),
                "text": self.pick(TEXTS),
            }
            for _ in range(20)
        ]
