"""Independent pure-Python reference implementation of the loader, run one file at a time."""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Context, Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

TEXT_TYPE = "VARCHAR(8192)"
KEEN_COLUMNS = {"keen__timestamp", "keen__id", "keen__created_at"}
REQUIRED_COLUMNS = {"email": {"timestamp"}, "reader": {"articleid", "openedat"}}

#: Maps column names to a row's values. A column has multiple values only on a name collision.
Row = dict[str, list]


def is_blank(line: str) -> bool:
    return not line.strip(" \t")


def parse_record(line: str) -> dict | None:
    def reject_duplicate_keys(pairs):
        if len({key for key, _ in pairs}) < len(pairs):
            raise ValueError
        return dict(pairs)

    def reject_constant(_constant):
        raise ValueError

    try:
        value = json.loads(
            line,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def iter_leaves(value, path=()):
    if isinstance(value, dict):
        for key, child in value.items():
            yield from iter_leaves(child, (*path, key))
    elif value is not None:
        yield path, value


def to_column_name(path) -> str:
    return "__".join(path).lower()


def text_of(value) -> str:
    if isinstance(value, list):
        texts = [
            item if isinstance(item, str) else _to_compact_json(item) for item in value
        ]
        return json.dumps(texts, ensure_ascii=False, separators=(",", ":"))
    return str(value) if isinstance(value, str | datetime) else _to_compact_json(value)


def _to_compact_json(value) -> str:
    if isinstance(value, Decimal):
        return f"{value.normalize(Context(prec=1000)):f}" if value else "0"
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        keys = [key for key in sorted(value) if value[key] is not None]
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(value[key])}"
                for key in keys
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def is_number(value) -> bool:
    return type(value) in (int, Decimal)


def accepts_value(sql_type: str, value) -> bool:
    if sql_type.startswith("DECIMAL"):
        return type(value) is int and len(str(abs(value))) <= int(sql_type[8:-3])
    return {
        "BOOLEAN": type(value) is bool,
        "BIGINT": type(value) is int and -(2**63) <= value < 2**63,
        "DOUBLE PRECISION": is_number(value),
        "TIMESTAMP": type(value) is datetime,
        TEXT_TYPE: True,
    }[sql_type]


def infer_sql_type(values) -> str:
    precision = max(
        (len(str(abs(value))) for value in values if type(value) is int), default=1
    )
    decimal_type = f"DECIMAL({min(precision, 38)},0)"
    candidates = [
        "BOOLEAN",
        "BIGINT",
        decimal_type,
        "DOUBLE PRECISION",
        "TIMESTAMP",
        TEXT_TYPE,
    ]
    return next(
        sql_type
        for sql_type in candidates
        if all(accepts_value(sql_type, value) for value in values)
    )


def _parse_iso_timestamp(values: list, fraction_pattern: str) -> list:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d" + fraction_pattern + "Z"
    if (
        values
        and isinstance(values[0], str)
        and re.fullmatch(pattern, values[0], re.ASCII)
    ):
        try:
            return [datetime(*map(int, re.findall(r"\d+", values[0])[:6]))]
        except ValueError:
            pass
    return []


def _parse_epoch_timestamp(values: list) -> list:
    try:
        epoch_seconds = [value for value in values[:1] if type(value) is int]
        return [
            datetime(1970, 1, 1) + timedelta(seconds=value) for value in epoch_seconds
        ]
    except OverflowError:
        return []


def _extract(pattern: str, values: list) -> list:
    matches = [re.search(pattern, text_of(value)) for value in values[:1]]
    return [match[1] if match else "" for match in matches]


@dataclass
class RoutedFile:
    name: str
    table: str
    landed_at: datetime
    transform: str | None
    lines: list[str]
    catalog: dict[str, str]
    paths: dict[str, set] = field(default_factory=lambda: defaultdict(set))

    @cached_property
    def records(self) -> list[dict]:
        return [
            record for record in map(parse_record, self.lines) if record is not None
        ]

    @cached_property
    def rows(self) -> list[Row]:
        rows = self._csv_rows() if self.transform is None else self._json_rows()
        return [
            {name: values for name, values in row.items() if values} for row in rows
        ]

    @cached_property
    def columns(self) -> dict[str, list]:
        columns = defaultdict(list)
        for row in self.rows:
            for name, values in row.items():
                columns[name] += values
        return dict(columns)

    @cached_property
    def fills(self) -> dict[str, str]:
        if self.transform == "reader":
            return {"authors": "[]", "sections": "[]"}
        fill_values = {}
        for name, values in self.columns.items():
            if all(isinstance(value, list) for value in values):
                fill_values[name] = "[]"
            elif self.transform == "analytics" and infer_sql_type(values) == TEXT_TYPE:
                fill_values[name] = ""
        return fill_values

    @cached_property
    def conflicts(self) -> dict[str, list]:
        rejected_values = {
            name: [
                value
                for value in values
                if not accepts_value(self.catalog.get(name, TEXT_TYPE), value)
            ]
            for name, values in self.columns.items()
        }
        return {name: values for name, values in rejected_values.items() if values}

    @cached_property
    def defects(self) -> list[str]:
        cells = [
            (name, value) for name, values in self.columns.items() for value in values
        ]
        array_columns = {name for name, value in cells if isinstance(value, list)}
        checks = {
            "malformed_line": self.transform and len(self.records) < len(self.lines),
            "name_collision": any(len(paths) > 1 for paths in self.paths.values()),
            "missing_field": self.records
            and REQUIRED_COLUMNS.get(self.transform, set()) - set(self.paths),
            "unsupported_type": self.transform == "reader"
            and array_columns - {"authors", "sections"},
            "too_wide": any(len(text_of(value).encode()) > 8192 for _, value in cells),
            "type_conflict": self.conflicts,
        }
        return [reason for reason, failed in checks.items() if failed]

    def _csv_rows(self) -> list[Row]:
        dialect = {"escapechar": "\\", "doublequote": False}
        parsed_lines = [next(csv.reader([line], **dialect)) for line in self.lines]
        return [
            {
                f"_c{index}": [text]
                for index, text in enumerate(fields[: len(parsed_lines[0])])
                if text
            }
            for fields in parsed_lines
        ]

    def _json_rows(self) -> list[Row]:
        rows = []
        for record in self.records:
            source_records = [record]
            if self.transform == "reader":
                events = (
                    record["events"] if isinstance(record.get("events"), list) else []
                )
                source_records = [{**record, "events": event} for event in events]
            for source_record in source_records:
                rows.append(defaultdict(list))
                for path, value in iter_leaves(source_record):
                    name = to_column_name(
                        path[-1:] if self.transform == "reader" else path
                    )
                    rows[-1][name].append(value)
                    self.paths[name].add(path)
        for row in rows:
            if self.transform == "reader":
                row["article_id"] = _extract("articles/([0-9]*)/", row["articleid"])
                row["video_id"] = _extract("previews/(.*)", row["articleid"])
                row["timestamp"] = _parse_iso_timestamp(row["openedat"], "")
            elif self.transform == "email":
                row["timestamp"], row["smtp-id"] = (
                    _parse_epoch_timestamp(row["timestamp"]),
                    [],
                )
            else:
                row["active_ab_tests__mock-test"] = []
                if "keen__timestamp" in self.paths:
                    row["timestamp"] = _parse_iso_timestamp(
                        row["keen__timestamp"], r"\.\d{3}"
                    )
                    row.update(dict.fromkeys(KEEN_COLUMNS, []))
        return rows


class ReferenceModel:
    """Reads an archive into memory and computes the expected load results."""

    def __init__(self, folder: str):
        self.folder = folder
        self.routes = self.table("feed_routes")
        self.landed = {
            row["file_name"]: row["landed_at"] for row in self.table("landed_files")
        }
        self.lines = sorted(self.table("feed_lines"), key=lambda row: row["line_no"])
        self.catalog = {}
        for row in self.table("warehouse_columns"):
            columns = self.catalog.setdefault(row["table_name"], {})
            columns[row["column_name"].lower()] = row["sql_type"]
        self.bodies = defaultdict(list)
        for line in self.lines:
            if not is_blank(line["body"]):
                self.bodies[line["file_name"]].append(line["body"])
        self.files = [file for name in self.landed for file in self.routed(name)]

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def routed(self, file_name: str) -> list[RoutedFile]:
        return [
            RoutedFile(
                file_name,
                route["table_name"],
                self.landed.get(file_name),
                route["transforms"][0] if route["transforms"] else None,
                self.bodies.get(file_name, []),
                self.catalog.get(route["table_name"], {}),
            )
            for route in self.routes
            if route["dir"] in file_name
        ]

    @cached_property
    def json_files(self) -> list[RoutedFile]:
        """All non-blank files matching a JSON route, including those not in ``landed_files``."""
        return [
            file for name in self.bodies for file in self.routed(name) if file.transform
        ]

    def in_order(self, table: str) -> list[RoutedFile]:
        files = [file for file in self.files if file.table == table]
        return sorted(files, key=lambda file: (file.landed_at, file.name))

    def sound(self, table: str) -> list[RoutedFile]:
        return [file for file in self.in_order(table) if not file.defects]

    def is_new(self, table: str, column: str) -> bool:
        return table in self.catalog and column not in self.catalog[table]

    def types_after_load(self, table: str) -> dict[str, str]:
        inferred_types = {
            name: infer_sql_type(values)
            for name, values in collect_column_values(self.sound(table)).items()
        }
        return inferred_types | self.catalog.get(table, {})

    def first_file(self, table: str, column: str) -> str:
        return next(file.name for file in self.sound(table) if column in file.columns)

    def rows_after_load(self, table: str) -> list[dict]:
        converters = {TEXT_TYPE: text_of, "DOUBLE PRECISION": float}
        schema = self.types_after_load(table)
        return [
            {
                name: fill_value
                for name, fill_value in file.fills.items()
                if schema.get(name) == TEXT_TYPE
            }
            | {
                name: converters.get(schema[name], lambda x: x)(v)
                for name, (v,) in row.items()
            }
            for file in self.sound(table)
            for row in file.rows
        ]

    @property
    def tables(self) -> list[str]:
        return [route["table_name"] for route in self.routes]


def collect_column_values(files) -> dict[str, list]:
    """Return the values from all files, grouped by column name."""
    columns = defaultdict(list)
    for file in files:
        for name, values in file.columns.items():
            columns[name] += values
    return columns


def find_connected_components(edges) -> list[set]:
    components: dict[object, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


get_reference_model = cache(ReferenceModel)
