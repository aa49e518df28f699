"""Builders for small test archives. All data, including corrupt records, is synthetic."""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatbed.plans.loads import BACKFILL_FILE

TABLES = (
    "feed_routes",
    "warehouse_columns",
    "landed_files",
    "feed_lines",
    "failed_queue",
    "audit_events",
    "analytics_events",
    "reader_envelopes",
    "email_events",
    "raw_uploads",
    "warehouse_rows",
)
START = datetime(2024, 10, 14)

SITE_PREFIX = "feeds/raw/api/ga/"
READER = "feeds/raw/api/an/"
PUSH_PREFIX = "feeds/raw/kinesis/onesignal/"
EMAIL = "feeds/raw/kinesis/sendgrid/"
ADS_PREFIX = "feeds/raw/kinesis/collections/ads/"
CSV_PREFIX = "feeds/raw/export/subscribers/"

_KEEN_FIELDS = '"keen":{"id":"k","timestamp":"2024-10-14T12:00:07.999Z"}'
_READER_FIELDS = '"articleId":"x/articles/007/y","openedAt":"2024-10-14T12:00:07Z"'

EDGE_CASE_FILES = {
    SITE_PREFIX
    + "plain.json": [
        '{%s,"event_id":1,"tags":[1,null,"a\\"b",2.50,true],"visitor":{"lang":"de"}}'
        % _KEEN_FIELDS,
        ' \t{"event_id":2, "keen":{"id":"only"}, "timestamp":5, "visitor":{"lang":"fr"}} ',
        '{"keen":{"timestamp":"2024-02-30T00:00:00.000Z"},"visitor":{"geo":{"zone":3.0}}}',
        "",
        " \t ",
        "{}",
    ],
    SITE_PREFIX
    + "renamed.json": ['{"visitor":{"locale":"de"}}', '{"visitor":{"locale":"fr"}}'],
    SITE_PREFIX
    + "no clock %20+ü:[1].gz": [
        '{"keen":{"id":"kept"},"page":{"url":""}}',
        '{"tags":[]}',
    ],
    SITE_PREFIX + "_own-time.json": ['{"timestamp":"2024-10-14 12:00:07"}'],
    SITE_PREFIX
    + "numbers.json": [
        '{"big":9223372036854775808,"edge":9223372036854775807,"exp":1e3,"neg":-0,"tiny":1.5E-7}',
        '{"big":-12,"edge":-9223372036854775808,"exp":7,"huge":%s,"neg":-0.0}'
        % ("9" * 40),
        '{"mixed":7,"nested":[{"z":null,"b":[1.0,{}],"a":"é\\n"},[null]],"action":{"value":3}}',
        '{"mixed":"7","mixed_array":[1]}',
        '{"mixed":true,"mixed_array":"[]"}',
    ],
    SITE_PREFIX
    + "names.json": [
        json.dumps(
            {
                "a.b": 1,
                "it's `x`": 2,
                "${env:HOME}": "v",
                "GRÖSSE": "ß",
                "back\\": {"": 1},
            }
        ),
        json.dumps(
            {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": "deep"}}}}}}}}}
        ),
    ],
    SITE_PREFIX
    + "fits.json": [json.dumps({"page": {"url": "é" * 4096}, "wide": ["x" * 8188]})],
    SITE_PREFIX
    + "too-wide.json": [json.dumps({"page": {"url": "é" * 4096 + "x"}, "lost": 1})],
    SITE_PREFIX + "wide-array.json": [json.dumps({"tags": ["x" * 8189]})],
    SITE_PREFIX
    + "wide-but-dropped.json": [
        json.dumps(
            {"keen": {"id": "x" * 9000}, "active_ab_tests": {"mock-test": "y" * 9000}}
        ),
        "{%s}" % _KEEN_FIELDS,
    ],
    SITE_PREFIX
    + "malformed.json": [
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":[{"b":1,"b":2}]}',
        '{"a":null,"a":null}',
        '{"a":NaN}',
        '{"a":01}',
        "{'a':1}",
        '{"a":"raw\ttab"}',
        '[{"a":1}]',
        "null",
        '{"a":',
        '{"event_id":"text","ok":true}',
    ],
    SITE_PREFIX
    + "collides.json": [
        '{"x":{"y":""},"x__y":"b","X":{"y":"c"}}',
        '{"x__y":"b"}',
        '{"page":{"URL":"a"}}',
        '{"page":{"url":"a"}}',
    ],
    SITE_PREFIX + "collides-dropped.json": ['{%s,"keen__id":"again"}' % _KEEN_FIELDS],
    SITE_PREFIX
    + "null-is-no-collision.json": ['{"page":{"url":"a","URL":null,"Url":{}}}'],
    SITE_PREFIX
    + "conflicts.json": [
        '{"user_id":1.0,"event_id":9223372036854775808,"action":{"value":"1"}}',
        '{"user_id":"0","event_id":[1]}',
    ],
    SITE_PREFIX + "marked.json": ['\ufeff{"event_id":1}'],
    SITE_PREFIX + "empty.json": [],
    SITE_PREFIX + "blank.json": ["", "\t"],
    SITE_PREFIX
    + "copy/"
    + READER
    + "both.json": ['{"user_id":1,"events":[{%s}]}' % _READER_FIELDS],
    BACKFILL_FILE: [
        '{%s,"event_id":%d,"Late":{"Field":%d}}' % (_KEEN_FIELDS, n, n % 25)
        for n in range(60)
    ],
    READER
    + "plain.json": [
        '{"device":{"app":{"APPVERSION":4.10}},"events":[{%s,"timestamp":1},null,{}]}'
        % _READER_FIELDS,
        '{"events":[{"articleId":"a/previews/v?x=previews/w","video_id":"own","authors":"Bo"}]}',
        '{"events":[{"articleId":12,"openedAt":"2024-10-14T24:00:00Z","m":{"sections":[null]}}]}',
        '{"unseen":[1],"a":{"id":1},"b":{"id":2},"events":[]}',
        '{"events":null}',
        '{"events":{"articleId":"not in an array"}}',
    ],
    READER + "no-rows.json": ['{"user_id":1,"events":[]}'],
    READER + "no-time.json": ['{"events":[{"articleId":"x","openedAt":null}]}'],
    READER + "array.json": ['{"events":[{%s,"marks":[]}]}' % _READER_FIELDS],
    READER
    + "collides.json": [
        '{"a.b":{"c":1},"a":{"b":{"c":2}},"events":[{%s,"C":3}]}' % _READER_FIELDS
    ],
    READER
    + "too-long.json": ['{"events":[{%s},{"activeSeconds":531}]}' % _READER_FIELDS],
    READER + "only-junk.json": ["<html>"],
    PUSH_PREFIX
    + "first.json": [
        '{%s,"timestamp":1,"push":{"id":1,"title":"🔔"}}' % _KEEN_FIELDS,
        '{"timestamp":2}',
    ],
    PUSH_PREFIX
    + "second.json": ['{"action":{"value":1},"push":{"buttons":["a"]}}', "{}"],
    PUSH_PREFIX + "third.json": ['{"action":{"value":1.5}}'],
    EMAIL
    + "plain.json": [
        '{"timestamp":0,"smtp-id":"gone","smtp_id":"kept","Email":" a@b ","list_ids":[null,3]}',
        '{"timestamp":253402300799,"delivery":{"attempt":2},"say \\"hi\\"":1}',
        '{"timestamp":253402300800,"keen":{"id":"stays"}}',
        '{"timestamp":-62135596800}',
        '{"timestamp":"1729695496"}',
        '{"timestamp":1729695496.0}',
        '{"event":"open"}',
    ],
    EMAIL + "no-time.json": ['{"event":"open","timestamp":null}'],
    EMAIL + "bad-times.json": ['{"timestamp":1729695496000000}'],
    ADS_PREFIX
    + "trace.json": [
        '{"trace_no":1000000001000100059143,"ad":{"deal":17}}',
        '{"trace_no":5}',
    ],
    ADS_PREFIX + "deal.json": ['{"ad":{"deal":"deal-7"}}', "{}"],
    CSV_PREFIX
    + "narrow.csv": [
        "",
        "id,name",
        '1,"Doe, \\"J\\"",surplus',
        "2",
        " 3 ,NULL," + "x" * 9000,
    ],
    CSV_PREFIX + "wide.csv": [",,,,,,", '007,"",a,b,c,d,e,f', '{"json":1}'],
    CSV_PREFIX + "too-wide.csv": ["a," + "x" * 8193],
    CSV_PREFIX + "again.csv": ["b", "a"],
    CSV_PREFIX + "again-spaced.csv": ["", "b", " ", "a"],
    CSV_PREFIX + "reordered.csv": ["a", "b"],
    "feeds/raw/inbox/again.csv": ["b", "a"],
    "feeds/raw/API/ga/unrouted.json": ['{"event_id":1}'],
}
# These land first: a streaming load would reject them if an earlier batch inferred narrower types.
_WIDEST_TYPE_FILES = (PUSH_PREFIX + "third.json", ADS_PREFIX + "deal.json")
UNLISTED_FILES = {
    SITE_PREFIX + "gone.json": ['{"never_loaded":1,"bad name":1}', "junk"]
}

_GZIP_MEMBER = gzip.compress(b'{"event_id":1}\r\n')
EDGE_CASE_UPLOADS = {
    SITE_PREFIX + "members.gz": _GZIP_MEMBER + _GZIP_MEMBER,
    SITE_PREFIX + "cut.gz": _GZIP_MEMBER + _GZIP_MEMBER[:-1],
    SITE_PREFIX + "padded.gz": _GZIP_MEMBER + bytes(4),
    SITE_PREFIX + "checksum.gz": _GZIP_MEMBER[:-8] + bytes(8),
    SITE_PREFIX + "plain.gz": b"{}",
    SITE_PREFIX + "packed.GZ": _GZIP_MEMBER,
    SITE_PREFIX + "empty.gz": b"",
    SITE_PREFIX + "lost.json": None,
    SITE_PREFIX + "breaks": '\ufeff{"a":"\u2028\ufffd"}\r{}\n'.encode(),
    CSV_PREFIX + "latin.csv": b"caf\xe9",
    "unrouted.gz": b"?",
}


def write_archive(folder: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write an archive using the schemas (and default routes and catalog) of ``template_dir``."""
    for name in TABLES:
        table = pq.read_table(f"{template_dir}/{name}.parquet")
        if name in tables or name not in ("feed_routes", "warehouse_columns"):
            table = pa.Table.from_pylist(tables.get(name, []), table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Build ``feed_lines`` rows. ``line_no`` is only a sort key: it starts negative, with gaps."""
    return [
        {"file_name": name, "line_no": (index - 2) * 130_000, "body": body}
        for name, lines in files.items()
        for index, body in enumerate(lines)
    ]


def write_edge_case_archive(folder: Path, template_dir: str) -> str:
    """Write an archive of edge-case raw files and low-cardinality events that produce many ties."""
    rng = random.Random(7)
    choice = rng.choice
    file_names = [*EDGE_CASE_FILES, *UNLISTED_FILES]

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_array(*values):
        return maybe_null([maybe_null(choice(values)) for _ in range(rng.randrange(4))])

    def random_iso_string(fraction: str) -> str | None:
        days = choice([0, 0, 1, 9])
        seconds = choice([0, 1, 600, 601, 2401, 4202])
        timestamp = START + timedelta(days=days, seconds=seconds)
        edge_cases = [
            "2024-10-14T23:59:60",
            "0000-01-01T00:00:00",
            "0001-01-01T00:00:00",
            "２024",
            "",
        ]
        return maybe_null(
            choice([f"{timestamp:%Y-%m-%dT%H:%M:%S}"] * 12 + edge_cases)
            + fraction
            + choice("ZZZZZZZZZz")
        )

    def random_timestamp() -> datetime:
        return START + timedelta(
            days=choice([0, 0, 1, 5, 13, 14, 20]), minutes=rng.randrange(3)
        )

    def random_user_id() -> int | None:
        return maybe_null(choice([1, 1, 1, -(2**63), *range(2, 30)]))

    def random_device_id() -> str | None:
        return maybe_null(choice(["", f"d{rng.randrange(1500)}"]))

    def make_analytics_event() -> dict:
        bid = {"bidder": maybe_null('b"1'), "price": maybe_null(5)}
        timestamps = {
            "timestamp": random_iso_string(choice([".000", ".999"])),
            "created_at": random_iso_string(".001"),
        }
        return {
            "event_id": maybe_null(rng.randrange(3)),
            "feed": choice(
                [
                    "ga",
                    "ads",
                    "ad_requests",
                    "video_page_impressions",
                    "",
                    "a/b=007",
                    "an",
                ]
            ),
            "user_id": random_user_id(),
            "keen": maybe_null(
                {"id": maybe_null(choice(["", "a", "A", "b"])), **timestamps}
            ),
            "visitor": maybe_null(
                {
                    "device_id": random_device_id(),
                    "geo": maybe_null({"country": maybe_null("É")}),
                }
            ),
            "page": maybe_null(
                {
                    "url": maybe_null(choice(["", "u", "\uffff", "😀"])),
                    "referrer": "r" * 9000,
                }
            ),
            "action": maybe_null(
                {
                    "type": maybe_null(choice(["", "purchase", "Purchase"])),
                    "value": maybe_null(0.1),
                }
            ),
            "tags": random_array("a\\b", 'q"', "tab\t", "é/"),
            "active_ab_tests": maybe_null(
                {"headline": maybe_null(choice("ab")), "paywall": choice(["", "x"])}
            ),
            "ad": {
                "request_id": maybe_null(
                    choice(["", "r1", "r2", "R1", f"r{rng.randrange(50)}"])
                ),
                "slot": maybe_null(choice(["top", "Top"])),
                "price": maybe_null(choice([-4, 7, 9])),
                "sizes": random_array([300, None], []),
                "bids": random_array(bid),
            },
            "video": maybe_null(
                {
                    "id": maybe_null(choice(["", "v1", "v2"])),
                    "autoplay": maybe_null(True),
                }
            ),
        }

    def make_reader_envelope() -> dict:
        article_ids = [
            "articles//",
            "articles/9",
            "Articles/1/",
            "previews/",
            "previews/v1?previews/v2",
        ]
        article_ids += [f"articles/{number:02}/articles/5/" for number in range(14)]
        events = [
            {
                "eventId": maybe_null(1),
                "articleId": maybe_null(choice(article_ids)),
                "openedAt": random_iso_string(""),
                "activeSeconds": maybe_null(rng.randrange(9)),
                "meta": maybe_null(
                    {
                        "authors": random_array("Ann", "ann", ""),
                        "sections": random_array("x", "y"),
                    }
                ),
                "scrollMarks": random_array(25, 50),
            }
            for _ in range(3)
        ]
        device = maybe_null(
            {"deviceId": random_device_id(), "app": maybe_null({"appVersion": "1"})}
        )
        envelope = {"envelope_id": 1, "user_id": random_user_id(), "device": device}
        return envelope | {"events": random_array(*events, {})}

    def make_email_event() -> dict:
        return {
            "event_id": maybe_null(rng.randrange(2)),
            "user_id": maybe_null(1),
            "message_id": maybe_null(choice(["", "m1", "M1", f"m{rng.randrange(40)}"])),
            "campaign": maybe_null(choice(["", "a", "B", None])),
            "event": maybe_null(
                choice(["delivered", "OPEN", "open ", "click", "bounce"])
            ),
            "timestamp": maybe_null(
                choice([0, -1, 1730611800, 1730615400, 1730615400000, 2**63 - 1])
            ),
            "list_ids": random_array(3),
            "delivery": maybe_null({"reason": maybe_null("full"), "attempt": 1}),
        }

    def make_audit_event() -> dict:
        name = choice(file_names)
        return {
            "msg_type": choice(["load", "error", "error", "missing_column"]),
            "logged_at": random_timestamp(),
            "row_count": maybe_null(choice([0, 5, 900])),
            "error": maybe_null(
                choice(["", f" Line 12 of\t{name}\r\n", "line 3 of <file>", "É ٣"])
            ),
            "column_name": maybe_null("c"),
            "file_name": name,
            "table_name": choice(["ga", "an", "sendgrid", "GA", "retired", "ads"]),
        }

    def make_warehouse_row() -> dict:
        lineage = {
            "file_name": maybe_null(choice(file_names[:9])),
            "row_no": maybe_null(rng.randrange(3)),
        }
        return lineage | {
            "table_name": choice(["ga", "GA", "a/b"]),
            "loaded_at": random_timestamp(),
        }

    def generate_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + rows[:20]

    def random_landed_at(name: str) -> datetime:
        if name in _WIDEST_TYPE_FILES:
            return START
        hours = choice([0, 0, 6, 12, 24, 25, 144, 312])
        return START + timedelta(
            hours=hours, microseconds=choice([0, 0, 1, 59_500_000])
        )

    lines = build_line_rows(EDGE_CASE_FILES | UNLISTED_FILES)
    rng.shuffle(lines)
    failed_messages = [
        {"message_id": message_id, "file_name": name, "sent_at": random_timestamp()}
        for message_id, name in enumerate(file_names[::2] + file_names[-9:])
    ]
    return write_archive(
        folder,
        template_dir,
        landed_files=[
            {"file_name": name, "landed_at": random_landed_at(name)}
            for name in EDGE_CASE_FILES
        ],
        feed_lines=lines,
        failed_queue=failed_messages + failed_messages[:3],
        audit_events=generate_with_duplicates(make_audit_event, 700),
        analytics_events=generate_with_duplicates(make_analytics_event, 600),
        reader_envelopes=generate_with_duplicates(make_reader_envelope, 200),
        email_events=generate_with_duplicates(make_email_event, 300),
        warehouse_rows=generate_with_duplicates(make_warehouse_row, 150),
        raw_uploads=[
            {"file_name": name, "landed_at": START, "content": content}
            for name, content in EDGE_CASE_UPLOADS.items()
        ],
    )
