"""Multi-run loader tests on real directories. All files, including corrupt ones, are synthetic."""

from __future__ import annotations

import bz2
import gzip
import json
from pathlib import Path

import pytest

from flatbed import (
    REPLAY_ERRORS,
    CatalogWarehouse,
    JdbcWarehouse,
    LandingFolder,
    Loader,
    Route,
    storage,
)
from flatbed.loading import table_load
from flatbed.operators.validation import SOURCE_FILE, TableLimits
from flatbed.sources.lines import read_parts
from flatbed.streaming.files import load_arrivals
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sites import Site, outcomes

TRUNCATED_GZIP = gzip.compress(b'{"id":0}\n' * 5000)[:-20]


@pytest.fixture
def site(spark, tmp_path) -> Site:
    routes = Route("web", "web/", transforms=["analytics"]), Route(
        "people", "people/", "csv"
    )
    return Site(spark, tmp_path, *routes)


def stop(*_arguments):
    raise KeyboardInterrupt


def test_incremental_load_evolves_schema_and_skips_loaded_files(site):
    site.land("web/1.json", '{"id":1,"old":"a"}')
    assert site.load() == {"web/1.json": 1}
    site.land("web/2.json", '{"ID":2,"page":{"depth":0.5}}\n{"ID":3}')

    assert site.load() == {"web/1.json": "skipped", "web/2.json": 2}
    df = site.tables["web"].read().select("id", "old", "page__depth")
    assert_same_rows(df, [(1, "a", None), (2, None, 0.5), (3, None, None)])
    assert_same_rows(
        site.journal.events().select("msg_type", "file_name", "column_name"),
        [
            ("load", "web/1.json", None),
            ("load", "web/2.json", None),
            ("missing_column", "web/2.json", "page__depth"),
        ],
    )

    forced_report = site.loader.run(site.landing, f"{site.root}/web/1.json", force=True)
    assert outcomes(forced_report) == {"web/1.json": 1}
    assert site.values("web", "id") == [1, 1, 2, 3]


def test_repaired_file_is_replayed_once(site):
    site.land("web/broken.json", '{"id":1}\n{"id":')
    assert site.load() == {"web/broken.json": "malformed_line"}
    late_outcomes = outcomes(site.loader.run(site.landing, "web/late.json"))
    assert late_outcomes == {"web/late.json": "missing_file"}
    site.land("web/broken.json", '{"id":1}\n{"id":2}')
    site.land("web/not-queued.json", '{"id":9}')

    first_replay = outcomes(site.loader.run(site.landing, REPLAY_ERRORS))
    second_replay = outcomes(site.loader.run(site.landing, REPLAY_ERRORS))

    assert first_replay == {"web/broken.json": 2, "web/late.json": "missing_file"}
    assert second_replay == {"web/late.json": "missing_file"}
    assert_same_rows(site.journal.queue().select("file_name"), [("web/late.json",)])
    assert site.values("web", "id") == [1, 2]


def test_interrupted_replay_loses_no_messages(site, monkeypatch):
    site.loader.run(site.landing, "web/late.json")
    site.land("web/late.json", '{"id":1}')
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(site.journal, "acknowledge", stop)
        site.loader.run(site.landing, REPLAY_ERRORS)

    assert outcomes(site.loader.run(site.landing, REPLAY_ERRORS)) == {
        "web/late.json": "skipped"
    }
    assert site.journal.queue().isEmpty()


def test_equivalent_paths_resolve_to_same_file_name(site):
    name = "web/a b%20+.json"
    site.land(name, "{}")
    path = site.root / name
    locations = [
        name,
        f"./web/../{name}",
        f"../landing/{name}",
        str(path),
        path.as_uri(),
    ]

    assert {
        site.landing.name_of(location) for location in [*locations, f"file:{path}"]
    } == {name}
    assert outcomes(site.loader.run(site.landing, path.as_uri())) == {name: 1}
    with pytest.raises(ValueError, match="isn't in the landing folder"):
        site.landing.name_of(f"{site.root}-other/web/1.json")


def test_routes_sharing_a_table_recover_from_interruption(spark, tmp_path, monkeypatch):
    routes = Route("t", "landing/a/"), Route("t", f"{tmp_path.as_uri()}/", name="all")
    site = Site(spark, tmp_path, *routes)
    site.land("a/1.json", '{"id":1}')
    site.land("b/a/2.json", '{"id":2.5}')
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(site.journal, "log", stop)
        site.load()

    report = site.loader.load(site.landing.listing())

    file_routes = [("a/1.json", "t"), ("a/1.json", "all"), ("b/a/2.json", "all")]
    assert_same_rows(
        report.outcomes, [(*pair, "loaded", 1, None) for pair in file_routes]
    )
    assert site.values("t", "id") == [1, 1, 2.5] and site.loader.verify().isEmpty()
    assert site.journal.stopped_runs() == []


def test_interruption_between_append_and_log_creates_no_duplicates(site, monkeypatch):
    site.land("web/1.json", '{"id":1}\n{"id":1}')
    site.land("web/rewritten.json", '{"id":2}')
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(site.journal, "log", stop)
        site.load()
    site.land("web/rewritten.json", '{"id":2}\n{"id":3}')

    assert site.load() == {"web/1.json": 2, "web/rewritten.json": "partly_loaded"}
    assert site.values("web", "id") == [1, 1, 2]
    assert_same_rows(site.loader.verify(), [("web/rewritten.json", "web", 0, 1)])
    assert len(site.journal.stopped_runs()) == 1


def test_write_failure_does_not_block_other_tables(site, monkeypatch):
    def failing_insert(_df):
        raise OSError("disk full")

    site.land("web/1.json", '{"id":1}')
    site.land("people/1.csv", "7,Ann")
    with monkeypatch.context() as patch:
        patch.setattr(site.tables["web"], "insert", failing_insert)
        report = site.loader.load(site.landing.listing())

    assert outcomes(report) == {
        "web/1.json": "write_failed: OSError: disk full",
        "people/1.csv": 1,
    }
    with pytest.raises(OSError, match="disk full"):
        report.checked()
    assert outcomes(site.loader.run(site.landing, REPLAY_ERRORS)) == {"web/1.json": 1}
    assert site.journal.stopped_runs() == []


def test_rejects_only_files_exceeding_database_limits(spark, tmp_path):
    site = Site(
        spark, tmp_path, Route("t", "in/"), warehouse=JdbcWarehouse.scratch(spark)
    )
    table = site.tables["t"]
    table.evolve({"id": "BIGINT"})
    table._execute(f'ALTER TABLE {table.name} ADD CHECK ("id" > 0)')
    records = {
        "unsupported_name": {"x" * 129: 1},
        "unsupported_number": {"n": 10**31},
        "too_many_columns": {str(i): 1 for i in range(1011)},
        "write_failed": {"id": -1},
    }
    for name, record in (
        records | {"a": {"id": 1}, "b": {"id": 2, "x" * 128: 10**30}}
    ).items():
        site.land(f"in/{name}", json.dumps(record))

    result = {
        name: str(outcome).partition(":")[0] for name, outcome in site.load().items()
    }

    assert result == {f"in/{name}": name for name in records} | {
        "in/a": "1",
        "in/b": "1",
    }
    assert site.values("t", "id") == [1, 2]


@pytest.mark.parametrize("broadcast_bytes", [0, table_load.MAX_BROADCAST_BYTES])
def test_pathological_files_do_not_fail_write_or_watcher(
    site, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(table_load, "MAX_BROADCAST_BYTES", broadcast_bytes)
    user_ids = range(200_001 if broadcast_bytes else 10_001)
    site.land("web/ids.json", json.dumps({f"user{user_id}": 1 for user_id in user_ids}))
    site.land("web/halves.json", '{"\\ud800":2,"\\udc00":3}')
    site.land("web/export.segment-1", '{"id":1}')
    site.land("web/export.segments/1", '{"id":2,"_flatbed_x":2}')

    load_arrivals(site.loader, site.landing, str(tmp_path / "watcher"))

    errors = [
        ("web/ids.json", "too_many_columns"),
        ("web/halves.json", "name_collision"),
    ]
    assert_same_rows(
        site.journal.events().select("file_name", "error").dropna(), errors
    )
    assert_same_rows(site.journal.details().select("file_name", "reason"), errors)
    assert site.values("web", "id") == [1, 2]


def test_files_with_ids_as_keys_do_not_block_valid_files_at_column_limit(
    site, monkeypatch
):
    monkeypatch.setattr(site.tables["web"], "limits", lambda: TableLimits(columns=6))
    for i in range(4):
        site.land(f"web/ids{i}.json", json.dumps({f"{i}-{key}": 1 for key in "abc"}))
    site.land("web/real.json", '{"id":1,"page":"x"}')

    result = site.load()

    assert result.pop("web/real.json") == 1
    assert sorted(map(str, result.values())) == ["1", *["too_many_columns"] * 3]
    assert len(site.tables["web"].columns()) == 6


def test_write_failing_after_commit_is_not_repeated(site, monkeypatch):
    insert = site.tables["web"].insert

    def insert_then_time_out(df):
        insert(df)
        raise TimeoutError

    site.land("web/1.json", '{"id":1}')
    with monkeypatch.context() as patch:
        patch.setattr(site.tables["web"], "insert", insert_then_time_out)
        assert site.load()["web/1.json"].startswith("write_failed")

    assert outcomes(site.loader.run(site.landing, REPLAY_ERRORS)) == {"web/1.json": 1}
    assert site.values("web", "id") == [1]


def test_column_added_before_interruption_is_logged_once(site, monkeypatch):
    site.tables["web"].evolve({"id": "BIGINT"})
    site.land("web/1.json", '{"id":1,"new":true}')
    site.land("people/1.csv", "creates,its,table")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(site.journal, "log", stop)
        site.load()

    site.load()
    site.load()

    events_df = site.journal.events().filter("msg_type = 'missing_column'")
    assert_same_rows(
        events_df.select("file_name", "column_name"), [("web/1.json", "new")]
    )


def test_handles_encodings_compression_and_special_file_names(site):
    site.land("web/marked.json", b'\xef\xbb\xbf{"id":1}\r\n{"id":2}\r{"id":3}')
    site.land("web/packed.json.gz", gzip.compress(b'{"id":4}\n'))
    site.land("web/a b+c%20 {x}[1]", '{"id":5}')
    site.land("web/empty.json", "")
    site.land("web/latin.json", b'{"id":6}\n{"name":"caf\xe9"}')
    site.land("web/_uploading.json", '{"id":7}')
    site.land(
        "people/two.csv.gz", gzip.compress(b"a,b\nc,") + gzip.compress(b"d,surplus")
    )
    site.land("people/one.csv.bz2", bz2.compress(b"e,f"))

    assert site.load() == {
        "web/marked.json": 3,
        "web/packed.json.gz": 1,
        "web/a b+c%20 {x}[1]": 1,
        "web/empty.json": 0,
        "web/latin.json": "malformed_line",
        "people/two.csv.gz": 2,
        "people/one.csv.bz2": 1,
    }
    assert site.values("web", "id") == [1, 2, 3, 4, 5]
    assert "_c2" not in site.tables["people"].columns()


def test_queues_unreadable_files_and_loads_the_rest(spark, site):
    large = gzip.compress(b'{"id":0}\n' * 600_000, compresslevel=0)
    corrupt = {
        "web/1.gz": TRUNCATED_GZIP,
        "web/2.gz": TRUNCATED_GZIP,
        "web/large.gz": large[:-9],
    }
    for name, content in corrupt.items():
        site.land(name, content)
    site.land("web/good.json", '{"id":1}')
    site.land("web/good.gz", gzip.compress(b'{"id":2}'))
    site.land("web/vanishes.json", '{"id":0}')
    listing = LandingFolder(spark, str(site.root), entries_per_task=1).listing()
    (site.root / "web/vanishes.json").unlink()

    result = outcomes(site.loader.load(listing))

    unreadable = [*corrupt, "web/vanishes.json"]
    loaded = {"web/good.json": 1, "web/good.gz": 1}
    assert result == dict.fromkeys(unreadable, "unreadable_file") | loaded
    assert site.values("web", "id") == [1, 2]
    assert_same_rows(site.journal.queue().select("file_name"), zip(unreadable))


def test_job_count_does_not_scale_with_unreadable_files(spark, site):
    def count_load_jobs(num_unreadable: int) -> int:
        site.land(f"web/{num_unreadable}/good", "{}")
        for i in range(num_unreadable):
            site.land(f"web/{num_unreadable}/{i}.gz", TRUNCATED_GZIP)
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        report = site.loader.run(site.landing, f"web/{num_unreadable}", force=True)
        assert (
            list(outcomes(report).values()).count("unreadable_file") == num_unreadable
        )
        return scheduler.numTotalJobs() - jobs_before

    assert count_load_jobs(60) <= count_load_jobs(2) + 2


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_reads_each_line_once_for_any_split_size(spark, tmp_path, size):
    content = (
        b"\xef\xbb\xbfone\r\n\r\ntwo\rthree\n\n" + b"long" * 9 + b"\n\xef\xbb\xbflast"
    )
    (path := tmp_path / "file").write_bytes(content)
    splits_df = spark.range(0, len(content), size, 1).selectExpr(
        "'f' file_name",
        "id part",
        f"'{path}' path",
        f"{len(content)} length",
        "id start",
    )
    lines_df = read_parts(
        splits_df.selectExpr("*", f"{size} AS size"), f"file:{tmp_path}"
    )
    actual = [body for _, _, body in sorted(collect_rows(lines_df))]
    assert actual == ["one", "", "two", "three", "", "long" * 9, "\ufefflast"]


def test_large_file_is_validated_across_splits_without_broadcast(site, monkeypatch):
    """Validation results from the last line must also apply to rows read by other tasks."""
    monkeypatch.setattr(table_load, "MAX_BROADCAST_BYTES", 0)
    filler = ('{"keen":{"id":"k"},"padding":"%s"}\n' % ("x" * 1000)) * 5000
    site.land(
        "web/large.json", filler + '{"keen":{"timestamp":"bad"},"tags":[1],"name":"n"}'
    )
    site.land("web/spoiled.json", filler + '{"Padding":"y"}')
    site.land("people/large.csv", "a,b\n" + ("c,d,%s\n" % ("x" * 1000)) * 5000)

    result = site.load()

    assert result == {
        "web/large.json": 5001,
        "web/spoiled.json": "name_collision",
        "people/large.csv": 5001,
    }
    df = site.tables["web"].read()
    assert "keen__id" not in df.columns and "_c2" not in site.tables["people"].columns()
    assert_same_rows(
        df.groupBy("tags", "name").count(), [("[]", "", 5000), ('["1"]', "n", 1)]
    )
    details_df = site.journal.details().select("file_name", "column_name", "line_no")
    assert_same_rows(details_df, [("web/spoiled.json", "padding", 5001)])


@pytest.mark.parametrize("warehouse", [CatalogWarehouse, JdbcWarehouse])
def test_special_keys_can_create_or_evolve_table(spark, tmp_path, warehouse):
    route = Route("web", "web/", transforms=["analytics"])
    site = Site(spark, tmp_path, route, warehouse=warehouse.scratch(spark))
    first = {" ": 1, "a\nb": 2, "_metadata": 3, "*": 4, "file_name": 5}
    second = {"x,y;{}=": 6, "\t": 7, "0": 8, "?": 9, ":name": 10}
    for i, record in enumerate([first, second]):
        site.land(f"web/{i}.json", json.dumps(record))
        site.loader.load(site.landing.listing()).checked()

    rows = site.tables["web"].read().drop(SOURCE_FILE).toArrow().to_pylist()
    populated = [{name: value for name, value in row.items() if value} for row in rows]
    assert populated in ([first, second], [second, first])


def test_loads_very_wide_record(site):
    record = {f"key{i}": i for i in range(600)} | {"": 600}
    site.land("web/wide.json", json.dumps(record))
    assert site.load() == {"web/wide.json": 1}
    assert site.tables["web"].read().drop(SOURCE_FILE).toArrow().to_pylist() == [record]


def test_narrow_types_reject_only_out_of_range_values(site):
    site.tables["web"].evolve({"s": "SMALLINT", "i": "INTEGER", "d": "DECIMAL(4,1)"})
    site.land("web/fits.json", '{"s":-32768,"i":2147483647,"d":-999.5}')
    out_of_range = {"s": 32768, "i": -2147483649, "d": 1000}
    for name, value in out_of_range.items():
        site.land(f"web/{name}.json", f'{{"{name}":{value}}}')
    site.land("web/forged.json", '{"_flatbed_file":"other"}')

    expected = {f"web/{name}.json": "type_conflict" for name in out_of_range}
    assert site.load() == expected | {
        "web/fits.json": 1,
        "web/forged.json": "name_collision",
    }


def test_restarted_watcher_loads_only_new_files_and_cleans_up_temp_data(
    spark, site, tmp_path, monkeypatch
):
    temp_dir = Path(storage.get_checkpoint_folder(spark).removeprefix("file:"))
    site.land("web/1.json", '{"id":1}')
    site.land("web/bad.json", "oops")
    paths_before = {*temp_dir.glob("listing-*"), *temp_dir.glob("staging-*")}
    load_arrivals(site.loader, site.landing, str(tmp_path / "checkpoint"))
    site.land("web/2.json", '{"id":2,"new":true}')
    site.land("web/empty.json", "")
    load, listed_files = site.loader.load, []

    def spy_load(source):
        listed_files.extend(name for name, _ in collect_rows(source.files()))
        return load(source)

    monkeypatch.setattr(site.loader, "load", spy_load)
    load_arrivals(site.loader, site.landing, str(tmp_path / "checkpoint"))

    assert sorted(listed_files) == ["web/2.json", "web/empty.json"]
    assert_same_rows(
        site.tables["web"].read().select("id", "new"), [(1, None), (2, True)]
    )
    assert_same_rows(
        site.journal.events().select("msg_type", "file_name"),
        [
            ("load", "web/1.json"),
            ("error", "web/bad.json"),
            ("load", "web/2.json"),
            ("missing_column", "web/2.json"),
            ("load", "web/empty.json"),
        ],
    )
    assert {*temp_dir.glob("listing-*"), *temp_dir.glob("staging-*")} <= paths_before


def test_invalid_routes_raise_on_construction(site):
    with pytest.raises(ValueError, match="unknown file format"):
        Route("t", "t/", "xml")
    with pytest.raises(ValueError, match="unknown transform"):
        Route("t", "t/", transforms=["nothing"])
    with pytest.raises(ValueError, match="same name"):
        Loader([Route("t", "a/")] * 3, None, site.journal)
