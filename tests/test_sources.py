import json
import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalmill.schemas import RECORD_FIELDS, STATUS_TABLE_SCHEMA
from signalmill.session import settings
from signalmill.sources import (
    catalog,
    csv_logs,
    hourly,
    parquet_tree,
    snapshots,
    storage,
)
from signalmill.sources.messages import decode_json, encode_json
from signalmill.sources.storage import Folder, OutputFolder
from signalmill.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.building import (
    HEADER,
    time_at,
    data_files,
    measurements,
    messages,
    write_log,
)
from tests.comparing import assert_rows, get_physical_plan

NAN = float("nan")


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_csv_scan_returns_one_row_per_data_line(spark, tmp_path):
    # The truncated and overlong lines are synthetic.
    lines = [
        HEADER,
        "",
        "   ",
        HEADER,
        ",,,",
        't,"a, ""b""",empty_values,"", x ,007',
        "1,2,3,4,5,6,7,8,9,a\rb,surplus",
    ]
    assert_rows(
        csv_logs.csv_scan(spark, write_log(tmp_path / "log.csv", lines, "\r\n")),
        [
            (None,) * 10,
            ("t", 'a, "b"', None, None, " x ", "007", None, None, None, None),
            (*"123456789", "a\rb"),
        ],
    )


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    # The unclosed quote is synthetic.
    log_df = csv_logs.csv_scan(
        spark, write_log(tmp_path / "log.csv", [HEADER, '1,"open,4G', "2,beta"])
    )
    assert_rows(log_df.select("hour"), [("1",), ("2",)])


def test_csv_scan_maps_columns_by_header_and_accepts_custom_null_tokens(
    spark, tmp_path
):
    header = ",".join(["lat", *reversed(HEADER.split(","))])
    path = write_log(
        tmp_path / "log.csv",
        [header, "41.4,ok,up,4,NA,08001,STILL,gps,4G,empty_values,10:00:01"],
    )
    log_df = csv_logs.csv_scan(spark, path, ["NA"])
    assert_rows(
        log_df.select("lat", "signal", "operator", "hour"),
        [("41.4", None, "empty_values", "10:00:01")],
    )


def test_header_is_detected_when_file_is_split_across_tasks(spark, tmp_path):
    path = write_log(
        tmp_path / "log.csv", [f'"lat",{HEADER}', *["41.4,t,alpha"] * 200], "\r\n"
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows(
            csv_logs.csv_scan(spark, path).groupBy("lat", "operator").count(),
            [("41.4", "alpha", 200)],
        )


def test_csv_scan_uses_per_file_header_or_falls_back_to_default(spark, tmp_path):
    # The truncated header is synthetic.
    files = {
        "usual": [HEADER, "t,a,4G,gps,STILL,1,7,900,up,ok"],
        "swapped": [
            HEADER.replace("signal,precission", "precission,signal"),
            "t,b,4G,gps,STILL,1,900,7,up,ok",
        ]
        * 2,
        "bare": ["t,c,4G,network,STILL,1,7,900,up,signal"],
        "cut": [HEADER[:55], "t,d,4G,gps,STILL,1,7,900,up,ok"],
        "narrow": ["\ufeffsignal,operator,hour", "7,e,t"],
    }
    for name, lines in files.items():
        write_log(tmp_path / name, lines)
    expected = [
        *((name, "7", "900") for name in "abbcd"),
        ("operator", "sig", None),
        ("e", "7", None),
    ]
    assert_rows(
        csv_logs.csv_scan(spark, str(tmp_path)).select(
            "operator", "signal", "precission"
        ),
        expected,
    )


def test_csv_scan_drops_any_number_of_extra_fields(spark, tmp_path):
    # The overlong lines are synthetic.
    commas = "," * 21_000
    log_df = csv_logs.csv_scan(
        spark, write_log(tmp_path / "log.csv", [f'1,"a,""b"{commas}', f'2,"{commas}"'])
    )
    assert_rows(
        log_df.select("hour", "operator", "description"),
        [("1", 'a,"b', None), ("2", commas, None)],
    )


def test_line_numbers_are_preserved_when_file_is_split_across_tasks(spark, tmp_path):
    for name in ("a.csv", "deeper/b.csv"):
        write_log(
            tmp_path / name,
            [str(number) if number % 10 else "" for number in range(1, 501)],
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = csv_logs.read_numbered_lines(spark, str(tmp_path))
    expected = [
        (number, str(number) if number % 10 else "") for number in range(1, 501)
    ]
    assert_rows(lines_df.drop("file_id"), expected * 2)


def test_decode_json_handles_edge_cases_and_flags_malformed_payloads(spark):
    # All payloads, including the malformed ones, are synthetic.
    valid_cases = {
        b'{"status":NaN,"signal":NaN}': ('"NaN"', NAN),
        b'{"status":"NaN","signal":"NaN"}': ("NaN", NAN),
        b'{"status":2,"signal":3}': ("2", 3.0),
        b'{"status":2.0,"signal":0.1}': ("2.0", 0.10000000149011612),
        b'{"signal":"1.5","status":"k"}': ("k", None),
        b'{"signal":"weak","status":"\\u00e9}"}': ("\xe9}", None),
        b'{"Status":"k","x":{"status":"inner","signal":1}}': (None, None),
        b' {\n"status": "k", "seal": 1}\r\n': ("k", None),
        b"{}": (None, None),
    }
    malformed = [
        b"",
        b" ",
        b"null",
        b"7",
        b'"k"',
        b"[]",
        b'[{"status":"k"}]',
        b'{"status":"k"',
        b"\xff{}",
    ]
    malformed += [
        b'{"status":"k"}' + suffix
        for suffix in (b"x", b"}", b"]", b",", b"{}", b',{"seal":"1"}]')
    ]
    malformed += [
        b'{"status":"k",}',
        b'{"status":"k\n}',
        b'{"signal":01}',
        b'{"signal":nan}',
        b"{'status':'k'}",
    ]
    decoded_df = decode_json(
        messages(spark, *({"payload": body} for body in [*valid_cases, *malformed]))
    )
    expected = [(body, *fields, False) for body, fields in valid_cases.items()]
    expected += [(body, None, None, True) for body in malformed]
    assert_rows(decoded_df.select("payload", "status", "signal", "malformed"), expected)


def test_decode_json_preserves_number_formatting_in_string_fields(spark):
    body = b'{"timestamp":1735689600.0,"postal_code" : 4471.50 ,"status":-1E3,"network":"\\"status\\":1.0,"}'
    decoded_df = decode_json(messages(spark, {"payload": body})).select(
        "timestamp", "postal_code", "status", "network"
    )
    assert_rows(decoded_df, [("1735689600.0", "4471.50", "-1E3", '"status":1.0,')])


def test_records_round_trip_through_topic(spark, tmp_path):
    edge_case = {
        "operator": ' "\xe9"\\\n',
        "signal": 0.1,
        "precision": None,
        "postal_code": "00001",
        "network": None,
    }
    input_df = measurements(spark, {}, {}, edge_case).select(*RECORD_FIELDS)
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.send(encode_json(input_df))
    assert_rows(
        decode_json(topic.read(spark)).select("message_key", *RECORD_FIELDS),
        input_df.select("operator", "*"),
    )
    assert all(
        tuple(json.loads(row.payload)) == RECORD_FIELDS
        for row in topic.read(spark).collect()
    )


def test_shard_assignment_is_stable_and_ids_are_unique_across_sends(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        topic.send(messages(spark, *({"message_key": key} for key in "abcdefgh")))
    stored_df = spark.read.parquet(topic.path)
    assert stored_df.select("message_key", "shard").distinct().count() == 8
    assert stored_df.select("message_id").distinct().count() == 16


def test_kafka_rows_map_to_messages(spark):
    assert open_topic("kafka://one:9092,two:9092/metrics") == KafkaTopic(
        "one:9092,two:9092", "metrics"
    )
    assert open_topic("/data/metrics") == FolderTopic("/data/metrics")
    arrival = datetime(2024, 3, 10, 2, 30)
    kafka_df = spark.createDataFrame(
        [
            (b"alpha", b"{}", 0, 7, arrival.replace(tzinfo=UTC)),
            (None, None, 1, 7, arrival.replace(tzinfo=UTC)),
        ],
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    messages_df = KafkaTopic.from_records(kafka_df)
    assert_rows(
        messages_df,
        [(7, "alpha", arrival, b"{}"), (2**44 + 7, "unkeyed", arrival, b"")],
    )
    assert KafkaTopic.to_records(messages_df).dtypes == [
        ("key", "string"),
        ("value", "binary"),
    ]


def test_hourly_partitions_are_zero_padded_snappy_compressed_and_pruned(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [(time_at(m), "08001", "up", m) for m in (-1, 0, 29, 30, 61, 90)],
        STATUS_TABLE_SCHEMA,
    )
    hourly.write_hourly(df, str(tmp_path))
    files = sorted(data_files(tmp_path))
    assert [file.rsplit("/", 1)[0] for file in files] == [
        f"year=2024/month=03/day=10/hour=0{h}" for h in (1, 2, 3)
    ]
    assert (
        pq.ParquetFile(tmp_path / files[0]).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )

    # Corrupt a file outside the time range; only a scan without partition pruning would read it.
    (tmp_path / files[0]).write_bytes(b"damaged")
    result_df = hourly.read_hourly(
        spark, str(tmp_path), STATUS_TABLE_SCHEMA, time_at(30), time_at(90)
    )
    assert_rows(
        result_df.select("status_count", "folder_hour"),
        [(30, time_at(0)), (61, time_at(60))],
    )


def test_append_once_resumes_interrupted_append_without_duplicates(
    spark, tmp_path, monkeypatch
):
    write = spark.range(0, 9, 1, 3).write.parquet
    original_move = Folder.move
    allowed_moves = iter(range(1))

    def move_once_then_fail(folder, name, new_name):
        if next(allowed_moves, None) is None:
            raise OSError("interrupted")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", move_once_then_fail)
        OutputFolder(spark, str(tmp_path)).append_once("token", write)
    assert len(data_files(tmp_path)) == 1
    for _ in range(2):
        OutputFolder(spark, str(tmp_path)).append_once("token", write)
    assert_rows(spark.read.parquet(str(tmp_path)), spark.range(9))


def test_release_deletes_only_writes_from_current_run(spark, tmp_path, monkeypatch):
    OutputFolder(spark, str(tmp_path)).write_once(
        "earlier", spark.range(1).write.parquet
    )
    monkeypatch.setattr(storage, "_own_attempts", {})
    folder = OutputFolder(spark, str(tmp_path))
    for name in ("earlier", "own"):
        OutputFolder(spark, str(tmp_path)).write_once(
            name, spark.range(1).write.parquet
        )
        folder.release(name)
    assert list(folder.finished_writes()) == ["earlier"]
    assert len(folder.subfolders("_writes")) == 1


def test_snapshot_write_is_idempotent_per_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "KEPT_VERSIONS", 2)
    table = snapshots.SnapshotTable(spark, str(tmp_path / "table"), "id BIGINT")
    assert table.read().isEmpty()
    for version, row_count in [(-1, 1), (9, 2), (14, 3), (14, 4)]:
        table.write(spark.range(row_count), version)
    assert (table.read().count(), table.read(before=14).count()) == (3, 2)
    assert table.versions() == [9, 14]


def test_change_table_compacts_periodically_and_expires_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "CHANGES_PER_FOLD", 2)
    table = snapshots.ChangeTable(
        spark, str(tmp_path), "id BIGINT", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for version in [0, 1, 1, 2, 3, 4, 5, 5, 6]:
        table.write(spark.range(10**version, 10**version + 1), version)
        assert table.read().first().id == int("1" * (version + 1))
    assert_rows(table.unmerged(), [(111_111,), (1_000_000,)])
    assert_rows(table.unmerged(before=5), [(1111,), (10_000,)])
    assert (
        table.versions() == [4, 5, 6]
        and len(list((tmp_path / "folds/_writes").iterdir())) == 2
    )


@pytest.fixture
def mixed_tree(tmp_path):
    root = tmp_path / "odd [name] \xe9 100%"
    write_parquet(root / "one.parquet", a=[1, 1])
    write_parquet(root / "year=2024/deeper/two.parquet", b=["x"], a=[0.5])
    write_parquet(root / "none.parquet", a=pa.array([], pa.int64()))
    (root / "notes.txt").write_text("not data")
    return root


def test_files_with_different_schemas_load_as_one_table(spark, mixed_tree):
    result = parquet_tree.load_parquet_tree(spark, str(mixed_tree))
    assert result.rows.dtypes == [("a", "double"), ("b", "string")]
    assert_rows(result.rows, [(1.0, None), (1.0, None), (0.5, "x")])
    assert result.skipped.isEmpty()


def test_recursive_scan_excludes_only_staging_directories(spark, tmp_path):
    for i, directory in enumerate(
        ["new", "_old", "deep/_older/_oldest", "_writes/staged", "new/_rewrites/run"]
    ):
        write_parquet(tmp_path / directory / "a.parquet", n=[i])
    assert_rows(
        parquet_tree.load_parquet_tree(spark, str(tmp_path)).rows, zip(range(3))
    )
    assert_rows(
        parquet_tree.parquet_scan_recursive(spark, str(tmp_path)), zip(range(3))
    )


def test_corrupt_files_fail_load_unless_skipped(spark, mixed_tree):
    # Simulate corruption: an empty file, a text file, and a file with a valid footer but corrupt pages.
    (mixed_tree / "empty.parquet").touch()
    (mixed_tree / "text.parquet").write_text("not Parquet at all")
    valid_bytes = (mixed_tree / "one.parquet").read_bytes()
    (mixed_tree / "garbled.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 30 + valid_bytes[34:]
    )
    with pytest.raises(parquet_tree.UnreadableFileError):
        parquet_tree.load_parquet_tree(spark, str(mixed_tree))
    result = parquet_tree.load_parquet_tree(
        spark, str(mixed_tree), skip_unreadable=True
    )
    assert result.rows.count() == 3
    skipped_df = result.skipped.select(F.substring_index("path", "/", -1))
    assert_rows(
        skipped_df, [("empty.parquet",), ("garbled.parquet",), ("text.parquet",)]
    )


def test_corrupt_files_are_detected_on_hadoop_only_filesystem(
    spark, tmp_path, mixed_tree
):
    # Simulate corruption: an empty file and a text file.
    (mixed_tree / "empty.parquet").touch()
    (mixed_tree / "text.parquet").write_text("not Parquet at all")
    with settings(
        spark, {"fs.viewfs.mounttable.mounted.link./lake": tmp_path.as_uri()}
    ):
        result = parquet_tree.load_parquet_tree(
            spark, f"viewfs://mounted/lake/{mixed_tree.name}", skip_unreadable=True
        )
        assert_rows(
            result.rows.select("a", "b"), [(1.0, None), (1.0, None), (0.5, "x")]
        )
        assert_rows(
            result.skipped.select(F.substring_index("path", "/", -1)),
            [("empty.parquet",), ("text.parquet",)],
        )


@pytest.mark.parametrize(
    "load", [parquet_tree.load_parquet_tree, parquet_tree.parquet_scan_recursive]
)
def test_empty_or_missing_table_raises_no_data_error(spark, tmp_path, load):
    for root in (tmp_path, tmp_path / "absent"):
        with pytest.raises(parquet_tree.NoDataError):
            load(spark, str(root))


def test_recrawl_discovers_new_partitions_and_columns(spark, tmp_path):
    day_dir = tmp_path / "kpi-operator/year=2024/month=03/day=10"
    write_parquet(day_dir / "hour=02/a.parquet", operator=["alpha"])
    write_parquet(tmp_path / "flat/deeper/a.parquet", n=[1])
    (day_dir / "hour=02/_done").write_text("not data")
    (tmp_path / "bare").mkdir()
    assert catalog.crawl_lake(spark, str(tmp_path), "crawled") == [
        "crawled.flat",
        "crawled.kpi_operator",
    ]
    write_parquet(day_dir / "hour=03/b.parquet", operator=["beta"], n=[4])
    assert_rows(
        spark.sql("SELECT * FROM crawled.kpi_operator"), [("alpha", 2024, 3, 10, 2)]
    )

    files = data_files(tmp_path)
    catalog.crawl_lake(spark, str(tmp_path), "crawled")
    assert_rows(
        spark.sql("SELECT operator, n, hour FROM crawled.kpi_operator"),
        [("alpha", None, 2), ("beta", 4, 3)],
    )
    assert_rows(spark.table("crawled.flat"), [(1,)])
    assert "PartitionFilters: [isnotnull(hour" in get_physical_plan(
        spark.table("crawled.kpi_operator").filter("hour = 3")
    )
    assert data_files(tmp_path) == files


def test_recrawl_reads_only_new_files(spark, tmp_path):
    day_dir = tmp_path / "table/year=2024/month=03/day=10"
    write_parquet(day_dir / "hour=02/a.parquet", first=[1])
    catalog.crawl_lake(spark, str(tmp_path), "incremental")
    # Corrupt the previously crawled file; only a crawl that reopens it would be affected.
    (day_dir / "hour=02/a.parquet").write_text("damaged")
    write_parquet(day_dir / "hour=02/b.parquet", in_old_folder=[1])
    write_parquet(day_dir / "hour=03/c.parquet", with_old_stamp=[1])
    for file in ("hour=02/a.parquet", "hour=03/c.parquet"):
        os.utime(day_dir / file, (1e9, 1e9))
    catalog.crawl_lake(spark, str(tmp_path), "incremental")
    assert spark.table("incremental.table").columns[:3] == [
        "first",
        "in_old_folder",
        "with_old_stamp",
    ]


def test_crawl_accepts_relative_lake_path(spark, tmp_path):
    write_parquet(
        tmp_path / "a lak\xe9/table/year=2024/month=03/day=10/hour=02/a.parquet", n=[1]
    )
    for root in (os.path.relpath(tmp_path / "a lak\xe9"), str(tmp_path / "a lak\xe9")):
        catalog.crawl_lake(spark, root, "relative")
        assert spark.table("relative.table").count() == 1


@pytest.mark.parametrize("crawled_clean", [False, True])
def test_sql_ignores_non_parquet_file_in_hourly_partition(
    spark, tmp_path, crawled_clean
):
    day_dir = tmp_path / "table/year=2024/month=03/day=10"
    database = f"littered_{int(crawled_clean)}"

    def crawl_and_read():
        return spark.table(*catalog.crawl_lake(spark, str(tmp_path), database))

    for hour in ("02", "03"):
        write_parquet(day_dir / f"hour={hour}/a.parquet", n=[1])
    if crawled_clean:
        crawl_and_read()
    (day_dir / "hour=02/upload.tmp").write_text("not data")
    (tmp_path / "table/notes.txt").write_text("not data")
    table_df = crawl_and_read()
    assert_rows(table_df, [(1, 2024, 3, 10, 2), (1, 2024, 3, 10, 3)])
    assert "PartitionFilters: [isnotnull(hour" in get_physical_plan(
        table_df.filter("hour = 3")
    )
    assert (
        hourly.read_hourly(spark, str(tmp_path / "table"), STATUS_TABLE_SCHEMA).count()
        == 2
    )

    write_parquet(day_dir / "hour=04/a.parquet", n=[2], late=["x"])
    os.utime(day_dir / "hour=04/a.parquet", (1e9, 1e9))
    expected = [(1, None, 2), (1, None, 3), (2, "x", 4)]
    assert_rows(crawl_and_read().select("n", "late", "hour"), expected)
    (day_dir / "hour=02/upload.tmp").unlink()
    assert_rows(crawl_and_read().select("n", "late", "hour"), expected)
    assert spark.sql(f"SHOW PARTITIONS {database}.table").count() == 3


def test_crawl_warns_when_file_in_non_leaf_partition_prevents_file_filter(
    spark, tmp_path, caplog
):
    day_dir = tmp_path / "table/year=2024/month=03/day=10"
    for hour in ("02", "03"):
        write_parquet(day_dir / f"hour={hour}/a.parquet", n=[1])
    for name in ("hour=02/upload.tmp", "notes.txt"):
        (day_dir / name).write_text("not data")
        catalog.crawl_lake(spark, str(tmp_path), "irregular")
    assert "upload.tmp for as long as" in caplog.text
    assert spark.table("irregular.table").filter("hour = 3").count() == 1


def test_crawl_rejects_table_name_registered_at_another_location(spark, tmp_path):
    for lake in ("first", "second"):
        write_parquet(tmp_path / lake / "table/a.parquet", lake=[lake])
    catalog.crawl_lake(spark, str(tmp_path / "first"), "taken")
    with pytest.raises(ValueError, match="exists"):
        catalog.crawl_lake(spark, str(tmp_path / "second"), "taken")
    assert_rows(spark.table("taken.table"), [("first",)])
