"""Tests for input readers, table storage, exports, scratch directories and read-only SQL."""

import logging
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom import schemas
from fraudloom.plans import upkeep
from fraudloom.plans.intake import RawTransactionTable
from fraudloom.scratch import Scratch
from fraudloom.sources import catalog, exports
from fraudloom.sources.inputs import (
    ASSUME_ON_TIME_SETTING,
    MissingColumnsError,
    input_path,
    read_with_schema,
    read_input,
    get_input_source,
)
from fraudloom.sources.keyed import KeyedTable
from fraudloom.sources.tables import (
    BatchTable,
    TableNotFoundError,
    read_table,
    replace_table,
)
from fraudloom.streaming.transactions import ValidationStream
from tests.builders import (
    HOUR,
    MICROSECOND,
    START,
    arrow_table,
    append_input_file,
    payment,
)
from tests.compare import assert_same_rows, collect_by_key, records
from tests.faults import stopped_while_writing
from tests.sessions import session_with


def round_trip_table(spark, tmp_path: Path, table: pa.Table):
    pq.write_table(table, tmp_path / "input.parquet")
    return read_with_schema(
        spark, str(tmp_path / "input.parquet"), schemas.RAW_TRANSACTIONS
    )


def pairs(spark, *rows):
    row_type = pa.struct({"key": pa.string(), "value": pa.int32()})
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, row_type)))


@pytest.mark.parametrize(
    "time_type",
    [pa.timestamp("ns"), pa.timestamp("us", "UTC"), pa.timestamp("ns", "UTC")],
)
def test_timestamp_conversion_preserves_wall_clock_time(spark, tmp_path, time_type):
    timestamps = [START + MICROSECOND, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    table = arrow_table(
        "raw_transactions", [payment("a", txn_timestamp=ts) for ts in timestamps]
    )
    table = table.set_column(2, "txn_timestamp", table["txn_timestamp"].cast(time_type))
    assert records(round_trip_table(spark, tmp_path, table), "txn_timestamp") == [
        (ts,) for ts in timestamps
    ]


def test_numeric_types_are_cast_and_missing_ingested_at_requires_opt_in(
    spark, tmp_path
):
    table = arrow_table("raw_transactions", [payment("a")]).drop_columns("ingested_at")
    table = table.rename_columns({"txn_timestamp": "timestamp"}).set_column(
        3, "amount", pa.array([10], pa.int32())
    )
    with pytest.raises(MissingColumnsError, match="ingested_at"):
        round_trip_table(spark, tmp_path, table)
    lenient_session = session_with(spark, {ASSUME_ON_TIME_SETTING: "true"})
    assert_same_rows(
        round_trip_table(lenient_session, tmp_path, table),
        arrow_table("raw_transactions", [payment("a")]),
    )


def read_as_batch(spark, data_dir: Path):
    return read_input(spark, str(data_dir), "raw_transactions")


def read_as_stream(spark, data_dir: Path):
    job = ValidationStream(spark, str(data_dir / "out"))
    job.run(get_input_source(spark, str(data_dir), "raw_transactions"))
    return job.transactions.read()


def read_where_only_spark_can(spark, data_dir: Path):
    mount = f"mount{abs(hash(data_dir))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", data_dir.as_uri()
    )
    return read_input(spark, f"viewfs://{mount}/data", "raw_transactions")


def write_files(data_dir: Path, *tables: pa.Table) -> None:
    (data_dir / "raw_transactions.parquet").mkdir()
    for index, table in enumerate(tables):
        pq.write_table(
            table,
            data_dir / "raw_transactions.parquet" / f"load [{index}] 100%.parquet",
        )


@pytest.mark.parametrize("units", [("ns", "us", "ms"), ("us", "ns")])
@pytest.mark.parametrize(
    "read", [read_as_batch, read_as_stream, read_where_only_spark_can]
)
def test_timestamp_unit_is_resolved_per_file(spark, tmp_path, read, units):
    tables = [arrow_table("raw_transactions", [payment(unit)]) for unit in units]
    timestamp_cols = [
        table["ingested_at"].cast(pa.timestamp(unit))
        for table, unit in zip(tables, units)
    ]
    write_files(
        tmp_path,
        *(
            table.set_column(12, "ingested_at", col)
            for table, col in zip(tables, timestamp_cols)
        ),
    )
    assert collect_by_key(read(spark, tmp_path), "ingested_at") == dict.fromkeys(
        units, START
    )


@pytest.mark.parametrize("read", [read_as_batch, read_as_stream])
def test_read_fails_if_any_file_is_missing_a_column(spark, tmp_path, read):
    complete_table = arrow_table("raw_transactions", [payment("a")])
    write_files(
        tmp_path, complete_table, complete_table.drop_columns("amount"), complete_table
    )
    with pytest.raises(Exception, match="lacks the declared columns amount"):
        read(spark, tmp_path)


def test_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="amount, city"):
        round_trip_table(
            spark,
            tmp_path,
            arrow_table("raw_transactions", []).drop_columns(["amount", "city"]),
        )


def test_ingested_rows_are_accepted_or_quarantined_with_reason(any_spark, tmp_path):
    rows = [
        payment("a", user_id=None, ingested_at=START - HOUR),
        payment("a", amount=1.0),
        payment("a", amount=2.0, ingested_at=START + HOUR),
        payment("b", txn_timestamp=None),
        payment("", user_id="", amount=None),
        *[payment("flood")] * 200,
    ]
    append_input_file(tmp_path, "raw_transactions", rows)
    raw_table = RawTransactionTable(any_spark, str(tmp_path / "deliveries"))
    valid_df = raw_table.take_in(
        get_input_source(any_spark, str(tmp_path), "raw_transactions")
    )
    assert collect_by_key(valid_df, "amount") == {"a": 1.0, "": None, "flood": 10.0}
    reason_counts = dict(raw_table.quarantined().groupBy("reason").count().collect())
    assert reason_counts == {"missing user": 1, "missing time": 1, "repeat": 200}


def test_bronze_is_sorted_within_and_across_files(spark, awkward_dir, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sources = input_path(awkward_dir, "raw_transactions"), input_path(
        awkward_dir, "user_profiles"
    )
    for _ in range(2):
        exports.write_bronze(session, *sources, str(tmp_path))
    files = sorted((tmp_path / "raw_transactions.parquet").glob("part-*"))
    sort_keys = pa.concat_tables(
        pq.read_table(file, columns=["user_id", "txn_timestamp"]) for file in files
    )
    assert len(files) > 1
    assert sort_keys.equals(
        sort_keys.sort_by([("user_id", "ascending"), ("txn_timestamp", "ascending")])
    )
    for table in ("raw_transactions", "user_profiles"):
        assert_same_rows(
            read_input(spark, str(tmp_path), table),
            read_input(spark, awkward_dir, table),
        )


def test_csv_round_trip_preserves_edge_case_ids(spark, tmp_path):
    ids = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        'say ""hi""',
        "a\nb",
        "a\r\nb",
        "\r",
        "back\\",
        '\\"',
        "#1",
        "null",
        "ü😀",
    ]
    ids.append("transaction_id")
    cases_df = spark.createDataFrame(
        [(txn_id, "NEW") for txn_id in ids], exports.DISPOSITIONS_SCHEMA
    )
    exports.export_dispositions(
        cases_df.withColumn("disposition", F.lit("ESCALATED")), str(tmp_path / "out")
    )
    assert_same_rows(
        exports.export_dispositions(cases_df, str(tmp_path / "out")), cases_df
    )
    assert {
        file.read_text().splitlines()[0] for file in tmp_path.glob("out/*.csv")
    } == {"transaction_id,disposition"}


def test_failed_export_warns_or_raises_based_on_stop_on_error(spark, tmp_path, caplog):
    def load_table(name):
        return (
            spark.range(3)
            if name == "good"
            else read_table(spark, str(tmp_path / name))
        )

    with caplog.at_level(logging.WARNING):
        exported = exports.export_tables(
            load_table, ["absent", "good"], str(tmp_path), "gold_", stop_on_error=False
        )
    assert {name: df.count() for name, df in exported.items()} == {"gold_good": 3}
    assert "could not export absent" in caplog.text
    with pytest.raises(TableNotFoundError):
        exports.export_tables(
            load_table, ["absent", "good"], str(tmp_path), "gold_", stop_on_error=True
        )


def test_only_previous_output_can_be_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), str(path))
    sources = append_input_file(
        tmp_path, "raw_transactions", [payment("a")]
    ), append_input_file(tmp_path, "user_profiles", [])
    with pytest.raises(FileExistsError):
        exports.write_bronze(spark, *sources, tmp_path.as_uri())
    assert (tmp_path / "notes.txt").exists()
    assert read_input(spark, str(tmp_path), "raw_transactions").count() == 1


def test_uncommitted_batch_is_ignored_and_then_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(pairs(spark, ("a", 1)), 1)
    Path(table.folder(2)).mkdir()
    pq.write_table(
        pairs(spark, ("b", 0)).toArrow(), Path(table.folder(2), "part-0.parquet")
    )
    assert records(table.read()) == [("a", 1, 1)]
    table.append(pairs(spark, ("b", 2)), 2)
    assert sorted(records(BatchTable(spark, str(tmp_path)).read())) == [
        ("a", 1, 1),
        ("b", 2, 2),
    ]
    for rows in ([("c", 3)], []):
        table.replace(pairs(spark, *rows), 1)
        assert records(BatchTable(spark, str(tmp_path)).read(), "key", "value") == rows


def test_upserts_and_deletes_are_readable_as_plain_parquet_before_and_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 5), (None, 1)))
    table.upsert(pairs(spark, (None, 2), ("d", 2)))
    table.upsert(
        pairs(spark, ("a", 3)), withdrawn=pairs(spark, ("a", 0), ("b", 0), ("z", 0))
    )
    assert collect_by_key(table.read(before=1), "value", "key") == {
        "a": 1,
        "b": 1,
        "c": 5,
        None: 1,
    }
    is_current = "row_number() OVER (PARTITION BY key ORDER BY batch DESC, withdrawn) = 1 AND NOT withdrawn"
    for version in (0, 1):
        duckdb_result = duckdb.sql(
            f"SELECT key, value FROM '{tmp_path}/version={version}/*/*.parquet' QUALIFY {is_current}"
        )
        assert (
            collect_by_key(table.read(), "value", "key")
            == dict(duckdb_result.fetchall())
            == {"a": 3, "c": 5, "d": 2, None: 2}
        )
        table.rewrite()
    assert collect_by_key(table.read(before=2), "value", "key") == {
        "a": 1,
        "b": 1,
        "c": 5,
        "d": 2,
        None: 2,
    }
    table.upsert(pairs(spark, ("b", 4)), withdrawn=pairs(spark, ("d", 0)))
    assert collect_by_key(
        KeyedTable.at(spark, str(tmp_path)).read(), "value", "key"
    ) == {"a": 3, "b": 4, "c": 5, None: 2}
    assert [folder.name for folder in tmp_path.glob("version=*")] == ["version=1"]


def test_latest_by_takes_precedence_over_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", latest_by=["value"])
    batches = [
        [("a", 5), ("a", 6), ("b", None)],
        [("a", 4), ("b", 1), ("c", None)],
        [("a", 6), ("c", None)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(pairs(spark, *rows).withColumn("arrival", F.lit(batch_id)))
    for _ in range(2):
        assert sorted(records(table.read())) == [
            ("a", 6, 0),
            ("b", 1, 1),
            ("c", None, 1),
        ]
        KeyedTable.at(spark, str(tmp_path)).rewrite()
    with pytest.raises(ValueError, match="withdrawn"):
        table.upsert(table.read(), withdrawn=table.read())


@pytest.mark.parametrize("stop", ["version=1/batch=1", "version=1"])
def test_interrupted_compaction_is_not_visible_to_readers(
    spark, tmp_path, stoppable, stop
):
    table = KeyedTable(spark, str(tmp_path), "key")
    for row in (("a", 1), ("b", 1), ("a", 2)):
        table.upsert(pairs(spark, row))
    with stopped_while_writing(tmp_path, stop):
        table.rewrite()
    table.upsert(pairs(spark, ("c", 3)))
    for _ in range(2):
        assert collect_by_key(table.read(), "value", "key") == {"a": 2, "b": 1, "c": 3}
        assert table.superseded() == [str(tmp_path / "version=1")]
        table.rewrite()


def test_merge_can_change_row_date_and_reads_use_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys
):
    def make_dated_df(*rows):
        return pairs(spark, *rows).withColumns(
            {"day": F.date_from_unix_date("value"), "notes": F.lit("wide")}
        )

    table = KeyedTable(spark, str(tmp_path), "key", dated_by="day")
    with Scratch(spark) as scratch:
        table.merge(make_dated_df(("a", 5), ("b", 5)), ["value"], scratch)
        _, replaced_df = table.merge(
            make_dated_df(("a", 1), ("b", 9)), ["value"], scratch
        )
        assert records(replaced_df, "key", "value") == [("a", 5)]
    recent_df = table.read().filter("day > DATE '1970-01-03'")
    matched_df = table.look_up(pairs(spark, ("a", 0)), ["value"])
    assert (
        records(recent_df, "key", "value"),
        records(matched_df, "key", "value"),
    ) == ([("b", 5)], [("a", 1)])
    recent_df.explain("formatted")
    assert "GreaterThan(day,1970-01-03)" in capsys.readouterr().out
    matched_df.explain("formatted")
    assert "notes" not in capsys.readouterr().out


def test_maintenance_compacts_files_and_deletes_only_current_run_output(
    spark, tmp_path
):
    source = get_input_source(spark, str(tmp_path), "raw_transactions")
    output_dir = str(tmp_path / "out")

    def ingest(job: ValidationStream, *ids_per_file: str) -> ValidationStream:
        for txn_ids in ids_per_file:
            append_input_file(tmp_path, "raw_transactions", map(payment, txn_ids))
            job.run(source)
        return job

    ingest(ValidationStream(spark, output_dir), "ab", "bc", "cd")
    resumed_job = ValidationStream(spark, output_dir)
    report_cols = "row_count", "files_after", "folders_expired", "folders_to_expire"
    report_df = upkeep.maintain(spark, output_dir, [resumed_job.transactions])
    assert records(report_df.filter("files_before > 2"), *report_cols) == [(4, 2, 0, 1)]
    assert records(
        upkeep.maintain(spark, output_dir, [ingest(resumed_job, "ae").transactions]),
        *report_cols,
    ) == [(5, 2, 1, 1)]
    assert records(upkeep.maintain(spark, output_dir)) == [
        ("transactions", 5, 2, 2, 0, 1)
    ]
    assert [
        Path(folder).exists()
        for (folder,) in records(upkeep.superseded_folders(spark, output_dir))
    ] == [True]
    assert sorted(
        collect_by_key(
            ingest(ValidationStream(spark, output_dir), "ef").transactions.read(),
            "amount",
        )
    ) == list("abcdef")


def test_merge_writes_only_top_ranked_rows_and_returns_replaced_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    with Scratch(spark) as scratch:
        table.merge(
            pairs(spark, ("a", 5), ("a", 6), ("b", 5), ("c", 5)), ["value"], scratch
        )
        upserted_df, replaced_df = table.merge(
            pairs(spark, ("a", 4), ("b", 5), ("c", 6), ("d", 9)), ["value"], scratch
        )
        assert (sorted(records(upserted_df)), records(replaced_df)) == (
            [("a", 4), ("d", 9)],
            [("a", 5)],
        )
    assert collect_by_key(table.read(), "value", "key") == {
        "a": 4,
        "b": 5,
        "c": 5,
        "d": 9,
    }


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleanup_preserves_siblings(
    spark,
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists()
    assert Path(other_scratch.path).exists()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT id FROM numbers ORDER BY id DESC;",
        "-- largest first\nWITH n AS (SELECT * FROM numbers) SELECT id FROM n ORDER BY id DESC -- that is all",
        "SELECT id FROM numbers WHERE 'DROP TABLE x; --' <> '' ORDER BY 1 DESC",
    ],
)
def test_read_only_sql_preserves_sort_order(spark, statement):
    catalog.publish(spark.range(3), "numbers")
    assert records(catalog.run_read_only(spark, statement)) == [(2,), (1,), (0,)]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW numbers",
        "INSERT INTO numbers VALUES (1)",
        "WITH n AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM n",
        "FROM numbers INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT id",
        "SELECT 1); DROP VIEW numbers; (SELECT 1",
        "CREATE TABLE copy AS SELECT * FROM numbers",
        "SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'DROP VIEW numbers'",
        "BEGIN DROP VIEW numbers; END",
    ],
)
def test_read_only_sql_rejects_non_query_statements(spark, tmp_path, statement):
    catalog.publish(spark.range(3), "numbers")
    with pytest.raises(catalog.NotAQueryError):
        catalog.run_read_only(spark, statement.format(folder=tmp_path / "written"))
    assert spark.catalog.tableExists("numbers")
    assert not (tmp_path / "written").exists()
