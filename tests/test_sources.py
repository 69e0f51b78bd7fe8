"""Data round-trips through files unchanged, and writes never overwrite unrelated files."""

import csv
import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    Stop,
    assert_tables_equal,
    delivery,
    create_df,
    get_physical_plan,
    stopping_at,
    tuples,
)
from tillbook import schemas
from tillbook.model.enrich import dedup_transactions
from tillbook.session import settings
from tillbook.sources import csv_lines, files, scratch
from tillbook.sources.clustered import write_clustered
from tillbook.sources.csv import export_csv, read_csv, write_csv
from tillbook.sources.extracts import EXTRACT_NAMES, read_raw_csv
from tillbook.sources.merge_table import MergeTable, with_action
from tillbook.sources.parquet import read_input, write_table


def write_transactions_csv(
    path: Path, rows: list[dict], encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, schemas.TRANSACTIONS.names, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_export_csv_conforms_to_rfc_4180(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, None]
    exported_df = export_csv(
        create_df(spark, "n int, text string", list(enumerate(texts))).coalesce(1),
        f"{tmp_path}/out",
    )
    assert tuples(exported_df) == [(n, text or None) for n, text in enumerate(texts)]
    (path,) = (tmp_path / "out").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file, strict=True)) == [
            ["n", "text"],
            *([str(n), t or ""] for n, t in enumerate(texts)),
        ]


@pytest.mark.parametrize("split_bytes", ["20000", "1g"])
@pytest.mark.parametrize("name", EXTRACT_NAMES)
def test_extract_round_trips_through_csv(
    spark, odd_folder, tmp_path, name, split_bytes
):
    source_df = read_input(spark, odd_folder, f"raw_{name}")
    write_csv(source_df, f"{tmp_path}/{name}.csv", keep_empty_text=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_tables_equal(
            read_raw_csv(spark, str(tmp_path), name).toArrow(), source_df.toArrow()
        )


@pytest.mark.parametrize("payment_method", ["Cash", "two\nlines"])
def test_dedup_keeps_first_occurrence_when_csv_has_no_ingest_seq(
    spark, tmp_path, payment_method
):
    rows = [
        delivery(
            n, transaction_id=f"t{n % 150}", quantity=n, payment_method=payment_method
        )
        for n in range(400)
    ]
    write_transactions_csv(
        tmp_path / "transactions.csv" / "a 100%.csv", rows[:100], encoding="utf-8-sig"
    )
    write_transactions_csv(tmp_path / "transactions.csv" / "b.csv", rows[100:])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        sales_df = dedup_transactions(
            read_raw_csv(spark, str(tmp_path), "transactions")
        )
        assert get_physical_plan(sales_df).count("Exchange hashpartitioning") == 1
        assert sorted(tuples(sales_df.select("quantity", "payment_method"))) == [
            (n, payment_method) for n in range(150)
        ]


def test_large_csv_with_single_line_records_is_split_into_partitions(spark, tmp_path):
    lines = [
        ",".join(schemas.STORES.names),
        *(f's{n},"Mall, ""big""",,,,1,,' for n in range(2000)),
    ]
    (tmp_path / "stores.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        stores_df = read_raw_csv(spark, str(tmp_path), "stores")
        assert stores_df.rdd.getNumPartitions() > 5
        assert tuples(stores_df.groupBy("store_name").count()) == [
            ('Mall, "big"', 2000)
        ]


@pytest.mark.parametrize("payment_method", ['a\n\n"b"\r\nc', "lone\rreturn"])
def test_large_csv_preserves_multiline_records_across_split_boundaries(
    cluster, tmp_path, payment_method
):
    rows = [
        delivery(n, quantity=n, payment_method=payment_method * (n % 4) or None)
        for n in range(400)
    ]
    write_transactions_csv(tmp_path / "transactions.csv", rows, encoding="utf-8-sig")
    with settings(cluster, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result_df = read_raw_csv(cluster, str(tmp_path), "transactions")
    assert result_df.rdd.getNumPartitions() > 5
    sorted_df = result_df.orderBy("ingest_seq").select("quantity", "payment_method")
    assert tuples(sorted_df) == [
        (row["quantity"], row["payment_method"]) for row in rows
    ]


@pytest.mark.parametrize("records", [1, 500])
def test_read_csv_parses_split_and_unsplit_files_identically(spark, tmp_path, records):
    (tmp_path / "in.csv").write_bytes(
        b'N,"Text"\r\n' + b'1,"a\r\nb"\r\n\r\n2,"TV 32"" wide"\r\n' * records
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        result_df = read_csv(
            spark, f"{tmp_path}/in.csv", StructType.fromDDL("n int, text string")
        )
        assert (
            sorted(tuples(result_df))
            == [(1, "a\r\nb")] * records + [(2, 'TV 32" wide')] * records
        )


def test_export_without_embedded_newlines_is_read_back_in_multiple_partitions(
    spark, tmp_path
):
    df = (
        spark.range(3000)
        .selectExpr("id", r"'lone\rreturn, \"quoted\"' as text")
        .coalesce(1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        exported_df = export_csv(df, f"{tmp_path}/out")
        assert exported_df.rdd.getNumPartitions() > 5 and sorted(
            tuples(exported_df)
        ) == tuples(df)


def test_read_csv_skips_only_header_rows_in_mixed_size_files(spark, tmp_path):
    (tmp_path / "huge.csv").write_text("text\n" + '"x\ny"\n' * 100)
    for number in range(5):
        (tmp_path / f"small{number}.csv").write_text("text\ntext\n")
    result_df = read_csv(spark, str(tmp_path), StructType.fromDDL("text string"))
    assert dict(tuples(result_df.groupBy("text").count())) == {"x\ny": 100, "text": 5}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        # Synthetic test files, intentionally malformed.
        ('b,a\n1,"x\ny"\n', "wrong header"),
        ('a,b\n1,5" nail\n2,plain\n3,7" nail\n', "broken quoting"),
        ('a,b\n1,TV 32" wide\n', "unclosed quote in line 2"),
        ('a,b\none,"x\ny"\n', "MALFORMED_RECORD"),
    ],
)
def test_malformed_csv_raises_instead_of_dropping_records(
    spark, tmp_path, text, complaint
):
    (tmp_path / "bad.csv").write_text(text)
    schema = StructType.fromDDL("a int, b string")
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, f"{tmp_path}/bad.csv", schema).collect()


def test_unclosed_quote_raises_when_record_exceeds_max_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "MAX_LINES_PER_RECORD", 10)
    # Synthetic test file, intentionally malformed.
    (tmp_path / "bad.csv").write_text('text\nfine\n"open\n' + "more\n" * 20)
    with pytest.raises(ValueError, match="unclosed quote in line 3"):
        read_csv(spark, f"{tmp_path}/bad.csv", StructType.fromDDL("text string"))


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1\n", "a,b\n1,2,3\n"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="wrong header|MALFORMED_RECORD"):
        read_csv(
            spark, f"{tmp_path}/bad.csv", StructType.fromDDL("a int, b int")
        ).collect()


def test_write_clustered_produces_non_overlapping_ranges_and_splits_hot_key(
    cluster, tmp_path
):
    df = cluster.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 97) as shop",
        "nullif(int(id % 100 = 1), 1) as year",
    )
    stored_df = write_clustered(
        df, f"{tmp_path}/sales", sort_by=["shop"], partition_by=["year"]
    )
    assert sorted(tuples(stored_df)) == tuples(df)
    paths = tmp_path.glob("*/year=0/*.parquet")
    file_stats = [
        pq.read_metadata(path).row_group(0).column(1).statistics for path in paths
    ]
    ranges = sorted((stats.min, stats.max) for stats in file_stats)
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )
    assert ranges[:2] == [(0, 0), (0, 0)]
    plan = get_physical_plan(stored_df.filter("year = 0 and shop = 5"), "formatted")
    assert "PartitionFilters: [isnotnull(year" in plan and "EqualTo(shop,5)" in plan


def test_table_overwrite_drops_stale_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(
            create_df(spark, "year int, n int", [(1, 1), (2, 2)]),
            f"{tmp_path}/t",
            ["year"],
        )
        assert tuples(
            write_table(
                create_df(spark, "year int, n int", [(2, 3)]), f"{tmp_path}/t", ["year"]
            )
        ) == [(2, 3)]


def test_write_table_overwrites_only_previous_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "foreign", ["notes.txt", "year=1/notes.txt", "a=b/notes.txt", "part-one.txt"]
)
def test_unrelated_file_in_output_folder_blocks_overwrite(spark, tmp_path, foreign):
    df = create_df(spark, "year int, n int", [(1, 1)])
    folder = tmp_path / "table"
    write_table(df, str(folder), ["year"])
    (folder / foreign).parent.mkdir(exist_ok=True)
    (folder / foreign).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(df, str(folder), ["year"])
    assert (folder / foreign).read_text() == "keep me"


def test_write_clustered_evaluates_input_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    write_clustered(
        spark.range(100).mapInArrow(count_rows, "id long"),
        f"{tmp_path}/t",
        sort_by=["id"],
    )
    assert row_counter.value == 100


def test_qualify_path_adds_filesystem_scheme(spark):
    assert files.qualify_path(spark, "/a b/ü%") == "file:///a%20b/%C3%BC%25"
    assert files.qualify_path(spark, "relative").startswith("file:/")


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch.scratch_folder(spark, "test")
    second = scratch.scratch_folder(spark, "test")
    assert first != second and first.startswith(scratch.shared_folder(spark))


def test_working_folder_is_cleaned_up_on_error_without_affecting_other_folders(spark):
    other_folder = scratch.scratch_folder(spark, "test")
    with pytest.raises(Stop), scratch.working_folder(spark, "test") as folder:
        write_table(spark.range(1), f"{folder}/rows")
        raise Stop
    assert files.exists(spark, other_folder) and not files.exists(spark, folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)


class TestMergeTable:
    COLUMNS = "key string, n int"

    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: MergeTable(
            spark, str(tmp_path), StructType.fromDDL(self.COLUMNS), ["key"]
        )

    def upsert(self, table, batch, rows):
        table.merge(
            batch,
            table.plan_upsert(
                create_df(table.spark, self.COLUMNS, rows), "new.n > old.n"
            ),
        )

    def test_upserts_deletes_time_travel_and_compaction(self, spark, reopen):
        table = reopen()
        assert table.read().isEmpty()
        self.upsert(table, "first", [("a", 1), ("b", 5), (None, 1)])
        self.upsert(table, "second", [("a", 2), ("b", 4), (None, 2), ("c", 1)])
        table.merge(
            "third", with_action(create_df(spark, self.COLUMNS, [("a", 2)]), "delete")
        )
        assert dict(tuples(reopen().read())) == {"b": 5, None: 2, "c": 1}
        table.compact()
        self.upsert(table, "fourth", [("a", 0), ("c", 9)])
        assert sorted(tuples(reopen().read()), key=str) == [
            ("a", 0),
            ("b", 5),
            ("c", 9),
            (None, 2),
        ]
        assert dict(tuples(table.read(version=1))) == {"a": 1, "b": 5, None: 1}

    def test_read_after_many_merges_opens_one_commit_file_and_few_folders(
        self, spark, reopen
    ):
        table = reopen()
        expected = {str(key): 0 for key in range(50_000)}
        table.merge(
            "first",
            with_action(
                spark.range(50_000).selectExpr("string(id) as key", "0 as n"), "insert"
            ),
        )
        for n in range(1, 13):
            changes = [
                (f"new{n}", n, "insert"),
                ("0", n, "update"),
                (str(n), 0, "delete"),
            ]
            table.merge(
                f"batch {n}",
                create_df(spark, f"{self.COLUMNS}, merge_action string", changes),
            )
            expected |= {f"new{n}": n, "0": n}
            del expected[str(n)]
            if table.is_worth_compacting(min_merges=5):
                table.compact()
        with mock.patch.object(
            files, "read_json", wraps=files.read_json
        ) as read_json_spy:
            stored_df = reopen().read()
        folders = {Path(file).parents[1].name for file in stored_df.inputFiles()}
        assert (
            read_json_spy.call_count == 1
            and len(folders) < 5
            and "merge_version=1" in folders
        )
        assert (
            sorted(tuples(stored_df)) == sorted(expected.items())
            and reopen().latest["batch"] == "batch 12"
        )

    def test_batch_lookup_prunes_zone_partitions(self, spark, tmp_path):
        table = MergeTable(
            spark,
            str(tmp_path),
            StructType.fromDDL(self.COLUMNS),
            ["key"],
            zone="length(key)",
        )
        self.upsert(table, "first", [("a", 1), ("bb", 1), ("ccc", 1)])
        matched_df = table.rows_for(
            create_df(spark, self.COLUMNS, [("a", 2), ("ccc", 2)])
        )
        assert re.search(
            r"In\(merge_zone, \[(1,3|3,1)\]", get_physical_plan(matched_df, "formatted")
        )
        assert sorted(tuples(matched_df)) == [("a", 1), ("ccc", 1)]

    def test_merge_interrupted_before_commit_leaves_table_unchanged(self, reopen):
        self.upsert(reopen(), "first", [("a", 1)])
        with stopping_at(files, "publish_json"), pytest.raises(Stop):
            self.upsert(reopen(), "lost", [("a", 9), ("z", 9)])
        assert (
            tuples(reopen().read()) == [("a", 1)]
            and reopen().latest["batch"] == "first"
        )
        self.upsert(reopen(), "next", [("b", 2)])
        assert sorted(tuples(reopen().read())) == [("a", 1), ("b", 2)]

    def test_merge_from_stale_writer_is_rejected(self, reopen):
        stale_table = reopen()
        self.upsert(stale_table, "first", [("a", 1)])
        self.upsert(reopen(), "second", [("a", 2)])
        with pytest.raises(FileExistsError):
            self.upsert(stale_table, "clash", [("a", 3)])
        assert tuples(reopen().read()) == [("a", 2)]

    def test_small_batch_does_not_shuffle_large_table(self, spark, reopen):
        table = reopen()
        table.merge(
            "first",
            with_action(
                spark.range(50_000).selectExpr("string(id) as key", "0 as n"), "insert"
            ),
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            matched_df = table.rows_for(
                create_df(spark, self.COLUMNS, [("7", 1), ("new", 1)])
            )
            assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)
            assert tuples(matched_df) == [("7", 0)]
        self.upsert(table, "small", [("7", 1)])
        assert not table.is_worth_compacting(min_merges=2)
        self.upsert(table, "large", [(str(number), 2) for number in range(20_000)])
        assert table.is_worth_compacting(
            min_merges=2
        ) and not table.is_worth_compacting(min_merges=4)
