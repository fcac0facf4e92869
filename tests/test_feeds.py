"""Test CSV ingestion from a directory through the library and the CLI."""

import gzip
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adcadence.cli import main
from adcadence.plans.ads.jobs import ad_mart_build
from adcadence.plans.feeds import jobs
from adcadence.plans.feeds.loading import refused_files
from adcadence.plans.feeds.records import (
    get_file_statuses,
    list_parse_errors,
    filter_loadable_records,
    parse_files,
)
from adcadence.sources import schemas
from adcadence.sources.deliveries import read_deliveries
from adcadence.sources.scratch import materialize
from adcadence.sources.store import StoredTable
from adcadence.sources.tables import read_table
from adcadence.streaming.batches import Pace
from adcadence.streaming.jobs import stream_feed_ingest
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    spark_settings,
    write_tables,
)

HEADER = "id,campaign_name,date,spend,impressions,clicks\n"
# Synthetic test files. All but the first two are intentionally malformed.
FILES = {
    "net2_report_good.csv": "\ufeffclicks,id,date,spend,impressions,campaign_name\r\n\r\n"
    '8.5,1,2024-07-01, 1.005 ,12.0,"a_NA_,""b""\r\nc\\"\r\n,2,,,,""',
    "export_network_1_geo_dictionary/week1.CSV": "id,country_code,name,location_type\n",
    "net2_report_empty.csv": "",
    "net2_report_header.csv": HEADER.upper(),
    "net2_report_quote.csv": HEADER + '1,x,never,1,1,1\n2,"open,2024-07-01,1,1,1\n',
    "net2_report_short.csv": HEADER
    + "1,x,2024-07-01,1,1,1\n\n2,x\n3,x,2024-02-30, ,1,1\n",
    "notes.csv": HEADER,
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "50",
    "spark.sql.files.maxPartitionNum": "8",
    # Make any whole-file read fail.
    "spark.sql.sources.binaryFile.maxLength": "0",
}


def get_rejected_contents(rejected_df) -> dict[str, str]:
    contents = defaultdict(str)
    for name, _, line in collect_sorted_rows(
        rejected_df, "file_name", "line_no", "line"
    ):
        contents[name] += line
    return contents


@pytest.fixture
def landing(tmp_path):
    for name, text in FILES.items():
        file = tmp_path / "landing" / name
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(text.encode())
    return str(tmp_path / "landing")


def test_loads_valid_files_and_stores_rejected_files(spark, landing, warehouse):
    jobs.ad_feed_load(spark, landing, warehouse.path)
    report_df = read_table(spark, warehouse.path, schemas.NETWORK2_REPORT)
    assert collect_sorted_rows(report_df, "id", "campaign_name", *schemas.METRICS) == [
        (1, 'a_NA_,"b"\r\nc\\', Decimal("1.01"), 12, 9),
        (2, None, None, None, None),
    ]
    rejected_df = warehouse.table("refused_files").read()
    assert get_rejected_contents(rejected_df).items() < FILES.items()
    assert dict(collect_sorted_rows(rejected_df, "file_name", "status")) == {
        "net2_report_empty.csv": "bad_header",
        "net2_report_header.csv": "bad_header",
        "net2_report_quote.csv": "bad_quoting",
        "net2_report_short.csv": "bad_field_count",
        "notes.csv": "bad_header",
    }


def test_quarantine_identifies_invalid_records_and_fields(spark, landing):
    errors_df = jobs.ad_feed_quarantine(spark, landing).filter("reason <> 'bad_header'")
    assert_same_rows(
        collect_sorted_rows(
            errors_df, "file_name", "record_no", "reason", "column_name", "raw_value"
        ),
        [
            ("net2_report_quote.csv", 0, "bad_quoting", None, None),
            ("net2_report_short.csv", 2, "bad_field_count", None, None),
            ("net2_report_short.csv", 3, "bad_value", "date", "2024-02-30"),
            ("net2_report_short.csv", 3, "bad_value", "spend", " "),
        ],
    )


def test_table_and_directory_sources_match_at_any_split_size(spark, tmp_path):
    files = [
        (row[1], row[4])
        for seed in (3, 4)
        for row in generate_edge_case_tables(seed)[schemas.FEED_FILES]
    ]
    bodies = [
        "",
        HEADER + "1,x,2024-07-01,1,1,1",
        HEADER + '1,"a\n\r\n\nb",2024-07-01,1,1,1',
    ]
    files += [
        (schemas.NETWORK2_REPORT, bom + body + ending)
        for bom in ("", "\ufeff", "\ufeff\ufeff")
        for body in bodies
        for ending in ("", "\r", "\n", "\n\r", "\r\r\n", "\r\n\r\n", '"')
    ]
    files_by_name = {
        f"{feed} +{index}%.csv": (feed, text)
        for index, (feed, text) in enumerate(files)
    }
    (tmp_path / "folder").mkdir()
    rows = []
    for name, (feed, text) in files_by_name.items():
        (tmp_path / "folder" / name).write_bytes(text.encode())
        resolved_feed = feed if feed in schemas.AD_FEEDS else "unknown"
        rows.append((len(rows), resolved_feed, name, "2024-07-01", text))

    def collect_parse_results(data_dir):
        deliveries = read_deliveries(spark, data_dir)
        records_df = materialize(parse_files(deliveries))
        statuses_df = get_file_statuses(records_df)
        names_df = deliveries.files.select("file_id", "file_name")
        result_dfs = (
            statuses_df.join(names_df, "file_id"),
            filter_loadable_records(records_df),
            list_parse_errors(records_df),
        )
        rejected_contents = get_rejected_contents(
            refused_files(deliveries, statuses_df)
        )
        return [
            rejected_contents,
            *(
                collect_sorted_rows(df.drop("file_id", "delivered_at"))
                for df in result_dfs
            ),
        ]

    table_results = collect_parse_results(
        write_tables(tmp_path / "table", {schemas.FEED_FILES: rows})
    )
    assert all(
        text == files_by_name[name][1] for name, text in table_results[0].items()
    )
    assert len(table_results[1]) == len(files)
    assert collect_parse_results(str(tmp_path / "folder")) == table_results
    with spark_settings(spark, SMALL_SPLITS_CONF):
        assert collect_parse_results(str(tmp_path / "folder")) == table_results


def test_loads_gzip_and_rejects_unsupported_extensions(spark, tmp_path):
    content = FILES["net2_report_good.csv"].encode()
    (tmp_path / "net2_report.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "net2_report.xlsx").write_bytes(content)
    statuses_df = jobs.ad_feed_load(spark, str(tmp_path))
    assert collect_sorted_rows(statuses_df, "status", "loaded_rows") == [
        ("bad_header", 0),
        ("loaded", 2),
    ]


def test_cli_fails_on_load_errors_but_not_failed_checks(
    spark, landing, warehouse, capsys
):
    command = ["ad_load_build_test", landing, "--out-dir", warehouse.path]
    assert main([*command, "--strict"]) == 1
    assert "5 refused" in capsys.readouterr().err
    assert not warehouse.table(schemas.NETWORK2_REPORT).exists

    assert main(command) == 0
    log_df = warehouse.table("run_log").read()
    assert (
        log_df.count() == 44
        and log_df.filter("stage = 'test' AND failures > 0").count() > 0
    )
    assert warehouse.table("ad_mart").read().count() == 2


def test_cli_fails_on_missing_directory(spark, warehouse, capsys):
    assert (
        main(["ad_feed_load", f"{warehouse.path}/nowhere", "--out-dir", warehouse.path])
        == 1
    )
    assert "nowhere" in capsys.readouterr().err


def test_cli_passes_options_and_writes_result(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "out")
    assert (
        main(["daily_trend", awkward_dir, "--count", "3", "--result", result_path]) == 0
    )
    assert spark.read.parquet(result_path).count() == 3


def test_stream_counts_all_deliveries_and_deduplicates_by_content(
    spark, landing, warehouse
):
    def ingest_and_get_counts(trigger):
        summary_df = stream_feed_ingest(spark, landing, warehouse.path, trigger)
        return summary_df.filter("feed = 'net2_report'").first()[1:6]

    with spark_settings(spark, SMALL_SPLITS_CONF):
        assert ingest_and_get_counts(Pace(max_files=4)) == (5, 4, 0, 1, 2)
    Path(landing, "net2_report_again.csv").write_bytes(
        FILES["net2_report_good.csv"].encode()
    )
    Path(landing, "net2_report_short.csv").write_text(
        HEADER + "1,corrected,2024-07-01,1,1,1\n"
    )
    assert (
        ingest_and_get_counts(Pace())
        == ingest_and_get_counts(Pace())
        == (7, 4, 1, 2, 3)
    )
    assert warehouse.table("stream_feed_ingest/net2_report").read().count() == 3


def test_stream_restart_loads_both_versions_of_overwritten_file(
    spark, tmp_path, warehouse
):
    def fail_on_raw_table_publish(table, commit, original_publish=StoredTable._publish):
        if table.path.endswith(schemas.NETWORK2_REPORT):
            raise InterruptedError("stopped for the test")
        original_publish(table, commit)

    file = tmp_path / "landing" / "net2_report.csv"
    file.parent.mkdir()
    file.write_text(HEADER + "1,first,2024-07-01,1,1,1\n")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", fail_on_raw_table_publish)
        stream_feed_ingest(spark, str(file.parent), warehouse.path)
    file.write_text(HEADER + "1,second,2024-07-01,1,1,1\n")
    stream_feed_ingest(spark, str(file.parent), warehouse.path)
    loaded_df = warehouse.table("stream_feed_ingest/net2_report").read()
    assert collect_sorted_rows(loaded_df, "campaign_name") == [("first",), ("second",)]


def test_single_csv_is_split_across_tasks(spark, tmp_path):
    records = (
        f'{record_id},"two\nlines",,1,1,1\n{record_id},one,,1,1,1\n'
        for record_id in range(100)
    )
    (tmp_path / "net2_report.csv").write_text(HEADER + "".join(records))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with spark_settings(spark, SMALL_SPLITS_CONF | no_coalesce_conf):
        report_df = read_table(spark, str(tmp_path), schemas.NETWORK2_REPORT)
    assert len(report_df.inputFiles()) > 4
    id_sums_df = report_df.groupBy("campaign_name").agg(F.sum("id"))
    assert collect_sorted_rows(id_sums_df) == [("one", 4950), ("two\nlines", 4950)]


def test_mart_builds_from_csv_directories_in_any_column_order(
    spark, awkward_dir, tmp_path
):
    conn = create_duckdb_connection(awkward_dir)
    (tmp_path / "parquet").mkdir()
    for name, columns in schemas.COLUMNS.items():
        # CSV cannot distinguish empty strings from nulls.
        select_exprs = [
            f"nullif({c}, '') AS {c}" if columns[c] == "string" else c for c in columns
        ]
        query = f"SELECT {', '.join(select_exprs)} FROM {name}"
        conn.execute(f"COPY ({query}) TO '{tmp_path}/parquet/{name}.parquet'")
        (tmp_path / name).mkdir()
        reversed_columns = ", ".join(reversed(schemas.get_csv_columns(name)))
        conn.execute(
            f"COPY (SELECT {reversed_columns} FROM ({query})) TO '{tmp_path}/{name}/export.csv'"
        )
    assert_matches_sql(
        ad_mart_build(spark, str(tmp_path)), f"{tmp_path}/parquet", "ad_mart_build"
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        (HEADER + "1,x,2024-07,1,1,1\n", "not a valid date"),
        ("x" + HEADER + "1,x,,1,1,1\n", "header"),
        (HEADER + "1,x,,1,1\n", "malformed record"),
    ],
)
def test_read_table_raises_on_malformed_csv(spark, tmp_path, text, complaint):
    (tmp_path / "net2_report.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), schemas.NETWORK2_REPORT).collect()
