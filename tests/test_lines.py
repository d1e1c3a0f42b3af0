"""Tests for summary CSV ingestion. The malformed lines are synthetic test data."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from ordertide.operators.date_guessing import infer_dates
from ordertide.plans.ingestion import guess_summary_dates, ingest_summary_csv
from ordertide.sources.inputs import SCHEMAS, scan_files
from tests.support import expected_result, to_pandas, collect_sorted_rows, create_df


def test_csv_directory_is_split_into_summary_and_quarantine(spark, tmp_path, folder):
    (tmp_path / "sent" / "local_12").mkdir(parents=True)
    csv_text = 'Fecha,Estado,CantidadPedidos\r\n29/02/2024,"a, ""b""",3\r\n\r\n2024-03-01,"Entreg\r\n'
    (tmp_path / "sent" / "local_12" / "march.csv").write_bytes(
        csv_text.encode("utf-8-sig")
    )
    assert (
        ingest_summary_csv(
            spark, "unused", folder, files=str(tmp_path / "sent")
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/summary").drop("line_id")
    ) == [(12, date(2024, 2, 29), 'a, "b"', 3)]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert collect_sorted_rows(quarantine_df.drop("line_id")) == [
        (12, '2024-03-01,"Entreg', "layout")
    ]


def test_store_id_is_parsed_from_top_level_directory_name_variants(
    spark, tmp_path, folder
):
    for relative_path in (
        "local 17/a.csv",
        "almacén+8/a.csv",
        "local_5/2025/a.csv",
        "otros/2025/a.csv",
        "a.csv",
    ):
        path = tmp_path / "sent in 2024" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("2024-03-01,Entregado,1")
    lines_df = ingest_summary_csv(
        spark, "unused", folder, files=str(tmp_path / "sent in 2024")
    )
    assert collect_sorted_rows(lines_df.select("store_id", "problem")) == [
        *[(None, "no_store")] * 2,
        (5, None),
        (8, None),
        (17, None),
    ]


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    line = '"ring, ""twice""",2024-02-29 23:00:00,ENTREGADO\n'
    (tmp_path / "orders.csv").write_text("note,ordered_at,status\n" + line * 200)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        for file_format, expected_partitions in (("csv", 1), ("single_line_csv", 5)):
            orders_df = scan_files(spark, str(tmp_path), file_format)
            assert (
                len(set(orders_df.select(spark_partition_id()).collect()))
                == expected_partitions
            )
            assert (
                collect_sorted_rows(orders_df)
                == [('ring, "twice"', "2024-02-29 23:00:00", "ENTREGADO")] * 200
            )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def collect_guessed_dates(spark, lines, **options):
    lines_df = create_df(
        spark,
        [(line_id, *line) for line_id, line in enumerate(lines)],
        SCHEMAS["summary_csv_lines"],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            infer_dates(lines_df, **options).select("line_id", "period", "evidence")
        )
    ]


def test_infers_unambiguous_dates(spark):
    valid_dates = [
        "2024-01-25",
        "2024/1/25",
        "20240125",
        "2024-01-25T23:30:00.5Z",
        " 25.01.2024 ",
        "1/25/24 9:30 PM",
    ]
    valid_dates += [
        "25-Jan-2024",
        '"January 25, 2024"',
        "25 de enero de 2024",
        "\u00a025/1/2024\u00a0",
    ]
    invalid_dates = [
        "ayer",
        "",
        "31/02/2024",
        "2024-13-01",
        "1/2",
        "1/2/3/2024",
        "25/01/202",
        "2024-01-25 25:00",
    ]
    inferred = collect_guessed_dates(
        spark, [(1, f"{text};Entregado;1") for text in valid_dates + invalid_dates]
    )
    assert inferred == [(date(2024, 1, 25), "text")] * len(valid_dates) + [
        (None, None)
    ] * len(invalid_dates)


def test_ambiguous_dates_are_resolved_by_sender_then_network_then_default(spark):
    ambiguous = [(store_id, "03/04/2025,Entregado,1") for store_id in (1, 2, 3)]
    unambiguous = [
        (1, "13/04/2025,a,1"),
        (1, "14/04/2025,a,1"),
        (2, "04/13/2025,a,1"),
        (3, "13 Apr 2025,a,1"),
    ]
    april, march = date(2025, 4, 3), date(2025, 3, 4)
    assert collect_guessed_dates(spark, ambiguous + unambiguous)[:3] == [
        (april, "sender"),
        (march, "sender"),
        (april, "network"),
    ]
    assert collect_guessed_dates(spark, ambiguous[:1]) == [(march, "default")]
    assert collect_guessed_dates(spark, ambiguous[:1], day_first=True) == [
        (april, "default")
    ]


def test_inferred_dates_match_strictly_parsed_dates(spark, data):
    expected = expected_result(data, "ingest_summary_csv").set_index("line_id").period
    inferred = to_pandas(guess_summary_dates(spark, data)).set_index("line_id").period
    assert sorted(inferred.index) == sorted(expected.index)
    assert inferred[expected.dropna().index].equals(expected.dropna())
