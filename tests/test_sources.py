"""Tests for reading source files and writing reports. The malformed lines are synthetic."""

import ast
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyforge.sources import schemas
from tallyforge.sources.datasets import (
    read_flights,
    read_prices,
    read_trips,
    read_wines,
)
from tallyforge.sources.delimited import normalize_names, read_csv
from tallyforge.sources.lines import parse_documents, parse_links, read_text_lines
from tallyforge.sources.local import create_local_df
from tallyforge.sources.reports import format_pair, write_report
from tallyforge.sources.social import RELATION_FILES, read_network, read_relation_file
from tests import delivered_files as files
from tests.brute_force import parse_line
from tests.support import assert_same_rows, read_rows, collect_sorted_rows

TRIP_LINE = "T1,D1,2013-01-01 00:00:00,2013-01-01 00:02:00,120,0.44,0,0,0,0,CSH,4,0,0.5,0,0,4.50"


def read_table_values(data_dir, dataset):
    return [row.values() for row in read_rows(data_dir, dataset)]


def test_header_names_are_normalized():
    header = ["Person.id", "fixed acidity", "Person.id"]
    assert normalize_names(header) == ["Person_id0", "fixed_acidity", "Person_id2"]


def test_rejects_names_that_collide_after_normalization():
    with pytest.raises(ValueError, match="collide"):
        normalize_names(["a", "a", "a1"])


@pytest.mark.parametrize(
    ("dataset", "write", "read"),
    [
        ("taxi_trips", files.trip_file, read_trips),
        ("flights", files.flight_file, read_flights),
        ("plan_prices", files.price_file, read_prices),
    ],
)
def test_csv_round_trip(spark, tmp_path, small_dir, dataset, write, read):
    df = read(spark, write(tmp_path, small_dir))
    assert df.schema.simpleString() == schemas.TABLES[dataset].simpleString()
    expected = read_table_values(small_dir, dataset)
    assert_same_rows(
        df.collect(), ([None if v == "" else v for v in row] for row in expected)
    )


def test_social_files_round_trip(spark, tmp_path, awkward_dir):
    folder = files.social_files(tmp_path, awkward_dir)
    assert read_relation_file(spark, folder, "person_knows").columns == [
        "Person_id0",
        "Person_id1",
    ]
    network = read_network(spark, folder)
    for relation in RELATION_FILES:
        assert_same_rows(
            getattr(network, relation).collect(),
            read_table_values(awkward_dir, relation),
        )


def test_read_wines_adds_unique_ids_and_split(spark, tmp_path, awkward_dir):
    wines = read_wines(
        spark, files.write_wine_files(tmp_path, awkward_dir)[1], "test"
    ).collect()
    expected = [list(row)[1:] for row in read_table_values(awkward_dir, "wines")]
    assert_same_rows(
        (row[1:] for row in wines), (row for row in expected if row[0] == "test")
    )
    assert len({row.sample_id for row in wines}) == len(wines)


def test_columns_are_resolved_by_name_and_extras_ignored(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "YEAR,DISTANCE,Day.Of Week,AIRLINE\n2015,far,4,007\n"
    )
    flights = read_flights(spark, str(tmp_path))
    assert flights.first().asDict() == {
        "day_of_week": 4,
        "airline": "007",
        "distance": None,
    }


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("AIRLINE,DISTANCE\nAA,1\n", encoding="utf-8-sig")
    assert collect_sorted_rows(read_flights(spark, str(tmp_path))) == [("AA", 1)]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CANCELLED,DISTANCE\n0,100\n")
    (tmp_path / "b.csv").write_text("DISTANCE,CANCELLED\n100,0\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_flights(spark, str(tmp_path)).collect()


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a.b|c d|e\n1|2.5|x\n")
    df = read_csv(spark, str(tmp_path), sep="|")
    assert df.dtypes == [("a_b", "int"), ("c_d", "double"), ("e", "string")]


def test_malformed_trip_lines_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    quoted = '"T,""2"""' + TRIP_LINE[2:]
    truncated = TRIP_LINE.rsplit(",", 1)[0]
    lines = [
        TRIP_LINE,
        quoted,
        truncated,
        '"T,3"' + truncated[2:],
        TRIP_LINE + ",extra",
        "",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    trips = read_trips(spark, str(tmp_path))
    assert trips.count() == 2
    assert collect_sorted_rows(trips.select("medallion")) == [('T,"2"',), ("T1",)]


def test_only_unparseable_trip_field_becomes_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        TRIP_LINE.replace("2013-01-01 00:00:00", "yesterday")
    )
    trip = read_trips(spark, str(tmp_path)).first()
    assert trip.pickup_datetime is None
    assert (trip.dropoff_datetime, trip.total_amount) == (
        datetime(2013, 1, 1, 0, 2),
        "4.50",
    )


def test_csv_parser_special_characters_are_preserved(spark, tmp_path):
    codes = ["T\uffff", "\ufeffT", "\ue000", "\ue0001\ue0000\uffff", "\0T", "#T"]
    lines = (TRIP_LINE.replace("T1", code) for code in codes)
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    trips = read_trips(spark, str(tmp_path)).select("medallion", "total_amount")
    assert collect_sorted_rows(trips) == [(code, "4.50") for code in sorted(codes)]


def test_multiline_records_are_read_intact_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    airlines = ["AA", "two\nlines", 'a "b",\r\n\n"c', "\n", "cr\rlf\n", 'X"', "\uffff"]
    rows = [{"airline": airlines[n % 7], "distance": n} for n in range(300)]
    for name in ("a", "b"):
        files.write_csv(
            tmp_path / name, rows, ["AIRLINE", "DISTANCE"], lineterminator="\r\n"
        )
    (tmp_path / "aa").write_text('AIRLINE,DISTANCE\n5" pipe,-1\n"never closed,-2\n')
    flights = read_flights(spark, str(tmp_path))
    expected = [
        *(row.values() for row in rows * 2),
        ('5" pipe', -1),
        ("never closed,-2", None),
    ]
    assert_same_rows(flights.collect(), expected)
    assert flights.select(F.spark_partition_id()).distinct().count() > 8
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("AIRLINE", "string"),
        ("DISTANCE", "int"),
    ]
    (tmp_path / "c").write_text("DISTANCE,AIRLINE\n1,AA\n")
    with pytest.raises(ValueError, match="different headers"):
        read_flights(spark, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [100, 10**6])
def test_lines_are_numbered_by_file_and_position(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    for name, numbers in {
        "b": range(11, 301),
        "a": range(1, 11),
        "c": range(301, 321),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    assert collect_sorted_rows(read_text_lines(spark, str(tmp_path))) == [
        (n, str(n)) for n in range(1, 321)
    ]


def test_trip_headers_are_skipped_in_every_file(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            f"{','.join(schemas.TAXI_TRIPS.names)}\n{TRIP_LINE}\n"
        )
    assert read_trips(spark, str(tmp_path), header=True).count() == 2


def test_parse_documents_matches_reference_on_fuzzed_markup(spark):
    tokens = ['id="', '" url=', '">', '"', "</doc>", "x", " ", "\U0001f642", "\n"]
    rng = random.Random(1)
    lines = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    df = create_local_df(spark, enumerate(lines), "line_no long, raw_line string")
    expected = [
        (n, *parse_line(line)) for n, line in enumerate(lines) if parse_line(line)
    ]
    assert len(expected) > 200
    assert collect_sorted_rows(parse_documents(df)) == expected


def test_parse_links_preserves_commas_and_quotes_in_long_fields(spark):
    long_name = 'a "b", ' * 5000
    lines = [
        '"7","Towns, old"',
        '8,"' + long_name.replace('"', '""') + '",x',
        '"9","open',
    ]
    links = parse_links(create_local_df(spark, zip(lines), "raw_line string"))
    assert collect_sorted_rows(links) == [("7", "Towns, old"), ("8", long_name)]


def test_report_round_trips_as_single_sorted_file(spark, tmp_path):
    pairs = [("it's", 1.5), ("back\\slash", 1e21), ("two\r\nlines", 3.0), ("", 1e-9)]
    ranked = [(rank, *pair) for rank, pair in enumerate(pairs)][::-1]
    df = create_local_df(spark, ranked, "rank int, name string, value double")
    line_expr = format_pair(F.col("name"), F.col("value"))
    folder = str(tmp_path / "report")
    write_report(df, line_expr, folder)
    assert [ast.literal_eval(text) for text in files.read_report_lines(folder)] == pairs
    with pytest.raises(AnalysisException, match="already exists"):
        write_report(df, line_expr, folder)
