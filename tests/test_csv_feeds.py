"""Test that CSV reads return the same rows regardless of input splits. All file contents are synthetic."""

import csv

import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.plans.bronze import bronze_table, load_feed
from millwright.schemas import MACHINES, SENSOR
from millwright.sources.csv_feeds import CsvSource, FeedHeaderError
from tests.archives import SENSOR_HEADER, machine
from tests.comparing import as_tuples, assert_same_rows

HEADER = ",".join(MACHINES.source_columns)
ROW = "lathe,North,Acme,2020-01-01"


@pytest.fixture(scope="module", params=["128m", "40"], ids=["whole", "split"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    session.conf.set("spark.sql.files.maxPartitionNum", "6")
    session.conf.set(
        "spark.millwright.minSliceRows", request.param.replace("128m", "10000")
    )
    return session


def read(session, source_dir, text: str, feed=MACHINES):
    (source_dir / feed.file_name).write_bytes(text.encode())
    return CsvSource(str(source_dir), stamped=False).read(session, feed)


@pytest.mark.parametrize(
    "ends", [("\n", "\r\n", "\r\n"), ("\r\n", "\n", "\r\n\r\n"), ("\n\n", "\n", "")]
)
def test_handles_mixed_line_endings(session, tmp_path, ends):
    text = "".join(
        line + ending
        for line, ending in zip([f"\ufeff{HEADER}", f"1,{ROW}", f"2,{ROW}"], ends)
    )
    assert_same_rows(read(session, tmp_path, text), [machine(1), machine(2)])


@pytest.mark.parametrize(
    "line", [" ", "1,a,b", f"M1,{ROW}", f"1,{ROW},extra", '1,a,b,c,"d\n3,a,b,c,d']
)
def test_raises_on_malformed_row(session, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(session, tmp_path, f"{HEADER}\n2,{ROW}\n{line}\n").collect()


def test_preserves_embedded_newlines_and_quotes_in_crlf_file(session, tmp_path):
    values = [
        "a\r\nb",
        "\n",
        "\r",
        'say "x"\n\n3,a,b,c,d\n',
        '"',
        "plain",
        ',\n"\n"",',
        "back\\",
        " padded ",
    ]
    rows = [
        (i, values[i % 9], values[i // 9], "Acme", values[i % 7]) for i in range(81)
    ]
    with open(tmp_path / MACHINES.file_name, "w", newline="") as file:
        csv.writer(file).writerows([MACHINES.source_columns, *rows[:40]])
        file.write('99,5" lathe,North,Acme,x\r\n')
        csv.writer(file).writerows(rows[40:])
    assert_same_rows(
        CsvSource(str(tmp_path)).read(session, MACHINES),
        [*rows, (99, '5" lathe', "North", "Acme", "x")],
    )


def test_single_sensor_file_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    readings_df = read(
        session, tmp_path, SENSOR_HEADER + "\n7,1,t,1,2,3,4" * 500, SENSOR
    )
    assert len(set(as_tuples(readings_df.select(spark_partition_id())))) > 2


def test_bronze_resolves_columns_by_name_and_keeps_extra_columns(lake, tmp_path):
    (feed_dir := tmp_path / MACHINES.file_name).mkdir()
    (feed_dir / "old.csv").write_text(f"{HEADER}\n1,{ROW}\n")
    (feed_dir / "new.csv").write_text(
        "Bay,install_date,manufacturer,plant_location,machine_type,MACHINE_ID\nB,d,c,b,a,2"
    )
    load_feed(lake, CsvSource(str(tmp_path)), MACHINES)
    bronze_df = (
        bronze_table(lake, MACHINES).read().select(*MACHINES.source_columns, "bay")
    )
    assert_same_rows(bronze_df, [(*machine(1), None), (2, "a", "b", "c", "d", "B")])


@pytest.mark.parametrize(
    "text",
    [f"1,{ROW}\n", "machine_id,machine_type\n1,a\n", f"{HEADER},machine_id\n1,{ROW},1"],
)
def test_rejects_feed_with_invalid_header(lake, tmp_path, text):
    (tmp_path / MACHINES.file_name).write_text(text)
    with pytest.raises(FeedHeaderError):
        load_feed(lake, CsvSource(str(tmp_path)), MACHINES)
    assert not bronze_table(lake, MACHINES).exists()
