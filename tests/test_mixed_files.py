"""One table from CSV, JSON and tab-separated files, with the records that do not fit set aside."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shopstream.plans import storage
from shopstream.plans.common import report_path
from shopstream.sources import mixed
from tests.compare import rows_of_spark

SCHEMA = StructType().add("user_name", StringType()).add("url", StringType()).add("ts_ms", LongType()).add("recv_ms", LongType())
# made-up values that file formats easily change
HARD = ["", " ", " a ", "a,b", "a\tb", 'say "hi"', '"', "'", "\\", "\\n", "\\\\t", "a\nb", "a\r\nb", "\r", "null", "NULL", "\\N", "007", "1e5", "2025-11-01", "true", "#x", "ключ 日本 é", "-", "a\\"]


def test_values_survive_every_format(spark, tmp_path):
    rows = [(v, HARD[-i], i, -i) for i, v in enumerate(HARD)] * 2
    clicks = spark.createDataFrame(rows, SCHEMA)
    clicks.write.options(**mixed.CSV_OPTIONS).option("quoteAll", True).csv(f"{tmp_path}/csv")
    clicks.write.json(f"{tmp_path}/json")
    clicks.select(F.concat_ws("\t", *[mixed.escaped(F.col(c)) for c in clicks.columns])).write.option("lineSep", "\n").text(f"{tmp_path}/tab")
    for name, read in mixed.READERS.items():
        found = read(spark, f"{tmp_path}/{name}", SCHEMA).persist()
        assert found.where("rejected is not null").count() == 0, name
        assert rows_of_spark(found.drop("rejected")) == rows_of_spark(clicks), name


def test_missing_values_are_not_empty_texts(spark, tmp_path):
    files = {"csv": 'user_name,url,ts_ms,recv_ms\n,"",,1\n', "json": '{"url":"","ts_ms":null,"recv_ms":1}\n', "tab": "\\N\t\t\\N\t1\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
        assert [tuple(r) for r in mixed.READERS[name](spark, f"{tmp_path}/{name}", SCHEMA).collect()] == [(None, "", None, 1, None)]


def test_misfits_are_set_aside_and_days_counted(spark, tmp_path):
    day = 86_400_000
    files = {
        "csv": f'user_name,url,ts_ms,recv_ms\nann,/a,{day},1\nbob,/b,soon,1\ncid,/c,5\n',
        "json": f'{{"user_name":"dan","url":"/d","ts_ms":{day},"recv_ms":2}}\n{{"user_name":"eve","ts_ms":"x"}}\nnot json\n',
        "tab": f"fay\t/f\t0\t3\nguy\t/g\t1\n\\N\t/h\t{day}\tx\n",
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.txt").write_text(text)
    table = storage.load_click_files(spark, {name: f"{tmp_path}/{name}" for name in files}, run_id="misfits")
    assert table.columns == ["date", "user_name", "url", "ts_ms", "recv_ms"]
    assert sorted((r.date, r.user_name) for r in table.collect()) == [("1970-01-01", "fay"), ("1970-01-02", "ann"), ("1970-01-02", "dan")]
    stored = lambda report: spark.read.parquet(f"{report_path(spark, report)}/run_id=misfits")
    rejected = sorted((r["format"], r.rejected) for r in stored("rejected_clicks").collect())
    assert rejected == [
        ("csv", "bob,/b,soon,1"), ("csv", "cid,/c,5"), ("json", "not json"), ("json", '{"user_name":"eve","ts_ms":"x"}'),
        ("tab", f"\\N\t/h\t{day}\tx"), ("tab", "guy\t/g\t1"),
    ]
    assert sorted((r.date, r.rows, r.files) for r in stored("loaded_clicks").collect()) == [("1970-01-01", 1, 1), ("1970-01-02", 2, 1)]
