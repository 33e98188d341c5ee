"""User parsers: every line ends as a record, as nothing or as a rejected line."""

import pytest

from millrace.operators import etl as etl_ops
from millrace.operators.parsers import marked_values, parse_lines
from millrace.plans import etl


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_lines_of_the_example_parser(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/server_lines.parquet").select("file_path", "line").collect()
    controls = "".join(map(chr, range(33)))
    expected = []
    for file_path, line in rows:
        text = line.strip(controls)
        if text and any("=" not in piece for piece in text.split(" ")[0].split("#")):
            expected.append((file_path, line))
    found = etl.parser_rejected_lines(spark, path).collect()
    assert found and sorted(tuple(r)[:2] for r in found) == sorted(expected) and all(r.error for r in found)


def test_failures_stay_with_their_line(spark, tmp_out):
    # made-up lines
    texts = ["a=1#b=x=y rest", "a=1##b=2", "", " \t", "plain", "=", "stop", "number"]
    lines = spark.createDataFrame([("f", text) for text in texts], "file_path string, line string")

    def parser(line, file_path):
        if line == "stop":
            raise StopIteration
        return [1] if line == "number" else marked_values(line, file_path)

    rejected = {r.line: r.error for r in etl.run_parser(lines, parser, tmp_out).collect()}
    assert set(rejected) == {"a=1##b=2", "plain", "stop", "number"} and rejected["stop"].startswith("StopIteration")
    records = spark.read.parquet(f"{tmp_out}/kind=record").collect()
    assert sorted(r.record for r in records) == [[""], ["1", "x=y"]]


def test_etl_job_keeps_what_its_parser_rejects(spark, tmp_out):
    import os
    os.makedirs(f"{tmp_out}/in/2025-07-11")
    with open(f"{tmp_out}/in/2025-07-11/app.login.1.03", "w") as file:
        file.write("m=1 2025-07-12 view\nbad\n\n")
    rules = spark.createDataFrame([], "log_name string, pattern string")
    counts = etl.run_hourly_etl(spark, f"{tmp_out}/in", f"{tmp_out}/out", rules,
                                parser=lambda line, *labels: line.split(" ", 1) if line[1:2] == "=" else {}[line])
    assert [tuple(r) for r in counts.collect()] == [("app.login", 1)]
    rejected = spark.read.parquet(f"{tmp_out}/out/rejected").collect()
    assert sorted((r.line, r.error) for r in rejected) == [("", "KeyError: ''"), ("bad", "KeyError: 'bad'")]


def test_columns_of_the_lines_are_kept(spark):
    lines = etl_ops.label_server_lines(spark.createDataFrame([("l/2025-07-11/a.1.03", "x", 7)], "file_path string, line string, n int"))
    row = parse_lines(lines, lambda line: None, ["line"]).first()
    assert row.n == 7 and row.record is None and row.error is None
