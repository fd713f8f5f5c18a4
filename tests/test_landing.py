"""Landed-file verdicts, quarantine and message parsing."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airshed.operators import landing
from airshed.streaming import live


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_key string, line_no int, line string")


def test_verdict_rules(spark):
    ok = ('{"attribution":[{"name":"n","url":"u"}],"averagingPeriod":{"unit":"hours","value":1},'
          '"city":"c","coordinates":{"latitude":1,"longitude":2.5},"country":"US",'
          '"date":{"local":"2020-01-01T00:00:00-05:00","utc":"2020-01-01T05:00:00Z"},'
          '"location":"l","mobile":false,"parameter":"pm10","sourceName":"s",'
          '"sourceType":"t","unit":"u","value":3,"extra":1}')
    rows = [("a", 1, ok), ("a", 2, ""), ("a", 3, "   "), ("a", 4, "{broken"), ("a", 5, "{}"),
            ("b", 1, ok.replace('"value":3', '"value":"3"')),
            ("c", 1, ok.replace('"mobile":false', '"mobile":null')),
            ("d", 1, ok.replace('"coordinates":{"latitude":1,"longitude":2.5},', ''))]
    got = {r.file_key: r for r in landing.file_verdicts(_lines(spark, rows)).collect()}
    assert got["a"].accepted and got["a"].json_lines == 2 and got["a"].bad_lines == 1
    assert got["b"].problems == ["value"]
    assert got["c"].problems == ["mobile"]
    assert got["d"].problems == ["coordinates", "coordinates.latitude", "coordinates.longitude"]


def test_lines_of_the_usual_schema_are_judged_like_others(spark):
    # Made-up lines; the second key of "c" spells out two fields that are missing.
    usual = ('{"attribution":[],"averagingPeriod":{"unit":"hours","value":1},"city":"c",'
             '"coordinates":{"latitude":1,"longitude":2.5},"country":"US","date":{"local":"l","utc":"u"},'
             '"location":"l","mobile":false,"parameter":"p","sourceName":"s","sourceType":"t","unit":"u","value":3}')
    rows = [("a", 1, usual), ("a", 2, usual.replace("[]", '[{"name":"n","url":"u"}]')), ("b", 1, usual),
            ("c", 1, usual.replace("[]", '[{"name":"n","url":"u"}]').replace('"unit":"u","value"', '"unit: STRING, value"'))]
    got = {r.file_key: r.problems for r in landing.file_verdicts(_lines(spark, rows)).collect()}
    assert got == {"a": [], "b": ["attribution.name", "attribution.url"], "c": ["unit", "value"]}


def test_parse_lines_keeps_text_and_repeats(spark):
    line = '{"city":"Ph\\u00b5","value":2,"extra":true}'
    rows = [("a", 1, line), ("a", 2, line), ("a", 3, "{}"), ("a", 4, "{oops")]
    out = landing.parse_lines(_lines(spark, rows)).collect()
    assert len(out) == 2
    assert out[0].city == "Phµ" and out[0].value == 2.0


def test_lines_are_numbered_across_splits(spark, tmp_path):
    from airshed.session import session_conf
    from airshed.streaming.live import landed_lines, numbered
    # Made-up file contents: with and without a final newline, blank lines, a
    # carriage return, and a file of many splits.
    texts = {"a b": "a\nb\n", "c": "a\nb", "d": "a\r\n\n", "e": "\n",
             "f": "".join(f"line {k}\n" for k in range(1, 5001))}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        lines = landed_lines(spark.read.format("text").option("lineSep", "\n").load(str(tmp_path)),
                             str(tmp_path))
        assert lines.where("file_key = 'f'").select("block").distinct().count() > 5
        got = {}
        for r in numbered(lines).orderBy("line_no").collect():
            got.setdefault(r.file_key, []).append((r.line_no, r.line))
    assert got["a b"] == got["c"] == [(1, "a"), (2, "b")]
    assert got["d"] == [(1, "a\r"), (2, "")]
    assert got["e"] == [(1, "")]
    assert got["f"] == [(k, f"line {k}") for k in range(1, 5001)]


def test_large_landed_files_spread_over_tasks(spark, tmp_path):
    for k in range(64):
        day = tmp_path / "landing" / f"2020-01-{k % 28 + 1:02d}"
        day.mkdir(parents=True, exist_ok=True)
        (day / f"{k}.ndjson").write_text(("x" * 99 + "\n") * (10_000 if k < 8 else 1))
    shares = []

    def load(lines, batch_id):
        shares.extend(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect())
    live.ingest_landed_files(spark, f"{tmp_path}/landing/*/*.ndjson", f"{tmp_path}/checkpoint",
                             SimpleNamespace(load=load), max_files_per_trigger=live.BACKLOG)
    assert sum(shares) == 80_056
    assert max(shares) <= 2 * sum(shares) / min(8, spark.sparkContext.defaultParallelism)
