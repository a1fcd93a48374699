"""A second run on the same folder replaces the first; checks look at the very end of a line."""

import pytest
from conftest import line_table

from quern.functions.text import DECIMAL_PATTERN
from quern.operators.text import split_words
from quern.plans import jobs
from quern.sources import parsers


def test_second_run_leaves_only_its_own_counts(spark, scratch):
    for text in ("old words", "new words words"):
        path = f"{scratch}/{text[:3]}"
        line_table(spark, [text]).write.parquet(path)
        found = jobs.word_count_job(spark, path, f"{scratch}/out")
        assert {r["word"]: r["n"] for r in found.collect()} == {w: text.split().count(w) for w in text.split()}
        lines = {r["value"] for r in spark.read.text(f"{scratch}/out/word_counts").collect()}
        assert lines == {f"{w}\t{text.split().count(w)}" for w in text.split()}


@pytest.mark.parametrize("end", ["\r", "\u0085", " "])
def test_line_ends_inside_a_line_are_part_of_it(spark, end):
    assert [r["word"] for r in split_words(line_table(spark, [f"foo  {end}"])).collect()] == ["foo", "", end]
    value = spark.createDataFrame([(f"4.0{end}",)], "v string")
    assert value.where(value["v"].rlike(DECIMAL_PATTERN)).count() == 0
    key = line_table(spark, [f"1957-03-07 08:05:00{end}\t4c", "1957-03-07 08:05:00\t4c"])
    assert parsers.accepted(parsers.parse_readings(key)).count() == 1
