"""Table versions, and reading files with lines that can't be read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from reelsift.sources.readers import read_csv_raw, read_csv_typed, read_json_records, split_bad_lines
from reelsift.sources.versions import  stored_digest


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_digest_sees_every_change_but_order(spark):
    rows = [(1, "a", ["x", None]), (2, None, None), (2, None, None), (3, "", ["x"])]
    digest = lambda some: stored_digest(spark.createDataFrame(some, "a int, b string, c array<string>"))
    changed = [rows[:3], rows + rows[:1], [*rows[:3], (3, None, ["x"])], [(1, "a", ["x"]), *rows[1:]], [rows[0], rows[0], *rows[2:]]]
    assert digest(rows) == digest(rows[::-1])
    assert all(digest(other) != digest(rows) for other in changed)


def test_unreadable_csv_lines_are_kept_with_their_text(spark, scratch_dir):
    """Made-up lines: some with a field too many or too few, or a misspelt number."""
    ratings = _write(scratch_dir, "ratings.csv", "userId,movieId,rating,timestamp\n1,2,3.5,4\n1,2,x,4\n1,2,3.5,4,5\n1,2\n,,,\n")
    good, bad = split_bad_lines(read_csv_typed(spark, ratings, keep_bad_lines=True))
    assert sorted(map(tuple, good.collect()), key=str) == [(1, 2, 3.5, 4), (None,) * 4]
    assert {r.bad_line for r in bad.collect()} == {"1,2,x,4", "1,2,3.5,4,5", "1,2"}
    text = _write(scratch_dir, "text.csv", 'b,a\n"say ""hi"", \\\n ok ",\\\n1,2,3\n"",x\n')
    good, bad = split_bad_lines(read_csv_raw(spark, text, ["a", "b"], keep_bad_lines=True))
    assert {tuple(r) for r in good.collect()} == {("\\", 'say "hi", \\\n ok '), ("x", None)}
    assert [r.bad_line for r in bad.collect()] == ["1,2,3"]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_raw(spark, text, ["a", "b"]).collect()


def test_json_lines_keep_the_order_of_files_and_lines(spark, scratch_dir):
    for name in ("b", "a"):
        _write(scratch_dir, f"{name}.jsonl", "".join(f'{{"n": "{name}{i:04d}"}}\n' for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_json_records(spark, scratch_dir, lines=True).orderBy("ordinal").select("ordinal", F.get_json_object("record", "$.n").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.n for r in rows] == [f"{name}{i:04d}" for name in "ab" for i in range(3000)]
    assert len({r.ordinal for r in rows}) == 6000
