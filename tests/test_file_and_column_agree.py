"""File input and text-column input give the same sentences for the same text."""

import gzip
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from sentvault.operators.ingest import text_rows
from sentvault.sources import text_files
from sentvault.sources.text_files import file_sentences, read_lines

TEXTS = st.lists(st.text(alphabet=["a", "b", ".", " ", "\n", "\r", "é"], max_size=30), min_size=1, max_size=5)


@settings(max_examples=8, deadline=None)
@given(texts=TEXTS)
def test_file_and_column_input_agree(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"t{i}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    from_files = {
        (os.path.basename(r["filename"]), r["linenum"], r["line"])
        for r in file_sentences(spark, folder, per_file=True).collect()
    }
    df = spark.createDataFrame([(f"t{i}.txt", t) for i, t in enumerate(texts)], "name string, body string")
    from_column = {(r["name"], r["linenum"], r["line"]) for r in text_rows(df, "body", "name").collect()}
    assert from_files == from_column


def test_files_are_opened_once_however_often_their_lines_are_used(spark, scratch):
    for i in range(3):
        with open(os.path.join(scratch, f"t{i}.txt"), "w", encoding="utf-8") as f:
            f.write(f"a{i}.b\nc")
    lines, sentences = read_lines(spark, scratch), file_sentences(spark, scratch, per_file=True)
    assert lines.count() == 6 and sentences.count() == 9
    assert not any("FileScan text" in df._jdf.queryExecution().executedPlan().toString() for df in (lines, sentences))


def test_files_read_whole_and_in_blocks_agree(spark, scratch, monkeypatch):
    # made-up contents with byte order marks, broken UTF-8 and all line breaks
    contents = [b"", b"\xef\xbb\xbf", b"\xef\xbb\xbfa\r\nb\rc\n\n", b"\xe2\x82\n\xff.\xf0\x9f", b"\xef\xbb\xbf\xef\xbb\xbfx", b"\n"]
    for i, content in enumerate(contents):
        with open(os.path.join(scratch, f"t{i}.txt"), "wb") as f:
            f.write(content)
    with open(os.path.join(scratch, "packed.txt.gz"), "wb") as f:
        f.write(gzip.compress(b"p\nq"))
    whole = sorted(map(tuple, read_lines(spark, scratch).collect()))
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", -1)
    assert whole == sorted(map(tuple, read_lines(spark, scratch).collect()))
    assert [r[2] for r in whole if r[0].endswith("t2.txt")] == ["a", "b", "c", ""]
    assert [r[2] for r in whole if r[0].endswith(".gz")] == ["p", "q"]


def test_a_pattern_of_names_is_not_looked_up_file_by_file(spark, scratch):
    for folder in ("a", "b [1]"):
        os.makedirs(f"{scratch}/in/{folder}")
        for i in range(50):
            with open(f"{scratch}/in/{folder}/{i}.{'txt' if i else 'md'}", "w") as f:
                f.write(f"{i}")
    with open(f"{scratch}/in/beside.txt", "w") as f:
        f.write("not in a folder")
    spark.sparkContext.setJobGroup("pattern", "")
    lines = read_lines(spark, f"{scratch}/in/*/*.txt")
    spark.sparkContext.setJobGroup("others", "")
    assert sorted(int(r["value"]) for r in lines.collect()) == sorted([*range(1, 50)] * 2)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("pattern") for s in status.getJobInfo(job).stageIds]
    assert stages and all(stage.numTasks < 98 for stage in stages if stage)
