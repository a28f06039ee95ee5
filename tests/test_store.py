"""The store and the four commands on the classic three-sentence test file."""

import os

from pyspark.sql import functions as F

from sentvault.operators import lookup
from sentvault.sources import store as sentence_store
from sentvault.sources.store import SentenceStore
from sentvault.sources.text_files import file_sentences, ingest_files, read_lines

# The classic test text (its misspellings are part of the expected rows).
TEST_TEXT = "Paragaph line1. line2.\nParagraph lin3.\n"
EXPECTED = [("test.txt", 0, "Paragaph line1"), ("test.txt", 1, " line2"), ("test.txt", 2, "Paragraph lin3")]


def _write(folder, name, text, mode="w"):
    path = os.path.join(folder, name)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _rows(df):
    return [tuple(r) for r in df.orderBy("filename", "linenum").collect()]


def _store_with_test_file(spark, scratch):
    path = _write(scratch, "test.txt", TEST_TEXT)
    store = SentenceStore(spark, os.path.join(scratch, "store"))
    count = ingest_files(store, path, name="test.txt")
    return store, count


def test_four_commands(spark, scratch):
    store, count = _store_with_test_file(spark, scratch)
    assert count == 3
    rows = store.scan()
    assert _rows(rows) == EXPECTED
    assert [r[0] for r in lookup.first_match(rows, "test.txt", 0).collect()] == ["test.txt 0 Paragaph line1"]
    rng = lookup.between(rows, "test.txt", 0, 1).collect()
    assert [r["linenum"] for r in rng] == [0, 1]
    assert rng[0]["row_key"] == "test.txt 0 Paragaph line1"
    assert rng[1]["row_key"] == "test.txt 1  line2"
    assert [tuple(r) for r in lookup.file_rows(rows, "test.txt").collect()] == EXPECTED


def test_lookup_edges(spark, scratch):
    store, _ = _store_with_test_file(spark, scratch)
    rows = store.scan()
    for name, n in (("test.txt", 3), ("test.txt", -1), ("TEST.txt", 0), ("./test.txt", 0)):
        assert lookup.point(rows, name, n).count() == 0
    assert [r["linenum"] for r in lookup.between(rows, "test.txt", 1, 1).collect()] == [1]
    assert [r["linenum"] for r in lookup.between(rows, "test.txt", -5, 99).collect()] == [0, 1, 2]
    assert lookup.between(rows, "test.txt", 2, 0).count() == 0
    point = lookup.point(rows, "test.txt", 1).select("filename", "linenum", "line").collect()
    rng = lookup.between(rows, "test.txt", 1, 1).select("filename", "linenum", "line").collect()
    assert point == rng


def test_reingest_is_idempotent_and_keeps_old_tail(spark, scratch):
    store, _ = _store_with_test_file(spark, scratch)
    path = os.path.join(scratch, "test.txt")
    assert ingest_files(store, path, name="test.txt") == 3
    assert _rows(store.scan()) == EXPECTED
    _write(scratch, "test.txt", "X.")
    assert ingest_files(store, path, name="test.txt") == 1
    assert _rows(store.scan()) == [("test.txt", 0, "X")] + EXPECTED[1:]


def test_dot_slash_name_is_another_document(spark, scratch):
    store, _ = _store_with_test_file(spark, scratch)
    ingest_files(store, os.path.join(scratch, "test.txt"), name="./test.txt")
    rows = store.scan()
    assert rows.count() == 6
    assert rows.where(F.col("filename") == "./test.txt").count() == 3


def test_upsert_into_same_bucket_keeps_other_documents(spark, scratch):
    store, _ = _store_with_test_file(spark, scratch)
    b = store.bucket_of_name("test.txt")
    other = next(f"other{i}.txt" for i in range(1000) if store.bucket_of_name(f"other{i}.txt") == b)
    store.upsert(spark.createDataFrame([(other, 0, "o")], "filename string, linenum bigint, line string"))
    assert _rows(store.scan().where(F.col("filename") == "test.txt")) == EXPECTED
    assert store.scan(other).count() == 1


def test_scan_of_one_name_reads_one_bucket(spark, scratch):
    store = SentenceStore(spark, os.path.join(scratch, "store"), buckets=8)
    rows = spark.createDataFrame(
        [(f"doc{i}.txt", j, f"s{j}") for i in range(40) for j in range(3)], "filename string, linenum bigint, line string"
    )
    store.write(rows)
    one = store.scan("doc7.txt")
    assert sorted(r["linenum"] for r in one.collect()) == [0, 1, 2]
    bucket = store.bucket_of_name("doc7.txt")
    files = one.inputFiles()
    assert files and all(f"/bucket={bucket}/" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(filename), EqualTo(filename,doc7.txt)]" in plan


def test_layout_follows_the_size_of_the_data(spark, scratch, monkeypatch):
    monkeypatch.setattr(sentence_store, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(sentence_store, "TASK_BYTES", 2_000)
    seen = []
    for n in (50, 5_000):
        rows = spark.range(n).selectExpr("concat('doc', id % 500) as filename", "id as linenum", "'text' as line")
        store = SentenceStore(spark, os.path.join(scratch, f"store{n}")).write(rows)
        assert store.scan().count() == n
        seen.append((store.buckets, len(store.scan().inputFiles())))
        one = store.scan("doc7")
        assert one.count() == n // 500 + (n == 50) and len(one.inputFiles()) < max(3, seen[-1][1] // 50)
    assert seen[0][0] == 16 and seen[1][0] == 128 and seen[1][1] > 100


def test_commits_are_versions_and_readers_see_whole_versions(spark, scratch):
    store = SentenceStore(spark, os.path.join(scratch, "store"), buckets=4)
    first = spark.createDataFrame([("a", 0, "x"), ("b", 0, "y")], "filename string, linenum bigint, line string")
    store.write(first)
    v1 = store.version()
    old_reader = store.scan()
    store.upsert(spark.createDataFrame([("a", 0, "z"), ("a", 1, "w")], "filename string, linenum bigint, line string"))
    assert store.version() == v1 + 1
    # a reader that resolved the earlier version still sees it whole
    assert sorted(tuple(r) for r in old_reader.collect()) == [("a", 0, "x"), ("b", 0, "y")]
    assert sorted(tuple(r) for r in store.scan().collect()) == [("a", 0, "z"), ("a", 1, "w"), ("b", 0, "y")]
    store.compact()
    assert sorted(tuple(r) for r in store.scan().collect()) == [("a", 0, "z"), ("a", 1, "w"), ("b", 0, "y")]
    reopened = SentenceStore(spark, os.path.join(scratch, "store"), buckets=99)
    assert reopened.buckets == 4


def test_versioned_upsert_is_order_free(spark, scratch):
    schema = "filename string, linenum bigint, line string, v_at timestamp, v_id bigint"
    late = spark.createDataFrame([("f", 0, "old", None, 1), ("f", 1, "old1", None, 1)], schema).withColumn(
        "v_at", F.lit("2026-03-01 00:00:00").cast("timestamp")
    )
    later = spark.createDataFrame([("f", 0, "new", None, 2)], schema).withColumn(
        "v_at", F.lit("2026-03-02 00:00:00").cast("timestamp")
    )
    a = SentenceStore(spark, os.path.join(scratch, "a"))
    a.upsert(later, versioned=True)
    a.upsert(late, versioned=True)
    a.upsert(late, versioned=True)
    assert sorted(tuple(r) for r in a.scan().collect()) == [("f", 0, "new"), ("f", 1, "old1")]


def test_directory_is_one_document_or_one_per_file(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    _write(folder, "b.txt", "b1. b2\n")
    _write(folder, "a.txt", "a1\na2.")
    _write(folder, "empty.txt", "")
    whole = _rows(file_sentences(spark, folder))
    assert whole == [(folder, 0, "a1"), (folder, 1, "a2"), (folder, 2, "b1"), (folder, 3, " b2")]
    per_file = _rows(file_sentences(spark, folder, per_file=True))
    assert per_file == [
        (os.path.join(folder, "a.txt"), 0, "a1"),
        (os.path.join(folder, "a.txt"), 1, "a2"),
        (os.path.join(folder, "b.txt"), 0, "b1"),
        (os.path.join(folder, "b.txt"), 1, " b2"),
    ]


def test_line_endings_and_invalid_bytes(spark, scratch):
    path = _write(scratch, "mixed.txt", "a\r\nb\rc\n")
    assert [tuple(r)[2] for r in _rows(file_sentences(spark, path))] == ["a", "b", "c"]
    bad = os.path.join(scratch, "bad.txt")
    with open(bad, "wb") as f:
        f.write(b"ok\xff.\n")
    assert [r["value"] for r in read_lines(spark, bad).collect()] == ["ok\ufffd."]


def test_large_file_same_rows_for_any_split_size(spark, scratch):
    text = "".join(f"line {i}. part {i % 7}.{'.' if i % 5 == 0 else ''}\n" for i in range(40000))
    path = _write(scratch, "big.txt", text)
    default = _rows(file_sentences(spark, path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        small_splits = _rows(file_sentences(spark, path))
        assert spark.read.text(path).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert small_splits == default
    assert [r[1] for r in default] == list(range(len(default)))


def test_second_writer_of_a_version_fails(spark, scratch):
    from sentvault.session import HadoopFS

    fs = HadoopFS(spark, scratch)
    target = os.path.join(scratch, "v00000001.json")
    fs.write_text_atomic(target, '{"version": 1}')
    try:
        fs.write_text_atomic(target, '{"version": 1, "other": true}')
        raised = False
    except RuntimeError:
        raised = True
    assert raised
    assert fs.read_text(target) == '{"version": 1}'
    # the losing writer leaves no temporary file behind
    assert fs.list_names(scratch) == ["v00000001.json"]


def test_store_reads_back_after_reopening(spark, scratch):
    root = os.path.join(scratch, "store")
    rows = spark.createDataFrame([("a", 0, None), ("a", 1, "")], "filename string, linenum bigint, line string")
    SentenceStore(spark, root, buckets=3).write(rows)
    again = SentenceStore(spark, root)
    assert again.buckets == 3
    got = sorted((tuple(r) for r in again.scan().collect()), key=lambda r: r[1])
    assert got == [("a", 0, None), ("a", 1, "")]


def test_commands_on_the_classic_file(spark, scratch):
    from sentvault import commands

    path = _write(scratch, "test.txt", TEST_TEXT)
    store = SentenceStore(spark, os.path.join(scratch, "store"))
    assert commands.ingest(store, path, name="test.txt") == 3
    assert commands.fetch_row(store, "test.txt", 0) == "test.txt 0 Paragaph line1"
    assert commands.fetch_row(store, "test.txt", 3) is None
    assert commands.fetch_row(store, "TEST.txt", 0) is None
    rng = commands.fetch_range(store, "test.txt", 0, 1).collect()
    assert [(r["row_key"], r["linenum"]) for r in rng] == [("test.txt 0 Paragaph line1", 0), ("test.txt 1  line2", 1)]
    assert [tuple(r) for r in commands.fetch_file(store, "test.txt").collect()] == EXPECTED


def test_scan_names_reads_only_requested_buckets(spark, scratch):
    store = SentenceStore(spark, os.path.join(scratch, "store"), buckets=8)
    rows = spark.createDataFrame(
        [(f"doc{i}.txt", j, f"s{j}") for i in range(40) for j in range(2)], "filename string, linenum bigint, line string"
    )
    store.write(rows)
    names = spark.createDataFrame([("doc3.txt",), ("doc3.txt",), ("nobody",), (None,)], "name string")
    wanted = {store.bucket_of_name("doc3.txt"), store.bucket_of_name("nobody")}
    got = store.scan_names(names)
    assert all(any(f"/bucket={b}/" in f for b in wanted) for f in got.inputFiles())
    assert got.where("filename = 'doc3.txt'").count() == 2


def test_merge_on_read_upserts_equal_rewrites(spark, scratch):
    import random

    schema = "filename string, linenum bigint, line string, v_at timestamp, v_id bigint"
    rng = random.Random(5)
    batches = []
    for i in range(12):
        rows = []
        for _ in range(rng.randint(1, 6)):
            v = rng.randint(1, 5)
            rows.append((f"d{rng.randint(0, 5)}", rng.randint(0, 4), f"text {i} v{v}", None, v))
        # one batch holds at most one row per key, as one call does
        uniq = {(r[0], r[1]): r for r in rows}
        batches.append(spark.createDataFrame(list(uniq.values()), schema).withColumn(
            "v_at", F.lit("2026-03-01 00:00:00").cast("timestamp")
        ))
    start = spark.createDataFrame([("d1", 0, "stored", None, None), ("d9", 3, None, None, None)], schema)
    cow = SentenceStore(spark, os.path.join(scratch, "cow"), buckets=4)
    mor = SentenceStore(spark, os.path.join(scratch, "mor"), buckets=4)
    cow.write(start)
    mor.write(start)
    for b in batches:
        cow.upsert(b, versioned=True)
        mor.upsert(b, versioned=True, merge_on_read=True, max_deltas=3)
    assert sorted(map(tuple, mor.scan(with_versions=True).collect()), key=str) == sorted(
        map(tuple, cow.scan(with_versions=True).collect()), key=str
    )
    assert sorted(map(tuple, mor.scan("d1").collect()), key=str) == sorted(
        map(tuple, cow.scan("d1").collect()), key=str
    )
    # compaction kept every bucket within the delta limit
    manifest = mor._latest_manifest()
    assert all(len(d) <= 3 for d in manifest.get("deltas", {}).values())
    # a full compaction folds the deltas away
    mor.compact()
    assert mor._latest_manifest().get("deltas") == {}
    assert sorted(map(tuple, mor.scan().collect()), key=str) == sorted(map(tuple, cow.scan().collect()), key=str)


def test_merge_on_read_readers_keep_their_version(spark, scratch):
    schema = "filename string, linenum bigint, line string, v_at timestamp, v_id bigint"
    store = SentenceStore(spark, os.path.join(scratch, "store"), buckets=2)
    store.write(spark.createDataFrame([("a", 0, "x", None, None)], schema))
    before = store.scan()
    newer = spark.createDataFrame([("a", 0, "y", None, 7), ("a", 1, "z", None, 7)], schema).withColumn(
        "v_at", F.lit("2026-03-01 00:00:00").cast("timestamp")
    )
    store.upsert(newer, versioned=True, merge_on_read=True)
    assert sorted(map(tuple, before.collect())) == [("a", 0, "x")]
    assert sorted(map(tuple, store.scan().collect())) == [("a", 0, "y"), ("a", 1, "z")]


def test_scan_of_one_name_with_deltas_reads_its_bucket_only(spark, scratch):
    schema = "filename string, linenum bigint, line string, v_at timestamp, v_id bigint"
    store = SentenceStore(spark, os.path.join(scratch, "store"), buckets=8)
    store.write(spark.createDataFrame([(f"doc{i}", 0, "x", None, None) for i in range(30)], schema))
    delta = spark.createDataFrame([("doc4", 0, "y", None, 3), ("doc4", 1, "z", None, 3)], schema).withColumn(
        "v_at", F.lit("2026-03-01 00:00:00").cast("timestamp")
    )
    store.upsert(delta, versioned=True, merge_on_read=True)
    one = store.scan("doc4")
    bucket = store.bucket_of_name("doc4")
    assert all(f"/bucket={bucket}/" in f for f in one.inputFiles())
    assert sorted(map(tuple, one.collect())) == [("doc4", 0, "y"), ("doc4", 1, "z")]
