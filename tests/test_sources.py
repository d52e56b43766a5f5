import os
import tempfile

from cardledger.operators import statements as S
from cardledger.sources.files import decoded_files, file_texts, json_pages, statement_files

from golden import GOLDEN_ENTRIES, GOLDEN_LINES


def test_text_files_give_the_same_entries_as_the_tables(spark):
    # An invented statement written as a text file with two pages.
    root = tempfile.mkdtemp(prefix="cardledger-files-")
    folder = os.path.join(root, "statements", "42")
    os.makedirs(folder)
    with open(os.path.join(folder, "2024-01.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES[:12]) + "\f" + "\n".join(GOLDEN_LINES[12:]))
    uploads, pages = statement_files(spark, root, pattern="*.txt")
    up = uploads.collect()
    assert len(up) == 1 and up[0].account_id == 42 and up[0].page_count == 2
    entries = S.statement_entries(S.statement_texts(uploads, pages), default_year=1999).orderBy("line_no").collect()
    got = [(r.line_no - 1, r.kind, r.trans_date, r.post_date, r.description, r.category, r.amount) for r in entries]
    assert got == GOLDEN_ENTRIES
    assert {r.account_id for r in entries} == {42}


def test_an_unreadable_file_stops_nothing(spark, tmp_path):
    for name, content in {"1.json": b'["a", null, "b"]', "2.json": b'["a", nu', "3.json": b"[]", "4.json": b"\xff", "note.txt": b""}.items():
        (tmp_path / name).write_bytes(content)
    found = {r.doc_id: r for r in file_texts(decoded_files(spark, str(tmp_path), json_pages, "*.json")).collect()}
    assert {doc: (r.readable, r.pages, r.text) for doc, r in found.items()} == {
        1: (True, 3, "a\n\nb"), 2: (False, None, None), 3: (True, 0, ""), 4: (False, None, None)}
    assert found[2].error.startswith("JSONDecodeError") and found[1].error is None
    assert decoded_files(spark, str(tmp_path), json_pages, "*.pdf").count() == 0


def test_many_files_share_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for k in range(20 * cores):
        (tmp_path / f"{k}.json").write_text(f'["{k}"]')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1b")
    try:
        files = decoded_files(spark, str(tmp_path), json_pages)
        assert files.rdd.getNumPartitions() < 20 * cores
        assert {r.doc_id: r.text for r in file_texts(files).collect()} == {k: str(k) for k in range(20 * cores)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
