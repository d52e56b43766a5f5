"""Statement files on storage as upload and page tables.

``decoded_files`` scans a folder of statement files with Spark's
``binaryFile`` source and decodes each file by itself on the executors. A file
that its decoder rejects becomes a row with an error, and the others are read
all the same.

The decoder is a plain function ``bytes -> list[str | None]`` (one entry per
page, None for a page without text). ``text_pages`` reads UTF-8 text with
pages separated by form feeds, the layout text extractors write, ``json_pages``
a JSON array of pages. ``pdf_pages`` uses an installed PDF library when there
is one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import checkpoint_dir, ship_package

Decoder = Callable[[bytes], list]

#: Files are read by at most so many tasks for each core.
TASKS_PER_CORE = 16

FILE_SCHEMA = "path STRING, modified TIMESTAMP, length BIGINT, pages ARRAY<STRING>, error STRING"


def text_pages(content: bytes) -> list:
    """UTF-8 text, pages separated by form feeds."""
    return content.decode("utf-8", errors="replace").split("\f")


def json_pages(content: bytes) -> list:
    """A JSON array with the text of each page, null for a page without text."""
    pages = json.loads(content)
    if not isinstance(pages, list) or any(not isinstance(page, str | None) for page in pages):
        raise ValueError("the file holds no JSON array of page texts")
    return pages


def pdf_pages(content: bytes) -> list:
    """Page texts of a PDF, using pdfplumber when it is installed."""
    try:
        import io

        import pdfplumber
    except ImportError as err:
        raise ImportError("reading PDF statements needs the optional pdfplumber package") from err
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        return [page.extract_text() for page in pdf.pages]


def _decode(batches: Iterator[pa.RecordBatch], decoder: Decoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, errors = [], []
        for content in batch.column("content"):
            found, error = None, None
            try:
                found = decoder(content.as_py())
            except ImportError:
                # A missing package concerns every file.
                raise
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            pages.append(found)
            errors.append(error)
        own = batch.select(["path", "modified", "length"])
        yield own.append_column("pages", pa.array(pages, pa.list_(pa.string()))).append_column("error", pa.array(errors, pa.string()))


def decoded_files(spark: SparkSession, folder: str, decoder: Decoder = text_pages, pattern: str = "*") -> DataFrame:
    """One row per file under ``folder``: its path, time, length and pages, or the error that made it unreadable.

    An empty folder gives no rows. ``pattern`` selects files by name.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(folder)
    )
    found = files.select("path", F.col("modificationTime").alias("modified"), "length", "content")
    # Spark plans a task for every few small files; starting these would cost more than reading the files.
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return found.coalesce(tasks).mapInArrow(partial(_decode, decoder=decoder), FILE_SCHEMA)


def statement_files(spark: SparkSession, folder: str, decoder: Decoder = text_pages,
                    pattern: str = "*", account_pattern: str = r"/(\d+)/[^/]*$") -> tuple[DataFrame, DataFrame]:
    """Upload and page tables of the readable statement files under ``folder``.

    ``doc_id`` is a stable hash of the file path, ``uploaded_at`` the file's
    modification time, and ``account_id`` the number captured by
    ``account_pattern`` from the path (null when it does not match). The
    decoded files are checkpointed, since both tables are read from them.
    """
    checkpoint_dir(spark)
    files = decoded_files(spark, folder, decoder, pattern).where("error IS NULL").checkpoint()
    uploads = files.select(
        F.xxhash64("path").alias("doc_id"),
        F.regexp_extract("path", account_pattern, 1).try_cast("bigint").alias("account_id"),
        F.lit(None).cast("bigint").alias("upload_batch"),
        F.col("path").alias("file_name"),
        F.col("modified").alias("uploaded_at"),
        F.size("pages").alias("page_count"),
        F.col("length").alias("byte_size"),
    )
    pages = files.select(F.xxhash64("path").alias("doc_id"), F.posexplode("pages").alias("page_no", "page_text"))
    return uploads, pages.withColumn("page_no", F.col("page_no") + 1)


def file_texts(files: DataFrame, id_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """(doc_id, readable, pages, text, error) of decoded files: the whole text of each, or why it could not be read.

    ``id_pattern`` captures the number of a file in its path. Pages are joined
    by newlines; one without text counts as empty.
    """
    text = F.array_join("pages", "\n", "")
    return files.select(
        F.regexp_extract("path", id_pattern, 1).try_cast("bigint").alias("doc_id"),
        F.col("error").isNull().alias("readable"),
        F.when(F.col("error").isNull(), F.size("pages")).alias("pages"),
        F.when(F.col("error").isNull(), text).alias("text"),
        "error",
    )
