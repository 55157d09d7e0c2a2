"""A tokenised corpus as flat binary files that training jobs map into memory.

A folder holds, for each part, three files of little-endian integers:
- ``NAME.ids``: the token ids of its documents, one after the other, unsigned,
  2 bytes each (4 if the vocabulary needs them);
- ``NAME.offsets``: where each document begins in the part, and the part's
  length at the end, unsigned, 8 bytes each;
- ``NAME.docs``: the documents' ids, signed, 8 bytes each (the smallest
  such number stands for a missing id).
``index.json`` lists the parts in order with their base: the tokens of all parts
before.  A document's place in the corpus is its part's base plus its offset."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers, texts
from mailplan.llm.tokens import task_encoder, tokenizer_file
from mailplan.session import output_path

END_ID = 1
NO_ID = -(1 << 63)
ROWS = 2000


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there.  Spark's names for S3 and for
    the mounted workspace of some clusters are put into the form that tasks can open."""
    return fs.FileSystem.from_uri(re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", path)))


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the system can, else read."""
    store, name = _place(path)
    if not store.get_file_info(name).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with store.open_input_file(name) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> list[dict]:
    """Write ``docs`` (an integer doc_id, text) to the new folder ``path``, which
    all executors share, in ascending order of doc_id, and return the index.

    Every document, also an empty or null one, ends with ``end_id``.  Missing
    ids come first; rows with the same id are ordered by text.  Tasks stream to
    files of their own name and only files of tasks that ended well are listed,
    so a lost executor leaves no trace in the corpus."""
    ready_workers()
    store, folder = _place(path)
    store.create_dir(folder, recursive=True)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, at, offsets, ids = task_encoder(definition.value), 0, [0], []
        end = np.array([end_id], coder.dtype).tobytes()
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        target, place = _place(path)
        with target.open_output_stream(f"{place}/{name}.ids") as out:
            for b in batches:
                for x in coder.encode(b.column("text")):
                    out.write(x + end)
                    at += len(x) // coder.dtype.itemsize + 1
                    offsets.append(at)
                ids.append(b.column("doc_id").to_numpy().astype("<i8"))
        with target.open_output_stream(f"{place}/{name}.offsets") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        with target.open_output_stream(f"{place}/{name}.docs") as out:
            out.write(b"".join(x.tobytes() for x in ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name]), pa.array([coder.dtype.str]), pa.array([len(offsets) - 1]), pa.array([at])],
            ["part", "name", "dtype", "documents", "tokens"])

    rows = texts(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    parts = sorted(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(write, "part int, name string, dtype string, documents long, tokens long").collect())
    bases = [0, *accumulate(p.tokens for p in parts)]
    index = [{"name": p.name, "dtype": p.dtype, "documents": p.documents, "tokens": p.tokens, "base": base}
             for p, base in zip(parts, bases)]
    with store.open_output_stream(f"{folder}/index.json") as out:
        out.write(json.dumps(index).encode())
    return index


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of each document in the folder ``path``: its place
    in the corpus and its tokens as little-endian unsigned 32-bit integers."""
    ready_workers()
    store, folder = _place(path)
    with store.open_input_stream(f"{folder}/index.json") as f:
        index = [p for p in json.loads(f.read()) if p["documents"]]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in b.itertuples():
                ids = _mapped(f"{path}/{part.name}.ids", part.dtype)
                offsets, docs = _mapped(f"{path}/{part.name}.offsets", "<u8"), _mapped(f"{path}/{part.name}.docs", "<i8")
                for low in range(0, len(docs), ROWS):
                    ends = offsets[low:low + ROWS + 1].astype(np.int64)
                    yield pd.DataFrame({
                        "doc_id": docs[low:low + ROWS].astype(np.int64), "start": ends[:-1] + part.base,
                        "ids": [ids[x:y].astype("<u4").tobytes() for x, y in zip(ends, ends[1:])]})

    parts = spark.createDataFrame([(p["name"], p["dtype"], p["base"]) for p in index], "name string, dtype string, base long")
    return (parts.repartition(max(1, len(index))).mapInPandas(read, "doc_id long, start long, ids binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))))


def token_file_digests(spark, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    path = output_path(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
