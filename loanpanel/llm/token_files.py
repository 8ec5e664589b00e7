"""Token ids as flat binary files that a training loader can memory-map.

Documents are laid out in ascending id order over a row of parts. Each part is
three flat little-endian files: `tokens` (unsigned 16-bit ids, or 32-bit for
vocabularies beyond 65,536), `offsets` (unsigned 64-bit, where each document
begins within the part, and the part's length at the end) and `documents`
(signed 64-bit document ids). The table `parts` beside them has one row a part
with the number of tokens before it, a prefix sum over the parts' lengths, so
a document's place in the whole corpus is its part's base plus its offset.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.word_ids import WordIds
from loanpanel.plans.sinks import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
NO_ID = np.iinfo(np.int64).min  # stands for a null document id
_READ_TOKENS = 1 << 21

_ENCODERS: dict[str, WordIds] = {}


def _encoder(definition: str) -> WordIds:
    """The encoder of a tokenizer; kept while a worker lives, so that it knows most words of the next task."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordIds(definition)
    return _ENCODERS[definition]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode `text` of every row of `docs`, write the files in order of `doc_id`, and return the parts' table.

    `folder` must be reachable by every executor under the same name. Each text
    is followed by `end_id`; a null or empty text is that id alone. Rows
    without an id come first, repeated ids are all kept, and an empty table
    gives no parts. A part is written under a temporary name and then renamed,
    so a task that runs again after a loss replaces it by the same bytes.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        lengths, ids = [], []
        name = f"{root}/{part:06d}"
        out = None
        for batch in batches:
            out = out or store.open_output_stream(f"{name}.tokens.{attempt}")
            ids.append(np.array(batch["doc_id"].fill_null(int(NO_ID)), np.int64))
            for texts in w.pieces_of(batch["text"], 1 << 22):
                coded, sizes = encoder.encode(texts, end_id)
                lengths.append(sizes)
                out.write(coded.tobytes())
        if out is None:
            return
        out.close()
        offsets = np.r_[0, np.cumsum(np.concatenate(lengths))].astype("<u8")
        for what, data in (("offsets", offsets), ("documents", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{name}.{what}.{attempt}") as f:
                f.write(data.tobytes())
        for what in ("tokens", "offsets", "documents"):
            store.move(f"{name}.{what}.{attempt}", f"{name}.{what}")
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])], "token_bytes": [encoder.kind.itemsize]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(write, "part long, n_docs long, n_tokens long, token_bytes long")
    parts.write.parquet(f"{folder}/lengths")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    lengths = docs.sparkSession.read.parquet(f"{folder}/lengths")
    lengths.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files in `folder`: doc_id, start, n_tokens and ids (binary, 32-bit each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def mapped(part: int, what: str, kind: str) -> np.ndarray:
            path = f"{root}/{part:06d}.{what}"
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(path, kind, "r")
            with store.open_input_file(path) as f:
                return np.frombuffer(f.read(), kind)

        for row in (r for b in batches for r in b.to_pylist()):
            tokens = mapped(row["part"], "tokens", f"<u{row['token_bytes']}")
            offsets, ids = mapped(row["part"], "offsets", "<u8").astype(np.int64), mapped(row["part"], "documents", "<i8")
            cuts = np.unique(np.r_[0, np.searchsorted(offsets, np.arange(_READ_TOKENS, offsets[-1], _READ_TOKENS)), len(ids)])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                at = offsets[a : b + 1]
                data = pa.py_buffer(tokens[at[0] : at[-1]].astype("<u4").tobytes())
                places = pa.py_buffer((4 * (at - at[0])).astype(np.int64).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(ids[a:b]), pa.int64(), mask=np.array(ids[a:b]) == NO_ID),
                        pa.array(row["base"] + at[:-1], pa.int64()),
                        pa.array(np.diff(at), pa.int64()),
                        pa.Array.from_buffers(pa.large_binary(), b - a, [None, places, data]).cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition("part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_offsets(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids as flat files, read them back, and give each document's place and checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
