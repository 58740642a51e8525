"""Exact SentencePiece encoding that segments each distinct word once.

A text is a row of chunks: white-space markers and the word after them. No piece of the
vocabulary has a marker after another character, so merges never cross the start of a chunk,
and the ids of a text are those of its chunks in order. Words repeat a lot, so each task keeps a
table of its distinct chunks, segments each once and joins the ids back by position. A table
over the whole corpus would send every word through two shuffles; a task's needs none."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")
SLICE = 256  # rows that are converted at a time
TABLE_CHUNKS = 250_000  # after which a task begins a new table; the chunks of one slice always fit


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of a model file at a local path or in any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@lru_cache(maxsize=2)
def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of a model; ValueError if its pieces may cross the start of a word or it
    changes white space or letters first."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = any(MARKER in sp.id_to_piece(i).lstrip(MARKER) for i in range(sp.get_piece_size()))
    probe = "  a  Åﬁ é　  "
    if crossing or sp.decode(sp.encode(probe)) != probe or not sp.encode("a") == sp.encode(["a"])[0]:
        raise ValueError("this model can't be encoded word by word")
    return sp


def encode_texts(sp: sentencepiece.SentencePieceProcessor, texts: Iterable[str | None],
                 table: dict[str, bytes]) -> Iterator[np.ndarray]:
    """The ids of each text, by way of `table`, which gets the packed ids of each new chunk. The
    table is emptied after the last text if it has grown large."""
    rows = [CHUNK.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
    if new := list(set(chain.from_iterable(rows)).difference(table)):
        # the processor puts a marker before what it encodes, which stands for the chunk's first
        for word, ids in zip(new, sp.encode([c[1:] for c in new], num_threads=1)):
            table[word] = array("i", ids).tobytes()
        if " " in new:  # a lone marker at the end of a text
            table[" "] = array("i", [sp.piece_to_id(MARKER)]).tobytes()
    for row in rows:
        yield np.frombuffer(b"".join(map(table.__getitem__, row)), np.int32)
    if len(table) > TABLE_CHUNKS:
        table.clear()


def _with_column(docs: DataFrame, name: str, kind: DataType, convert: Callable) -> DataFrame:
    """`docs` with a column that `convert` makes from an iterator over parts of them, each of
    SLICE rows. A batch from Spark may hold much text, so its results leave in small parts."""
    kept = [c for c in docs.columns if c != name]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE))
        for part, new in convert(parts):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), new], names=[*kept, name])
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with the SentencePiece ids of a text column, without begin or end ids; none for a
    null or empty text. An existing column `ids_col` is replaced."""
    def convert(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        sp, table = load(model), {}
        for part in parts:
            ids = list(encode_texts(sp, part.column(text_col).to_pylist(), table))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield part, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
    return _with_column(docs, ids_col, ArrayType(IntegerType()), convert)


def decode(docs: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`docs` with the text of a column of ids; empty for null. An existing column `text_col` is
    replaced."""
    def convert(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        sp = load(model)
        for part in parts:
            ids = part.column(ids_col)
            flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            rows = [[] if null else flat[a:b].tolist() for null, a, b in zip(ids.is_null().to_pylist(), ends, ends[1:])]
            yield part, pa.array(sp.decode(rows), pa.string())
    return _with_column(docs, text_col, StringType(), convert)
