"""SentencePiece ids of whole texts through a table of distinct chunks.

The model writes a space as a marker character and none of its pieces crosses
from a word into the next marker, so a text is a row of marked words that are
segmented independently. Each task segments every distinct marked word of a
batch once, in one table, and joins the ids back by position. Ids and decoded
text equal the library's ``encode`` and ``decode``.

NULL counts as the empty text: no ids, decoded as the empty text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runaudit.llm.common import in_tasks

MARKER = "▁"
#: Distinct chunks at which a task starts its table anew; this bounds memory and changes no result.
TABLE_ROWS = 500_000
_CHUNK = re.compile(" +[^ ]*")


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes (a vocabulary: about a megabyte), from a local path or any Spark can read."""
    try:
        with open(path, "rb") as file:
            return file.read()
    except OSError:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def chunks(text: str) -> list[str]:
    """Marked words of a text, each without its first marker (the library adds that one)."""
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [c[1:] for c in _CHUNK.findall(" " + text)]


def separable(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a marker after another character, and texts are taken as they are."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(MARKER in p.lstrip(MARKER) for p in pieces) \
        and processor.encode("a  b ", out_type=str)[0].startswith(MARKER) \
        and processor.decode(processor.encode(" a  b ")) == " a  b "


class _Numbers(dict):
    """Numbers distinct chunks in the order they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = number = len(self)
        return number


class ChunkTable:
    """Segments each distinct chunk once and joins its ids back by position."""

    def __init__(self, model: bytes):
        self.processor = _processor(model)
        self.whole = not separable(self.processor)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.opens = np.array([p.startswith(MARKER) for p in pieces])
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.span = np.zeros((0, 2), np.int64)  # where each chunk's ids start and end

    def _segment(self, new: list[str]) -> None:
        """Add the ids of chunks that the table lacks."""
        size, found = np.zeros(len(new), np.int64), []
        for at in range(0, len(new), 200):
            part = new[at:at + 200]
            if all(part) and not any(c[0] == " " for c in part):  # one marker each: split where a piece opens with it
                ids = np.array(self.processor.encode(" ".join(part)), np.int32)
                size[at:at + 200] = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
            else:
                rows = [self.processor.encode(c) if c else [self.processor.piece_to_id(MARKER)] for c in part]
                ids = np.array([i for r in rows for i in r], np.int32)
                size[at:at + 200] = [len(r) for r in rows]
            found.append(ids)
        end = len(self.ids) + np.cumsum(size)
        self.ids = np.concatenate([self.ids, *found])
        self.span = np.concatenate((self.span, np.stack((end - size, end), 1)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's start in it (and the end of the last)."""
        if self.whole:  # pieces may cross words: no table can be used
            rows = [self.processor.encode(t) for t in texts]
            return np.array([i for r in rows for i in r], np.int32), np.cumsum([0, *map(len, rows)])
        if len(self.numbers) > TABLE_ROWS:
            self._clear()
        parts = [chunks(t) for t in texts]
        n = sum(map(len, parts))
        chunk = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, n)
        self._segment(self.numbers.new)
        self.numbers.new = []
        start, end = self.span[chunk].T
        begin = np.concatenate(([0], np.cumsum(end - start)))
        take = np.arange(begin[-1]) + np.repeat(start - begin[:-1], end - start)
        return self.ids[take], begin[np.cumsum([0, *map(len, parts)])]


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the ids of each whole text, and the text decoded from them.

    All columns are kept but those named like the new ones, which are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (ids, decoded)]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False)),
                           T.StructField(decoded, T.StringType())])
    names, added = [f.name for f in kept], [ids, decoded]
    source = docs.select(*names, text).toDF(*map(str, range(len(names) + 1)))  # any names may clash with a helper's
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        table = ChunkTable(shared.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found, sizes, texts = [], [0], []
            for at in range(0, batch.num_rows, 500):  # bounds the words held as Python strings
                own, start = table.encode(batch.column(len(names)).slice(at, 500).fill_null("").to_pylist())
                texts += [table.processor.decode(own[a:b].tolist()) for a, b in pairwise(start.tolist())]
                found.append(own)
                sizes += np.diff(start).tolist()
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(found)))
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], lists, pa.array(texts, pa.string())], [*names, *added])
        return step

    return in_tasks(source, make, schema)
