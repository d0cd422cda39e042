"""Alignment of two tokenizers' tokens on the same texts.

One side is a byte-level BPE vocabulary, the other a SentencePiece model, which
puts a space before a text; so both sides encode that space and the text. Where
a token of each side ends at the same byte, the text is cut. The tokens between
two cuts are a group, and each token of one side is linked with each token of
the other in its group.

The merge runs in lockstep: one state vector holds the pointers of all texts of
a slice, and each step moves every text past its next token end on either side,
emits the groups that end there, and drops the finished texts. Texts of similar
length share a slice, so no step waits for a few long ones.

How often two tokens are linked is counted over all texts. Texts lie in blocks;
a block asks once for each distinct link in it, so hot links cost one row a block
rather than one a text, and no table of links is broadcast.

NULL and empty texts, and those that either side cannot give back byte by byte,
have no tokens. Rows are counted one by one, so repeated texts count as often as
they occur.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runaudit.llm.common import in_tasks
from runaudit.llm.pieces import MARKER, chunks, separable
from runaudit.sources.store import write_part

#: How a byte-level vocabulary splits a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that a task aligns at a time; it bounds memory and changes no result.
SLICE_BYTES = 1_500_000
#: Distinct words at which a task starts its table anew; this bounds memory and changes no result.
WORDS_HELD = 150_000
#: A space between other white space, or between it and the end of the text.
_SPACED = re.compile(r"\s (?:\s|\Z)")
#: Links of a group beyond which its repeated tokens are counted before they are paired.
LARGE_GROUP = 4_096


class Strings:
    """Byte strings in one buffer, joined by number without a Python loop."""

    def __init__(self, strings: list[bytes]):
        self.size = np.array(list(map(len, strings)), np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings one after another, and where each ends."""
        size = self.size[numbers]
        end = np.cumsum(size)
        take = np.arange(end[-1] if len(end) else 0) + np.repeat(self.start[numbers] - end + size, size)
        return self.data[take].tobytes(), end


def byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteVocabulary:
    """Byte-level BPE from a ``tokenizers`` JSON file; special tokens in a text are plain text."""

    def __init__(self, model: bytes):
        settings = json.loads(model)
        letters = byte_letters()
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): k for entry, k in settings["model"]["vocab"].items() if entry not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for entry, k in ranks.items():
            self.tokens[k] = entry
        merged = [ranks[bytes(letters[c] for c in "".join(pair.split(" ") if isinstance(pair, str) else pair))]
                  for pair in settings["model"]["merges"]]
        self.fast = None
        if merged == sorted(merged):  # merges in the order of ids: the quicker library gives the same tokens
            self.fast = tiktoken.Encoding("tokens", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        else:
            self.slow = tokenizers.Tokenizer.from_str(model.decode())
            self.slow.encode_special_tokens = True


    def encode(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text) if self.fast else self.slow.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _byte_side(model: bytes) -> ByteVocabulary:
    return ByteVocabulary(model)


class Words(dict):
    """Numbers distinct words, and holds the tokens of both sides for each.

    A word stands after a space. No token of either side crosses from a word
    into that space, so each distinct word is encoded once; texts where white
    space of several kinds meets are one word.
    """

    def __init__(self, byte_side: ByteVocabulary, piece_model: bytes):
        self.byte_side = byte_side
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.whole = not separable(self.processor)
        self.pieces = _piece_bytes(self.processor)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.sides = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in range(2)]  # ids of all words, and each word's end
        self.lossless = np.zeros(0, bool)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def _learn(self) -> None:
        a = [self.byte_side.encode(" " + w) for w in self.new]
        b = [ids or [self.processor.piece_to_id(MARKER)] for ids in self.processor.encode(self.new, num_threads=1)]
        same = [b"".join([self.pieces[k] for k in ids]) == b" " + w.encode() for ids, w in zip(b, self.new, strict=True)]
        self.lossless = np.concatenate((self.lossless, same))
        self.sides = [(np.concatenate((ids, np.fromiter(chain.from_iterable(rows), np.int32))),
                       np.concatenate((end, end[-1] + np.cumsum(list(map(len, rows))))))
                      for (ids, end), rows in zip(self.sides, (a, b), strict=True)]
        self.new = []

    def encode(self, texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """For each side the tokens of all texts and each text's first (and the end of the last); texts that come back whole."""
        if len(self) > WORDS_HELD:
            self.restart()
        words = [[t] if t and (self.whole or _SPACED.search(t)) else chunks(t) for t in texts]
        first = np.cumsum([0, *map(len, words)])
        word = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, first[-1])
        if self.new:
            self._learn()
        out = []
        for ids, end in self.sides:
            size = end[word + 1] - end[word]
            start = np.concatenate(([0], np.cumsum(size)))
            out.append((ids[np.arange(start[-1]) + np.repeat(end[word] - start[:-1], size)].astype(np.int64), start[first]))
        lost = np.concatenate(([0], np.cumsum(~self.lossless[word])))[first]
        return out, (np.diff(lost) == 0) & np.array([MARKER not in t for t in texts], bool)


def _piece_bytes(processor) -> list[bytes]:
    out = []
    for k in range(processor.get_piece_size()):
        piece = processor.id_to_piece(k)
        out.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(k) else piece.replace(MARKER, " ").encode())
    return out


def piece_count(model: bytes) -> int:
    """Size of a SentencePiece vocabulary: by it, a pair of ids is one number."""
    return sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()


def groups(a_end: np.ndarray, a_start: np.ndarray, b_end: np.ndarray, b_start: np.ndarray) -> np.ndarray:
    """Groups of all texts: rows of text, first token and end on side A, first token and end on side B.

    ``a_end`` holds the byte at which each token ends within its text,
    ``a_start`` each text's first token and the end of the last; B likewise.
    Both sides of a text end at the same byte.
    """
    texts = np.flatnonzero(np.diff(a_start))
    state = np.stack((texts, a_start[texts], b_start[texts], a_start[texts + 1]))  # text, pointers, the end on side A
    found = [np.zeros((4, 0), np.int64)]
    while state.shape[1]:
        left, right = a_end[state[1]], b_end[state[2]]
        state[1] += left <= right
        state[2] += right <= left
        cut = (left == right).nonzero()[0]
        if len(cut):
            ended = state[:, cut]
            found.append(ended)
            if (ended[1] == ended[3]).any():
                state = state[:, state[1] < state[3]]
    text, a_to, b_to, _ = np.concatenate(found, 1)
    order = np.argsort(text, kind="stable")
    text, a_to, b_to = text[order], a_to[order], b_to[order]
    # a group starts where the one before it ended; texts lie one after another
    return np.stack((text, *(np.concatenate(([0], to))[:-1] if k == 0 else to for to in (a_to, b_to) for k in (0, 1))))


def links(a: np.ndarray, b: np.ndarray, found: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of each text: text, pair (``a * width + b``), and how many links it has there."""
    text, a_from, a_to, b_from, b_to = found
    p, q = a_to - a_from, b_to - b_from
    span = (int(a.max(initial=0)) + 1) * width  # a text's pairs lie between its number times this and the next
    single, large = p * q == 1, p * q > LARGE_GROUP
    small = np.flatnonzero(~single & ~large)
    size = (p * q)[small]
    group = np.repeat(small, size)
    at = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    near, far = np.divmod(at, q[group])
    key, times = np.unique(np.concatenate((
        text[single] * span + a[a_from[single]] * width + b[b_from[single]],
        text[group] * span + a[a_from[group] + near] * width + b[b_from[group] + far])), return_counts=True)
    if large.any():
        keys, counts = [key], [times]
        for k in np.flatnonzero(large):
            (x, m), (y, n) = (np.unique(side, return_counts=True) for side in (a[a_from[k]:a_to[k]], b[b_from[k]:b_to[k]]))
            keys.append((text[k] * span + x[:, None] * width + y).ravel())
            counts.append(np.outer(m, n).ravel())
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.zeros(len(key), np.int64)
        np.add.at(times, place, np.concatenate(counts))
    return *np.divmod(key, span), times


class Aligner:
    """Both vocabularies in one task, and the texts that it aligns slice by slice."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        byte_side = _byte_side(byte_model)
        self.words = Words(byte_side, piece_model)
        pieces = self.words.pieces
        self.sizes = [np.array(list(map(len, tokens)), np.int64) for tokens in (byte_side.tokens, pieces)]
        self.width = len(pieces)
        # decimal ids with what follows them in a group's text: of A inside and last, of B inside and last
        count = max(len(byte_side.tokens), len(pieces))
        self.labels = Strings([b"%d%c" % (k, mark) for mark in b",|,;" for k in range(count)])
        self.count = count

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Columns of one row per text; see ``align``."""
        sides, same = self.words.encode(texts)
        tokens, starts, ends = [], [], []
        for (ids, start), sizes in zip(sides, self.sizes, strict=True):
            count = np.diff(start)
            if not same.all():
                ids = ids[np.repeat(same, count)]
                count = count * same
                start = np.concatenate(([0], np.cumsum(count)))
            end = np.concatenate(([0], np.cumsum(sizes[ids])))
            tokens.append(ids)
            starts.append(start)
            ends.append(end[1:] - np.repeat(end[start[:-1]], count))
        (a, b), (a_start, b_start), (a_end, b_end) = tokens, starts, ends
        found = groups(a_end, a_start, b_end, b_start)
        text, pair, times = links(a, b, found, self.width)
        per_text = np.searchsorted(text, np.arange(len(texts) + 1))
        n_groups = np.bincount(found[0], minlength=len(texts))
        linked = np.bincount(found[0], (found[2] - found[1]) * (found[4] - found[3]), len(texts)).astype(np.int64)
        return {"n_a": np.diff(a_start), "n_b": np.diff(b_start), "n_groups": n_groups, "n_links": linked,
                "groups_sha256": self._digests(a, b, found, a_start + b_start),
                "pair": pair, "times": times, "start": per_text}

    def _digests(self, a: np.ndarray, b: np.ndarray, found: np.ndarray, start: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        _, a_from, a_to, b_from, b_to = found
        a_mark, b_mark = np.zeros(len(a), np.int64), np.full(len(b), 2, np.int64)
        a_mark[a_to - 1], b_mark[b_to - 1] = 1, 3
        numbers = np.zeros(len(a) + len(b), np.int64)  # tokens in the order of the written groups
        numbers[np.arange(len(a)) + np.repeat(b_from, a_to - a_from)] = a + a_mark * self.count
        numbers[np.arange(len(b)) + np.repeat(a_to, b_to - b_from)] = b + b_mark * self.count
        written, end = self.labels.join(numbers)
        return [hashlib.sha256(written[i:j - 1]).hexdigest() if j > i else ""
                for i, j in pairwise(np.concatenate(([0], end))[start].tolist())]


NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def align(docs: DataFrame, byte_model: bytes, piece_model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of each text; one row per row of ``docs``.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups' ids; empty without tokens), ``pairs`` (the
    distinct linked pairs, as A's id times B's vocabulary size plus B's id),
    ``times`` (how many links each has in the text) and ``block`` (the rows that
    were aligned together).
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField(doc_id, kind), *[T.StructField(c, T.LongType()) for c in NUMBERS],
                           T.StructField("groups_sha256", T.StringType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())),
                           T.StructField("times", T.ArrayType(T.IntegerType())), T.StructField("block", T.LongType())])

    def make():
        aligner = Aligner(*shared.value)
        block = TaskContext.get().partitionId() << 32

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal block
            texts = batch.column(1).fill_null("").to_pylist()
            order = np.argsort(np.array(list(map(len, texts))), kind="stable")
            parts, at, held = [], 0, 0
            for k, row in enumerate(order.tolist(), 1):
                held += len(texts[row])
                if held > SLICE_BYTES or k == len(order):
                    parts.append(aligner.align([texts[i] for i in order[at:k]]))
                    at, held = k, 0
            block += 1
            whole = {c: np.concatenate([p[c] for p in parts]) for c in (*NUMBERS, "pair", "times")}
            start = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p["start"]) for p in parts])))).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(order)), *[pa.array(whole[c], pa.int64()) for c in NUMBERS],
                 pa.array([d for p in parts for d in p["groups_sha256"]], pa.string()),
                 pa.ListArray.from_arrays(start, pa.array(whole["pair"], pa.int64())),
                 pa.ListArray.from_arrays(start, pa.array(whole["times"], pa.int32())),
                 pa.array(np.full(len(order), block), pa.int64())], schema.names)
        return step

    return in_tasks(docs.select(doc_id, text), make, schema)


def link_counts(asked: DataFrame, width: int) -> DataFrame:
    """``(pair, count, best)``: texts that hold a linked pair, and whether no pair of its A token is in more."""
    counts = asked.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("a", F.expr(f"pair div {width}"))
    return counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a") \
        .select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, width: int, doc_id: str = "doc_id") -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts (a written table), in place of their pairs.

    A pair's count is the number of texts that hold it linked. ``n_best`` counts
    a text's links whose pair has the highest count of all with the same A
    token, ties included; ``count_sum`` adds up the counts of all its links.
    """
    asked = write_part(aligned.select("block", F.explode("pairs").alias("pair"))
                       .groupBy("block", "pair").agg(F.count("*").alias("texts")), "links-of-blocks")
    counts = write_part(link_counts(asked, width), "link-counts")
    answers = asked.select("block", "pair").join(counts, "pair")
    names = [doc_id, *NUMBERS, "groups_sha256"]
    schema = T.StructType([*[aligned.schema[c] for c in names], T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType())])

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        known = answers["pair"].to_numpy()
        order = np.argsort(known)
        pairs = pa.chunked_array(rows["pairs"].chunks, rows["pairs"].type).combine_chunks()
        at = order[np.searchsorted(known, pairs.flatten().to_numpy(), sorter=order)] if len(known) else np.zeros(0, np.int64)
        times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        stop = np.cumsum(pairs.value_lengths().to_numpy())
        out = rows.select(names)
        for name, value in (("n_best", answers["best"].to_numpy()), ("count_sum", answers["count"].to_numpy())):
            total = np.concatenate(([0], np.cumsum(value[at].astype(np.int64) * times)))
            out = out.append_column(name, pa.array(np.diff(total[np.concatenate(([0], stop))]), pa.int64()))
        return out

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
