"""Token alignment against a plain merge of both libraries' tokens; all texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from runaudit.llm import alignment, pieces, queries
from runaudit.sources.store import write_part

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def plain_merge(texts):
    """Rows of the result for each text, group by group, in plain Python."""
    byte_side = tokenizers.Tokenizer.from_file(f"{FOLDER}/{queries.BYTE_FILE}")
    byte_side.encode_special_tokens = True
    names = {k: v for v, k in byte_side.get_vocab().items()}
    letters = alignment.byte_letters()
    piece_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{queries.MODEL_FILE}")

    def piece(k):
        name = piece_side.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if piece_side.is_byte(k) else name.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = byte_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece_side.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[c] for c in names[k]) for k in a], [piece(k) for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows.append([])
            continue
        a_ends, b_ends = (set(np.cumsum(list(map(len, side))).tolist()) for side in (a_bytes, b_bytes))
        found = []
        for cut in sorted(a_ends & b_ends):
            group = []
            for ids, side in ((a, a_bytes), (b, b_bytes)):
                at, own = 0, []
                for k, token in zip(ids, side, strict=True):
                    at += len(token)
                    if at <= cut and at > (found[-1][0] if found else 0):
                        own.append(k)
                group.append(own)
            found.append((cut, *group))
        rows.append([g[1:] for g in found])
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in rows]
    held = Counter(pair for own in links for pair in own)
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
             hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g).encode()).hexdigest() if g else "",
             sum(n for pair, n in own.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in own.items()))
            for g, own in zip(rows, links, strict=True)]


def align(spark, texts):
    models = [pieces.read_model(spark, f"{FOLDER}/{name}") for name in (queries.BYTE_FILE, queries.MODEL_FILE)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS block").repartition(3)
    aligned = write_part(alignment.align(docs, *models))
    return [tuple(r)[1:] for r in alignment.score_links(aligned, alignment.piece_count(models[1])).orderBy("doc_id").collect()]


def test_matches_a_plain_merge(spark):
    rng = random.Random(9)
    parts = ["tokenization", "don't", "été", "漢字かな", "🎉🎈", "x" * 40, "3.14159", "<|endoftext|>", "</s>", "<0x41>", "\n", "\t", "  ", " ",
             "ab\n", "　", "\u0085", "\x00", "ﬁ", "é", "CamelCase", "0000", "\r\n", "﻿", "▁", "'s", "..."]
    texts = ["".join(rng.choice(["", " ", " "]) + rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "  ", "\n", "a ", " a", "a\n  b", "a \n", "a\n ", "x" * 5_000, "▁", texts[0], texts[0]]
    assert align(spark, texts) == plain_merge(texts)


def test_long_groups_are_paired_whole(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 7, 280)
    found = np.array([[0, 0, 2], [0, 100, 101], [100, 101, 300], [0, 90, 91], [90, 91, 280]])
    plain = alignment.links(a, b, found, 10)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    for x, y in zip(plain, alignment.links(a, b, found, 10), strict=True):
        assert (x == y).all()
    assert plain[2].sum() == 100 * 90 + 1 + 199 * 189


def test_empty_table(spark):
    assert align(spark, []) == []
