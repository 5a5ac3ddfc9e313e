"""Byte-level BPE against the tiktoken library, and the round trip back to the text."""

import base64
import hashlib
import random

import numpy as np
import tiktoken

from postflow.llm import words
from postflow.llm.byte_pairs import SPLIT_PATTERN, BytePairs, encode_texts, token_digests

LETTERS = "ab eé'st,.\n\t 12ñ×ǘ中ÉSTßÿÀ·\x1c\x1f\x85\xa0 "


def library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_matches_library(make_docs, sample_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    rng = random.Random(4)
    texts = [None, "", "a" * 3000 + "b" * 999, "=-" * 700, "ab" * 5000, "   ", *("".join(rng.choices(LETTERS, k=rng.randrange(60))) for _ in range(3000)), *sample_texts[:300]]
    encoding = library(path)
    rows = {r.doc_id: r for r in token_digests(make_docs(texts), path).collect()}
    for i, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(text or "")), text


def test_matrix_and_heap_merge_alike(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        pairs = BytePairs(f.read())
    rng = random.Random(6)
    pieces = list({"".join(rng.choices("abcdest é", k=rng.randrange(2, 120))).encode() for _ in range(400)} - pairs.ranks.keys())
    pieces = [x for x in pieces if len(x) <= 128]
    merged = pairs.merge(pieces)
    assert all(np.frombuffer(merged[x], "<i4").tolist() == pairs.merge_long(x) for x in pieces)


def test_odd_rows(make_docs, tokenizer_dir):
    docs = make_docs([(1, "x y"), (1, "x y"), (None, None)]).selectExpr("*", "'mine' as TOKEN_IDS", "'a' as ids")
    rows = encode_texts(docs, f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken").collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded), len(r.token_ids), r.ids) for r in rows) == [(0, b"", 0, "a"), (1, b"x y", 2, "a"), (1, b"x y", 2, "a")]
    assert encode_texts(docs.limit(0), f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken").count() == 0


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    data = np.frombuffer(("word " * 50 + "x" * 100 + " y").encode(), np.uint8)
    found = words.find_words(data, np.array([0, len(data)]))
    whole = found.hashes(), words.window_hashes(found.hashes(), found.rows, 5)[0]
    monkeypatch.setattr(words, "BLOCK", 16)
    assert (found.hashes() == whole[0]).all() and (words.window_hashes(found.hashes(), found.rows, 5)[0] == whole[1]).all()
