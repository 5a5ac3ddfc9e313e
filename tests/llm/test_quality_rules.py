"""Quality counts against a plain reading of their definitions; verdicts on clear cases."""

import base64
import os
import re

from postflow.llm.quality_rules import keep_good_texts, quality_report
from tests.llm.conftest import prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            hit.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_match_definitions(make_docs, sample_texts):
    texts = [None, "", " \n\t", "a", "é\n\né\n \n", "x y\nx y\n\x0bx y\r\nx y\r", "# <b> $5 | & *", "\n".join([prose(1, 9)] * 3), *sample_texts[:250]]
    texts = [x if x is None or len(x) < 6000 else x[:6000] for x in texts]
    rows = {r.doc_id: r for r in quality_report(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_verdicts(make_docs):
    noise = " ".join(os.urandom(30).hex() for _ in range(40))
    packed = " ".join("".join(chr(0x4E00 + b * 80 + c) for b, c in zip(os.urandom(9), os.urandom(9))) for _ in range(200))
    template = " ".join(f"entry {i} of list {i + 1} opens {i + 2} at {i + 3}" for i in range(400))
    rows = {r.doc_id: r for r in quality_report(make_docs([prose(1, 400), prose(2, 20000), "short text", template, noise, packed])).collect()}
    assert rows[0].kept and rows[1].kept
    assert not rows[2].kept
    assert not rows[3].base_failed and not rows[3].kept  # every window differs, yet it compresses like a table
    assert rows[4].zstd_ratio < 2.2 and rows[5].zstd_ratio < rows[4].zstd_ratio
    assert not rows[5].base_failed and not rows[5].kept


def test_encoded_and_random_text_is_rejected(make_docs):
    """Random data made up for the test, as lines of Base64 and as random characters."""
    texts = []
    for size in (1500, 2500, 4000, 9000, 40000):
        texts.append(base64.encodebytes(os.urandom(size * 3 // 4)).decode())
        texts.append(" ".join(base64.b64encode(os.urandom(9)).decode() for _ in range(size // 13)))
        texts.append(" ".join("".join(chr(0x4E00 + b * 80 + c) for b, c in zip(os.urandom(9), os.urandom(9))) for _ in range(size // 28)))
    rows = quality_report(make_docs(texts)).collect()
    assert sum(not r.base_failed for r in rows) >= 13 and not any(r.kept for r in rows)


def test_every_part_of_a_text_is_measured(make_docs):
    template = " ".join(f"entry {i} of list {i + 1} opens {i + 2} at {i + 3}" for i in range(400))
    texts = []
    for size, part in ((3000, 1500), (7000, 2333), (12287, 4095), (60000, 20000)):
        good, bad = prose(size, size // 4)[: size - part], (template * 3)[:part]
        texts += [f"{good} {bad}", f"{bad} {good}", prose(size, size // 4)[:size]]
    rows = {r.doc_id: r for r in quality_report(make_docs(texts)).collect()}
    assert [rows[i].bad_chunk_share > 0.25 for i in range(len(texts))] == [True, True, False] * 4


def test_filter_keeps_columns_and_repeated_rows(make_docs, spark):
    docs = make_docs([(1, prose(1, 100)), (1, prose(1, 100)), (None, prose(2, 100)), (4, None)]).selectExpr("*", "'mine' as kept", "7 as N_WORDS")
    left = keep_good_texts(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.kept, r.N_WORDS) for r in left.collect()) == [(0, "mine", 7), (1, "mine", 7), (1, "mine", 7)]
    assert keep_good_texts(docs.limit(0)).count() == 0
