"""Token files against the tokenizer run on whole texts."""

import random
import struct
import zlib

from tokenizers import Tokenizer

from postflow.llm.token_files import read_token_files, token_file_index, write_token_files
from postflow.session import run_dir

LETTERS = "ab eé'st,.\n\t 12ñ×ǘ中ÉSTßÿÀ·İ́ \x1c\x1f\x85\xa0 "


def test_index_matches_whole_texts(make_docs, sample_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rng = random.Random(3)
    texts = [None, "", "<|endoftext|> it's", "a" * 5000, *("".join(rng.choices(LETTERS, k=rng.randrange(60))) for _ in range(1500)), *sample_texts[:300]]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # marks of special tokens in a text are ordinary text
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_index(make_docs(texts), path).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[i] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))), text
        start += len(ids)


def test_files_answer_lookups_and_keep_odd_rows(make_docs, spark, tokenizer_dir):
    path = run_dir(spark, "token_files_test")
    docs = make_docs([(3, "one two"), (3, "one two"), (None, "three"), (1, None)]).selectExpr("*", "1 as ids", "2 as shard")
    write_token_files(docs, path, f"{tokenizer_dir}/word_bpe_49k.json", end_id=49407)
    found = read_token_files(spark, path)
    assert [r.start for r in found.orderBy("start").collect()] == [0, 2, 3, 6]
    one = found.where("doc_id = 1")
    assert [r.ids for r in one.collect()] == [[49407]]
    assert "EqualTo(doc_id,1)" in one._jdf.queryExecution().toString()
    empty = run_dir(spark, "token_files_test")
    write_token_files(docs.limit(0), empty, f"{tokenizer_dir}/word_bpe_49k.json")
    assert read_token_files(spark, empty).count() == 0
