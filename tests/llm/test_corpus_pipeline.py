"""The pipeline on a small corpus with one case for each stage."""

import corpus_pipeline
from postflow.session import run_dir
from tests.llm.conftest import prose


def test_every_stage_takes_effect(spark, make_docs):
    folder = run_dir(spark, "pipeline_test")
    clean, copied = [prose(i, 200) for i in range(4)], prose(9, 300).split()
    item = prose(50, 20)
    near = [*copied[:150], "changed", *copied[151:]]
    lines = "\n".join(prose(70 + i, 12) for i in range(6))
    docs = [*clean, "too short", " ".join(copied), " ".join(near), f"{clean[0][:300]} {item} {prose(60, 100)}", lines, f"{prose(80, 60)}\n{lines}", None]
    make_docs(docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 5, 7, 8, 9]
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
    assert rows[9].n_tokens < rows[8].n_tokens * 2  # the lines of document 8 are gone from it


def test_near_copies_of_similarity_above_four_fifths_go(spark, make_docs):
    text = prose(1, 300).split()
    copy = [f"new{i}" if i % 45 == 20 else x for i, x in enumerate(text)][:290] + text[290:]
    sets = [{tuple(x[i : i + 5]) for i in range(296)} for x in (text, copy)]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    left = corpus_pipeline.drop_near_duplicates(spark, make_docs([" ".join(text), " ".join(copy), prose(2, 300)]), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_stages_keep_the_columns(spark, make_docs):
    docs = make_docs([prose(1, 50), prose(2, 50)]).selectExpr("*", "'x' as key", "1.5 as n_dropped")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert sorted(kept.columns) == sorted(docs.columns) and kept.count() == 2
