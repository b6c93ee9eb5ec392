"""The stages of the corpus pipeline on documents made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder whose labels call long prose good."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(n))


def test_near_duplicates_keep_one_each(spark, documents, tables):
    text = prose(1, 300)
    docs = documents((5, text), (2, text + " more"), (7, prose(2, 300)), (7, prose(2, 300)), (8, None), (8, None), (9, ""), (None, "alone here"))
    docs = docs.selectExpr("*", "'own' as key", "'own' as row")
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, tables)
    rows = kept.collect()
    assert kept.columns == docs.columns and all(r.key == r.row == "own" for r in rows)
    ids = [r.doc_id for r in rows]
    assert len({2, 5} & set(ids)) == 1 and sorted(i for i in ids if i and i > 5) == [7, 8, 9] and None in ids and len(ids) == 5


def test_repeated_lines_leave_empty_documents_out(spark, documents, tables):
    line = "A sentence that stands in several documents."
    rows = pipeline.drop_repeated_lines(spark, documents((1, line), (2, line), (3, f"{line}\nOwn words"), (4, None)), tables).collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in rows} == {(1, line, 44), (3, "Own words", 9), (4, None, 0)}


def test_source_mix_meets_its_targets_without_ids(spark, documents, tables):
    docs = documents(*[(i if i % 3 else None, prose(i, 20)) for i in range(600)]).selectExpr("*", "1 as key", "'x' as quality")
    docs = docs.selectExpr("doc_id", "text", "lang", "'s' || (n_chars % 3) as source", "n_chars", "key", "quality")
    words = {r.source: r["count"] * 20 for r in docs.groupBy("source").count().collect()}
    mixed = pipeline.mix_sources(spark, docs, tables)
    taken = {r.source: r["count"] * 20 for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    targets = [min(sum(words.values()) * w / 8, 3 * words[f"s{k}"]) for k, w in enumerate((5, 2, 1))]
    assert [taken[f"s{k}"] for k in range(3)] == pytest.approx(targets, abs=20)


def test_stages_find_only_the_documents_before_them(spark, documents, tmp_path, monkeypatch):
    documents("one", "two").write.parquet(f"{tmp_path}/documents.parquet")
    root = spark.conf.get("spark.checkpoint.dir")
    held = lambda: set(os.listdir(root)) if os.path.isdir(root) else set()
    before, found = held(), []

    def stage(spark, docs, sf_dir):
        found.append(sorted(name.rsplit("-", 1)[0] for name in held() - before))
        return docs

    monkeypatch.setattr(pipeline, "STAGES", [(name, stage) for name in "abc"])
    assert pipeline.run(spark, str(tmp_path)).count() == 2
    assert found == [[], ["stage-a"], ["stage-b"]]


@pytest.mark.parametrize("sent_keys", [0, 1000])
def test_near_duplicates_with_many_shared_keys(spark, documents, monkeypatch, sent_keys):
    monkeypatch.setattr("patronlens.llm.tables.SENT_KEYS", sent_keys)
    docs = documents(*[prose(i // 2, 200) + " more" * (i % 2) for i in range(20)], prose(99, 200))
    found = pipeline.shingle_join.near_documents(docs.select("doc_id", "text")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(21)}


def test_whole_pipeline_leaves_one_table(spark, documents, tables, tokenizer):
    documents(*[(i, prose(i, 50)) for i in range(30)]).write.parquet(f"{tables}/documents.parquet")
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    pieces = pipeline.run(spark, tables)
    assert pieces.count() >= 30
    assert [name.startswith("stage-packing") for name in set(os.listdir(root)) - before] == [True]
