"""The jobs over a folder of tables, and the stages of the corpus pipeline."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxtide.llm import queries, stages


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: good, poor and toxic ones, copies, a made-up key, odd rows, and columns named like those of the stages."""
    folder = str(tmp_path_factory.mktemp("tables"))
    words = [f"word{k}" for k in range(300)]
    rows = []
    for k in range(180):
        text = " ".join(words[(k * 7 + 13 * j * (k % 5 + 1)) % 300].capitalize() if j % 9 == 0 else words[(k * k + j * (k + 3)) % 300] for j in range(60)) + "."
        if k % 6 == 1:
            text = "$$$ ### " * 20
        elif k % 6 == 2:
            text = text.replace("word1", "vile1") + " nasty vile nasty vile"
        rows.append((k, text))
    rows += [(500, rows[0][1]), (501, rows[0][1] + " more"), (502, rows[3][1] + ' token = "fedcbafedcba54321"'), (503, None), (504, "")]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "x", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, live string, cut int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 6 != 1), int(k % 6 == 2)) for k in range(180)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, {r.doc_id: r for r in docs.collect()}


def test_scores_tell_held_out_labels_apart(spark, tables):
    for job, folds, left, wanted in ((queries.document_quality, 3, 1, lambda k: k % 6 != 1), (queries.document_toxicity, 5, 0, lambda k: k % 6 == 2)):
        got = {r.doc_id: r for r in job(spark, tables[0]).collect()}
        assert set(got) == set(tables[1]) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
        held = [k for k, r in got.items() if r.held_out]
        assert held == [k for k in got if zlib.crc32(str(k).encode()) % folds == left]
        assert sum(got[k].predicted == wanted(k) for k in held if k < 180) >= 0.9 * len([k for k in held if k < 180])


def test_each_stage_keeps_what_it_should(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = stages.keep_good_quality(spark, docs, folder)
    assert good.columns == docs.columns and not any(k % 6 == 1 for k in ids(good) if k < 180) and len(ids(good)) >= 145
    clean = ids(stages.drop_toxic(spark, docs, folder))
    assert not any(k % 6 == 2 for k in clean if k < 180) and len(clean) >= 145
    one = ids(stages.keep_one_copy(spark, docs, folder))
    assert 0 in one and not one & {500, 501, 502}
    blanked = {r.doc_id: r for r in stages.blank_secrets(spark, docs, folder).collect()}
    assert set(blanked) == set(rows) and "fedcba" not in blanked[502].text and blanked[502].n_chars == len(blanked[502].text)
    assert stages.BLANK in blanked[502].text and (blanked[502].live, blanked[502].cut) == ("x", 1)
    assert all(blanked[k] == rows[k] for k in rows if k != 502)


def test_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0])
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 in ids and not any(k % 6 in (1, 2) for k in ids if k < 180) and not ids & {500, 501}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_no_documents(spark, tables):
    folder = tables[0]
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
