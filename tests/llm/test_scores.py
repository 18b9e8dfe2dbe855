"""Learned scores on made-up labels, and vector searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from fxtide.llm import quality, top_scores, toxicity, vector_copies


def _labelled(spark, marks):
    """Plain made-up texts; every third one holds ``marks`` and the label 1."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(240):
        words = [f"w{n}" for n in rng.integers(0, 400, 40)]
        if k % 3 == 0:
            words[5:5] = marks
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    return df, df.where("doc_id % 2 = 0 and label is not null")


def _held_out_accuracy(df, scores):
    got = df.where("doc_id % 2 = 1 and label is not null").join(scores, "doc_id")
    return got.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]


def test_quality_learns_from_preferences(spark):
    df, labels = _labelled(spark, ["Proper", "Sentences.", "Here."])
    scores = quality.score_quality(df, labels, "label")
    assert scores.count() == df.count()
    assert _held_out_accuracy(df, scores) >= 0.95


def test_toxicity_learns_from_neighbours(spark):
    df, labels = _labelled(spark, ["nasty", "vile"])
    scores = toxicity.score_toxicity(df, labels, "label")
    assert scores.count() == df.count()
    assert _held_out_accuracy(df, scores) >= 0.95
    assert toxicity.score_toxicity(df.limit(0), labels, "label").count() == 0


def test_few_labels_tell_toxic_texts_apart(spark):
    """Made-up texts: each toxic one holds two of twelve words, too few times each to stand out clearly."""
    rng = np.random.default_rng(8)
    rows = []
    for k in range(160):
        words = [f"w{n}" for n in rng.integers(0, 400, 30)]
        if k % 2:
            words[5:5] = [f"vile{n}" for n in rng.choice(12, 2, replace=False)]
        rows.append((k, " ".join(words), k % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = toxicity.score_toxicity(df, df.where("doc_id < 80"), "label")
    got = df.where("doc_id >= 80").join(scores, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in got) >= 68
    assert all(r.evidence for r in got)


def test_nearest_examples_are_exact():
    """Made-up texts against cosines of whole vectors."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"t{t}" for t in rng.zipf(1.4, rng.integers(1, 40)) % 300) for _ in range(700)]
    text, word, n = toxicity.word_counts(texts)
    terms, term = np.unique(word, return_inverse=True)
    weight = rng.random(len(terms)) ** 4
    index = toxicity.ExampleIndex.build(text, term, n, terms, weight, np.arange(700), rng.random(700) < 0.3)
    assert index.dense.shape[1] > 5 and len(index.places) > 500
    full = np.zeros((700, len(terms)))
    full[text, term] = (1 + np.log(n)) * weight[term]
    full /= np.linalg.norm(full, axis=1)[:, None]
    asked = text < 90
    places, cosines = index.nearest(text[asked], word[asked], n[asked], 90, 15)
    want = full[:90] @ full.T
    assert np.allclose(cosines, -np.sort(-want, 1)[:, :15], atol=3e-6)
    assert np.allclose(np.take_along_axis(want, index.ids[places], 1), cosines, atol=3e-6)


def test_thresholds_follow_all_labels_not_the_sample(spark):
    rng = np.random.default_rng(3)
    for share in (0.5, 0.9):
        good = np.arange(2000) % 10 < 10 * share
        rows = (rng.normal(size=2000) + good)[:, None]
        known = spark.createDataFrame(list(zip(rows.tolist(), good.tolist())), "measures array<double>, good boolean")
        assert (quality.learn_preferences(known).scores(rows) < 0.5).sum() == (~good).sum()


def test_weights_come_from_all_pairs(spark):
    """Made-up measures, against the loss over every pair written out."""
    rng = np.random.default_rng(6)
    good = rng.random(300) < 0.4
    rows = rng.normal(size=(300, 3)) + good[:, None] * [1.0, 0.3, 0.0]
    model = quality.learn_preferences(spark.createDataFrame(list(zip(rows.tolist(), good.tolist())), "measures array<double>, good boolean"))
    x = (rows - rows.mean(0)) / rows.std(0)
    diff = (x[good][:, None] - x[~good]).reshape(-1, 3)
    slope = diff.T @ (1 / (1 + np.exp(diff @ model.weights))) / len(diff) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3 and model.weights[0] > 0.5


def _vectors(spark):
    """Made-up vectors with copies, near copies and unusable rows."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 16))
    x[200:300] = x[:100] + rng.normal(size=(100, 16)) * 0.12
    x[300:340] = x[0]
    rows = [(k, v.astype(np.float32).tolist(), k % 3 if k < 200 else k % 200 % 3) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_copies, "LIST_ROWS", 40)
    rows, df = _vectors(spark)
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.98 - 1e-12) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    root = np.arange(len(x))
    for _ in range(20):
        root = np.minimum(root, np.where(linked, root, 10**6).min(1))
    want = {(k, int(linked[k].sum()), int(root[k])) for k in range(len(x))} | {(k, 0, k) for k in range(900, 905)}
    assert linked.sum() > 500
    assert {tuple(r) for r in vector_copies.near_vectors(df).collect()} == want


def test_each_vector_is_stored_in_one_small_block(spark, monkeypatch):
    """However many lists vectors probe, here made-up ones all around, none is copied for them."""
    monkeypatch.setattr(vector_copies, "BLOCK_ROWS", 100)
    x = np.random.default_rng(4).normal(size=(3000, 16))
    x[1000:2000] = x[0] + x[1000:2000] / 100  # a third of them in one list
    rows = [(k % 2, k, 1, v.tolist()) for k, v in enumerate(x)]
    df = spark.createDataFrame(rows, "label int, id long, copies long, embedding array<double>")
    model = vector_copies.Quantiser.learn(vector_copies._units(x), 20)
    blocks = vector_copies._blocks(df, len(x), model, 0.2).select("id", "reach").collect()
    assert sorted(k for b in blocks for k in b.id) == list(range(3000))
    assert max(len(b.id) for b in blocks) < 200 and max(len(b.reach) for b in blocks) > 10


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK_ROWS", 100)
    rows, df = _vectors(spark)
    rows = [*rows, (904, rows[0][1], None), (901, [0.0] * 16, 1)]
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    ids = np.array([r[0] for r in rows])
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = x @ x[q]
        best = [k for k in np.lexsort((ids, -score)) if k != q][:10]
        want |= {(int(ids[q]), n + 1, int(ids[k]), int(score[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in top_scores.top_scores(df, F.col("vec_id") % 50 == 0).collect()} == want
