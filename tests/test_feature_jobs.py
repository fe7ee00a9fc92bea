"""Word vectors, title features and the segments made from them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cinesketch.operators.word_vectors import train_word_vectors
from cinesketch.plans import clustering, features
from cinesketch.sources import storage, tables


def sentences(spark):
    """Made-up sentences about two subjects that share no word."""
    rng = np.random.default_rng(1)
    topics = [["sea", "ship", "sail", "wave", "port"], ["king", "sword", "castle", "crown", "queen"]]
    rows = [(k, "title", [str(w) for w in rng.choice(topics[k % 2], 6)]) for k in range(1200)] + [(9999, "title", [])]
    return spark.createDataFrame(rows, "movie_id long, source string, tokens array<string>")


@pytest.mark.parametrize("part_tokens", [100_000, 1000])
def test_word_vectors_repeat_and_group_words(spark, part_tokens):
    corpus = sentences(spark).cache()
    first, second = ({r["word"]: np.array(r["vector"]) for r in train_word_vectors(corpus, part_tokens=part_tokens).collect()} for _ in range(2))
    assert set(first) == {w for r in corpus.collect() for w in r["tokens"]}
    assert all(v.shape == (50,) and np.isfinite(v).all() and np.allclose(v, second[w], atol=1e-5) for w, v in first.items())

    def cosine(a, b):
        return first[a] @ first[b] / np.linalg.norm(first[a]) / np.linalg.norm(first[b])

    assert cosine("sea", "ship") > cosine("sea", "king") and cosine("king", "queen") > cosine("ship", "queen")


def test_saved_vectors_serve_every_job_over_the_same_corpus(spark, sf_small, monkeypatch):
    corpus, vectors = features._vectors(spark, sf_small, "test_vectors")
    monkeypatch.setattr(features, "train_word_vectors", None)  # a second training would fail
    values = {r["word"]: r["vector"] for r in features.word_vectors(spark, sf_small).collect()}
    assert values == {r["word"]: r["vector"] for r in vectors.collect()}
    assert set(values) == {w for r in corpus.collect() for w in r["tokens"]}
    texts = {(r["movie_id"], r["source"]): r["tokens"] for r in corpus.collect()}
    for r in features.mean_token_embeddings(spark, sf_small).collect():
        known = [values[w] for w in texts.pop((r["movie_id"], r["source"])) if w in values]
        want = np.mean(known, axis=0) if known else np.zeros(50)
        assert np.allclose(r["embedding"], want, atol=1e-9) and r["embedding_sum"] == pytest.approx(want.sum(), abs=1e-9)
    assert not texts


def test_title_features_lie_between_0_and_1(spark, sf_small):
    dated = features.clean.clean_movies(tables.movies(spark, sf_small)).where("year is not null")
    rows = features.movie_features(spark, sf_small).collect()
    assert {r["movie_id"] for r in rows} == {r["movie_id"] for r in dated.collect()}
    values = np.array([r["features"] for r in rows])
    assert values.min() == 0 and values.max() == 1 and values.shape[1] == 6 + features.genre_vocabulary(spark, sf_small).count()
    years = {r["movie_id"]: r["year"] for r in dated.collect()}
    low, high = min(years.values()), max(years.values())
    assert all(r["features"][0] == pytest.approx((years[r["movie_id"]] - low) / (high - low)) for r in rows)


def test_segments_come_from_the_source_tables(spark, sf_small):
    rows = clustering.catalogue_segments(spark, sf_small).collect()
    titles = {r["movie_id"]: r["title"] for r in features.clean.clean_movies(tables.movies(spark, sf_small)).where("year is not null").join(
        tables.movies(spark, sf_small).select("movie_id", "title"), "movie_id").collect()}
    assert {r["movie_id"]: r["title"] for r in rows} == titles and len(rows) == len(titles)
    xy = np.array([(r["pc1"], r["pc2"]) for r in rows])
    assert np.abs(xy.mean(0)).max() < 1e-9 and abs(np.cov(xy.T)[0, 1]) < 1e-9 and xy[:, 0].var() >= xy[:, 1].var()
    centres = {r["cluster"]: (r["c1"], r["c2"]) for r in rows}
    assert set(centres) <= set(range(4))
    for r in rows:
        away = {c: math.dist((r["pc1"], r["pc2"]), at) for c, at in centres.items()}
        assert away[r["cluster"]] == min(away.values())
    # The saved points are a table that the clustering jobs read.
    (folder,) = {p.rsplit("/", 2)[0] for p in spark.read.parquet(f"{storage.job_dir(spark, 'movie_pca', sf_small)}/run-*/movie_points.parquet").inputFiles()[:1]}
    assert clustering.kmeans_pp_movie_clusters(spark, folder).count() == len(rows)
