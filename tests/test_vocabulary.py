"""Visual words learnt from, and counted over, made-up descriptors."""

import numpy as np
import pytest

from quarry.operators.vocabulary import fit_words, word_histograms


def described(spark, x, images=7):
    rows = [(i % images, [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "image_id long, descriptor array<float>").repartition(5).persist()


def distances(x, centres):
    return ((x[:, None, :] - centres[None]) ** 2).sum(-1)


def test_centres_settle_on_the_means_of_their_descriptors(spark):
    rng = np.random.default_rng(3)
    x = (rng.integers(0, 6, (900, 1)) * 40 + rng.integers(0, 9, (900, 4))).astype(float)
    found = fit_words(described(spark, x), 6, max_iter=50)
    d2 = distances(x, found.centres)
    word = d2.argmin(axis=1)
    assert found.iterations < 50 and set(word) == set(range(6))
    np.testing.assert_allclose(found.centres, [x[word == w].mean(axis=0) for w in range(6)], atol=1e-3)
    assert found.cost == pytest.approx(d2.min(axis=1).sum())


@pytest.mark.parametrize("different,k", [(12, 12), (12, 30)])
def test_each_different_descriptor_is_a_word_if_there_are_few(spark, different, k):
    # One descriptor has nearly all the copies.
    x = np.concatenate([np.zeros((800, 3)), np.arange(different * 3).reshape(-1, 3)[1:]]).astype(float)
    found = fit_words(described(spark, x), k)
    assert {tuple(c) for c in found.centres} == {tuple(r) for r in x} and len(found.centres) == different
    assert found.cost == 0


def test_histograms_are_shares_of_nearest_words(spark):
    rng = np.random.default_rng(5)
    x, centres = rng.integers(0, 255, (300, 8)).astype(float), rng.integers(0, 255, (11, 8)).astype(float)
    word = distances(x, centres).argmin(axis=1)
    got = {r.image_id: r.histogram for r in word_histograms(described(spark, x), centres).collect()}
    assert set(got) == set(range(7))
    for image, histogram in got.items():
        mine = word[np.arange(300) % 7 == image]
        np.testing.assert_allclose(histogram, np.bincount(mine, minlength=11) / len(mine))
