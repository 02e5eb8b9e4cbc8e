import math

import numpy as np

from quarry.operators import audio as AU
from quarry.plans import audio


def _clips(spark, rows):
    return spark.createDataFrame(rows, "clip_id long, path string, sample_rate int, samples array<float>")


def test_sine_and_silence(spark):
    # Made-up clips for the test: a sine, silence, a too-short clip and an unreadable one.
    t = np.arange(1024)
    sine = np.sin(2 * np.pi * 8 * t / 512).astype(np.float32).tolist()
    df = _clips(spark, [(1, "audio/training/flute/a.wav", 8000, sine),
                        (2, "audio/training/drum/b.wav", 8000, [0.0] * 1024),
                        (3, "audio/training/drum/c.wav", 8000, [0.1] * 100),
                        (4, "audio/training/drum/d.wav", 8000, None)])
    fr = AU.frames(df)
    feats = {(r.clip_id, r.frame_no): r for r in AU.frame_features(fr).collect()}
    assert set(feats) == {(1, 0), (1, 1), (2, 0), (2, 1)}
    assert round(feats[(1, 0)].rms, 6) == 0.707107
    assert feats[(1, 1)].flux < 1e-6 and feats[(1, 0)].flux is None
    assert feats[(2, 0)].centroid is None and feats[(2, 0)].rolloff is None
    pk = {(r.clip_id, r.frame_no): r.n_peaks for r in AU.spectral_peaks(fr).collect()}
    assert pk[(1, 0)] == 1 and pk[(2, 0)] == 0
    lpc = {r.clip_id: r.coefficients for r in AU.lpc(df).collect()}
    assert lpc[2] is None and lpc[1] is not None and 4 not in lpc


def test_frame_features_brute_force(spark, sf001):
    clips = spark.read.parquet(f"{sf001}/audio_clips.parquet").toPandas()
    got = {(r.clip_id, r.frame_no): r for r in audio.audio_frame_features(spark, sf001).collect()}
    moments = {(r.clip_id, r.frame_no): r for r in audio.spectral_moments(spark, sf001).collect()}
    want = 0
    for cid, s in zip(clips.clip_id, clips.samples):
        if s is None or len(s) < 512:
            continue
        x = np.asarray(s, dtype=np.float64)
        prev = None
        for f in range(len(x) // 512):
            fr = x[f * 512:(f + 1) * 512]
            m = np.abs(np.fft.rfft(fr))
            p = m ** 2
            r = got[(cid, f)]
            want += 1
            assert math.isclose(r.rms, math.sqrt((fr ** 2).mean()), rel_tol=1e-9)
            assert r.zero_crossings == int(((fr[:-1] < 0) != (fr[1:] < 0)).sum())
            if p.sum() > 0:
                k = np.arange(257)
                assert math.isclose(r.centroid, (k * p).sum() / p.sum(), rel_tol=1e-9)
                assert r.rolloff == int(np.argmax(np.cumsum(p) >= 0.85 * p.sum()))
                mean = (k * p).sum() / p.sum()
                spread = (((k - mean) ** 2) * p).sum() / p.sum()
                assert math.isclose(moments[(cid, f)].spread, spread, rel_tol=1e-7)
            if prev is not None:
                assert math.isclose(r.flux, ((m - prev) ** 2).sum(), rel_tol=1e-7, abs_tol=1e-9)
            prev = m
    assert want == len(got)


def test_classifier_above_chance(spark, sf001):
    rows = audio.audio_classifier_training(spark, sf001).collect()
    total = sum(r.n for r in rows)
    assert total > 0 and sum(r.n for r in rows if r.actual == r.predicted) / total > 0.5
    m = audio.binary_classifier_metrics(spark, sf001).first()
    assert all(0 <= v <= 1 for v in (m.tpr, m.fpr, m.auc_roc, m.auc_pr))


def test_clip_summary_and_peaks_brute_force(spark, sf001):
    clips = spark.read.parquet(f"{sf001}/audio_clips.parquet").toPandas()
    got = {r.clip_id: r for r in audio.clip_spectral_features(spark, sf001).collect()}
    peaks = {(r.clip_id, r.frame_no): list(r.peaks) for r in audio.spectral_peaks(spark, sf001).collect()}
    seen = 0
    for cid, s in zip(clips.clip_id, clips.samples):
        if s is None or len(s) < 512:
            assert cid not in got
            continue
        seen += 1
        x = np.asarray(s, dtype=np.float64)
        frames = x[: len(x) // 512 * 512].reshape(-1, 512)
        mags = np.abs(np.fft.rfft(frames, axis=1))
        rms = np.sqrt((frames ** 2).mean(axis=1))
        r = got[cid]
        assert r.n_frames == len(frames)
        assert math.isclose(r.low_energy_fraction, float((rms < rms.mean()).mean()), rel_tol=1e-9)
        assert math.isclose(r.variability, float(mags.std(axis=1, ddof=1).mean()), rel_tol=1e-7)
        comp = []
        for m in mags:
            if (m > 0).all():
                lm = np.log(m)
                comp.append(np.abs(lm[1:-1] - (lm[:-2] + lm[1:-1] + lm[2:]) / 3).sum())
        if comp:
            assert math.isclose(r.compactness, float(np.mean(comp)), rel_tol=1e-7)
        else:
            assert r.compactness is None
        for f, m in enumerate(mags):
            want = [k for k in range(1, 256) if m[k] > m[k - 1] and m[k] > m[k + 1] and m[k] >= 0.1 * m.max()]
            assert peaks[(cid, f)] == want
    assert seen == len(got)


def test_tempo_of_clicks(spark):
    # A made-up clip: a click every half second, and one too short for any tempo.
    clicks = np.zeros(8_192 * 4, np.float32)
    for beat in range(0, len(clicks), 4_096):
        clicks[beat:beat + 200] = 0.9
    clips = _clips(spark, [(1, "a", 8_192, clicks.tolist()), (2, "b", 8_192, clicks[:1_100].tolist())])
    rows = {r.clip_id: r for r in AU.beat_histogram(AU.frames(clips)).collect()}
    assert rows[1].strongest_bpm == 120 and math.isclose(rows[1].total, sum(h.value for h in rows[1].histogram))
    assert all(40 <= h.bpm <= 200 for h in rows[1].histogram)
    assert rows[2].strongest_bpm is None and rows[2].total == 0


def test_spectral_features_match_direct_sums(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, 1_024).astype(np.float32)
    fr = AU.frames(_clips(spark, [(1, "a", 11_025, x.tolist())])).persist()
    spectra = [[abs(sum(v * np.exp(-2j * np.pi * k * np.arange(512) / 512))) for k in range(257)] for v in x.astype(float).reshape(2, 512)]
    moments = AU.area_moments(fr).first()
    for p, q in ((0, 0), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2)):
        assert math.isclose(moments[f"m{p}{q}"], sum(m * t**p * k**q for t, s in enumerate(spectra) for k, m in enumerate(s)), rel_tol=1e-6)
    edges = [700 * ((1 + 11_025 / 1_400) ** (i / 27) - 1) for i in range(28)]
    for row in AU.mfcc(fr).collect():
        logs = []
        for low, mid, high in zip(edges, edges[1:], edges[2:]):
            heights = [max(0, min((f - low) / (mid - low), (high - f) / (high - mid))) for f in (k * 11_025 / 512 for k in range(257))]
            logs.append(math.log(sum(h * m * m for h, m in zip(heights, spectra[row.frame_no])) + 1e-10))
        assert np.allclose(row.mfcc, [sum(v * math.cos(math.pi * c * (n + 0.5) / 26) for n, v in enumerate(logs)) for c in range(13)], rtol=1e-5, atol=1e-6)
    for row in AU.constant_q(fr).collect():
        bins = [0.0] * len(row.cq)
        for k in range(1, 257):
            if (f := k * 11_025 / 512) >= 55 and (i := math.floor(12 * math.log2(f / 55))) < len(bins):
                bins[i] += spectra[row.frame_no][k]
        assert np.allclose(row.cq, bins, rtol=1e-6)
