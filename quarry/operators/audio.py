"""Audio features as table operators over decoded clips.

Each clip row is framed into consecutive 512-sample windows.  The only step
Spark lacks is the Fourier transform: one Arrow-batched pandas UDF turns a
clip's samples into its frames' magnitude spectra with numpy.  Every feature
after that is a higher-order array function on the frame row (JVM-side, no
shuffle), and clip summaries are grouped aggregates over the frame table.
Formulas follow Tzanetakis and Cook (2002) and McEnnis et al. (2005).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME = 512
BINS = FRAME // 2 + 1


def _frames(x: np.ndarray) -> np.ndarray:
    n = len(x) // FRAME
    return x[: n * FRAME].reshape(n, FRAME).astype(np.float64)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def frame_spectra(samples: pd.Series) -> pd.Series:
    """Magnitudes |DFT| (bins 0..256, no window) of each full 512-sample frame."""
    def one(s):
        if s is None or len(s) < FRAME:
            return None
        return [row.tolist() for row in np.abs(np.fft.rfft(_frames(np.asarray(s, dtype=np.float64)), axis=1))]
    return samples.map(one)


def frames(clips: DataFrame) -> DataFrame:
    """One row per frame: clip_id, sample_rate, frame_no, samples x, magnitudes m, previous m."""
    ok = clips.where(F.col("samples").isNotNull() & (F.size("samples") >= FRAME))
    n = F.floor(F.size("samples") / FRAME).cast("int")
    staged = ok.select("clip_id", "sample_rate", "samples", frame_spectra("samples").alias("mags"), n.alias("n"))
    exploded = staged.select("clip_id", "sample_rate", "samples", "mags",
                             F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("frame_no"))
    return exploded.select(
        "clip_id", "sample_rate", F.col("frame_no").cast("int"),
        F.slice("samples", F.col("frame_no") * FRAME + 1, FRAME).cast("array<double>").alias("x"),
        F.get("mags", F.col("frame_no")).alias("m"),
        F.when(F.col("frame_no") > 0, F.get("mags", F.col("frame_no") - 1)).alias("m_prev"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)


def power(m: Column) -> Column:
    """Power spectrum: squared magnitudes."""
    return F.transform(m, lambda v: v * v)


def rms(x: Column) -> Column:
    """Root mean square of a frame's samples."""
    return F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v) / F.size(x))


def zero_crossings(x: Column) -> Column:
    """Adjacent sample pairs where one is negative and the other is not."""
    return F.size(F.filter(F.sequence(F.lit(1), F.size(x) - 1),
                           lambda i: (F.get(x, i - 1) < 0) != (F.get(x, i) < 0))).cast("int")


def weighted(p: Column, f) -> Column:
    """sum_k f(k) * p_k."""
    return F.aggregate(F.zip_with(F.sequence(F.lit(0), F.size(p) - 1), p, lambda k, v: f(k.cast("double")) * v),
                       F.lit(0.0), lambda a, v: a + v)


def centroid(p: Column, total: Column) -> Column:
    """Power-weighted mean bin; null for a silent frame."""
    return F.when(total > 0, weighted(p, lambda k: k) / total)


def rolloff(p: Column, total: Column, cut: float = 0.85) -> Column:
    """Smallest bin whose cumulative power reaches ``cut`` of ``total``.

    ``total`` must be a bound column so the fold does not recompute it.
    """
    start = F.struct(F.lit(0.0).alias("acc"), F.lit(-1).alias("k"), F.lit(0).alias("i"))

    def step(s, v):
        acc = s["acc"] + v
        return F.struct(acc.alias("acc"),
                        F.when((s["k"] < 0) & (acc >= F.lit(cut) * total), s["i"]).otherwise(s["k"]).alias("k"),
                        (s["i"] + 1).alias("i"))
    return F.when(total > 0, F.aggregate(p, start, step)["k"]).cast("int")


def flux(m: Column, m_prev: Column) -> Column:
    """Squared change of magnitudes from the previous frame; null for the first frame."""
    return F.when(m_prev.isNotNull(), _sum(F.zip_with(m, m_prev, lambda a, b: F.pow(a - b, 2))))


def peaks(m: Column, top: Column, threshold: float = 0.1) -> Column:
    """Bins 1..255 above both neighbours and at least ``threshold * top``."""
    return F.filter(F.sequence(F.lit(1), F.size(m) - 2),
                    lambda k: (F.get(m, k) > F.get(m, k - 1)) & (F.get(m, k) > F.get(m, k + 1))
                    & (F.get(m, k) >= F.lit(threshold) * top))


def variability(m: Column, mean: Column) -> Column:
    """Sample standard deviation of a frame's magnitudes."""
    return F.sqrt(F.aggregate(m, F.lit(0.0), lambda a, v: a + F.pow(v - mean, 2)) / (F.size(m) - 1))


def compactness(m: Column, logs: Column) -> Column:
    """Sum of deviations of each log magnitude from its three-bin mean; null with a zero magnitude."""
    terms = F.transform(F.sequence(F.lit(1), F.size(m) - 2),
                        lambda k: F.abs(F.get(logs, k)
                                        - (F.get(logs, k - 1) + F.get(logs, k) + F.get(logs, k + 1)) / 3))
    return F.when(F.array_min(m) > 0, _sum(terms))


def _staged(fr: DataFrame) -> DataFrame:
    """Frame rows with power, total power, largest magnitude, mean magnitude and
    log magnitudes bound as columns, so per-bin lambdas only read them."""
    st = fr.withColumn("p", power(F.col("m")))
    return st.withColumn("total", _sum(F.col("p"))).withColumn("top", F.array_max("m")) \
        .withColumn("m_mean", _sum(F.col("m")) / F.size("m")) \
        .withColumn("logs", F.transform("m", lambda v: F.when(v > 0, F.log(v))))


def frame_features(fr: DataFrame) -> DataFrame:
    """All per-frame features of framed clips."""
    st = _staged(fr)
    p, total = F.col("p"), F.col("total")
    return st.select("clip_id", "frame_no", rms(F.col("x")).alias("rms"),
                     zero_crossings(F.col("x")).alias("zero_crossings"),
                     centroid(p, total).alias("centroid"), rolloff(p, total).alias("rolloff"),
                     flux(F.col("m"), F.col("m_prev")).alias("flux"),
                     variability(F.col("m"), F.col("m_mean")).alias("variability"),
                     compactness(F.col("m"), F.col("logs")).alias("compactness"),
                     F.size(peaks(F.col("m"), F.col("top"))).alias("n_peaks"))


def clip_summary(fr: DataFrame) -> DataFrame:
    """Whole-clip means of frame features, low-energy share, variability and compactness."""
    per_frame = frame_features(fr)
    mean_rms = F.avg("rms").over(Window.partitionBy("clip_id"))
    with_mean = per_frame.withColumn("_low", (F.col("rms") < mean_rms).cast("double"))
    return with_mean.groupBy("clip_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_frames"), F.avg("rms").alias("mean_rms"),
        F.avg("centroid").alias("mean_centroid"), F.avg("rolloff").alias("mean_rolloff"),
        F.avg("flux").alias("mean_flux"), F.avg("_low").alias("low_energy_fraction"),
        F.avg("variability").alias("variability"), F.avg("compactness").alias("compactness"),
        F.avg("zero_crossings").alias("mean_zero_crossings"), F.avg("n_peaks").alias("mean_peaks"))


def spectral_peaks(fr: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Peak bins per frame."""
    pk = peaks(F.col("m"), F.col("top"), threshold)
    return fr.withColumn("top", F.array_max("m")).select(
        "clip_id", "frame_no", F.size(pk).cast("int").alias("n_peaks"), pk.alias("peaks"))


def spectral_moments(fr: DataFrame) -> DataFrame:
    """Area and first four moments of each frame's power spectrum."""
    p = power(F.col("m"))
    staged = fr.select("clip_id", "frame_no", p.alias("p")).withColumn("area", _sum(F.col("p")))
    mean = F.when(F.col("area") > 0, weighted(F.col("p"), lambda k: k) / F.col("area"))
    staged = staged.withColumn("mean", mean)

    def central(e):
        return weighted(F.col("p"), lambda k: F.pow(k - F.col("mean"), e)) / F.col("area")

    staged = staged.withColumn("spread", F.when(F.col("area") > 0, central(2)))
    ok = (F.col("area") > 0) & (F.col("spread") > 0)
    return staged.select("clip_id", "frame_no", "area", "mean", "spread",
                         F.when(ok, central(3) / F.pow("spread", 1.5)).alias("skewness"),
                         F.when(ok, central(4) / F.pow("spread", 2)).alias("kurtosis"))


def area_moments(fr: DataFrame) -> DataFrame:
    """Raw 2-D moments m_pq = sum_t sum_k M[t,k] t^p k^q, p + q <= 2, per clip."""
    m = F.col("m")
    t = F.col("frame_no").cast("double")
    per = fr.select("clip_id", t.alias("t"), _sum(m).alias("s0"), weighted(m, lambda k: k).alias("s1"),
                    weighted(m, lambda k: k * k).alias("s2"))
    return per.groupBy("clip_id").agg(
        F.sum("s0").alias("m00"), F.sum(F.col("t") * F.col("s0")).alias("m10"), F.sum("s1").alias("m01"),
        F.sum(F.col("t") * F.col("t") * F.col("s0")).alias("m20"), F.sum(F.col("t") * F.col("s1")).alias("m11"),
        F.sum("s2").alias("m02"))


def _mel_matrix(sample_rate: int, n_filters: int = 26) -> np.ndarray:
    def mel(f):
        return 2595.0 * np.log10(1.0 + f / 700.0)

    def hz(m):
        return 700.0 * (10 ** (m / 2595.0) - 1.0)

    edges = hz(np.linspace(mel(0.0), mel(sample_rate / 2.0), n_filters + 2))
    freqs = np.arange(BINS) * sample_rate / FRAME
    bank = np.zeros((n_filters, BINS))
    for i in range(n_filters):
        lo, mid, hi = edges[i], edges[i + 1], edges[i + 2]
        up = (freqs - lo) / max(mid - lo, 1e-12)
        down = (hi - freqs) / max(hi - mid, 1e-12)
        bank[i] = np.clip(np.minimum(up, down), 0.0, None)
    return bank


def _dct_matrix(n_in: int, n_out: int) -> np.ndarray:
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    return np.cos(np.pi * k * (2 * n + 1) / (2 * n_in))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _mfcc(m: pd.Series, sr: pd.Series) -> pd.Series:
    out = []
    cache: dict[int, np.ndarray] = {}
    dct = _dct_matrix(26, 13)
    for mags, rate in zip(m, sr):
        bank = cache.setdefault(int(rate), _mel_matrix(int(rate)))
        energy = bank @ (np.asarray(mags) ** 2)
        out.append((dct @ np.log(energy + 1e-10)).tolist())
    return pd.Series(out)


def mfcc(fr: DataFrame) -> DataFrame:
    """Thirteen mel cepstral coefficients per frame (26 triangular mel filters)."""
    return fr.select("clip_id", "frame_no", _mfcc("m", "sample_rate").alias("mfcc"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _constant_q(m: pd.Series, sr: pd.Series) -> pd.Series:
    out = []
    for mags, rate in zip(m, sr):
        freqs = np.arange(BINS) * float(rate) / FRAME
        fmin, per_octave = 55.0, 12
        n_bins = int(np.floor(per_octave * np.log2((rate / 2.0) / fmin))) + 1
        idx = np.floor(per_octave * np.log2(np.maximum(freqs, 1e-9) / fmin)).astype(int)
        ok = (freqs >= fmin) & (idx < n_bins)
        cq = np.bincount(idx[ok], weights=np.asarray(mags)[ok], minlength=n_bins)
        out.append(cq.tolist())
    return pd.Series(out)


def constant_q(fr: DataFrame) -> DataFrame:
    """Magnitudes summed into 12-per-octave bins from 55 Hz up to Nyquist."""
    return fr.select("clip_id", "frame_no", _constant_q("m", "sample_rate").alias("cq"))


def _lpc_one(samples, order: int):
    x = np.asarray(samples, dtype=np.float64)
    r = np.array([np.dot(x[: len(x) - j], x[j:]) for j in range(order + 1)])
    mat = r[np.abs(np.subtract.outer(np.arange(order), np.arange(order)))]
    if r[0] == 0 or np.linalg.matrix_rank(mat) < order:
        return None
    try:
        a = np.linalg.solve(mat, r[1:])
    except np.linalg.LinAlgError:
        return None
    return a.tolist() if np.all(np.isfinite(a)) else None


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _lpc10(samples: pd.Series) -> pd.Series:
    return samples.map(lambda s: _lpc_one(s, 10))


def lpc(clips: DataFrame) -> DataFrame:
    """Tenth-order linear-prediction coefficients of each whole clip.

    Autocorrelation method: r(j) = sum_i x_i x_(i+j), then the Toeplitz
    system sum_j a_j r(|i-j|) = r(i); a singular system (silence) gives null.
    Each clip is one row, so the per-clip numpy work needs no shuffle.
    """
    ok = clips.where(F.col("samples").isNotNull() & (F.size("samples") >= 11))
    return ok.select("clip_id", _lpc10("samples").alias("coefficients"))


#: Slowest and fastest beat looked for, in beats per minute.
TEMPO = (40, 200)


def beat_histogram(fr: DataFrame) -> DataFrame:
    """How strongly each clip's loudness repeats at each tempo from 40 to 200 beats per minute.

    That is the autocorrelation of the frames' RMS, less its mean, for each
    lag; it is divided by the number of overlapping frames, so that long lags
    aren't weaker.  The strongest beat is the tempo of the largest value, null if
    the clip is too short for any; the total is the sum of all values.
    """
    env = frame_features(fr).groupBy("clip_id").agg(
        F.array_sort(F.collect_list(F.struct("frame_no", "rms"))).alias("e"))
    rate = fr.groupBy("clip_id").agg(F.first("sample_rate").alias("sample_rate"))
    mean = _sum(F.col("e.rms")) / F.size("e")
    v, n = F.col("v"), F.size("v")
    frames_a_minute = F.lit(60.0) * F.col("sample_rate") / FRAME
    lags = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda lag: (frames_a_minute / lag).between(*TEMPO))
    hist = F.transform(lags, lambda lag: F.struct(
        (frames_a_minute / lag).alias("bpm"),
        (F.aggregate(F.sequence(F.lit(0), n - 1 - lag), F.lit(0.0), lambda a, i: a + F.get(v, i) * F.get(v, i + lag)) / (n - lag)).alias("value")))
    centred = env.join(rate, "clip_id").withColumn("mean", mean) \
        .select("clip_id", "sample_rate", F.transform("e.rms", lambda x: x - F.col("mean")).alias("v"))
    staged = centred.where(n > 1).select("clip_id", hist.alias("h"))
    return staged.select("clip_id", "h", F.array_max(F.transform("h", lambda s: F.struct(
        s["value"].alias("value"), s["bpm"].alias("bpm"))))["bpm"].alias("strongest_bpm"),
        _sum(F.col("h.value")).alias("total")).withColumnRenamed("h", "histogram")


# --------------------------------------------------------------- classifier

LABELS = ["drum", "flute"]


def clip_paths(clips: DataFrame) -> DataFrame:
    """Split and label of every clip from its path."""
    parts = F.split("path", "/")
    return clips.select("clip_id", F.try_element_at(parts, F.lit(2)).alias("split"),
                        F.try_element_at(parts, F.lit(-2)).alias("label"))


def clip_features(clips: DataFrame) -> DataFrame:
    """The five classifier features per clip, in order; null means become 0."""
    summary = clip_summary(frames(clips))
    feats = [F.coalesce(F.col(c), F.lit(0.0)).cast("double")
             for c in ("mean_zero_crossings", "mean_flux", "mean_rolloff", "low_energy_fraction", "mean_peaks")]
    return summary.select("clip_id", F.array(*feats).alias("features"))


def skipped_clips(clips: DataFrame) -> DataFrame:
    """Clips with null samples or fewer samples than one frame."""
    return clips.where(F.col("samples").isNull() | (F.size("samples") < FRAME)).select("clip_id", "path")
