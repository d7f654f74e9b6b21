import numpy as np
import pytest

from threadpulse.operators import bursts, decompose, series


def _series_df(spark, data: dict[str, list[float]]):
    rows = [(k, i + 1, float(v)) for k, ys in data.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "term string, week int, y double")


def numpy_decompose(y, P, centered=False):
    y = np.asarray(y, float)
    n = len(y)
    trend = np.full(n, np.nan)
    if P % 2 == 0:
        w = np.r_[0.5, np.ones(P - 1), 0.5] / P
        if centered:
            h = P // 2
            for i in range(h, n - h):
                trend[i] = w @ y[i - h:i + h + 1]
        else:
            for i in range(P, n):
                trend[i] = w @ y[i - P:i + 1]
    else:
        if centered:
            h = (P - 1) // 2
            for i in range(h, n - h):
                trend[i] = y[i - h:i + h + 1].mean()
        else:
            for i in range(P - 1, n):
                trend[i] = y[i - P + 1:i + 1].mean()
    det = y - trend
    phase = np.array([np.nanmean(det[j::P]) for j in range(P)])
    seasonal = np.array([phase[i % P] for i in range(n)]) - phase.mean()
    return trend, seasonal, y - trend - seasonal


def test_decompose_period_two_golden(spark):
    df = _series_df(spark, {"t": [1, 3, 1, 3, 1, 3, 1, 3]})
    parts = decompose.decompose(df, 2).orderBy("week").collect()
    assert [r["trend"] for r in parts[:2]] == [None, None]
    assert all(abs(r["trend"] - 2) < 1e-12 for r in parts[2:])
    assert [round(r["seasonal"], 12) for r in parts[:2]] == [-1.0, 1.0]
    assert all(abs(r["resid"]) < 1e-12 for r in parts[2:])
    ratios = decompose.variance_ratios(decompose.decompose(df, 2)).collect()[0]
    assert abs(ratios["ratio_season"] - 1) < 1e-12


@pytest.mark.parametrize("P,centered", [(52, False), (7, False), (52, True), (7, True), (4, False)])
def test_decompose_matches_numpy(spark, P, centered):
    rng = np.random.default_rng(P)
    data = {f"t{j}": list(rng.poisson(5 + j, 150).astype(float)) for j in range(3)}
    got = decompose.decompose(_series_df(spark, data), P, centered=centered).collect()
    for term, ys in data.items():
        tr, se, re = numpy_decompose(ys, P, centered)
        rows = sorted([r for r in got if r["term"] == term], key=lambda r: r["week"])
        gt = np.array([np.nan if r["trend"] is None else r["trend"] for r in rows])
        np.testing.assert_allclose(gt, tr, atol=1e-9)
        np.testing.assert_allclose([r["seasonal"] for r in rows], se, atol=1e-9)
        gr = np.array([np.nan if r["resid"] is None else r["resid"] for r in rows])
        np.testing.assert_allclose(gr, re, atol=1e-9)


def test_multiplicative_law_and_skip(spark):
    rng = np.random.default_rng(3)
    data = {"pos": list(rng.uniform(1, 10, 40)), "zero": [0.0] + list(rng.uniform(1, 10, 39))}
    got = decompose.decompose(_series_df(spark, data), 4, "multiplicative").collect()
    assert {r["term"] for r in got} == {"pos"}
    for r in got:
        if r["trend"] is not None:
            assert abs(r["trend"] * r["seasonal"] * r["resid"] - r["y"]) < 1e-9


def test_ratios_sum_to_one(spark):
    rng = np.random.default_rng(5)
    data = {f"t{j}": list(rng.poisson(10, 120).astype(float)) for j in range(4)}
    ratios = decompose.variance_ratios(decompose.decompose(_series_df(spark, data), 4)).collect()
    for r in ratios:
        assert abs(r["ratio_season"] + r["ratio_trend"] + r["ratio_resid"] - 1) < 1e-12


def test_planted_spike_bursts_only(spark):
    weeks = 520
    t = np.arange(weeks)
    flat = np.full(weeks, 100.0)
    seasonal = 100 + 60 * np.sin(2 * np.pi * t / 52)
    rising = 20 + 0.5 * t
    spike = np.full(weeks, 100.0)
    spike[300] = 900
    data = {"flat": flat, "seasonal": np.round(seasonal), "rising": rising, "spike": spike}
    parts = decompose.decompose(_series_df(spark, {k: list(v) for k, v in data.items()}), 52)
    peaks = bursts.residual_bursts(parts, 5, 50).collect()
    assert {(r["term"], r["week"]) for r in peaks} == {("spike", 301)}


def test_zscore_golden(spark):
    df = _series_df(spark, {"t": [10, 10, 10, 10, 61, 10]})
    out = bursts.zscore_signals(df, lag=4, threshold=3, influence=0.5, floor=25).orderBy("week").collect()
    assert [r["signal"] for r in out] == [0, 0, 0, 0, 1, 0]
    assert out[4]["mean"] == pytest.approx(16.375)
    assert out[2]["mean"] is None
    trunc = bursts.zscore_signals(df, 4, 3, 0.5, 25, truncate=True).orderBy("week").collect()
    assert trunc[4]["mean"] == pytest.approx(16.25)


def test_runs_band_and_simple_stats(spark):
    ys = [0, 5, 6, 7, 8, 0, 9, 9, 0, 0, 5, 5, 5, 5, 5, 0]
    df = _series_df(spark, {"t": ys})
    s = float(np.std(ys))
    runs = {(r["start_week"], r["length"], r["max_y"]) for r in bursts.sustained_runs(df, 1.0, 3).collect()}
    # Brute force over maximal runs of y > z * s.
    want, i = set(), 0
    while i < len(ys):
        if ys[i] > s:
            j = i
            while j < len(ys) and ys[j] > s:
                j += 1
            if j - i >= 3:
                want.add((i + 1, j - i, max(ys[i:j])))
            i = j
        else:
            i += 1
    assert runs == want
    exp = series.expanding_stats(df).orderBy("week").collect()
    assert exp[0]["run_std"] == 0
    assert exp[3]["run_mean"] == pytest.approx(np.mean(ys[:4]))
    roll = series.rolling_stats(df, 4).orderBy("week").collect()
    assert roll[2]["roll_mean"] is None and roll[3]["roll_std"] == pytest.approx(np.std(ys[:4]))
    share = series.term_share(df).collect()
    assert sum(r["share"] for r in share) == pytest.approx(1.0)
    peak = series.peak_bucket(df).collect()[0]
    assert (peak["peak_week"], peak["peak_y"]) == (7, 9)
    band = bursts.trend_band(df, 1.0, 4).orderBy("week").collect()
    assert band[0]["outside"] is None and band[5]["lower"] is not None


def test_densify_zero_fills(spark):
    counts = spark.createDataFrame([("a", 2, 3), ("a", 5, 1), ("b", 0, 9), ("a", 9, 4)], "term string, week long, n long")
    keys = spark.createDataFrame([("a",), ("b",)], "term string")
    got = series.densify(counts, keys, 1, 6).collect()
    m = {(r["term"], r["week"]): r["y"] for r in got}
    assert len(m) == 12 and m[("a", 2)] == 3 and m[("a", 5)] == 1 and sum(m.values()) == 4
    assert all(m[("b", w)] == 0 for w in range(1, 7))
    assert got[0].asDict().keys() == {"term", "week", "y"}


def test_dense_series_are_shuffled_once_by_key(spark):
    counts = spark.createDataFrame([("a", w, w % 5) for w in range(1, 9)] + [("b", 3, 1)], "term string, week long, n long")
    dense = series.densify(counts, counts.select("term").distinct(), 1, 8)
    parts = decompose.decompose(dense, 2)
    exchanges = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (dense, parts)]
    assert exchanges[0] == exchanges[1]
    assert parts.count() == 16


def test_damped_scores_match_a_plain_loop():
    rng = np.random.default_rng(2)
    ys = rng.poisson(3, 80).astype(float)
    ys[[20, 21, 40, 79]] += 90
    signal, mean, std = bursts.damped_scores(ys, 10, 3.0, 0.5, 50.0, True)
    damped = ys[:10].tolist()
    for t in range(10, 80):
        base = damped[-10:]
        far = ys[t] > 50 and abs(ys[t] - np.mean(base)) > 3 * np.std(base)
        assert signal[t] == far and (mean[t - 1], std[t - 1]) == pytest.approx((np.mean(base), np.std(base)))
        damped.append(float(int(0.5 * ys[t] + 0.5 * damped[-1])) if far else ys[t])
    assert signal.sum() >= 3 and np.isnan(mean[:9]).all()
