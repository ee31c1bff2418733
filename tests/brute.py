"""Plain-Python versions of the forecasting formulas, written for clarity, used to
check the Spark versions point by point."""

import math


def holt_winters(y, h, a=0.3, b=0.1, g=0.2):
    level = sum(y[0:7]) / 7
    trend = (sum(y[7:14]) / 7 - level) / 7
    season = [y[j] - level for j in range(7)]
    for t, x in enumerate(y):
        j = t % 7
        new_level = a * (x - season[j]) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[j] = g * (x - new_level) + (1 - g) * season[j]
        level = new_level
    return [max(0.0, level + (i + 1) * trend + season[i % 7]) for i in range(h)]


def damped_trend(y, h):
    d = [y[k + 1] - y[k] for k in range(len(y) - 1)]
    xs, zs = d[:-1], d[1:]
    mx, mz = sum(xs) / len(xs), sum(zs) / len(zs)
    sxx = sum((x - mx) ** 2 for x in xs)
    szz = sum((z - mz) ** 2 for z in zs)
    if sxx == 0 or szz == 0:
        r = 0.9
    else:
        r = sum((x - mx) * (z - mz) for x, z in zip(xs, zs)) / math.sqrt(sxx * szz)
        r = min(0.9, max(-0.9, r))
    v, delta, out = y[-1], d[-1], []
    for _ in range(h):
        delta = r * delta + 0.3 * (delta - r * delta)
        v = max(0.0, v + delta)
        out.append(v)
    return out


def pstdev(y):
    m = sum(y) / len(y)
    return math.sqrt(sum((v - m) ** 2 for v in y) / len(y))


def ensemble(y, h):
    hw, dt = holt_winters(y, h), damped_trend(y, h)
    s = pstdev(y)
    rows = []
    for i in range(h):
        f = (hw[i] + dt[i]) / 2
        m80 = 1.28 * s * math.sqrt(1 + 0.1 * i)
        m95 = 1.96 * s * math.sqrt(1 + 0.1 * i)
        rows.append((f, hw[i], dt[i], max(0.0, f - m80), f + m80, max(0.0, f - m95), f + m95))
    return rows


def holdout_search(y, grid=(0.1, 0.3, 0.5, 0.7, 0.9)):
    fit, hold = y[:-14], y[-14:]
    best = None
    for a in grid:
        for b in grid:
            for g in grid:
                path = holt_winters(fit, 14, a, b, g)
                errs = [100 * abs(f - act) / abs(act) for f, act in zip(path, hold) if act != 0]
                err = sum(errs) / len(errs) if errs else None
                key = (err is None, err if err is not None else 0.0, a, b, g)
                if best is None or key < best[0]:
                    best = (key, (a, b, g, err))
    a, b, g, err = best[1]
    if err is None:
        return (0.3, 0.1, 0.2, None)
    return (a, b, g, err)
