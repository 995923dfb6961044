"""Plain Delaunay triangulation of a whole point set, to compare the distributed interpolation with."""

from __future__ import annotations

import numpy as np

_EPS = 1e-12


def _circumcircle(ax, ay, bx, by, cx, cy):
    d = 2.0 * (ax * (by - cy) + bx * (cy - ay) + cx * (ay - by))
    if abs(d) < _EPS:
        return None
    a2, b2, c2 = ax * ax + ay * ay, bx * bx + by * by, cx * cx + cy * cy
    ux = (a2 * (by - cy) + b2 * (cy - ay) + c2 * (ay - by)) / d
    uy = (a2 * (cx - bx) + b2 * (ax - cx) + c2 * (bx - ax)) / d
    return ux, uy, (ax - ux) ** 2 + (ay - uy) ** 2


def _hull_area(pts: np.ndarray) -> float:
    order = sorted(map(tuple, pts))
    if len(order) < 3:
        return 0.0

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in order:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(order):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    area = 0.0
    for k in range(len(hull)):
        x1, y1 = hull[k]
        x2, y2 = hull[(k + 1) % len(hull)]
        area += x1 * y2 - x2 * y1
    return abs(area) / 2.0


def _tri_area(pts, t):
    (ax, ay), (bx, by), (cx, cy) = pts[t[0]], pts[t[1]], pts[t[2]]
    return abs((bx - ax) * (cy - ay) - (cx - ax) * (by - ay)) / 2.0


def delaunay(pts: np.ndarray) -> list[tuple[int, int, int]]:
    """Bowyer-Watson triangulation of distinct 2-D points; empty for fewer than 3 or collinear points.

    Circumcircles live in NumPy arrays, so finding the triangles a new point
    invalidates is one vectorised test per point.
    """
    n = len(pts)
    if n < 3:
        return []
    hull = _hull_area(pts)
    span = float(max(np.ptp(pts[:, 0]), np.ptp(pts[:, 1]), 1e-9))
    if hull <= _EPS * span * span:
        return []
    cx0, cy0 = pts[:, 0].mean(), pts[:, 1].mean()
    out: list[tuple[int, int, int]] = []
    for scale in (100.0, 1e4, 1e6):
        r = span * scale
        work = np.vstack([pts, [[cx0 - 2 * r, cy0 - r], [cx0 + 2 * r, cy0 - r], [cx0, cy0 + 2 * r]]])
        cap = 8 * n + 16
        tri = np.zeros((cap, 3), dtype=np.int64)
        circ = np.zeros((cap, 3))
        alive = np.zeros(cap, dtype=bool)
        count = 0

        def add(a: int, b: int, c: int) -> None:
            nonlocal tri, circ, alive, count, cap
            cc = _circumcircle(*work[a], *work[b], *work[c])
            if cc is None:
                return
            if count == cap:
                cap *= 2
                tri = np.resize(tri, (cap, 3))
                circ = np.resize(circ, (cap, 3))
                alive = np.concatenate([alive, np.zeros(cap - len(alive), dtype=bool)])
            tri[count], circ[count], alive[count] = (a, b, c), cc, True
            count += 1

        add(n, n + 1, n + 2)
        for k in range(n):
            px, py = work[k]
            live = np.flatnonzero(alive[:count])
            d2 = (circ[live, 0] - px) ** 2 + (circ[live, 1] - py) ** 2
            bad = live[d2 < circ[live, 2] * (1 + 1e-12)]
            edges: dict[tuple[int, int], int] = {}
            for t in tri[bad]:
                for e in ((t[0], t[1]), (t[1], t[2]), (t[2], t[0])):
                    key = (int(min(e)), int(max(e)))
                    edges[key] = edges.get(key, 0) + 1
            alive[bad] = False
            for (a, b), seen in edges.items():
                if seen == 1:
                    add(a, b, k)
        out = [tuple(sorted(map(int, tri[i]))) for i in np.flatnonzero(alive[:count]) if tri[i].max() < n]
        if abs(sum(_tri_area(pts, t) for t in out) - hull) <= 1e-9 * max(hull, 1.0):
            return out
    return out
