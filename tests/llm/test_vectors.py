import numpy as np

from pitchside.llm import vector_links as links_module
from pitchside.llm.components import components
from pitchside.llm.top_scores import top_scores
from pitchside.llm.vector_links import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def clustered(seed=3, groups=6, size=12, width=64):
    """Groups of slightly moved copies of random vectors, some of them exact copies."""
    draw = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = draw.standard_normal(width)
        for i in range(size):
            noise = 0 if i % 5 == 0 else draw.uniform(0, 0.25)
            moved = (centre + noise * draw.standard_normal(width)).astype(np.float32)
            rows.append((len(rows), [float(x) for x in moved], g % 2, "x"))
    return rows


def odd_rows(first):
    nan, inf = float("nan"), float("inf")
    return [(first, None, 0, None), (first + 1, [], 0, None), (first + 2, [0.0] * 64, 0, None), (first + 3, [nan] * 64, 0, None),
            (first + 4, [inf] + [1.0] * 63, 0, None), (first + 5, [None] + [1.0] * 63, 0, None), (first + 6, [1.0] * 64, None, None),
            (first + 7, [1.0, 2.0], 0, None), (first + 8, [2.0, 4.0], 0, None)]


def brute_links(rows, threshold=0.98):
    good = {}
    for i, v, label, _ in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = (label, np.array(v, float) / np.linalg.norm(np.array(v, float)))
    near = {i: set() for i, *_ in rows}
    for i, (a, x) in good.items():
        for j, (b, y) in good.items():
            if i != j and a == b and len(x) == len(y) and x @ y >= threshold:
                near[i].add(j)
    root = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += near[j]
    return {i: (len(near[i]), root[i], root[i] == i) for i in near}


def test_links_equal_brute_force(table, monkeypatch):
    rows = clustered()
    rows += odd_rows(len(rows))
    want = brute_links(rows)
    assert any(0 < n < 11 for n, *_ in want.values())
    for part_rows in (1000, 4):  # the second cuts every group into several parts
        monkeypatch.setattr(links_module, "PART_ROWS", part_rows)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(table(rows, SCHEMA)).collect()}
        assert got == want


def test_no_vectors_give_no_links(table):
    assert vector_links(table([], SCHEMA)).collect() == []


def test_components_of_a_long_path_and_a_star(table):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)] + [(5, 5)]
    got = {r.node: r.component_id for r in components(table(path + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]}


def test_top_scores_equal_brute_force(table, monkeypatch):
    from pitchside.llm import top_scores as module

    monkeypatch.setattr(module, "CANDIDATE_ROWS", 20)
    monkeypatch.setattr(module, "QUERY_ROWS", 3)
    rows = clustered(size=14) + odd_rows(84)
    frame = table(rows, SCHEMA)
    whole = {}
    for i, v, *_ in rows:
        if v and all(x is not None and np.isfinite(x) for x in v):
            whole[i] = np.zeros(64, int)
            whole[i][: len(v)] = np.floor(64 * np.array(v, float))
    want = []
    for q in [i for i in whole if i % 20 == 0]:
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    got = sorted(map(tuple, top_scores(frame, frame.where("vec_id % 20 = 0")).collect()))
    assert got == sorted(want)


def test_large_components_keep_exact_scores(table):
    rows = [(0, [3e7, 1.0]), (1, [3e7, 2.0]), (2, [3e7, 3.0])]
    frame = table(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_scores(frame, frame.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 64 * 64 * (9 * 10**14 + 3)), (0, 2, 1, 64 * 64 * (9 * 10**14 + 2))]
