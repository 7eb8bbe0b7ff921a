"""Vector operators against brute force on small made-up rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import hard_negatives, vector_codes, vector_dedup, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string, links string, error string"


@pytest.fixture(scope="module")
def rows():
    """Clusters of near copies among strangers, with ties, repeated vectors and odd rows."""
    rng = np.random.default_rng(2)
    found = []
    for centre in rng.normal(size=(30, 12)):
        for _ in range(rng.integers(1, 12)):
            found.append(list(map(float, centre + rng.normal(scale=0.08, size=12))))
    found += [found[0], found[0], found[40], [0.0] * 12, [1.0] + [0.0] * 11, [-1.0] + [0.0] * 11]
    full = [(i, v, int(i * 7 % 3), "a", "b", "c") for i, v in enumerate(found)]
    odd = [None, [float("nan")] * 12, [1.0, None] + [0.0] * 10, [float("inf")] * 12, []]
    full += [(1000 + i, v, 1, None, None, None) for i, v in enumerate(odd)]
    return full + [(2000, found[3], None, "a", "b", "c")]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole_rows(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("width,bits", [(2, 3), (3, 2), (5, 2)])
def test_neighbours_on_the_curve_differ_by_one_step(width, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=width)), np.uint32)
    places = [p.tobytes() for p in vectors.curve_places(cells.copy(), bits)]
    ordered = cells[sorted(range(len(cells)), key=places.__getitem__)].astype(int)
    assert len(set(places)) == len(cells)
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_products_stay_exact_for_large_numbers():
    a = np.array([[vectors.LARGEST, 3]], np.int32)
    assert vectors.products(a, a)[0, 0] == vectors.LARGEST**2 + 9


def brute_negatives(rows, is_anchor, count, kept, percent):
    rows = [r for r in whole_rows(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    numbers = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    for a in range(len(rows)):
        if not is_anchor(ids[a]):
            continue
        scores = numbers @ numbers[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:count]:
            inside = [i for i in order if labels[i] != labels[a] and percent[0] * scores[p] <= 100 * scores[i] <= percent[1] * scores[p]]
            for rank, n in enumerate(inside[:kept]):
                yield tuple(map(int, (ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n])))


def test_hard_negatives_equal_brute_force(table, rows, monkeypatch):
    for name, value in (("BLOCK", 16), ("PAGE", 3), ("READ", 4), ("BOXES", 5), ("CHUNK", 7)):
        monkeypatch.setattr(hard_negatives, name, value)
    want = sorted(brute_negatives(rows, lambda i: i % 5 == 0, 5, 3, (50, 95)))
    found = hard_negatives.mine(table.unionByName(table.where("vec_id < 20")), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 50


def test_boxes_bound_every_score():
    rng = np.random.default_rng(4)
    block, rows = rng.integers(-300, 300, (2, 40, 6)).astype(np.int32)
    least, most = hard_negatives.score_bounds(rows, block.min(0)[None], block.max(0)[None])
    scores = rows @ block.T
    assert (least[:, 0] <= scores.min(1)).all() and (scores.max(1) <= most[:, 0]).all()


def brute_links(rows, cosine):
    fit = [r for r in whole_rows(rows) if any(r[1]) and r[2] is not None]
    root, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(fit, 2):
        x, y = np.array(a[1]), np.array(b[1])
        if a[2] == b[2] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
            low, high = sorted((find(a[0]), find(b[0])))
            root[high] = low
            links[a[0]] += 1
            links[b[0]] += 1
    return {(i, links[i], find(i), find(i) == i) for i in root}


@pytest.mark.parametrize("limit,block", [(4096, 1024), (3, 2)])
def test_linked_vectors_equal_brute_force(table, rows, monkeypatch, limit, block):
    # with low limits every group is large: tight balls and pairs of blocks
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    found = vector_dedup.find_links(table, 0.93, limit=limit)
    assert set(found.columns) == {*table.columns, "n_links", "component_id", "kept"}
    got = {tuple(r) for r in found.select("vec_id", "n_links", "component_id", "kept").collect()}
    assert got == brute_links(rows, 0.93)
    assert sum(n > 1 for _, n, _, _ in got) > 30


def brute_codes(rows, parts, entries, rounds):
    rows = sorted(whole_rows(rows), key=lambda r: r[0])
    numbers = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int).reshape(len(rows), parts, -1)
    codes, errors = [], 0
    for p in range(parts):
        own, book = numbers[:, p], numbers[:entries, p].copy()
        for turn in range(rounds + 1):
            apart = ((own[:, None] - book) ** 2).sum(2)
            code = apart.argmin(1)
            if turn < rounds:
                for c in set(code):
                    book[c] = own[code == c].sum(0) // (code == c).sum()
        codes.append(code)
        errors = errors + apart.min(1)
    return {r[0]: (list(map(int, c)), int(e)) for r, c, e in zip(rows, np.stack(codes, 1), errors)}


def test_codes_equal_brute_force(table, rows, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 8)
    coded, books = vector_codes.compress(table, parts=3, entries=16, rounds=3)
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()} == brute_codes(rows, 3, 16, 3)
    assert books.shape == (3, 16, 4)


def test_a_box_far_from_other_entries_needs_only_one():
    entries = np.array([[0, 0], [100, 100], [10, 0]])
    assert vector_codes.shortlist(entries, np.array([98, 97]), np.array([103, 101])).tolist() == [1]
    assert vector_codes.shortlist(entries, np.array([4, 0]), np.array([6, 1])).tolist() == [0, 2]


def test_empty_tables_give_empty_results(spark, table):
    empty = table.where("vec_id < 0")
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
    assert vector_dedup.find_links(empty).count() == 0
    assert vector_codes.compress(empty)[0].count() == 0
    # vectors that are all unusable take no part, or stay alone
    unfit = table.where("vec_id between 1000 and 1999")
    assert hard_negatives.mine(unfit, F.lit(True)).count() == 0
    assert vector_dedup.find_links(unfit).where("kept and n_links = 0").count() == 5
