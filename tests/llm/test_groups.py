"""Groups of similar texts and lines against brute force on small rows."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from shopstream.llm import line_dedup, near_dedup, similar, tables
from shopstream.llm.graph import components
from shopstream.llm.similar import Permutations


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, n, percent):
    """Smallest reachable id per row, comparing all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i, _ in rows}


@pytest.fixture(scope="module")
def edited_copies():
    """Made-up texts: originals, copies with some words changed, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    rows = []
    for _ in range(12):
        original = [word() for _ in range(rng.choice([4, 60, 200]))]
        rows.append(" ".join(original))
        for _ in range(rng.choice([0, 1, 8])):
            copy = list(original)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["", None, "   ", "one", "ONE", "one two", "one  two\n", "ha ha ha", "ha ha ha ha", "ho ho ho ho ho", "ho ho ho ho ho ho"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_bands_compared_in_shares_give_the_same_groups(spark):
    # 1 and 2 agree on the first and the last band, 3 and 4 on two neighbours, 5 and 1 on one only
    bands = {1: [1, 2, 3, 4, 5], 2: [1, 12, 13, 14, 5], 3: [21, 22, 23, 24, 25], 4: [31, 22, 23, 34, 35], 5: [41, 2, 43, 44, 45]}
    signed = spark.createDataFrame(list(bands.items()), "node long, bands array<long>")
    for passes in (1, 2, 3, 7):
        found = similar.candidate_groups(signed, passes).collect()
        assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3), (4, 3)]


def test_bands_in_slices_give_the_same_groups(spark):
    bands = {1: [1, 2, 3, 4, 5], 2: [1, 12, 13, 14, 5], 3: [21, 22, 23, 24, 25], 4: [31, 22, 23, 34, 35], 5: [41, 2, 43, 44, 45]}
    keys = np.array(list(bands.values()), np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    nodes = np.array(list(bands))
    for slices in (1, 2, 9):
        # all nodes come twice, which must not count as a second band in common
        dealt = pa.Table.from_batches([similar.sliced(keys.view(np.int64), nodes, slices)] * 2)
        found = similar.sliced_groups(spark.createDataFrame(dealt), slices).collect()
        assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3), (4, 3)]


def test_sketches_agree_as_often_as_sets():
    rng = np.random.default_rng(3)
    for size in (1, 10, 100, 3000):
        both, one, other = (rng.integers(0, 1 << 63, (400, n * size), np.uint64) * np.uint64(2) for n in (8, 1, 1))
        left, right = (np.concatenate([both, rest], 1) for rest in (one, other))
        counts = np.full(400, 9 * size)
        a, b = (similar.sketches(side.ravel(), counts, 60) for side in (left, right))
        assert abs((a == b).mean() - 0.8) < 0.02
        assert (a[7] == similar.sketches(left[7], counts[:1], 60)[0]).all()


def test_only_lines_like_others_are_written(spark, monkeypatch):
    written = set()

    def watched(df, name):
        table = tables.stored(df, name)
        if "body" in table.columns:
            written.update(r.body for r in table.select("body").collect())
        return table

    monkeypatch.setattr(line_dedup, "stored", watched)
    monkeypatch.setattr(similar, "stored", watched)
    alike = ["Please read all 14 pages before noon today", "Please read all 15 pages before noon today"]
    text = "\n".join([*alike, "The slow red hen", "Nothing here is like another line"])
    kept = line_dedup.drop_similar_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert kept.n_dropped == 1 and written == set(alike)


def test_white_space_around_lines_does_not_count(spark):
    lines = ["ab", " ab", "ab\r", "\tab \t", "a b", "ab\u00a0"]
    kept = line_dedup.drop_similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert kept.text.split("\n") == ["ab", "a b", "ab\u00a0"]


def test_line_signatures_are_gone_before_texts_are_written(spark):
    before = set(tables.MADE)
    text = "a made-up line that is long enough to be compared\nanother one"
    result = line_dedup.drop_similar_lines(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    left = {path.split("/")[-2] for path in set(tables.MADE) - before}
    assert "line_nodes" in left and not left & {"line_signatures", "line_candidates", "band_links"}
    assert {r.doc_id: r.n_dropped for r in result.collect()} == {1: 0, 2: 2}


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, edited_copies, n, percent):
    df = spark.createDataFrame(edited_copies, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as node")
    found = near_dedup.find_duplicates(df, shingle_words=n, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(edited_copies, n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, n)) for i, t in edited_copies}


def confirmed(spark, rows):
    """Components of candidate members (group, node, body) by three-word shingles."""
    members = spark.createDataFrame(rows, "group long, node long, body string")
    return {r.node: r.component for r in similar.confirmed_components(members, near_dedup.shingle_hashes(3), 80).collect()}


def test_every_pair_of_a_large_group_meets(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_TEXTS", 16)
    monkeypatch.setattr(similar, "DELEGATES", 2)
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(40)]
    pairs = [(1, 2 * i + k, text + " end" * k) for i, text in enumerate(texts) for k in (0, 1)]
    # another group has one text with many copies, and a pair apart from them
    copies = [(1000, 1000 + i, f"{texts[0]} copy{i}") for i in range(60)] + [(1000, 2000 + i, f"{texts[1]} copy{i}") for i in range(2)]
    expected = {2 * i + 1: 2 * i for i in range(40)} | {1000 + i: 1000 for i in range(1, 60)} | {2001: 2000}
    assert confirmed(spark, pairs + copies) == expected


def test_few_long_texts_always_meet(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_BYTES", 1000)
    texts = [" ".join(f"w{i}x{j}" for j in range(120)) for i in range(30)]
    rows = [(2 * i, 2 * i + k, text + " end" * k) for i, text in enumerate(texts) for k in (0, 1)]
    assert confirmed(spark, rows) == {2 * i + 1: 2 * i for i in range(30)}


def test_near_duplicates_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z"), (None, None)], "doc_id long, text string")
    kept = near_dedup.find_duplicates(df).where("kept and copy = 0").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "x y z"), (1, "a b c d")]
    assert near_dedup.find_duplicates(df.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 150)}


def test_one_line_of_each_group_stays(spark):
    rows = [
        (2, "The quick brown fox jumps over the lazy dog today!\nonly here"),
        (1, "The quick brown fox jumps over the lazy dog today\nab\n\nab"),
        (3, None),
        (4, ""),
        (5, "ab\nThe slow red hen"),
    ]
    found = {r.doc_id: r for r in line_dedup.drop_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: "The quick brown fox jumps over the lazy dog today\nab\n", 2: "only here", 3: None, 4: "", 5: "The slow red hen"
    }
    assert [found[i].n_dropped for i in range(1, 6)] == [1, 1, 0, 0, 1]


def test_short_lines_differ_by_their_last_character(spark):
    lines = ["abcde", "abcdf", "the", "tha", "abcdefg", "abcdefh", "abcde", "x"]
    kept = line_dedup.drop_similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert kept.text.split("\n") == ["abcde", "abcdf", "the", "tha", "abcdefg", "abcdefh", "x"]


def test_one_changed_character_inside_a_short_line(spark):
    lines = ["Please read all 14 pages before noon today", "Please read all 15 pages before noon today", "Please read the notes of our last meeting"]
    kept = line_dedup.drop_similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert kept.text.split("\n") == [lines[0], lines[2]]


def test_signatures_of_many_lines_equal_those_of_each():
    lines = ["a", "seven77", "eight888", "a line of some length " * 9, "long " * 5000, "\U0001f600 ends here"]
    hashes, counts = line_dedup.character_runs(lines)
    assert counts.tolist() == [max(1, len(line) - 3) for line in lines]
    permutations = Permutations(6)
    narrow = lambda values: (values >> np.uint64(32)).astype(np.uint32)
    together = permutations.smallest(narrow(hashes), counts)
    apart = [permutations.extremes(narrow(line_dedup.character_shingles(line)), both=False) for line in lines]
    assert (together == apart).all()
