"""Filter audit, collocations and nearest neighbours against brute force, on made-up rows."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm.collocations import find_collocations
from tallystream.llm.dictionary import pack, unpack
from tallystream.llm.filter_audit import audit_filters
from tallystream.llm.nearest import MeansTree, NearestIndex

# The last columns are named like those that the operators make.
DOCS = "doc_id long, text string, source string, lang string, term int, words int, n int, part int"
LABELS = "doc_id long, quality int, toxic int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], DOCS).repartition(3)


def made_up_documents():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(60)]
    texts = [None, "", " \n", "A B C", "price: 5$", "日本 語 語", "\x0b\x0c", "a.b,c a.b,c " * 30]
    texts += [" ".join(rng.choices(vocabulary, k=n)) for n in (150, 199, 200, 201, 400, 9000)]
    texts += [" ".join(f"w{i}" for i in range(n)) + end for n in (199, 200, 300) for end in ("", " X" * 30, "#")]
    texts += [texts[9], texts[10], texts[10], None, ""]
    rng.shuffle(texts)
    return [
        (i, text, rng.choice(["web", "books", None]), rng.choice(["en", None]))
        for i, text in enumerate(texts)
    ]


def failed(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": not first,
    }
    return {f for f, fails in tests.items() if fails}


def audit_by_removal(docs, labels):
    """Every order applied for real, document by document."""
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    first = {}
    for i, text, *_ in sorted(docs):
        first.setdefault(text or "", i)
    parts = defaultdict(dict)
    for i, text, source, _ in docs:
        parts[source or ""][i] = failed(text or "", first[text or ""] == i)
    want, in_all = {}, Counter()
    for part, fails in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(fails)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in fails[i]}
                before = sum(name in fails[i] for i in fails.keys() - left)
                left -= out
                in_all[part, name] += len(out)
                lost = [sum(marks.get(i, (0, 0))[k] for i in out) for k in (0, 1)]
                alone = sum(f == {name} for f in fails.values())
                want[part, order, step] = (len(left), len(out), before, alone, *lost)
    return {k: (*v, in_all[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_audit(spark):
    docs = made_up_documents()
    labels = [(i, i % 2, i % 3 == 0) for i, *_ in docs if i % 4]
    labels = [(i, quality, int(toxic)) for i, quality, toxic in labels] + [(999, 1, 1), (1, None, None)]
    marks = spark.createDataFrame(labels, LABELS)
    found = audit_filters(frame(spark, docs), marks).collect()
    labels = [r for r in labels if r[1] is not None]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit_by_removal(docs, labels)
    assert len(found) == 3 * 120 * 5
    assert audit_filters(frame(spark, []), marks).count() == 0


def test_filter_audit_of_repeated_and_null_ids(spark):
    rows = [(1, "a", "x", None), (1, "a", "x", None), (2, "a", "x", None), (None, "a", "x", None)]
    found = audit_filters(frame(spark, rows), spark.createDataFrame([], LABELS))
    last = found.where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (2, 2)


def phrases_by_hand(docs, least, top):
    total, counts = Counter(), defaultdict(Counter)
    for _, text, _, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i : i + n])] += 1
    want = {}
    for lang, f in counts.items():
        usual = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in usual.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        rows = []
        for p, a in usual.items():
            if 100 * longer[p] < 80 * a:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            want[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return want


@pytest.mark.parametrize("burst, most_held", [(1 << 16, 1 << 19), (40, 500), (0, 1)])
def test_collocations(spark, burst, most_held):
    rng = random.Random(8)
    docs = made_up_documents()
    common = "New York, the  quick\tbrown fox! It is. as well as "
    docs += [(i, common * 5 + " ".join(rng.choices("abcde", k=40)), None, "en") for i in range(100, 120)]
    found = find_collocations(frame(spark, docs), 5, 300, burst, most_held).collect()
    got = {(r.lang, r["rank"]): tuple(r)[2:] for r in found}
    assert got == phrases_by_hand(docs, 5, 300)


def test_collocations_of_nothing(spark):
    assert find_collocations(frame(spark, [])).count() == 0
    assert find_collocations(frame(spark, [(1, None, None, None), (2, "a b", None, None)])).count() == 0


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 2**40, 7])
    assert unpack(pack(numbers)).tolist() == numbers.tolist()
    assert unpack(pack(numbers[:0])).tolist() == []


def closest(vectors, query, k):
    norm = {i: np.sqrt((v * v).sum()) for i, v in vectors.items()}
    score = {i: (v * vectors[query]).sum() / (norm[i] * norm[query]) for i, v in vectors.items() if i != query}
    return sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]


def vector_frame(spark, rows):
    columns = "vec_id long, embedding array<float>, leaf int, score string, ids int"
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], columns).repartition(4)


def test_few_vectors_are_searched_whole(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0])]
    unusable = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 1.0, 1.0]]
    rows += [(10 + i, v) for i, v in enumerate(unusable)] + [(None, [1.0, 0.0])]
    found = NearestIndex(vector_frame(spark, rows)).search(F.col("vec_id") % 2 == 0).collect()
    got = defaultdict(list)
    for r in sorted(found):
        got[r.query_id].append(r.vec_id)
    assert got == {0: [1, 3, 2], 2: [3, 0, 1]}
    assert NearestIndex(vector_frame(spark, [])).search(F.lit(True)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 4000)] + rng.normal(size=(4000, 16)) / 3).astype(np.float32)
    # A third of the rows are one vector.
    points[rng.random(4000) < 1 / 3] = points[0]
    vectors = {i: v.astype(np.float64) for i, v in enumerate(points)}
    index = NearestIndex(vector_frame(spark, [(i, v.tolist()) for i, v in enumerate(points)]))
    assert index.tree.leaves > 5
    got = defaultdict(list)
    for r in sorted(index.search(F.col("vec_id") % 50 == 0).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 4000, 50))
    hits = 0
    for query, found in got.items():
        true = closest(vectors, query, 5)
        hits += len(dict(true).keys() & dict(found).keys())
        assert len(found) == 5
        if np.array_equal(points[query], points[0]):
            assert [i for i, _ in found] == [i for i, _ in true]
    assert hits >= 0.9 * 5 * len(got)


def test_best_bin_first_reaches_every_leaf():
    points = np.random.default_rng(1).normal(size=(500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = MeansTree(points, 20)
    leaves = tree.leaf_of(points)
    assert set(leaves.tolist()) == set(range(tree.leaves))
    for point, leaf in zip(points[:50], leaves, strict=False):
        order = list(tree.visits(point))
        assert sorted(order) == list(range(tree.leaves))
        assert order[0] == leaf
