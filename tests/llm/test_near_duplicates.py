"""Near-duplicate groups against a comparison of all pairs on small made-up texts."""

import random
import re

import pytest

from silverline.llm.near_duplicates import near_duplicate_groups


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def copies(seed):
    """Made-up texts: groups of edited copies, a passage shared by unrelated texts, short and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO  words", "É é", "é É"]
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(rng.choice([2, 5, 40])):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    for _ in range(60):
        texts.append(" ".join(passage + [rng.choice(words) for _ in range(rng.randrange(5, 60))]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed, width, percent", [(1, 3, 85), (2, 5, 80)])
def test_groups_equal_all_pairs(spark, seed, width, percent):
    rows = copies(seed)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, width, percent).collect()}
    assert found == brute_force(rows, width, percent)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f")]
    found = sorted(near_duplicate_groups(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]


def test_texts_that_share_a_doc_id_keep_their_links(spark):
    rng = random.Random(4)
    fresh = lambda: [f"w{rng.randrange(500)}" for _ in range(80)]
    one, other = fresh(), fresh()
    edited = lambda words, i: " ".join(words[:i] + ["#"] + words[i + 1:])
    rows = [(5, " ".join(one)), (5, " ".join(other)), (7, edited(other, 40)), (8, edited(one, 3)), (9, " ".join(fresh()))]
    for order in (rows, rows[::-1]):
        found = near_duplicate_groups(spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert {(r.doc_id, r.component_id) for r in found} == {(5, 5), (7, 5), (8, 5), (9, 9)}


def test_very_long_text_and_its_copy(spark):
    text = " ".join(f"w{i * i % 99_991}" for i in range(150_000))
    found = near_duplicate_groups(spark.createDataFrame([(1, text), (2, text + " more"), (3, text[:9000])], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 3)}
