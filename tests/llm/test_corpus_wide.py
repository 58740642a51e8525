"""Manifest proofs, ranked search and repeated passages against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partnerlake.llm import manifest, repeated_passages, search

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with odd ones and repeated rows."""
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Zürich", "日本", "don't", "A-b"]
    shared = [r.choices(words, k=k) for k in (12, 13, 14, 60)]
    found = []
    for _ in range(150):
        text = r.choices(words, k=r.choice([0, 5, 12, 13, 40, 300]))
        for passage in r.sample(shared, k=r.randrange(3)):
            at = r.randrange(len(text) + 1)
            text[at:at] = passage
        found.append(" ".join(text))
    found += [found[3], found[3], None, "", " \t\n", "one", "same " * 40, "x y z " * 20, "long text " * 30000]
    return list(enumerate(found))


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_repeats(rows, window):
    words = {i: re.findall(SPACE, t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone |= set(range(k, k + window))
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("part_bytes", [2000, 4 << 20])
def test_repeated_passages(spark, texts, part_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeated_passages, "COMPARE_BYTES", 3 * part_bytes)
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in texts], "doc_id long, text string, removed string, part int")
    found = repeated_passages.remove_repeats(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in found} == set(plain_repeats(texts, 13))
    assert len(found) == len(texts) and all(r.part == 0 for r in found)
    for r in found:  # the stretches are the removed words, and never touch each other
        assert sum(s["last"] - s["first"] + 1 for s in r.removed) == r.n_removed
        assert all(a["last"] + 1 < b["first"] for a, b in zip(r.removed, r.removed[1:]))


def test_repeated_passages_without_ids_or_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, passage), (None, passage), (7, passage + " end"), (7, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == {(None, 20): 2, (7, 0): 2}
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []


def plain_search(docs, items, k):
    def counts(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))
    terms = [(i, counts(t)) for i, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    holders = Counter(t for _, c in terms for t in c)
    for item, text in items:
        scores = []
        for i, c in terms:
            length = 10 + 90 * c.total() * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in counts(text) if c[t])
            if score:
                scores.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, None if i == math.inf else i, -score


@pytest.mark.parametrize("block_bytes", [300, 8 << 20])
def test_search(spark, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "SCORES", 100)
    items = [(i, t) for i, t in texts[:40] if t] + [(1, "zürich ZÜRICH"), (1, "zürich ZÜRICH"), (2, "absent"), (3, ""), (None, None),
                                                     (None, "日本 W1")]
    docs = texts + [(None, texts[5][1]), (None, "日本")]
    found = search.search(spark.createDataFrame(docs, "doc_id int, text string"),
                          spark.createDataFrame(items, "item_id int, text string"), k=4)
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, items, 4))


def test_search_in_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(none, items).collect() == []
    assert search.search(items.toDF("doc_id", "text"), items.limit(0)).collect() == []


def plain_manifest(rows):
    """(id, digest, group root, root, beside digests) of (id, group, text) rows."""
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def levels(nodes):
        yield nodes
        while len(nodes) > 1:
            nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
            yield nodes

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row)), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [list(levels([r[2] for r in sorted(groups[g], key=lambda r: r[:3])])) for g in names]
    top = list(levels([t[-1][0] for t in trees]))
    for at, (name, tree) in enumerate(zip(names, trees)):
        for place, row in enumerate(sorted(groups[name], key=lambda r: r[:3])):
            beside = []
            for nodes, p in ((tree, place), (top, at)):
                for level in nodes[:-1]:
                    run = level[p // 8 * 8:p // 8 * 8 + 8]
                    beside += run[:p % 8] + run[p % 8 + 1:]
                    p //= 8
            yield row[3], row[2], tree[-1][0], top[-1][0], "".join(beside)


@pytest.mark.parametrize("part_rows", [7, 4096])
def test_manifest(spark, texts, part_rows, monkeypatch):
    monkeypatch.setattr(manifest, "PART_ROWS", part_rows)
    r = random.Random(5)
    rows = [(i, r.choice(["de", "de", "en", "", None, "日本"]), t) for i, t in texts[:-1]]
    rows += [rows[0], rows[0], (None, "en", "no id"), (None, None, None), *((i, f"g{i}", "alone") for i in range(70))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("digest", F.lit("clash"))
    tree = manifest.Manifest.build(docs, ["doc_id", "lang", "text"], "lang", "doc_id",
                                   {"doc_id": F.col("doc_id"), "other": manifest.row_digest(F.lit("forged"))})
    found = tree.prove().select("*", manifest.fold(F.col("digest"), F.col("before"), F.col("after")).alias("folded"),
                                manifest.fold(F.col("other"), F.col("before"), F.col("after")).alias("forged")).collect()
    assert Counter((f.doc_id, f.digest, f.group_root, tree.root, "".join(b + a for b, a in zip(f.before, f.after)))
                   for f in found) == Counter(plain_manifest(rows))
    assert all(f.folded == tree.root != f.forged for f in found)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    one = manifest.Manifest.build(docs, ["text"], "lang", "doc_id")
    assert one.root == sha("1:x") and one.prove().first().before == []
    none = manifest.Manifest.build(docs.limit(0), ["text"], "lang", "doc_id")
    assert none.root is None and none.prove().collect() == []


def test_missing_nodes_are_the_least_set():
    assert manifest.missing_nodes(range(64), 64) == []
    assert manifest.missing_nodes(range(8), 64) == [(1, p) for p in range(1, 8)]
    assert manifest.missing_nodes([0, 9], 16) == [(0, p) for p in (*range(1, 8), 8, *range(10, 16))]
