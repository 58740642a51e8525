"""Near-duplicate groups, boilerplate lines and shards against brute-force versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from partnerlake.llm import line_dedup, sharding, simhash
from partnerlake.operators import components

WORDS = [f"w{i}" for i in range(60)] + ["Été", "ZÜRICH", "日本"]


def made_up_texts(seed=1, n=120):
    """Invented texts: random ones, near copies, exact copies and odd ones."""
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.choice([1, 2, 3, 9, 200]))) for _ in range(n)]
    long = r.choices(WORDS, k=900)
    for _ in range(n):
        near = list(long)
        near[r.randrange(900)] = "changed"
        texts.append(" ".join(near))
    return texts + [texts[0]] * 5 + [None, "", " \t\n", "A", "a", "x\ny\x0bz", "end\n", "long " * 20000]


def plain_print(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """The smallest id reachable over links, by trying all pairs."""
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in prints}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_near_duplicates(spark, max_bits):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, fp string, component int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, max_bits=max_bits).collect()}
    prints = {i: plain_print(t, 3) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, max_bits)


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("max_list", [1, 3, 256])
def test_long_and_short_lists_link_the_same(spark, max_bits, max_list):
    r = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        middle = r.getrandbits(64)
        prints |= {middle ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))) for _ in range(25)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "fp long"), max_bits, max_list)
    assert all(((a - b) and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2) for a, b in links.collect())
    found = defaultdict(set)
    for node, component in components.connected_components(links).collect():
        found[component].add(node % (1 << 64))
    groups = defaultdict(set)
    for node, of in plain_groups({p: p for p in prints}, max_bits).items():
        groups[of].add(node)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (100, 90)], "a long, b long")
    found = dict(components.connected_components(links).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 90, 90: 90}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "A b c d"), (3, "e f g"), (None, "a b c d"), (4, None), (5, "")],
                                 "doc_id long, text string")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def plain_lines(texts, min_docs):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    return sorted(((lines := (t or "").split("\n")) and "\n".join(kept := [x for x in lines if seen[key(x)] < min_docs]),
                   len(lines), len(lines) - len(kept)) for t in texts)


def made_up_lines(seed, n):
    r = random.Random(seed)
    lines = [f"Line {i}" for i in range(30)] + [" line 3\t", "LINE 4\r", "", "  ", "É", "é"]
    return ["\n".join(r.choices(lines, k=r.randrange(1, 9))) for _ in range(n)] + [None, "", "\n", "only\n" * 50]


def cleaned(index, docs):
    return sorted((r.text, r.n_lines, r.n_dropped) for r in index.clean(docs).collect())


def test_common_lines_go_and_come_back(spark):
    first, second = made_up_lines(1, 80), made_up_lines(2, 60)
    frame = lambda texts: spark.createDataFrame([(t, None, "a") for t in texts], "text string, doc_id long, shard string")
    index = line_dedup.LineIndex.build(frame(first), 15)
    assert cleaned(index, frame(first)) == plain_lines(first, 15)
    both = index.update(added=frame(second))
    assert cleaned(both, frame(first + second)) == plain_lines(first + second, 15)
    again = both.update(removed=frame(second))
    assert cleaned(again, frame(first)) == plain_lines(first, 15)
    assert sorted(again.references.collect()) == sorted(index.references.collect())
    assert index.clean(frame(first)).columns == ["doc_id", "shard", "text", "n_lines", "n_dropped"]
    none = frame([])
    assert line_dedup.LineIndex.build(none, 2).clean(none).count() == 0


def test_a_grown_index_has_as_many_filters_as_a_new_one(spark):
    frame = lambda lines: spark.createDataFrame([("\n".join(lines),)] * 2, "text string").selectExpr("uuid() doc_id", "text")
    lines = [f"line {i}" for i in range(3000)]
    small, new = line_dedup.LineIndex.build(frame(lines[:5]), 2), line_dedup.LineIndex.build(frame(lines), 2)
    grown = small.update(added=frame(lines[5:]))
    assert small.n_shards == 1 and grown.n_shards == new.n_shards == 12
    held = lambda index: sorted((r.shard, sorted(filter(None, r.slots)), r.spare) for r in index.filters.collect())
    assert held(grown) == held(new)
    assert [r.n_dropped for r in grown.clean(frame(lines + ["rare"]).limit(1)).collect()] == [3000]
    assert held(grown.update(removed=frame(lines[5:]))) == held(small)


def test_filter_keeps_everything_it_was_given():
    r = random.Random(5)
    hashes = [r.getrandbits(64) - (1 << 63) for _ in range(700)]  # more than there is room for

    def holds(slots, spare, h):
        tag, a, b = line_dedup._tag(h)
        return h in spare or tag in slots[4 * a:4 * a + 4] or tag in slots[4 * b:4 * b + 4]
    slots, spare = line_dedup.revise_filter([], [], hashes, [])
    assert spare and all(holds(slots, spare, h) for h in hashes)
    slots, spare = line_dedup.revise_filter(slots, spare, [], hashes[:400])
    assert all(holds(slots, spare, h) for h in hashes[400:])
    slots, spare = line_dedup.revise_filter(slots, spare, [], hashes[400:])
    assert not any(slots) and not spare


def best_capacity(sizes, n):
    """The smallest possible largest shard, by trying all cuts."""
    if n == 1 or len(sizes) < 2:
        return sum(sizes)
    return min(max(sum(sizes[:i]), best_capacity(sizes[i:], n - 1)) for i in range(1, len(sizes) + 1))


def test_cuts_reach_the_least_capacity():
    r = random.Random(2)
    for _ in range(300):
        sizes, n = [r.choice([1, 2, 3, 9, 40]) for _ in range(r.randrange(1, 9))], r.randrange(1, 5)
        cuts = [0, *sharding.cut_points(sizes, n), len(sizes)]
        loads = [sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert len(loads) <= n and max(loads) == best_capacity(sizes, n)
    assert sharding.cut_points([], 4) == []


@pytest.mark.parametrize("cell_rows", [7, 1_000_000])
def test_shards(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
    texts = made_up_texts(4) + ["copy"] * 300
    docs = spark.createDataFrame([(i if i % 50 else None, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_by_size(docs, 5).collect()
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    of = defaultdict(set)
    for r in rows:
        of[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in of.values())
    assert sharding.shard_by_size(docs.limit(0), 5).count() == 0
