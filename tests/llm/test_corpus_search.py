"""Fingerprint groups, ranked search and collocations against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
import xxhash

from keyflow.llm import fingerprints, phrases, search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id that links lead to, from comparing all pairs."""
    group = {key: key for key in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    found = [None, "", " \n\t", "One", "one", "É É", "a b", "a b c", "a b c d", "ab\x0bcd ef", "long " * 3000]
    for i in range(40):
        base = rng.choices(words, k=150)
        for edits in range(5):
            own = list(base)
            for k in range(edits):
                own[rng.randrange(150)] = f"new{k}"
            found.append(" ".join(own))
    return found


def test_fingerprint_groups_equal_all_pairs(spark, texts):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, 5)], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 5)}
    group = groups(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.near_duplicates(table).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(set(group.values())) < len(texts) - 30
    assert not fingerprints.near_duplicates(table.limit(0)).count()


def test_trees_and_shards_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 200)
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    for _ in range(4):  # copies that differ in one bit more each time
        points = np.append(points, points[-300:] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)))
    points = np.unique(np.append(points, np.arange(200, dtype=np.uint64)))  # many that differ in one half only
    near = np.bitwise_count(points[:, None] ^ points) <= 3
    found = np.zeros_like(near)
    medians = [[16] * 4, [16] * 4]
    rows = pa.record_batch({"fingerprint": points.view(np.int64), "id": np.arange(len(points))})
    dealt = pa.Table.from_batches(list(fingerprints.deal_to_shards(medians)(iter([rows]))))
    assert dealt.num_rows < 8 * len(points)
    for shard in set(dealt["shard"].to_pylist()):
        own = dealt.filter(pa.compute.equal(dealt["shard"], shard))
        ids, lives = own["id"].to_numpy(), own["lives"].to_numpy(zero_copy_only=False)
        for a, b in fingerprints.search_tree(points[ids[lives]], points[ids], fingerprints._HALVES[shard % 2]):
            found[ids[lives][a], ids[b]] = True
    assert ((found | found.T) == near).all()


def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHORT", 0.1)
    rng = random.Random(5)
    words = [f"t{i}" for i in range(300)]
    common = lambda k: " ".join(words[min(299, int(rng.paretovariate(0.6)) - 1)] for _ in range(k))
    docs = [(i, common(rng.randrange(1, 80))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, "-- !?"), (1003, "T1-t1_Été t2"), (1004, "t7"), (1005, "t7"), (1006, "t7 " * 5000)]
    queries = [(i, common(12)) for i in range(30)] + [(50, None), (51, "..."), (52, "absent"), (53, "ÉTÉ t1"), (54, "été"), (55, "t7"), (55, "t8"), (None, "t3")]
    held = {i: Counter(TERM.findall(ascii_lower(t))) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    terms = defaultdict(set)
    for key, text in queries:
        terms[key] |= set(TERM.findall(ascii_lower(text)))
    want = set()
    for key, own in terms.items():
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            scores += [(-score, i)] if score else []
        want |= {(key, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    search.write_index(table, str(tmp_path / "index"))
    items = spark.createDataFrame(queries, "item_id long, text string")
    assert {tuple(r) for r in search.search(spark, str(tmp_path / "index"), items).collect()} == want
    monkeypatch.setattr(search, "QUERIES", 7)
    assert {tuple(r) for r in search.search(spark, str(tmp_path / "index"), items).collect()} == want
    search.write_index(table.limit(0), str(tmp_path / "empty"))
    assert not search.search(spark, str(tmp_path / "empty"), items).count()


def plain_collocations(docs: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = set()
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        frequent = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        inner = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c >= count[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        want |= {(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return want


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(8)
    words = ["the", "of", "New", "York", "city", "Île", "x-1", "a\x00b", *(f"w{i}" for i in range(60))]
    fixed = ["in the city of new york", "machine learning model", "a b a b a b"]
    docs = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else words[min(len(words) - 1, int(rng.paretovariate(0.7)) - 1)] for _ in range(rng.randrange(60))]
        docs.append((rng.choice(["en", "de", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for p in parts)))
    docs += [("fr", None), ("fr", ""), ("xx", "word " * 5000)] + docs[:20]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase long").repartition(5)
    want = plain_collocations(docs, 12, 150)
    assert max(len(r[2].split()) for r in want) == 5 and len(want) > 200
    assert {tuple(r) for r in phrases.collocations(table, least=12, top=150).collect()} == want
    monkeypatch.setattr(phrases, "TRIE", 60)  # the same result from several tries
    assert {tuple(r) for r in phrases.collocations(table, least=12, top=150).collect()} == want
    assert not phrases.collocations(table.limit(0)).count()
