"""The corpus operators on small made-up rows, against plain Python versions, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from keyflow.llm import language, line_chunks, mixing, near_duplicates, neighbours, packing, queries, repetition, sharding, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one", "b"), (5, "one", "b"), (6, "é ü " * 3000, "b")]


def prose(seed: int, n: int, words: str = "red blue green gold gray pink teal cyan lime rust") -> list[str]:
    return random.Random(seed).choices([f"{w}{i}" for w in words.split() for i in range(30)], k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and extra columns whose names the operators use themselves."""
    rows = [(*r, 1, "x") for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, position int, label string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 60) for i in range(12)]
    texts = [None, "", "a b", "A B", "a b c"]
    for i, words in enumerate(base):
        for edits in range(6):  # from copies to texts just below the limit
            own = list(words)
            for k in range(edits):
                own[k * 9 + 4] = f"new{i}-{edits}-{k}"
            texts.append(" ".join(own))
    common = " ".join(prose(99, 40))  # texts that share a passage and little else
    texts += [f"{common} {' '.join(prose(200 + i, 10 + i))}" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts, 7)), "doc_id long, text string")

    sets = {}
    for key, text in enumerate(texts, 7):
        w = WORD.findall((text or "").lower())
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(table), "n_shingles", "component_id")
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}
    assert len(set(group.values())) < len(texts) - 10


@pytest.mark.parametrize("values", [[], [1, 2**63, 3]])
def test_packed_integers_round_trip(values):
    data = near_duplicates.pack(np.array(values, np.uint64))
    assert near_duplicates.unpack(data, np.uint64).tolist() == values


def test_trees_keep_every_similar_pair():
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(400), rng.randint(20, 60))) for _ in range(30)]
    sets += [sorted({*s[2:], rng.randint(500, 600)}) for s in sets]
    rows = pa.record_batch({"doc_id": list(range(60)), "label": list(range(60)), "n_shingles": [len(s) for s in sets], "shared": sets,
                            "keys": pa.array([[{"key": s[0], "rest": len(s)}] for s in sets])})
    trees = [b.to_pylist()[0] for b in near_duplicates.grow_trees(iter([rows]))]
    pairs = pa.record_batch({"a": pa.array(trees), "b": pa.array(trees)})
    out = next(near_duplicates.walk_trees(iter([pairs])))
    found = set(zip(out.column(0).to_pylist(), out.column(1).to_pylist()))
    similar = {(b, a) for a in range(60) for b in range(a + 1, 60)
               if near_duplicates.linked(len(sets[a]), len(sets[b]), len({*sets[a]} & {*sets[b]}))}
    assert similar and similar <= found and len(found) < 400


def test_slots_balance_and_stay(spark):
    records = spark.range(5000).selectExpr("id as key", "1 + id % 97 as size", "0 as shard")
    sizes = sharding.slot_sizes(records).cache()
    first = sharding.edit_slot_map(sizes, 5).cache()
    rows = sharding.assign_shards(records, first, sizes).collect()
    loads, places = {}, {}
    for r in rows:
        loads[r["shard"]] = loads.get(r["shard"], 0) + r["size"]
        places.setdefault(r["shard"], []).append(r["place"])
    assert len(rows) == 5000 and max(loads.values()) - min(loads.values()) <= 97
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    second = sharding.edit_slot_map(sizes, 6, first)
    old, new = ({r["virtual_slot"]: r["shard"] for r in m.collect()} for m in (first, second))
    moved = [s for s in old if old[s] != new[s]]
    assert {r["version"] for r in second.collect()} == {2} and set(new.values()) == set(range(6))
    assert len(moved) < 0.25 * len(old)


def test_documents_stay_in_their_shards_as_the_table_grows(spark, scratch):
    texts = [(i, "é" * (i % 61) if i % 50 else None) for i in range(20_000)]
    runs = []
    for name, n in (("old", 18_000), ("new", 20_000)):
        spark.createDataFrame(texts[:n], "doc_id long, text string").write.parquet(f"{scratch}/{name}/documents.parquet")
        rows = queries.document_shards(spark, f"{scratch}/{name}", f"{scratch}/maps").collect()
        assert [(r["doc_id"], r["size"], r["text_crc32"]) for r in sorted(rows)] == [
            (i, 1 + len((t or "").encode()), zlib.crc32((t or "").encode())) for i, t in texts[:n]]
        loads = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(8)]
        assert sum(loads) == sum(r["size"] for r in rows) and max(loads) - min(loads) < 0.01 * max(loads)
        assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows))) for s in range(8))
        runs.append({r["doc_id"]: r["shard"] for r in rows})
    assert sharding.stored_slot_map(spark, f"{scratch}/maps").first()["version"] == 2
    assert 0 < sum(runs[1][i] != shard for i, shard in runs[0].items()) < 0.1 * len(runs[0])


def test_mix_keeps_each_source_within_a_block(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "case when id < 1500 then 'big' when id < 2900 then 'mid' end as source", "0 as position")
    weights = {"big": 3, "mid": 2, None: 1}
    found = sorted((r["position"], r["source"]) for r in mixing.mix_sources(rows, weights, block_rows=4).collect())
    assert [p for p, _ in found] == list(range(3000))
    seen = dict.fromkeys(weights, 0)
    for position, source in found[:592]:  # the smallest source lasts for 600 rows
        seen[source] += 1
        for name, w in weights.items():
            assert abs(seen[name] - (position + 1) * w / 6) <= 2 * 4 - 1
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_mix_keeps_exact_weights_over_many_blocks():
    weights = {f"s{i}": 1 + i * 0.37 for i in range(19)} | {"big": 41.3, "tiny": 0.03}
    whole, seen = tuple(mixing.whole_weights(weights).values()), [0] * len(weights)
    share = np.array(list(weights.values())) / sum(weights.values())
    for slot, _ in enumerate(mixing.interleave(whole, seen, 0, 1_000_000), 1):
        if slot < 3000 or slot % 997 == 0:
            assert np.abs(np.array(seen) - slot * share).max() < 1
        if slot < 3000 or slot % 99_700 == 0:
            assert mixing.blocks_before(whole, slot) == seen


@pytest.mark.parametrize("seed", range(40))
def test_slots_follow_from_the_weights_alone(seed):
    rng = random.Random(seed)
    weights = tuple(rng.choice([1, 2, 3, 7, 50, rng.randint(1, 400)]) for _ in range(rng.randint(1, 9)))
    seen, order = [0] * len(weights), []
    for slot, source in enumerate(mixing.interleave(weights, seen, 0, 2500), 1):
        order.append(source)
        assert mixing.blocks_before(weights, slot) == seen
        assert all(abs(n * sum(weights) - slot * w) < sum(weights) for n, w in zip(seen, weights))
    for source in range(len(weights)):
        slots = np.flatnonzero(np.array(order) == source)
        assert (mixing.slots_of_blocks(weights, source, np.arange(len(slots))) == slots).all()


def test_packing_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = ["  two  spaces \n and\tmore ", "it's <|endoftext|>   x", " " * 5 + "a"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 50)), "doc_id long, text string"))
    rows = packing.pack_documents(table, path, with_ids=True).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        own = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["ids_crc32"] == zlib.crc32(r["ids"])
        own.extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids == {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in table.collect()}
    for _, own in groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024


def test_new_words_are_encoded_together(monkeypatch):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    calls = []

    class Counting:
        """A tokenizer that notes how many texts it is given."""

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.inner.encode_batch_fast(texts, **options)

    inner = tokenizers.Tokenizer.from_file(path)
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": staticmethod(lambda _: Counting(inner))}))
    monkeypatch.setattr(packing, "_encoders", {})
    texts = [" ".join(f"w{i * j}é's\nx" for j in range(200)) + "  y \u00a0z " for i in range(20)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.encoder(path)(texts)]
    assert found == [inner.encode(text, add_special_tokens=False).ids for text in texts]
    assert sum(calls) < 100


def test_a_word_is_encoded_once_whatever_follows_it(monkeypatch):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    inner, words = tokenizers.Tokenizer.from_file(path), []

    class Noting:
        """A tokenizer, or its model, that notes the words which the model is given."""

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return Noting(self.inner.model) if name == "model" else getattr(self.inner, name)

        def tokenize(self, word):
            words.append(word)
            return self.inner.tokenize(word)

    monkeypatch.setattr(tokenizers, "Tokenizer", type("Tokenizer", (), {"from_file": staticmethod(lambda _: Noting(inner))}))
    monkeypatch.setattr(packing, "_encoders", {})
    texts = ["A harbour, a harbour. The harbour!\nHarbour harbour's h\u00e4rbour; harbour\u00e9 harbour  ", "No harbour? harbour"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.encoder(path)(texts)]
    assert found == [inner.encode(text, add_special_tokens=False).ids for text in texts]
    assert words.count("\u0120harbour") == 1


def test_sequences_follow_the_mix(spark):
    # Texts of "big" are short and those of "small" long; "small" is used up after about 2,500 of 6,600 documents.
    rows = [(i, " ".join(prose(i, 200 if i % 11 == 0 else 40)), "small" if i % 11 == 0 else "big") for i in range(6600)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    found = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    order = [r["doc_id"] % 11 == 0 for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])) if r["piece"] == 0]
    assert len(order) == 6600 and sum(order) == 600
    assert not any(order[4000:])
    assert all(abs(sum(order[i:i + 1000]) / 1000 - 0.24) < 0.06 for i in (0, 500, 1000))


def test_sum_of_squares_fills_bins():
    sizes = np.sort(np.random.default_rng(2).integers(1, 1024, 5000))[::-1]
    bins, _ = packing.fill(sizes, 1024)
    assert np.bincount(bins, weights=sizes).max() <= 1024 and bins.max() + 1 <= 1.02 * sizes.sum() / 1024 + 1


def test_language_on_held_out_rows(spark, docs):
    words = {"aa": "the and of that with", "bb": "der und nicht schön für", "cc": "кот дом лес мир"}
    rows = [(i, " ".join(random.Random(i).choices(w.split(), k=20)), lang) for i, (lang, w) in enumerate([*words.items()] * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table.where("doc_id % 3 <> 0 or doc_id < 9"))
    found = by_id(language.identify(table, model), "lang", "lang_pred")
    assert all(a == b for a, b in found.values())
    odd = by_id(language.identify(docs, model), "lang_pred", "score")
    assert [odd[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and odd[6][0] == "bb" and 0 < odd[6][1] <= 1
    assert {r["lang_pred"] for r in language.identify(docs, language.learn(table.limit(0))).collect()} == {"und"}


def test_neighbour_index_is_exact():
    rng = random.Random(1)
    draw = lambda most: {f"w{rng.randrange(40)}": rng.randint(1, 3) for _ in range(rng.randint(0, most))}
    index = toxicity.NeighbourIndex([(i, i % 2, draw(12)) for i in range(900)], {0: 2.0, 1: 1.0})
    score = np.zeros(900)
    vectors = {w: (at, value) for w, (at, value, _) in index.postings.items()}
    for _ in range(100):
        counts, score = draw(6), np.zeros(900)
        for word, q in index.vector(counts).items():
            score[vectors[word][0]] += q * vectors[word][1]
        best = np.argsort(-np.round(score, 12), kind="stable")[:15]
        assert list(index.nearest(counts)[0]) == list(best[score[best] > 0])


def test_toxicity_of_unseen_texts(spark, docs):
    # "zork" and "blarg" stand for insults.
    rows = [(i, " ".join(prose(i, 30) + (["Zork!", "blarg"][:1 + i % 2] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn(table, table.where("doc_id < 300"))
    found = by_id(toxicity.score_toxicity(table.where("doc_id >= 300"), index), "toxic", "toxicity")
    assert all((score >= 0.3) == bool(label) for label, score in found.values())
    assert all(r["toxicity"] < 0.3 and r["evidence"] == [] for r in toxicity.score_toxicity(docs, index).collect())
    assert toxicity.score_toxicity(docs, toxicity.learn(table, table.limit(0))).count() == len(ODD)


def test_toxicity_of_rare_words(spark):
    # "zork" and "grub" stand for insults; three of 60 toxic examples have "grub".
    rows = [(i, " ".join([*prose(i, 30), *(["grub" if i < 15 else "zork"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unseen = spark.createDataFrame([(900, " ".join(prose(900, 30)) + " Grub!"), (901, " ".join(prose(901, 30)))], "doc_id long, text string")
    found = by_id(toxicity.score_toxicity(unseen, toxicity.learn(table, table)), "toxicity", "evidence")
    assert found[900][0] >= 0.3 > found[901][0]
    assert {e["key"] for e in found[900][1]} == {0, 5, 10} and len(found[901][1]) == 3


def test_repetition_equals_brute_force():
    rng = random.Random(3)
    texts = ["", "  ", "a\na\n b\n b", "é ü#", *(" ".join(rng.choices("ab" if i % 3 else "abcdefgh", k=rng.randint(0, 70))) for i in range(150))]
    found = repetition.measure(pa.array([*texts, None]))
    for i, text in enumerate(texts):
        w = WORD.findall(text)
        runs = lambda n: [tuple(w[j:j + n]) for j in range(len(w) - n + 1)]
        twice = {r for r, own in groupby(sorted(runs(8))) if len(list(own)) > 1}
        covered = {j + k for j, r in enumerate(runs(8)) if r in twice for k in range(8)}
        longest = max((n for n in range(8, len(w)) if len(set(runs(n))) < len(runs(n))), default=0)
        lines = [x for x in text.split("\n") if x.strip()]
        assert [int(found[m][i]) for m in repetition.MEASURES] == [
            len(w), sum(map(len, w)), text.count("#"), len(lines) - len(set(lines)), len(covered), longest]


def test_repeated_passages_go_and_first_copy_stays(spark, docs):
    passage = "\n".join(" ".join(prose(i, 20)) for i in range(3))
    texts = [f"{' '.join(prose(10, 9))}\n{passage}\nend one", f"start two\n\n{passage}", f"{passage}\nAll rights reserved.", "All rights reserved.\nfour"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_chunks.remove_repeated_passages(table), "text", "removed")
    assert found == {0: (texts[0], []), 1: ("start two\n", [passage]), 2: ("All rights reserved.", [passage]), 3: (texts[3], [])}
    assert by_id(line_chunks.remove_repeated_passages(docs), "text") == {r[0]: (r[1],) for r in ODD}


def test_one_long_repeat_is_enough(spark):
    once, twice, short = prose(1, 360), [f"again{i}" for i in range(70)], [f"short{i}" for i in range(9)]
    texts = [once + twice + prose(2, 5) + twice, prose(3, 40) + short + prose(4, 10) + short]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    scored = repetition.judge_repetition(repetition.score_repetition(table))
    assert by_id(scored, "n_repeat_words", "longest_repeat", "repetitive") == {0: (140, 70, True), 1: (18, 9, False)}


def test_passages_that_no_document_holds_whole_stay(spark):
    a, b, c, d = (" ".join(prose(i, 20)) for i in range(4))
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}\n{d}", f"x\n{b}\n{c}\n{d}\ny"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(line_chunks.remove_repeated_passages(table), "text", "removed")
    assert found == {**{i: (texts[i], []) for i in range(3)}, 3: (d, [texts[2]]), 4: ("x\ny", [f"{b}\n{c}\n{d}"])}


def test_nearest_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) + rng.integers(0, 4, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (9100, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for i in range(0, 1500, 100):
        gap = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        assert [s for _, s in found[i]] == [gap[j] for j, _ in found[i]]
        gap[i] = np.inf
        hits += len({j for j, _ in found[i]} & set(np.argsort(gap)[:10].tolist()))
    assert set(found) == set(range(0, 1500, 100)) and hits >= 0.9 * 150
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_archives_read_back(spark, scratch):
    pages = [(i, f"http://x.example/{i} a\r\nb", f"<p>{' '.join(prose(i % 90, 40))}</p>\r\n\r\n") for i in range(100)] + [(200, None, None), (201, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, f"{scratch}/warc", file_bytes=4000)
    found = {r["page_id"]: r for r in warc.read_archives(spark, files).collect()}
    assert files.count() > 2 and len(found) == len(pages)
    for i, _, html in pages:
        first = min(j for j, _, other in pages if (other or "") == (html or ""))
        r, payload = found[i], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), warc.digest(payload))
        assert (r["record_type"], r["refers_to"], r["html"]) == (("response", None, html or "") if first == i else ("revisit", first, None))
