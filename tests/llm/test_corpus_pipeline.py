"""The whole corpus pipeline, from documents to token sequences and back to text."""

import os
import random
from collections import Counter

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_texts_whole(spark, scratch):
    from tokenizers import Tokenizer

    # Made up for the test: two "languages" of invented words, copies, near copies, a shared passage and rows without words.
    words = {lang: [a + b for a in syllables for b in syllables] for lang, syllables in
             {"aa": ["ka", "lo", "mi", "tu", "re", "so"], "bb": ["zh", "gr", "yx", "vw", "qu", "jj"]}.items()}
    rng = random.Random(3)
    line = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    passage = "\n".join(line("aa", 20) for _ in range(4))
    clean = {i: "\n".join(line("aa" if i % 3 else "bb", 15) for _ in range(6)) for i in range(300)}
    rows = [(i, text, "aa" if i % 3 else "bb", f"s{i % 4}") for i, text in clean.items()]
    rows += [(1000 + i, clean[i], "aa" if i % 3 else "bb", "s1") for i in range(20)]
    rows += [(2000 + i, clean[i].replace("\n", " ").rsplit(" ", 2)[0], "aa" if i % 3 else "bb", "s2") for i in range(20)]
    rows += [(3000 + i, f"{line('aa', 15)}\n{passage}\n{line('aa', 15)}", "aa", "s3") for i in range(5)]
    rows += [(4000, None, "aa", None), (4001, "", None, "s1"), (4002, "12 34 !", "bb", "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) as n_chars")
    table.write.parquet(f"{scratch}/documents.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    tokens, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        tokens.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(ids[-1] == 2 and ids.count(2) == 1 for ids in tokens.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: tokenizer.decode(ids[:-1]) for i, ids in tokens.items()}
    assert {i: texts.get(i) for i in clean} == clean
    assert texts.keys() == clean.keys() | set(range(3000, 3005))
    assert Counter(passage in texts[i] for i in range(3000, 3005)) == {True: 1, False: 4}
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
