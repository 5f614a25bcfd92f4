"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from paystar.llm import collocations

SCHEMA = "lang string, text string, phrase string, n string, score string"


def _plain(rows, least):
    """{(lang, phrase): (a, l, r, n, score)} by counting every phrase."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    expected = {}
    for lang, f in counts.items():
        total = sum(c for phrase, c in f.items() if len(phrase) == 1)
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = [longer for longer in f if len(longer) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(longer)} "]
            if any(f[longer] >= a for longer in inside):
                continue
            score, k = min((1000 * a * total // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            expected[lang, " ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], total, score)
    return expected


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "漢字", "A b", "x" * 300, *[f"w{i}" for i in range(12)]]
    rows = []
    for i in range(150):
        marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; "]
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 90)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text + " new york city hall" * rng.randint(0, 3)))
    rows += [rows[0]] * 9 + [("en", None), ("de", ""), ("en", " .,\n"), (None, "new york " * 500), ("en", "tail end")]
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in collocations.mine_collocations(docs, least=5).collect()}
    assert found == _plain(rows, 5)
    assert len({lang for lang, _ in found}) == 3


def test_a_task_passes_on_each_phrase_once():
    rows = [{"lang": "en", "phrase": phrase, "n_words": 2, "f": 3} for phrase in ("new york", "york city")]
    batches = [pa.RecordBatch.from_pylist(rows)] * 5
    found = [row for batch in collocations._added_up_in_task(iter(batches)) for row in batch.to_pylist()]
    assert sorted((r["phrase"], r["f"]) for r in found) == [("new york", 15), ("york city", 15)]
    in_parts = list(collocations._added_up_in_task(iter(batches), limit=1))
    assert len(in_parts) == 5 and sum(sum(batch["f"].to_pylist()) for batch in in_parts) == 30


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.mine_collocations(spark.createDataFrame([(None, None, "", "", "")], SCHEMA)).collect() == []


def test_counts_beyond_64_bits_stay_exact(spark):
    phrases = spark.createDataFrame(
        [("en", "a", 1, 7 * 10**12), ("en", "b", 1, 3 * 10**12), ("en", "a b", 2, 10**12)], "lang string, phrase string, n_words int, f bigint"
    )
    totals = spark.createDataFrame([("en", 10**15 + 1)], "lang string, n bigint")
    row = collocations.score_phrases(phrases, totals).first()
    assert row.score == 1000 * 10**12 * (10**15 + 1) // (21 * 10**24)
