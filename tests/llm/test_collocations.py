"""Phrase mining against a plain count. All texts are made up for these tests."""

import random
import re
from collections import Counter

import pytest

from cellflow.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, bit long"


def made_texts():
    rng = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "délta", "of", "the", "x", "Éclair", "z9", "&&"]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 60)):
            parts += rng.choice([["New", "York", "City"], ["kept  in\tplace"], [rng.choice(words)], [rng.choice(words) + rng.choice(".,\n!")]])
        texts.append(" ".join(parts))
    return [*texts, None, "", " . ,\n", "word", "la " * 5000, *[texts[0]] * 5]


def plain_count(rows, longest=4, least=30, top=2000):
    counts = {}
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(
                    tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        total = sum(n for p, n in found.items() if len(p) == 1)
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        covers = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covers[p[i:i + size]] = max(covers[p[i:i + size]], n)
        ranked = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if 100 * covers[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, total, -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return result


@pytest.fixture(scope="module")
def rows():
    return [(text, ["en", "fr", None][i % 3]) for i, text in enumerate(made_texts())]


def test_phrases_match_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(i, t, x, "clash", 1, 2) for i, (t, x) in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in collocations.mine_phrases(docs).collect()]
    want = plain_count(rows)
    assert len(want) > 30 and sorted(got) == sorted(want)


def test_spilled_and_burst_tries_count_the_same(rows, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "CONTAINER_PHRASES", 20)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 100)
    batch = pa.RecordBatch.from_arrays([pa.array([t or "" for t, _ in rows]), pa.array([x or "und" for _, x in rows])],
                                       ["text", "lang"])
    got, runs = Counter(), 0
    for run in collocations._counter(1, None)(iter([batch.slice(0, 60), batch.slice(60)])):
        phrases = run["phrase"].to_pylist()
        assert phrases == sorted(phrases, key=str.encode)
        runs += 1
        got.update(dict(zip(zip(run["lang"].to_pylist(), phrases), run["n"].to_pylist())))
    want = Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", text)
        want.update([(lang or "und", w) for w in words] + [(lang or "und", "")] * len(words))
    assert runs > 3 and got == want


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
