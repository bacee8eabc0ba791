"""Phrases against a version that counts them by their text. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vaultline.llm import phrases
from vaultline.llm.phrases import LOWER, UPPER

DDL = "doc_id BIGINT, lang STRING, text STRING, n STRING, size STRING"


def plain(docs, longest=3, least=10, share=50, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(said[i:i + size]) for i in range(len(said) - size + 1))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        best = []
        for p, a in often.items():
            if 100 * inside[p] < share * a:
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def made_up():
    random = np.random.default_rng(3)
    known = ["new", "York", "city", "a", "of", "the", "États", "日本", "x y", "b-c", "'s", "é", "new york", "\x1f"]
    ends = [" ", "  ", "\t", ". ", ", ", "\n", "!", " ", " ", " ", " "]
    docs = [(i, ["en", "fr", None][i % 3], "".join(known[random.integers(len(known))] + ends[random.integers(len(ends))]
                                                   for _ in range(random.integers(90)))) for i in range(300)]
    return docs + [(7, "en", "old new york " * 40), (7, "en", "new york " * 50), (None, "fr", "États unis " * 20),
                   (401, "en", None), (402, None, ""), (403, "en", ". ;\n"), (404, "de", "so so so so so so so so so so so so")]


@pytest.mark.parametrize("bits", [64, 6, 0])
def test_phrases_equal_those_counted_by_text(spark, made_up, bits):
    """Few bits make many phrases share a fingerprint."""
    docs = spark.createDataFrame([(*row, "", "") for row in made_up], DDL)
    assert sorted(map(tuple, phrases.mine_phrases(docs, bits=bits or 1).collect())) == plain([d[1:] for d in made_up])


def test_long_texts_are_read_in_parts(spark, made_up, monkeypatch):
    """Parts end at cuts, a text without any is one part; phrases are read from their place in the whole text."""
    import pyarrow as pa
    monkeypatch.setattr(phrases, "CHUNK", 50)
    texts = [text or "" for _, _, text in made_up]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "lang": ["en"] * len(texts), "text": texts})
    joined = defaultdict(bytes)
    for _, text, ids, places, shifts in phrases.chunks_of([batch]):
        for doc_id, place, end, shift in zip(ids, places, [*places[1:] - 1, len(text)], shifts, strict=True):
            assert len(joined[doc_id]) == place + shift
            joined[doc_id] += text[place:end]
    assert {i: t.decode() for i, t in joined.items()} == {
        i: t.translate(str.maketrans(UPPER, LOWER)) for i, t in enumerate(texts) if t}


def test_empty_table_and_few_phrases(spark, made_up):
    assert phrases.mine_phrases(spark.createDataFrame([], DDL)).count() == 0
    docs = spark.createDataFrame([(*row, "", "") for row in made_up], DDL)
    found = phrases.mine_phrases(docs, longest=4, least=5, share=80, top=3).collect()
    assert sorted(map(tuple, found)) == plain([d[1:] for d in made_up], 4, 5, 80, 3)
