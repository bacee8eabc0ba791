import numpy as np

from vaultline.llm import fingerprints


def test_likeness_is_the_jaccard_of_the_paragraphs():
    random = np.random.default_rng(5)
    left, right = [], []
    for _ in range(300):
        pool = [f"paragraph {n}" for n in random.integers(0, 400, 200)]
        a, b = random.integers(0, 200, 2)
        left.append(fingerprints.digests("\n".join(pool[:a])))
        right.append(fingerprints.digests("\n".join(pool[b // 2:b])))
    expected = [len(np.intersect1d(a, b)) / max(len(np.union1d(a, b)), 1) if len(a) + len(b) else 1.0
                for a, b in zip(left, right, strict=True)]
    assert np.allclose(fingerprints.likeness(left, right, 24), expected)


def test_an_edit_changes_only_digests_near_it():
    """Made-up texts without full stops: other sentence ends, one long line, no blanks at all."""
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abcdefghijklmnop"), 6)) for _ in range(150)]
    for text in ("!! ".join(words), " ".join(words), "".join(words), "。".join(words)):
        kept = len(text) * 2 // 3
        edited = text[:kept] + "".join(random.choice(list("qrstuvwxyz "), len(text) - kept))
        near, = fingerprints.likeness([fingerprints.digests(text)], [fingerprints.digests(edited)], 24)
        assert 0.25 < near < 0.9


def test_versions_of_odd_texts(odd_docs, odd_texts, no_docs):
    versions = odd_docs.selectExpr("doc_id", "text", "concat(text, '\n', 'added') AS later", "n")
    rows = {r.doc_id: r for r in fingerprints.compare_versions(versions, "text", {"later": "later"}).collect()}
    assert set(rows) == set(odd_texts) and rows[0].n == "z"
    assert rows[100].near_later == 1.0 and rows[101].near_later == 0.0
    assert 0.3 < rows[3].near_later < 1.0
    assert rows[103].fingerprint == rows[104].fingerprint != rows[3].fingerprint
    empty = no_docs.selectExpr("doc_id", "text", "text AS later")
    assert fingerprints.compare_versions(empty, "text", {"later": "later"}).count() == 0
