"""Collocations, whitening and page texts against plain versions on small made-up data."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from careweave.llm import collocations, page_text, whitening


def plain_collocations(rows, longest, least, percent, top):
    counts, n = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            own.update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, own in counts.items():
        found = []
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        for p, a in candidates.items():
            if p in inside and 100 * inside[p] >= percent * a:
                continue
            cuts = [(Fraction(1000000 * a * a, own[p[:k]] * own[p[k:]]).__floor__(), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 3, 2000), (2, 2, 5), (4, 3, 2000)])
def test_collocations(spark, longest, least, top):
    rng = random.Random(longest)
    vocabulary = ["New", "york", "é", "of", "the", "a", "b,", "c.", "d\n", "x\t", "\x0b", "日本", "I", " "]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", "one"), ("en", "new york city " * 3000), *[("de", "guten tag zusammen")] * 9]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, a int, phrase string").repartition(3)
    found = collocations.collocations(docs, longest=longest, least=least, top=top)
    assert sorted(tuple(row) for row in found.collect()) == plain_collocations(rows, longest, least, 50, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_are_named_by_their_own_block_or_by_any(spark):
    texts = spark.createDataFrame([("red wine and red wine", "en"), ("red wine", "en"), ("red wine", "fr")], "text string, lang string")
    phrases = collocations.frequent_phrases(texts, 2, 3).where("length > 1").checkpoint()
    assert [row.n for row in phrases.collect()] == [3]
    for marked in (True, False):
        named = collocations._named_phrases(texts, phrases, 2, marked).collect()
        assert [(row.lang, row.phrase, row.a) for row in named] == [("en", "red wine", 3)]


def whitened_rows(spark, vectors):
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")
    return whitening.whitened_embeddings(rows.repartition(3)).toPandas()


def test_whitening_against_the_covariance(spark):
    rng = np.random.default_rng(1)
    usual = (rng.standard_normal((300, 40)) * np.geomspace(3, 0.05, 40)) @ np.linalg.qr(rng.standard_normal((40, 40)))[0]
    vectors = [*usual.tolist(), usual[0].tolist(), None, [], [1.0], [None] * 40, [float("nan")] * 40, [float("inf")] * 40]
    found = whitened_rows(spark, vectors)
    x = np.floor(64 * np.array(vectors[:301], dtype=np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ (directions / np.sqrt(values))[:, ::-1][:, :32]
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert own.shape == (301, 32) and found.identity_error.max() < 1e-9
    assert np.abs(np.abs(own) - np.abs(expected)).max() < 1e-6
    assert np.allclose(found[found.vec_id == 0].explained, (values / values.sum())[::-1][:32])
    whole = x.astype(np.int64)
    deviation = ((301 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found.component == 1].sort_values("vec_id").deviation.to_numpy() == deviation).all()


def test_whitening_of_equal_variances_and_of_few_directions(spark):
    cross = np.vstack([np.eye(12), -np.eye(12)]).tolist()
    found = whitened_rows(spark, cross)
    assert found.component.max() == 12 and found.identity_error.max() < 1e-9
    flat = [[i / 4, i / 2, 1.0] for i in range(50)]
    assert whitened_rows(spark, flat).component.max() == 1
    assert len(whitened_rows(spark, [[1.0, 2.0]] * 5)) == 0 and len(whitened_rows(spark, [None])) == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_singular_values(size):
    rng = np.random.default_rng(size)
    for matrix in (rng.standard_normal((size, size)), np.eye(size), np.ones((size, size)), np.diag(np.geomspace(1, 1e-9, size)), np.zeros((size, size))):
        diagonal, above, turned = whitening.upper_bidiagonal(matrix)
        found = np.sqrt(np.maximum(whitening.squared_singular_values(diagonal, above), 0))
        assert np.allclose(found, np.linalg.svd(matrix, compute_uv=False), rtol=1e-8, atol=1e-12)
        assert np.allclose(turned.T @ turned, np.eye(size))


# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>{0}<aside>More</aside>
<footer>&copy; us</footer></body></html>"""
ARTICLE = """<article><header><h1>Title {0} &amp;amp;</h1><p>by me</p></header><p><b>First&nbsp; {0}<br>line<p>Second<script>x</script> part
<div class="q{0}">Support us</div><form>Name</form><div id="comments-{0}"><p>Nice</p></div></article>"""
PLAIN = """<div id="top"><a href="/">Start</a> | <a href="/b">Other</a></div><div id="text"><h2>Head {0}</h2><p>Body <a href="x">of</a> {0}</p></div>"""


def test_page_texts(spark):
    rows = [(i, f"https://News.example/{i}", PAGE.format(ARTICLE.format(i))) for i in range(30)]
    rows += [(i, f"http://u@plain.example:80/{i}", PAGE.format(PLAIN.format(i))) for i in range(30, 33)]
    rows += [(33, None, None), (34, "no address", ""), (35, "http://one.example", "just < text &lt;b&gt;"), (None, None, "<p>" * 20_000 + "deep")]
    rows += [(36, "http://copies.example/", "<article><h1>Same</h1><p>Copy</p></article>")] * 25
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, text string, host int").repartition(4)
    found = page_text.extract_main_text(pages).collect()
    texts = {row.page_id: row.text for row in found}
    assert len(found) == len(rows) and all(row.n_chars == len(row.text) for row in found)
    for i in range(30):
        assert texts[i] == f"Title {i} &amp;\nFirst {i} line\nSecond part"
    for i in range(30, 33):
        assert texts[i] == f"Head {i}\nBody of {i}"
    assert (texts[33], texts[34], texts[35], texts[None]) == ("", "", "just < text <b>", "deep")
    assert texts[36] == "Same\nCopy"
    assert page_text.extract_main_text(pages.limit(0)).count() == 0
