import itertools
import random

import numpy as np
import pytest

from cardledger.llm import mixing, toxicity

#: Words made up to stand for insults.
BAD = ["grumblet", "snorkwit", "blatherskite"]


def made_texts(count):
    random.seed(11)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("ton", "vel", "sar", "dim", "gor")]
    rows = []
    for n in range(count):
        text = [random.choice(words) for _ in range(60)]
        if n % 5 == 0:
            text[10], text[40] = random.choice(BAD) + random.choice(["", "s", "ish"]), random.choice(BAD)
        rows.append((n, " ".join(text)))
    return rows


def test_toxicity_on_held_out_documents(spark, documents):
    rows = made_texts(400)
    labels = spark.createDataFrame([(n, n % 5 == 0, 1) for n, _ in rows if n % 3] + [(9999, True, 0), (None, True, 1)], "doc_id long, t boolean, quality int")
    labels = labels.selectExpr("doc_id", "cast(t as int) as toxic", "quality").unionByName(spark.sql("select 1L doc_id, cast(null as int) toxic, 1 quality"))
    extra = [(500, None), (501, ""), (502, "katon " * 50_000 + "snorkwit grumblet"), (None, "grumblets snorkwit"), (5, rows[5][1])]
    table = documents(rows + extra)
    found = toxicity.score_toxicity(table, labels).collect()
    assert len(found) == len(rows) + len(extra)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    by_id = {r.doc_id: r for r in found}
    assert by_id[500].score == by_id[501].score < 0.5 and not by_id[500].evidence
    assert by_id[502].score >= 0.5 and by_id[None].score >= 0.5
    assert all(e.toxic == 1 for e in by_id[502].evidence[:3])
    kept = toxicity.without_toxic(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.score < 0.5}


def test_toxicity_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(documents([(1, "a")]), none).collect()] == [0.05]
    assert toxicity.score_toxicity(documents([]), none).count() == 0


def test_index_finds_the_exact_nearest(spark, documents):
    rows = made_texts(300)
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int")
    index = toxicity.fit_examples(documents(rows), labels)
    lexicon = toxicity.Lexicon(index.terms)
    vectors = [dict(zip(*index.vector(lexicon.count(text)), strict=True)) for n, text in rows if n in set(index.ids.tolist())]
    for _, text in rows[:50:5]:
        own = dict(zip(*index.vector(lexicon.count(text)), strict=True))
        cosines = [sum(w * v.get(t, 0) for t, w in own.items()) for v in vectors]
        best = sorted(range(len(cosines)), key=lambda i: (-round(cosines[i], 9), i))[:15]
        near, found = index.nearest(lexicon.count(text))
        assert [round(c, 6) for c in found] == [round(cosines[i], 6) for i in best if cosines[i] > 0]


def test_rates_meet_the_targets(spark, documents):
    calm = [(n, f"plain text number {n} about trees and rivers " * (1 + n % 7)) for n in range(200)]
    loud = [(1000 + n, f"BUY NOW!!! {n} $$$ " * (1 + n % 5)) for n in range(200)]
    labels = spark.createDataFrame([(n, "good") for n in range(0, 200, 2)] + [(n, "poor") for n in range(1000, 1200, 2)] + [(3, None), (None, "good")], "doc_id long, domain string")
    table = documents(calm + loud + [(5000, None), (5001, ""), (None, "no id"), (4, calm[4][1])])
    found = mixing.mixing_rates(table, labels).collect()
    total = {d: sum(r.rate * r.n_words * r.domains[d] for r in found) for d in ("good", "poor")}
    assert abs(total["good"] / sum(total.values()) - 0.9) < 0.005
    assert min(r.rate for r in found) >= 0
    assert all(r.copies >= 1 for r in found if r.doc_id is not None and r.doc_id < 200)
    repeated = mixing.mixed(table, labels)
    assert repeated.columns == table.columns
    assert repeated.count() == sum(r.copies for r in found)


def test_rates_are_the_least_squares_solution(spark, documents):
    random.seed(3)
    rows = [(n, "".join(random.choices("ab c! ", weights=[9, 3, 3, 3, n % 7, 1], k=300))) for n in range(400)]
    labels = spark.createDataFrame([(n, "good" if n % 7 < random.randint(0, 7) else "poor") for n in range(0, 400, 2)], "doc_id long, domain string")
    found = mixing.mixing_rates(documents(rows), labels, {"good": 0.55, "poor": 0.45}).collect()
    shares = np.array([[r.domains["good"], r.domains["poor"]] for r in found])
    words, rates = np.array([r.n_words for r in found]), np.array([r.rate for r in found])
    assert rates.min() > 0
    # Of all rates with these totals, those closest to one, each document counting by its words.
    wanted, root = (rates * words) @ shares, np.sqrt(words)
    direct = 1 + np.linalg.lstsq((shares * root[:, None]).T, wanted - words @ shares, rcond=None)[0] / root
    assert np.allclose(rates, direct, atol=1e-6)
    assert abs(wanted[0] / wanted.sum() - 0.55) < 0.002


def test_targets_out_of_reach_are_reported(spark, documents):
    rows = [(n, "calm words here") for n in range(50)]
    labels = spark.createDataFrame([(n, "good" if n % 2 else "poor") for n in range(50)], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="target weights"):
        mixture = mixing.fit_mixture(documents(rows), labels, {"good": 0.9, "poor": 0.1})
    assert max(mixture.errors.values()) > 0.1


def test_mixing_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert len({r.rate for r in mixing.mixing_rates(documents([(1, "a b"), (2, "C!")]), none).collect()}) == 1
    assert mixing.mixing_rates(documents([]), none).count() == 0


def test_a_rare_use_in_a_long_text_is_not_like_a_rant(spark, documents):
    # Texts made up for the test: "grumf" stands for an insult that clean texts also use now and then.
    rows = [(n, " ".join(["grumf"] * 4 + [f"w{n * i}" for i in range(60)])) for n in range(1, 31)]
    rows += [(n, " ".join(f"w{n * i}" for i in range(60))) for n in range(31, 500)]
    rows += [(n, " ".join(["grumf"] + [f"w{n * i}" for i in range(900)])) for n in range(500, 520)]
    labels = spark.createDataFrame([(n, int(n <= 30)) for n, _ in rows if n % 5], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows), labels).collect()}
    assert all((found[n] >= 0.5) == (n <= 30) for n in found if n % 5 == 0)


def test_rare_insults_are_known(spark):
    # Insults made up for the test: 300 words, each in three of 900 toxic texts.
    insults = ["".join(w) for w in itertools.islice(itertools.product("bdgkmnprtz", repeat=3), 300)]
    rows = [(k, f"you are such a {insults[k // 3]}", 1) for k in range(900)] + [(k, "you are such a good friend", 0) for k in range(900, 1800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    lexicon = toxicity.Lexicon(index.terms)
    assert all(index.score(lexicon.count(f"what a {word} he is"))[0] >= 0.5 for word in insults)
    assert index.score(lexicon.count("what a friend he is"))[0] < 0.5
