import math
import random
import re
from collections import Counter

from cardledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(documents, items, top):
    """Every document scored for every item."""
    held = [(d, Counter(TERM.findall((text or "").translate(LOWER)))) for d, text in documents]
    held = [(d, terms, terms.total()) for d, terms in held if terms]
    total, frequency = sum(n for *_, n in held), Counter(t for _, terms, _ in held for t in terms)
    rows = []
    for item, text in items:
        scores = []
        for d, terms, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                for t in set(TERM.findall((text or "").translate(LOWER))) if terms[t]
            )
            if score and d is not None:
                scores.append((-score, d))
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_search_equals_scoring_everything(spark, documents, monkeypatch):
    # Small runs and bundles, so that documents are left behind on the way.
    random_ = random.Random(1)
    words = [f"w{int(random_.paretovariate(0.6)) % 300}é" for _ in range(40_000)]
    rows = [(n, " ".join(random_.choices(words, k=random_.randint(1, 80)))) for n in range(600)]
    rows += [(700 + n, "Tie, tie-W1é!") for n in range(9)] + [(900, None), (901, ""), (902, "...."), (None, "w1é w2é"), (5, "w1é again")]
    rows += [(903, "w3é " * 300_000)]
    items = [(n, " ".join(random_.choices(words, k=25))) for n in range(20)] + [(50, "TIE w1é"), (51, None), (52, "unknownword"), (53, "")]
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = lexical_search.best_matches(documents(rows).repartition(2), asked, top=5, run=64, bundle=7)
    assert sorted(map(tuple, found.collect())) == ranked(rows, items, 5)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    found = lexical_search.best_matches(documents(rows[:100]), asked, top=3)
    assert sorted(map(tuple, found.collect())) == ranked(rows[:100], items, 3)


def test_nothing_to_search(spark, documents):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_matches(documents([]), asked).count() == 0
    assert lexical_search.best_matches(documents([(1, "word")]), asked.limit(0)).count() == 0
