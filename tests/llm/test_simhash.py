import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from cardledger.llm import simhash
from cardledger.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_fingerprint_equals_the_plain_definition():
    for text in (None, "", " \t\n", "One", "one two three", "A b C d e", "é É x \x1f y", "word " * 3000 + "end"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark, documents):
    random.seed(3)
    base = [" ".join(random.choice("abcdefghij") * 3 for _ in range(120)) for _ in range(6)]
    rows = [(n, base[n % 6].replace("aaa", "AAA") + " x" * (n // 12)) for n in range(40)]
    rows += [(50, None), (51, ""), (52, "  "), (3, rows[3][1]), (None, "lost id")]
    found = simhash.simhash_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    groups = plain_groups(prints)
    for row in found:
        assert row.component_id == groups.get(row.doc_id)
    kept = simhash.one_per_group(documents(rows))
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(groups.values()))
    assert ids.count(None) == 1
    assert kept.columns == documents(rows).columns


def test_large_leaves_are_compared_in_slices(spark, documents):
    random.seed(5)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for n in range(600):
        text = list(words if n % 3 else words[::-1])
        text[random.randrange(400)] = f"x{n}"
        rows.append((n, " ".join(text)))
    rows += [(1000 + n, " ".join(random.choices(words, k=30))) for n in range(100)]
    groups = plain_groups({i: simhash.fingerprint(t) for i, t in rows})
    for task_rows in (40, 250, 10_000):
        found = simhash.simhash_groups(documents(rows), task_rows=task_rows).collect()
        assert {r.doc_id: r.component_id for r in found} == groups


def test_slices_bound_the_rows_of_a_task(spark):
    near = [(n, n << 20 ^ n) for n in range(4000)]
    nodes = spark.createDataFrame(near, "node long, bits long")
    tree = simhash.VantageTree.fit(np.array([b for _, b in near], np.uint64), 43, 21, 1, 0, 0)
    large, slices = simhash._slices(nodes, [tree], 500)
    assert large.tolist() == [1] and slices.tolist() == [16]
    batch = pa.RecordBatch.from_arrays([pa.array([n for n, _ in near]), pa.array([b for _, b in near])], ["node", "bits"])
    tasks = Counter()
    for part in simhash._route([batch], [tree], large, slices):
        tasks.update(part["pair"].to_pylist())
    assert len(tasks) == 16 * 15 // 2 and sum(tasks.values()) == 4000 * 15
    assert max(tasks.values()) < 700


def test_empty_table(documents):
    assert simhash.simhash_groups(documents([])).count() == 0
    assert simhash.one_per_group(documents([])).count() == 0


def test_trees_bring_every_close_pair_together():
    random_ = np.random.default_rng(1)
    base = random_.integers(0, 1 << 63, 600, dtype=np.uint64)
    near = base.copy()
    for _ in range(4):
        near ^= np.uint64(1) << random_.integers(0, 64, 600, dtype=np.uint64)
    bits = np.concatenate((base, near))
    cuts = (0, 21, 42, 64)
    met = set()
    for seed, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        tree = simhash.VantageTree.fit(bits, low, high - low, 1, 5, seed)
        row, leaf, home = tree.route(bits)
        assert sorted(row[home]) == list(range(len(bits)))
        at_home = dict(zip(row[home].tolist(), leaf[home].tolist(), strict=True))
        places = set(zip(row.tolist(), leaf.tolist(), strict=True))
        for i in range(600):
            if (i, at_home[i + 600]) in places or (i + 600, at_home[i]) in places:
                met.add(i)
    assert len(met) == 600


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    table = spark.createDataFrame([*links, (None, 5), (5, None)], "x long, y long")
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == {i: 0 for i in range(41)} | {n: 100 for n in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(table.limit(0)).count() == 0


def test_one_row_stays_whatever_the_columns_are_called(spark):
    text = "one two three four five six"
    rows = [(1, text, 7), (2, text, 8), (3, "b other words", 1), (3, "a wholly different text of its own", 2), (3, None, 3), (None, text, 4), (None, text, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, first_id int")
    for parts in (1, 3):
        kept = simhash.one_per_group(table.repartition(parts))
        assert kept.columns == table.columns
        assert sorted(r.first_id for r in kept.collect() if r.doc_id is None or r.doc_id < 3) == [4, 5, 7]
        assert [r.text for r in kept.collect() if r.doc_id == 3] == [None]
