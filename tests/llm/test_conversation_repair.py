"""The conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

from cardledger.llm import conversation_repair as repair
from cardledger.llm.conversation_repair import Turn


def cheapest(turns):
    """The best of all edit sequences with up to two insertions at each place."""
    insertions = [("", 0, ""), ("I", 2, "u"), ("I", 2, "a"), ("II", 4, "ua"), ("II", 4, "au")]
    places = [insertions]
    for turn in turns:
        extra, own = turn.fault == "truncated", [("D", 3, "")]
        if turn.fault not in ("blank", "duplicate"):
            own += [("K", extra, turn.role[:1] or "?"), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        places += [own, insertions]
    all_ = (tuple(zip(*choice, strict=True)) for choice in itertools.product(*places))
    return min((sum(cost), "".join(letters)) for letters, cost, roles in all_ if re.fullmatch("(s?(ua)+)?", "".join(roles)))


def made_turns(random_, n, blank):
    roles = ["user", "assistant", "system", "tool", ""]
    faults = [None, None, "truncated", "duplicate"]
    return [
        Turn(i, random_.choice(roles) if random_.random() < 0.3 else roles[i % 2], "x", "blank" if random_.random() < blank else random_.choice(faults))
        for i in range(n)
    ]


def result(turns):
    edits = list(repair.repair_turns(iter(turns)))
    assert [e.met for e in edits if e.met] == turns
    assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.role is not None))
    return sum(e.cost for e in edits), "".join(e.letter for e in edits)


def test_edits_are_the_cheapest_and_first_in_order():
    random_ = random.Random(3)
    for n in [0, 1, 2, 3, 4] * 12:
        turns = made_turns(random_, n, 0.15)
        assert result(turns) == cheapest(turns)


def test_early_output_changes_nothing(monkeypatch):
    random_ = random.Random(4)
    cases = [made_turns(random_, random_.randint(0, 90), blank) for blank in (0, 0.2, 0.95) for _ in range(60)]
    whole = [result(turns) for turns in cases]
    monkeypatch.setattr(repair, "HELD_TURNS", 5)
    assert [result(turns) for turns in cases] == whole


def test_colliding_hashes_are_noticed(monkeypatch):
    turns = made_turns(random.Random(5), 60, 0.2)
    whole = result(turns)
    monkeypatch.setattr(repair, "MODULUS", 2)
    assert result(turns) == whole


def test_faults_and_summaries(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 1, "user", "Hi"), (1, 3, "assistant", " \n"), (1, 4, "assistant", "Hello! \n"),
        (2, None, None, None), (2, 5, "user", "Why?"), (3, None, "user", "A."), (3, None, "user", "A."),
    ]
    conversations = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn int, role string, text string, cost int, fault string")
    found = {r.conv_id: r for r in repair.repair_summaries(conversations).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (7, "KKDDK")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi\nassistant:Hello! \n").hexdigest()
    assert (found[2].blank, found[2].gaps, found[2].cost, found[2].audit) == (1, 0, 5, "DKI")
    assert (found[3].duplicate, found[3].gaps, found[3].cost, found[3].audit) == (1, 0, 5, "KDI")
    edits = repair.repair(conversations).where("conv_id = 2").orderBy("position").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("D", None, None), ("K", "user", "Why?"), ("I", "assistant", "")]
    assert repair.repair_summaries(conversations.limit(0)).count() == 0
