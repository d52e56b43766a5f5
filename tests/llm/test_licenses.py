import random
import re
import textwrap

from cardledger.llm import licenses

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
ROWS = [
    (0, None), (1, ""), (2, " .,; "), (3, "Released under the MIT License."), (4, "under the\nMIT\tlicense under THE mit license"),
    (5, "Apache License, Version 2.0. CC BY-NC 4.0"), (6, "under the mit licenses"), (7, "Intro\n" + MIT + "\nEnd"), (8, MIT.replace("charge", "cost")),
    (9, "This work is licensed under the GNU General Public License, version 3."), (10, "x " * 60000 + "cc by nc"), (3, "é MİT under thé mit license"), (None, "cc by nc"),
    (11, "license the under"), (12, "Version 3, license: public general GNU; the under licensed is work this"),
]


def test_phrases_equal_brute_force(documents):
    found = licenses.scan_licenses(documents(ROWS)).collect()
    expected = []
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    assert sorted((tuple(r[:6]) for r in found), key=str) == sorted(expected, key=str)


def test_blocks_that_hold_a_notice(documents):
    found = {(r.doc_id, r.n_words): r for r in licenses.scan_licenses(documents(ROWS)).collect()}
    labels = {k[0]: (r.labels, r.score) for k, r in found.items() if k[0] in (7, 8, 9, 11, 12)}
    assert labels[7] == ("mit", 1.0)
    assert labels[8][0] == "mit" and 0.9 <= labels[8][1] < 1
    assert labels[9] == labels[12] == ("gpl-3", 1.0)
    assert labels[11] == ("", 0.0)
    assert licenses.scan_licenses(documents([])).count() == 0


def test_notices_wrapped_over_several_lines(documents):
    rows, expected = [], {}
    for label, notice, *_ in licenses.TEMPLATES:
        for width, mark in ((24, ""), (40, " * "), (72, "# ")):
            expected[len(rows)] = label
            lines = ["Some file", "", *textwrap.wrap(f"Copyright the authors. {notice}, and so on.", width), "", "Code"]
            rows.append((len(rows), "\r\n".join(mark + x for x in lines)))
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert all(label in found[k].labels.split(",") and found[k].score == 1 for k, label in expected.items())


def test_words_far_apart_are_no_notice(documents):
    words = MIT.split()
    apart = "\n".join(f"{w} " + "filler " * 30 for w in words)
    paragraphs = "\n\n".join((" ".join(words[:10]), " ".join(words[10:])))
    found = licenses.scan_licenses(documents([(0, apart), (1, paragraphs), (2, "\n".join(words))])).collect()
    assert {r.doc_id: r.labels for r in found} == {0: "", 1: "", 2: "mit"}


#: The usual wording of each license, wrapped as in files.
WORDINGS = {
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "gpl-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2.",
    "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, version 3 of the License.",
    "lgpl": "Licensed under the GNU Lesser General Public License, version 3.",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License, version 3.",
    "gpl": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License.",
}


def test_each_license_gets_only_its_own_label(documents):
    rows = [(k, "\n".join(textwrap.wrap(text, width))) for k, (width, text) in enumerate((w, t) for w in (30, 72, 1000) for t in WORDINGS.values())]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(rows)).collect()}
    assert [found[k] for k in range(len(rows))] == [*WORDINGS] * 3
    both = "\n".join((WORDINGS["cc-by"], WORDINGS["cc-by-sa"]))
    assert licenses.scan_licenses(documents([(0, both)])).first().labels == "cc-by,cc-by-sa"


def labels_by_comparing_all(text, containment):
    """Every run of lines against every notice."""
    found = set()
    for paragraph in re.split(r"\n\n+", text):
        lines = [line.split() for line in paragraph.split("\n") if line]
        for notice in licenses.TEMPLATES:
            words = set(notice.words.split())
            for start in range(len(lines)):
                held, room = set(), 2 * len(notice.words.split())
                for k, line in enumerate(lines[start:]):
                    if k and room <= 0:
                        break
                    held |= set(line)
                    room -= len(line) if k else 0
                    fits = set(notice.telling.split()) <= held and not held & set(notice.others.split())
                    if fits and len(words & held) >= containment * len(words) - 1e-9:
                        found.add(notice.label)
    return ",".join(sorted(found - {g for g, more in licenses.GENERAL.items() if found & set(more)}))


def test_the_join_equals_comparing_all(documents):
    random_ = random.Random(8)
    rows = []
    for n in range(300):
        words = random_.choice(licenses.TEMPLATES).words.split() + random_.choice(licenses.TEMPLATES).words.split()
        words = [w for w in words if random_.random() > 0.04] + ["filler"] * random_.randint(0, 20)
        if n % 3 == 0:
            random_.shuffle(words)
        rows.append((n, "".join(w + random_.choice([" "] * 6 + ["\n"] * 2 + ["\n\n"] * (n % 5 == 0)) for w in words)))
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(rows), phrases={"no such phrase": "x"}, containment=0.8).collect()}
    assert found == {n: labels_by_comparing_all(text, 0.8) for n, text in rows}
