"""License notices in texts: fixed phrases, and blocks that hold most of a known notice."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Notice(NamedTuple):
    """The wording of a license notice: its words, those that must all be there, and those of its sister licenses, of which none may be."""

    label: str
    words: str
    telling: str = ""
    others: str = ""


GPL = "this program is free software you can redistribute it and or modify it under the terms of the gnu"
TEMPLATES = (
    Notice("agpl", f"{GPL} affero general public license", "affero"),
    Notice("agpl", "licensed under the gnu affero general public license", "affero"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    Notice("apache-2", "you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "attribution", "noncommercial sharealike noderivatives"),
    Notice("cc-by", "licensed under cc by 4 0", "by", "nc sa nd"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "noncommercial", "sharealike noderivatives"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "nc", "sa nd"),
    Notice("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", "noncommercial noderivatives"),
    Notice("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "nc nd"),
    Notice("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "noncommercial sharealike"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "nc sa"),
    Notice("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", "noderivatives", "noncommercial"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "nd", "nc"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "sharealike", "noncommercial"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "sa", "nc"),
    Notice("gpl", f"{GPL} general public license", "general", "lesser library affero"),
    Notice("gpl-2", f"{GPL} general public license version 2", "general 2", "lesser library affero 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "general 2", "lesser library affero 3"),
    Notice("gpl-3", f"{GPL} general public license version 3", "general 3", "lesser library affero 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "general 3", "lesser library affero 2"),
    Notice("lgpl", f"{GPL} lesser general public license", "lesser"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("mit", "released under the mit license", "mit"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla"),
)
#: A label that says less than others, and is left out beside them.
GENERAL = {"gpl": ("gpl-2", "gpl-3")}
#: The share of a notice's different words that a block must hold.
CONTAINMENT = 0.9
#: A wrapped notice is sought in a line and those after it, up to so many times the notice's words; the surplus is for words put in.
WRAPPED = 2


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(phrases: Sequence[str]) -> list[Column]:
    """(count, first, last) over the places of all phrases in ``words``, a text of words with a space around each."""
    count, firsts, lasts = F.lit(0).cast("long"), [], []
    for phrase in phrases:
        whole, held = f" {phrase} ", F.col("words").contains(f" {phrase} ")
        # The closing space also opens the next word, so it is looked at but not taken.
        count += F.when(held, F.regexp_count("words", F.lit(f" {phrase}(?= )"))).otherwise(0)
        firsts.append(F.when(held, _spaces(F.substring_index("words", whole, 1))))
        after = _spaces(F.substring_index("words", whole, -1))
        lasts.append(F.when(held, F.col("n_words") - after - len(phrase.split())))
    pad = F.lit(None).cast("long")
    return [count.alias("n_base"), F.least(*firsts, pad, pad).cast("long").alias("first_word"), F.greatest(*lasts, pad, pad).cast("long").alias("last_word")]


def _run_share(lines: Column, notice: Column, n_words: Column, telling: Column, others: Column) -> Column:
    """The largest share of a notice's different words in a run of lines over which it can be wrapped.

    A run with a sister license's word, or without one of the telling words, does not count.
    """

    def held(tokens: Column) -> Column:
        own = (F.size(F.array_except(telling, tokens)) == 0) & ~F.arrays_overlap(tokens, others)
        return F.when(own, F.size(F.array_intersect(tokens, notice))).otherwise(0)

    def longer(run: Column, line: Column) -> Column:
        tokens = F.array_union(run["tokens"], line["tokens"])
        new = F.struct((run["room"] - line["words"]).alias("room"), tokens.alias("tokens"), F.greatest(run["most"], held(tokens)).alias("most"))
        return F.when(run["room"] > 0, new).otherwise(run)

    def most(line: Column, place: Column) -> Column:
        start = F.struct((n_words * WRAPPED).cast("int").alias("room"), line["tokens"].alias("tokens"), held(line["tokens"]).alias("most"))
        # Each line has a word at least, so no more lines than words can follow.
        return F.aggregate(F.slice(lines, place + 2, n_words * WRAPPED), start, longer, lambda run: run["most"])

    return F.array_max(F.transform(lines, most)) / F.size(notice)


def _vocabulary(templates: Sequence[Notice]) -> list[str]:
    return sorted({word for notice in templates for word in f"{notice.words} {notice.telling} {notice.others}".split()})


def _matches(paragraphs: DataFrame, templates: Sequence[Notice], containment: float) -> DataFrame:
    """(row_id, label, share) of every paragraph with a block that holds a template's words up to the threshold.

    ``paragraphs`` has row_id and ``lines``, each with its different template
    words (``tokens``) and its number of words. Words are replaced by their
    rank, the rarest in the corpus first. If a paragraph has ``need`` of a
    template's words, then one of them is among the template's first
    ``size - need + 1`` and among the paragraph's first ``len - need + 1``; only
    paragraphs that share such a prefix word are compared, and the lines only of
    those that hold enough words as a whole.
    """
    spark = paragraphs.sparkSession
    blocks = paragraphs.withColumn("tokens", F.array_distinct(F.flatten("lines.tokens")))
    words = _vocabulary(templates)
    # One row for each template word, so the collected table is as small as the templates.
    counted = {r.word: r.n for r in blocks.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {w: k for k, w in enumerate(sorted(words, key=lambda w: (counted.get(w, 0), w)))}
    rows = []
    for number, (label, notice, telling, others) in enumerate(templates):
        tokens = sorted({rank[w] for w in notice.split()})
        need = max(1, math.ceil(containment * len(tokens) - 1e-9))
        notice = (sorted(set(notice.split())), len(notice.split()), telling.split(), others.split())
        rows += [(number, label, tokens, need, place, tokens[place], *notice) for place in range(len(tokens) - need + 1)]
    kinds = "template int, label string, wanted array<int>, need int, place int, token int, notice array<string>, notice_words int, telling array<string>, others array<string>"
    index = F.broadcast(spark.createDataFrame(rows, kinds))
    least = min(r[3] for r in rows)
    ranks = F.create_map(*[F.lit(x) for w, k in rank.items() for x in (w, k)])
    own = blocks.where(F.size("tokens") >= least).select(
        "row_id", "lines", F.sort_array(F.transform("tokens", lambda w: F.element_at(ranks, w))).alias("own")
    )
    prefix = own.select("row_id", "lines", "own", F.posexplode(F.slice("own", F.lit(1), F.size("own") - least + 1)).alias("at", "token"))
    shared = prefix.join(index, "token")
    # Length: a paragraph needs that many words. Position: what can still follow the shared word must suffice.
    ahead = F.least(F.col("at"), F.col("place")) + F.least(F.size("own") - F.col("at"), F.size("wanted") - F.col("place"))
    enough = F.size(F.array_intersect("own", "wanted")) >= F.col("need")
    share = _run_share(F.col("lines"), *map(F.col, ("notice", "notice_words", "telling", "others")))
    return (
        shared.where((F.size("own") >= F.col("need")) & (ahead >= F.col("need")))
        .where(enough)
        .select("row_id", "label", share.alias("share"), (F.col("need") / F.size("notice")).alias("least"))
        .where(F.col("share") >= F.col("least") - 1e-9)
        .groupBy("row_id", "label")
        .agg(F.max("share").alias("share"))
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[Notice] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Each document's license phrases and notices.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. ``n_base`` counts the places of the phrases, ``first_word``
    and ``last_word`` are the smallest and largest word number at which one
    starts. ``labels`` adds those of the notices of which a block holds at least
    the ``containment`` share of different words. A block is a line of the text,
    or neighbouring lines without an empty one between them over which the
    notice can be wrapped. It must hold all words that tell the notice from
    those of similar licenses, and none of theirs.
    ``score`` is 1 where a phrase occurs, else the largest such share, else 0.

    A null text counts as empty: no words, null places, empty labels. Null
    doc_ids and repeated rows are reported row by row; an empty table gives an
    empty result.
    """
    checkpoint_dir(documents.sparkSession)
    vocabulary = F.array(*[F.lit(word) for word in _vocabulary(templates)])
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    lines = documents.select("doc_id", F.regexp_replace(lowered, r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+", " ").alias("lines"))

    def line_tokens(line: Column) -> Column:
        return F.struct(F.array_intersect(F.split(line, " "), vocabulary).alias("tokens"), (_spaces(F.trim(line)) + 1).alias("words"))

    labels = F.array_compact(F.array(*[F.when(F.col("words").contains(f" {p} "), F.lit(x)) for p, x in phrases.items()]))
    facts = (
        lines.select("doc_id", "lines", F.concat(F.lit(" "), F.trim(F.regexp_replace("lines", r"[ \n]+", " ")), F.lit(" ")).alias("words"))
        .withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long"))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "n_words",
            *_phrase_places(list(phrases)),
            F.array_distinct(labels).alias("base"),
            F.transform(F.split("lines", r"\n ?\n[ \n]*"), lambda x: F.transform(F.split(x, "\n"), line_tokens)).alias("paragraphs"),
        )
        .checkpoint()
    )
    found = (
        _matches(facts.select("row_id", F.explode("paragraphs").alias("lines")), templates, containment)
        .groupBy("row_id")
        .agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    )
    none = F.array().cast("array<string>")
    more = F.coalesce("more", none)
    for label, others in GENERAL.items():
        more = F.when(F.arrays_overlap(more, F.array(*map(F.lit, others))), F.array_remove(more, label)).otherwise(more)
    return facts.join(found, "row_id", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
