"""Licence notices in whole texts, found by a positional index of rare words.

Every notice is a template: a run of words, some of which must stand exactly as
they are (its key phrase). Document frequencies over the whole corpus rank the
licence words. In each text that holds them, the rarest words of a key phrase are
looked up; each of their places says where the template would have to start, and
only a start on which all of them agree is a candidate. There the whole key phrase is
verified and the template's words in place are counted. A key phrase that stands has
all its words in place, so none is missed. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placement_analytics.llm.workspace import Workspace

# Words hold ASCII letters and digits and everything beyond ASCII; this is what parts them in lower-case text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Passages of common notices, the words that must stand in them, and the label. Those
# after the opening words find a licence that was copied without its first lines.
NOTICES = (
    ("this work is licensed under the gnu general public license version 3", "gnu general public license version 3", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license", "gpl"),
    ("licensed under the apache license version 2 0", "apache license version 2 0", "apache-2.0"),
    ("licensed under cc by nc 4 0", "cc by nc", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc by sa", "cc-by-sa"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution", "cc-by"),
    ("released under the mit license", "mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license", "mpl-2.0"),
    ("either version 3 of the license or at your option any later version", "either version 3 of the license", "gpl-3.0"),
    ("this program is distributed in the hope that it will be useful but without any warranty", "distributed in the hope that it will be useful", "gpl"),
    ("you may not use this file except in compliance with the license", "except in compliance with the license", "apache-2.0"),
    ("software distributed under the license is distributed on an as is basis without warranties or conditions of any kind", "distributed on an as is basis", "apache-2.0"),
    ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "this permission notice shall be included", "mit"),
    ("the software is provided as is without warranty of any kind express or implied", "software is provided as is without warranty of any kind", "mit"),
    ("the software is provided as is and the author disclaims all warranties with regard to this software", "the author disclaims all warranties", "isc"),
    ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "redistributions of source code must retain", "bsd"),
    ("redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer", "redistributions in binary form must reproduce", "bsd"),
    ("if a copy of the mpl was not distributed with this file you can obtain one at", "copy of the mpl was not distributed", "mpl-2.0"),
)

# Rarest words of a key phrase whose places in a text are intersected.
LOOKUPS = 3

# Score of a text that names a licence outside any notice.
PHRASE_SCORE = 0.5


@dataclass(frozen=True)
class Template:
    words: tuple[str, ...]
    key: tuple[str, ...]
    label: str
    phrase: bool

    @property
    def key_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


def templates() -> list[Template]:
    phrases = [Template(tuple(p.split()), tuple(p.split()), label, True) for p, label in PHRASES.items()]
    return phrases + [Template(tuple(n.split()), tuple(k.split()), label, False) for n, k, label in NOTICES]


def _words(text: Column) -> Column:
    """Words of a text in lower case, with an empty one in front or behind where it starts or ends between words."""
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN_WORDS)


def _texts(values: tuple[str, ...] | list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values))


def _rarest(template: Template, frequency: dict[str, int]) -> list[str]:
    return sorted(set(template.key), key=lambda w: (frequency.get(w, 0), w))[:LOOKUPS]


def _index(known: list[Template], frequency: dict[str, int]) -> Column:
    """Every template with the rarest words of its key phrase and where they stand in it."""

    def entry(number: int, template: Template) -> Column:
        lookups = [
            F.struct(F.lit(w).alias("word"), F.lit(template.key_at + template.key.index(w)).alias("at")) for w in _rarest(template, frequency)
        ]
        return F.struct(
            F.lit(number).alias("template"),
            F.array(*lookups).alias("lookups"),
            _texts(template.words).alias("words"),
            _texts(template.key).alias("key"),
            F.lit(template.key_at).alias("key_at"),
            F.lit(template.label).alias("label"),
            F.lit(template.phrase).alias("phrase"),
        )

    return F.array(*(entry(i, t) for i, t in enumerate(known)))


def _starts(lookup: Column) -> Column:
    """Where a template would have to start for each place of one of its words in a text."""
    return F.transform(F.filter("places", lambda p: p["word"] == lookup["word"]), lambda p: p["pos"] - lookup["at"])


def _candidates(index: Column) -> Column:
    """Templates and starts on which all words looked up agree."""

    def agreed(template: Column) -> Column:
        first, others = template["lookups"][0], F.slice(template["lookups"], 2, LOOKUPS)
        return F.aggregate(others, _starts(first), lambda starts, lookup: F.array_intersect(starts, _starts(lookup)))

    return F.flatten(F.transform(index, lambda t: F.transform(agreed(t), lambda start: F.struct(start.alias("start"), t.alias("found")))))


def scan(documents: DataFrame) -> DataFrame:
    """Licences named in every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the smallest and
    largest start of those, null without any), ``base_labels``, ``labels``
    (with those of the notices; both sorted and joined by commas, empty without
    any) and ``score``: the best share of a notice's words that stand in place,
    at least ``PHRASE_SCORE`` where a phrase stands, 0 without either. A null
    text is empty. Rows that share a doc_id count as one document.
    """
    known = templates()
    workspace = Workspace(documents.sparkSession)
    rows = documents.select(F.col("doc_id"), _words(F.col("text")).alias("words"))
    vocabulary = sorted({w for t in known for w in t.key})
    blank = (F.element_at("words", 1) == "").cast("int")
    blanks = blank + ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    counted = rows.select("doc_id", (F.size("words") - blanks).cast("long").alias("n_words"), F.array_intersect("words", _texts(vocabulary)).alias("held"))
    counted = workspace.save(counted, "counted")
    # One number per word of a key phrase, however large the corpus.
    frequency = {r["word"]: r["n"] for r in counted.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}

    looked_up = sorted({w for t in known for w in _rarest(t, frequency)})
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("pos"))), lambda p: p["word"].isin(*looked_up))
    holding = rows.where(F.arrays_overlap("words", _texts(sorted({_rarest(t, frequency)[0] for t in known}))))
    # The outer form keeps Spark from searching each text once more to see whether anything is found.
    found = F.explode_outer(_candidates(_index(known, frequency))).alias("hit")
    hits = holding.withColumn("places", placed).select("doc_id", "words", found).where("hit is not null").select("doc_id", "words", "hit.start", "hit.found")
    key_start = F.col("start") + F.col("found.key_at")
    verified = (key_start >= 0) & (F.slice("words", F.greatest(key_start, F.lit(0)) + 1, F.size("found.key")) == F.col("found.key"))
    in_place = F.filter(F.col("found.words"), lambda w, i: F.get(F.col("words"), F.col("start") + i).eqNullSafe(w))
    hits = hits.where(verified).select("doc_id", (F.col("start") - blank).alias("start"), "found.template", "found.label", "found.phrase", (F.size(in_place) / F.size("found.words")).alias("share"))
    places = hits.groupBy("doc_id", "template", "start", "label", "phrase").agg(F.max("share").alias("share"))

    base = F.when(F.col("phrase"), F.col("start")).cast("long")
    per_text = places.groupBy(F.col("doc_id").alias("of")).agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"),
        F.max(F.when(F.col("phrase"), F.lit(PHRASE_SCORE)).otherwise(F.col("share"))).alias("score"),
    )
    joined = counted.join(per_text, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    filled = {"n_base": F.lit(0).cast("long"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return joined.select("doc_id", "n_words", *(F.coalesce(c, filled[c]).alias(c) if c in filled else F.col(c) for c in per_text.columns[1:]))
