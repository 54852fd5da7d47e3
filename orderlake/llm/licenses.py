"""Licence notices in texts, by a positional index of rare words.

Each notice has a key phrase that must occur.  Of the key phrase only the
rarest words are indexed, by how few documents of the corpus have them.  A text
is searched for these words alone; where all of a phrase's rare words stand at
their relative places, the whole phrase is compared.  The rest of the notice
around it decides the score.  All of it is SQL on the row itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label, notice, key phrase.
NOTICES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
RARE_WORDS = 2
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str = "text") -> Column:
    """Words of a text with A-Z in lower case.  Null has none.

    lower() also changes other scripts, which never turns one into an ASCII word, except for the
    Kelvin sign; that is exchanged for another letter first.
    """
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u1e34")))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each word of the notices, over all of ``docs``."""
    known = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    own = F.array_intersect(words_of(), F.array(*map(F.lit, known)))
    counts = dict(docs.select(F.explode(own).alias("w")).groupBy("w").count().collect())
    total = max(counts.values(), default=0) + 1
    return {w: math.log(1 + total / (1 + counts.get(w, 0))) for w in known}


def _word_starts(word: str, offset: int) -> Column:
    """Where a phrase would start that has ``word`` at ``offset``."""
    return F.transform(F.filter("found", lambda f: f["word"] == word), lambda f: f["at"] - offset)


def _places(phrase: list[str], rare: list[int]) -> Column:
    """Where ``phrase`` starts in ``words``, from the places of its rare words."""
    common = _word_starts(phrase[rare[0]], rare[0])
    for i in rare[1:]:
        common = F.array_intersect(common, _word_starts(phrase[i], i))
    literal = F.array(*map(F.lit, phrase))
    return F.filter(common, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == literal))


def _matches(label: str, notice: str, phrase: str, rare: list[int], idf: dict[str, float]) -> Column:
    """The places of one notice, each with the share of its words that stand around the phrase."""
    words, whole = phrase.split(), notice.split()
    ahead = next(i for i in range(len(whole)) if whole[i:i + len(words)] == words)
    weight = sum(idf[w] for w in whole)

    def match(s: Column) -> Column:
        share = F.lit(0.0)
        for i, word in enumerate(whole):
            at = s - ahead + i
            share += F.when((at >= 0) & (F.get("words", at) == word), F.lit(idf[word] / weight)).otherwise(0.0)
        return F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase"), s.cast("long").alias("start"),
                        F.least(share, F.lit(1.0)).alias("share"))

    return F.transform(_places(words, rare), match)


def find_notices(docs: DataFrame, idf: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of each row of ``docs`` (doc_id, text).

    A notice has its label, its phrase, the word where the phrase starts (from 0), and the share
    of the notice's words, weighted by rarity, that stand around it.
    """
    idf = document_frequencies(docs) if idf is None else idf
    picked = {}
    for _, _, phrase in NOTICES:
        words = phrase.split()
        picked[phrase] = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:RARE_WORDS]
    rare = sorted({p.split()[i] for p, at in picked.items() for i in at})

    found = F.array_compact(F.transform("words", lambda w, i: F.when(
        w.isin(rare), F.struct(w.alias("word"), i.alias("at")))))
    lists = [_matches(label, notice, phrase, picked[phrase], idf) for label, notice, phrase in NOTICES]
    some = F.size("found") > 0
    empty = F.array().cast("array<struct<label:string,phrase:string,start:bigint,share:double>>")
    return (docs.select("doc_id", words_of().alias("words")).withColumn("found", found)
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.when(some, F.concat(*lists)).otherwise(empty).alias("notices")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: places of the base phrases, their labels, all labels, and a score."""
    found = find_notices(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = found.withColumn("base", F.filter("notices", lambda n: n["phrase"].isin(*BASE_PHRASES)))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.col(notices)["label"])), ",")
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)).alias("score"))
