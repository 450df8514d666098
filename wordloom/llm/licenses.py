"""License notices found by ordered signature rules.

A text is reduced to its lower-cased words with single blanks between them. A
rule's regular expression runs only on texts that hold its keyword: the longest
piece of its pattern that is in every match, so no match is missed. Overlapping
detections are resolved by intervals: one that lies inside a longer one is
dropped, and of equal intervals the rule that comes first in the list stays. The
plain phrases (``BASE_PHRASES``) are always reported.

All steps are Spark SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Parts of a pattern that differ between its matches: groups, character classes, optional characters and versions.
VARYING = re.compile(r"\(\?:[^()]*\)\??|\[\w+\]|.\?|\{v\}")

BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}

# Label, and the license's name as a pattern over words; {v} stands for
# a version, which is added to the label.
NAMES = [
    ("gpl", r"(?:gnu )?gpl(?: ?v| version | )?{v}", ("1 0", "2 0", "3 0", "2", "3")),
    ("gpl", r"gnu general public licen[cs]e (?:as published by the free software foundation )?"
            r"(?:either )?(?:version |v ?)?{v}", ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", r"(?:gnu )?lgpl(?: ?v| version | )?{v}", ("2", "2 0", "2 1", "3 0", "3")),
    ("lgpl", r"gnu (?:lesser|library) general public licen[cs]e (?:version |v ?)?{v}", ("2", "2 1", "3", "3 0")),
    ("agpl", r"(?:gnu )?agpl(?: ?v| version | )?{v}", ("1 0", "3 0", "3")),
    ("agpl", r"(?:gnu )?affero general public licen[cs]e (?:version |v ?)?{v}", ("1", "3", "3 0")),
    ("gfdl", r"gnu free documentation licen[cs]e (?:version |v ?)?{v}", ("1 1", "1 2", "1 3")),
    ("apache", r"apache(?: software)? licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 1", "2 0")),
    ("apache", r"apache {v}", ("1 0", "1 1", "2 0")),
    ("mpl", r"mozilla public licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 1", "2 0")),
    ("mpl", r"mpl(?: version | v| ){v}", ("1 0", "1 1", "2 0")),
    ("epl", r"eclipse public licen[cs]e (?:version |v ?)?{v}", ("1 0", "2 0")),
    ("epl", r"epl(?: v| ){v}", ("1 0", "2 0")),
    ("eupl", r"european union public licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 1", "1 2")),
    ("eupl", r"eupl(?: v| ){v}", ("1 1", "1 2")),
    ("cddl", r"cddl(?: v| ){v}", ("1 0", "1 1")),
    ("cddl", r"common development and distribution licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 1")),
    ("cpl", r"common public licen[cs]e (?:version |v ?)?{v}", ("1 0",)),
    ("osl", r"open software licen[cs]e (?:version |v ?)?{v}", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", r"academic free licen[cs]e (?:version |v ?)?{v}", ("1 2", "2 0", "2 1", "3 0")),
    ("artistic", r"artistic licen[cs]e (?:version |v ?)?{v}", ("1 0", "2 0")),
    ("bsl", r"boost software licen[cs]e (?:version |v ?)?{v}", ("1 0",)),
    ("cecill", r"cecill(?: v| ){v}", ("1 0", "1 1", "2 0", "2 1")),
    ("ofl", r"sil open font licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 1")),
    ("lppl", r"latex project public licen[cs]e (?:version |v ?)?{v}", ("1 0", "1 2", "1 3", "1 3c")),
    ("php", r"php licen[cs]e (?:version |v ?)?{v}", ("3 0", "3 01")),
    ("zpl", r"zope public licen[cs]e (?:version |v ?)?{v}", ("1 1", "2 0", "2 1")),
    ("odc-by", r"open data commons attribution licen[cs]e (?:version |v ?)?{v}", ("1 0",)),
    ("odbl", r"odbl(?: v| ){v}", ("1 0",)),
    ("bsd-{v}-clause", r"(?:modified |new |simplified |revised )?bsd {v} clause", ("0", "1", "2", "3", "4")),
    ("bsd-{v}-clause", r"{v} clause bsd", ("0", "1", "2", "3", "4")),
    ("llama-community", r"llama {v} community licen[cs]e", ("2", "3", "3 1", "3 2", "3 3")),
]

# Label and wording of licenses without versions, and of notices in a license's own words.
PHRASES = [
    ("gpl", r"(?:under|terms of)(?: the)?(?: gnu)? gpl"),
    ("lgpl", r"gnu lesser general public licen[cs]e"),
    ("lgpl", r"gnu library general public licen[cs]e"),
    ("agpl", r"affero general public licen[cs]e"),
    ("gpl", r"gnu general public licence"),
    ("apache", r"licensed under the apache licen[cs]e(?: version)?"),
    ("apache", r"apache licence"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", r"(?:under|terms of) the mit"),
    ("mit", r"mit licence"),
    ("mit", r"expat licen[cs]e"),
    ("mit-0", r"mit no attribution"),
    ("isc", r"isc licen[cs]e"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", r"(?:modified |new |simplified |revised |free )?bsd licen[cs]e"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", r"may be used to endorse or promote products derived from this software"),
    ("mpl", r"mozilla public licen[cs]e"),
    ("epl", r"eclipse public licen[cs]e"),
    ("eupl", r"european union public licen[cs]e"),
    ("cddl", r"common development and distribution licen[cs]e"),
    ("artistic", r"artistic licen[cs]e"),
    ("bsl", r"boost software licen[cs]e"),
    ("busl", r"business source licen[cs]e"),
    ("sspl", r"server side public licen[cs]e"),
    ("elastic", r"elastic licen[cs]e"),
    ("zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("zlib", r"altered source versions must be plainly marked as such"),
    ("unlicense", r"(?:the |under the )unlicense"),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("wtfpl", r"wtfpl"),
    ("python", r"python software foundation licen[cs]e"),
    ("ofl", r"open font licen[cs]e"),
    ("public-domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("public-domain", r"(?:is|are) in the public domain"),
    ("cc0", r"cc0(?: 1 0)?"),
    ("cc0", r"creative commons zero"),
    ("cc", r"creative commons licen[cs]e"),
    ("proprietary", r"all rights reserved"),
    ("no-warranty", r"provided as is without warranty of any kind"),
]

# Creative Commons elements: code, short form, long form.
CC_ELEMENTS = [
    ("cc-by", "by", "attribution"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
]
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

RULES = "priority int, label string, keyword string, pattern string, confidence double"


def keyword_of(pattern: str) -> str:
    """The longest piece that every match of the pattern has, with the blanks around a match."""
    return max(VARYING.split(f" {pattern} "), key=len)


def signature_rules() -> list[tuple]:
    """The rules in order of priority: names with a version before wordings without one."""
    versioned = [(label.replace("{v}", v) if "{v}" in label else f"{label}-{v.replace(' ', '.')}", keyword_of(pattern),
                  pattern.replace("{v}", v), 1.0) for label, pattern, versions in NAMES for v in versions]
    for label, short, long in CC_ELEMENTS:
        for v in CC_VERSIONS:
            versioned.append((f"{label}-{v.replace(' ', '.')}", "cc by", f"cc {short} {v}", 1.0))
            versioned.append((f"{label}-{v.replace(' ', '.')}", "creative commons", f"creative commons {long} {v}", 1.0))
    bare = [(label, "cc by", f"cc {short}", 0.8) for label, short, _ in CC_ELEMENTS[1:]]
    bare += [(label, "creative commons", f"creative commons {long}", 0.9) for label, _, long in CC_ELEMENTS]
    worded = [(label, keyword_of(pattern), pattern, 0.4 if label in ("proprietary", "no-warranty") else 0.9)
              for label, pattern in PHRASES]
    return [(i, *rule) for i, rule in enumerate(versioned + bare + worded)]


def words_of(lowered: Column) -> Column:
    """The words of a lower-cased text: digits, small letters and all characters beyond ASCII."""
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def blanks_in(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def found_places(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every match of every rule whose keyword the text has: (row_id, rule's columns, first, last), in words from 0."""
    tried = (texts.withColumn("keyword", F.explode("keywords")).join(F.broadcast(rules), "keyword")
             .withColumn("pattern", F.concat(F.lit("(?<= )(?:"), F.col("pattern"), F.lit(")(?= )")))
             .where("words rlike pattern"))
    cut = tried.select(
        "row_id", "priority", "label", "confidence",
        F.posexplode(F.arrays_zip(F.expr("split(words, pattern, -1)").alias("before"),
                                  F.expr("regexp_extract_all(words, pattern, 0)").alias("match"))).alias("at", "piece"))
    order = Window.partitionBy("row_id", "priority").orderBy("at")
    width = F.col("piece.before"), F.coalesce(F.col("piece.match"), F.lit(""))
    so_far = F.sum(blanks_in(width[0]) + blanks_in(width[1])).over(order)
    return (cut.withColumn("last", so_far - 1).where("piece.match IS NOT NULL")
            .withColumn("first", F.col("last") - blanks_in(F.col("piece.match")))
            .select("row_id", "priority", "label", "confidence", "first", "last"))


def outermost(places: DataFrame) -> DataFrame:
    """Without the places that lie inside a longer one, or equal one of an earlier rule."""
    before = (Window.partitionBy("row_id").orderBy("first", F.desc("last"), "priority")
              .rowsBetween(Window.unboundedPreceding, -1))
    return places.withColumn("_reach", F.max("last").over(before)).where("_reach IS NULL OR last > _reach").drop("_reach")


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its words, places of base phrases and license labels; null texts have none.

    Repeated rows and null ids are each scanned on their own.
    """
    spark = docs.sparkSession
    signatures = signature_rules()
    plain_rules = [(i, label, phrase, phrase, 1.0) for i, (phrase, label) in enumerate(BASE_PHRASES.items())]
    keywords = F.array(*[F.lit(k) for k in sorted({rule[2] for rule in signatures + plain_rules})])
    texts = materialize(
        docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                    words_of(F.lower(F.coalesce(F.col(text_col), F.lit("")))).alias("_parts"))
        .select("row_id", "doc_id", F.size("_parts").cast("long").alias("n_words"),
                F.concat(F.lit(" "), F.array_join("_parts", " "), F.lit(" ")).alias("words"))
        .withColumn("keywords", F.filter(keywords, lambda k: F.contains(F.col("words"), k)))
        .withColumn("words", F.when(F.size("keywords") > 0, F.col("words"))),
        "license-texts")
    searched = texts.where("words IS NOT NULL").select("row_id", "words", "keywords")
    plain = found_places(searched, spark.createDataFrame(plain_rules, RULES)).select("*", F.lit(True).alias("base"))
    own = outermost(found_places(searched, spark.createDataFrame(signatures, RULES)))
    found = plain.unionByName(own.withColumn("base", F.lit(False))).groupBy("row_id").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("confidence").alias("score"))
    return texts.drop("words", "keywords").join(found, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return scanned(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
