"""Texts that are a known licence as a whole, whatever their layout, spelling and copyright notices."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licences use for the same word.
SAME_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center", "emphasised": "emphasized", "favour": "favor",
    "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "noncommercial": "non commercial", "percent": "per cent",
    "sublicence": "sublicense", "unlicence": "unlicense", "sub license": "sublicense", "sub licence": "sublicense", "http": "https",
}
#: Words of a copyright notice that is not alone on its line, at most.
NOTICE_WORDS = 20
#: First words of a licence by which the end of a notice before it is known.
OPENING_WORDS = 4
GAP, WORD = r"[^\p{L}\p{N}]++", r"[\p{L}\p{N}]++"
#: A notice names a year or has the sign (c); at the start of the text, or after another notice, a holder is enough.
DATED = r"copyright[^\p{L}\p{N}]*(?:©|c\b|\d{4})|(?:\(c\)|©)[^\p{L}\p{N}]*(?:copyright\b|\d{4})"
NOTICE_START = rf"(?:^[\s*#/;-]*(?:{DATED}|all rights reserved\W*$)|\G[\s*#/;-]*(?:copyright\b|\(c\)|©|all rights reserved\b))"


def notices(openings: list[str]) -> str:
    """Pattern of the copyright notices in a lower-case text.

    A notice ends where a licence with one of these openings or another notice begins, on whatever
    line, and without one within NOTICE_WORDS at the end of its line. Licences speak of copyright
    themselves; lines of their wording that begin with the word are no notices.
    """
    begins = "|".join([DATED, *(GAP.join(x.split()) + r"\b" for x in openings)])
    return rf"(?m){NOTICE_START}(?:(?:{GAP}{WORD}){{0,{NOTICE_WORDS}}}?[^\p{{L}}\p{{N}}]*(?<![\p{{L}}\p{{N}}])(?={begins})|.*$)"


def canonical(text: str, openings: list[str]) -> F.Column:
    """Lower-case words of a text column with one space between, without copyright notices and in one spelling."""
    words = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), notices(openings), " "), r"[^\p{L}\p{N}]+", " ")
    for word, same in SAME_WORDS.items():
        words = F.replace(words, F.lit(f" {word} "), F.lit(f" {same} "))
    return F.trim(words)


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the package: licence (SPDX identifier) and text."""
    found = [(f.name.removesuffix(".txt"), f.read_text()) for f in sorted((files(__package__) / "licence_texts").iterdir(), key=str)]
    return spark.createDataFrame(found, "licence string, text string")


def find_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """documents with the columns digest, of the canonical text, and licence, which replace others of these names.

    licence is null where the whole text is none of the given ones; of licences with equal canonical
    texts the alphabetically first counts. Null and empty texts are no licence.
    """
    licences = licences.where("licence is not null")
    first = F.regexp_extract(canonical("text", []), rf"^(?:\S+ ?){{1,{OPENING_WORDS}}}", 0)
    openings = sorted(r[0] for r in licences.select(first).distinct().collect() if r[0])
    known = (licences.select("licence", canonical("text", openings).alias("words")).where("words <> ''")
             .groupBy(F.sha2("words", 256).alias("digest")).agg(F.min("licence").alias("licence")))
    return documents.drop("digest", "licence").withColumn("digest", F.sha2(canonical("text", openings), 256)).join(known, "digest", "left").select(
        *documents.drop("digest", "licence").columns, "digest", "licence")
