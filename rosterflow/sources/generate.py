"""Seeded synthetic person and company records, generated in parallel.

Rows come from ``spark.range(n)``; every field is a draw keyed by (seed,
field, row id), so the output is identical at any partitioning.  Names and
words are composed from short syllable and word lists, so no large vocabulary
is shipped.  Fields are independent of each other, as in the landing data
(an e-mail address is unrelated to the name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.functions.draws import uniform_int
from rosterflow.functions.text import first_word_capitalized

# Syllables from which names, places and words are composed.
SYLLABLES = [
    "an", "bel", "cor", "dan", "el", "fen", "gar", "hal", "is", "jor", "kel", "lan", "mar", "nor", "ol",
    "per", "quin", "ros", "sel", "tam", "ul", "ver", "wen", "xan", "yor", "zel",
]
MAIL_DOMAINS = ["mail.example", "inbox.example", "post.example", "webmail.example"]
STREET_SUFFIXES = ["Street", "Avenue", "Road", "Lane", "Way", "Court"]
COMPANY_SUFFIXES = ["Group", "Inc", "LLC", "Ltd", "and Sons", "Partners"]
WEB_SUFFIXES = ["example", "example.org", "example.net"]
VERBS = ["aggregate", "deliver", "embrace", "enable", "engineer", "grow", "leverage", "optimize", "scale", "transform"]
ADJECTIVES = ["adaptive", "balanced", "centralized", "distributed", "integrated", "modular", "robust", "secure"]
NOUNS = ["framework", "platform", "solution", "network", "pipeline", "service", "toolkit", "workflow"]


def _pick(words: Sequence[str], key: Column, seed: int, field: str) -> Column:
    idx = uniform_int(key, 1, len(words), seed, field)
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def _word(key: Column, seed: int, field: str, parts: int = 2) -> Column:
    return F.concat(*[_pick(SYLLABLES, key, seed, f"{field}:{i}") for i in range(parts)])


def _name(key: Column, seed: int, field: str, parts: int = 2) -> Column:
    return F.initcap(_word(key, seed, field, parts))


def _phone(key: Column, seed: int, field: str) -> Column:
    a = F.lpad(uniform_int(key, 0, 999, seed, f"{field}:a").cast("string"), 3, "0")
    b = F.lpad(uniform_int(key, 0, 9999, seed, f"{field}:b").cast("string"), 4, "0")
    style = uniform_int(key, 0, 2, seed, f"{field}:style")
    return (
        F.when(style == 0, F.concat(F.lit("("), a, F.lit(") 555-"), b))
        .when(style == 1, F.concat(F.lit("0"), a, F.lit("555"), b))
        .otherwise(F.concat(F.lit("+1-"), a, F.lit("-555-"), b))
    )


def _rows(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def generate_persons(spark: SparkSession, n: int = 100, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` person rows with src_pos 0..n-1; age 22..65 and salary 40,000..150,000."""
    k = F.col("id")
    email = F.concat(
        _word(k, seed, "mailbox"), uniform_int(k, 1, 999, seed, "mailbox:n").cast("string"), F.lit("@"),
        _pick(MAIL_DOMAINS, k, seed, "mail_domain"),
    )
    address = F.concat(
        uniform_int(k, 1, 9999, seed, "house").cast("string"), F.lit(" "), _name(k, seed, "street"), F.lit(" "),
        _pick(STREET_SUFFIXES, k, seed, "street_suffix"),
    )
    out = _rows(spark, n, partitions).select(
        k.alias("src_pos"),
        _name(k, seed, "firstname").alias("firstname"),
        _name(k, seed, "lastname", 3).alias("lastname"),
        email.alias("email"),
        _phone(k, seed, "phone").alias("phone"),
        address.alias("address"),
        _name(k, seed, "city").alias("city"),
        _name(k, seed, "country", 3).alias("country"),
        uniform_int(k, 22, 65, seed, "age").alias("age"),
        uniform_int(k, 40000, 150000, seed, "salary").alias("salary"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in schemas.PERSONS.fields[:10]])


def generate_companies(spark: SparkSession, n: int = 100, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` company rows with src_pos 0..n-1: head count 10..5,000, founded 1950..2023,
    revenue 100,000..10,000,000; the industry is the first word of a slogan, capitalized."""
    k = F.col("id")
    domain = F.concat(_word(k, seed, "domain"), F.lit("."), _pick(WEB_SUFFIXES, k, seed, "tld"))
    site = F.concat(F.lit("https://www."), _word(k, seed, "site"), F.lit("."), _pick(WEB_SUFFIXES, k, seed, "site_tld"), F.lit("/"))
    slogan = F.concat_ws(
        " ", _pick(VERBS, k, seed, "bs:verb"), _pick(ADJECTIVES, k, seed, "bs:adj"), _pick(NOUNS, k, seed, "bs:noun")
    )
    phrase = F.concat_ws(
        " ", F.initcap(_pick(ADJECTIVES, k, seed, "phrase:adj")), _pick(NOUNS, k, seed, "phrase:noun")
    )
    out = _rows(spark, n, partitions).select(
        k.alias("src_pos"),
        F.concat_ws(" ", _name(k, seed, "company", 3), _pick(COMPANY_SUFFIXES, k, seed, "company_suffix")).alias("name"),
        F.concat(F.lit("info@"), domain).alias("email"),
        _phone(k, seed, "phone").alias("phone"),
        _name(k, seed, "country", 3).alias("country"),
        site.alias("website"),
        first_word_capitalized(slogan).alias("industry"),
        phrase.alias("catch_phrase"),
        uniform_int(k, 10, 5000, seed, "employees_count").alias("employees_count"),
        uniform_int(k, 1950, 2023, seed, "founded_year").alias("founded_year"),
        uniform_int(k, 100000, 10000000, seed, "revenue").alias("revenue"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in schemas.COMPANIES.fields[:11]])
