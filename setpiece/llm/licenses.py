"""Find license mentions with ordered signature rules.

A text's words are put in lower case with single spaces between them. Rules
are regular expressions over whole words; a rule runs only on texts that hold
its keyword. Where detections lie within one another the outer one counts,
and of equal ones the one of higher priority.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.llm.tables import column, documents

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label: the names it goes by, as lower-case words
NAMES = {
    "gpl": ["gpl", "gnu gpl", "gnu general public"], "lgpl": ["lgpl", "gnu lgpl", "gnu lesser general public"],
    "agpl": ["agpl", "gnu agpl", "gnu affero general public"], "gfdl": ["gfdl", "gnu fdl", "gnu free documentation"],
    "apache": ["apache", "apache software"], "mit": ["mit", "expat"], "bsd": ["bsd", "new bsd", "simplified bsd"],
    "isc": ["isc"], "mpl": ["mpl", "mozilla public"], "epl": ["epl", "eclipse public"],
    "cddl": ["cddl", "common development and distribution"], "cpl": ["cpl", "common public"],
    "eupl": ["eupl", "european union public"], "osl": ["osl", "open software"], "afl": ["afl", "academic free"],
    "artistic": ["artistic"], "boost": ["boost software"], "zlib": ["zlib"], "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public"], "python": ["python software foundation"], "php": ["php"],
    "ruby": ["ruby"], "postgresql": ["postgresql"], "openssl": ["openssl"], "ofl": ["ofl", "sil open font"],
    "odbl": ["odbl", "open database"], "odc-by": ["odc by", "open data commons attribution"],
    "pddl": ["pddl", "public domain dedication and"], "cc0": ["cc0", "creative commons zero"],
    "cc-by": ["creative commons attribution"], "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution noncommercial noderivatives"],
}

# Each form of a mention, with the confidence that it states a license.
FORMS = [
    ("{name} licen[cs]e", 0.8),
    ("{name} licen[cs]e (?:version|v) ?[0-9]+(?: [0-9]+)?", 0.95),
    ("(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?", 0.95),
    ("copy of the {name}(?: licen[cs]e)?", 0.9),
]

# Names that mean nothing but a license, so that a version is enough: GPLv3, GPL 2, CC BY-SA 4.0.
VERSIONED = ["gpl", "lgpl", "agpl", "gfdl", "gnu general public", "gnu lesser general public", "gnu affero general public",
             "mozilla public", "eclipse public", "cddl", "eupl", "odbl", "cc0", "creative commons attribution",
             "cc by sa", "cc by nc", "cc by nd", "cc by nc sa", "cc by nc nd"]
VERSION = " ?(?:v|version)? ?[1-9](?: [0-9])?(?: only| or later)?"

# SPDX ids as words. Those with a version are clear by themselves, the others only where an id is announced.
_LATER = "(?: only| or later)?"
IDS = {
    "gpl": f"gpl [123] 0{_LATER}", "lgpl": f"lgpl [23] [01]{_LATER}", "agpl": f"agpl [13] 0{_LATER}",
    "gfdl": f"gfdl 1 [123]{_LATER}", "apache": "apache (?:1 [01]|2 0)", "bsd": "bsd [1234] clause", "mpl": "mpl (?:1 [01]|2 0)",
    "epl": "epl [12] 0", "cddl": "cddl 1 [01]", "cpl": "cpl 1 0", "eupl": "eupl 1 [012]", "osl": "osl [123] [01]",
    "afl": "afl (?:1 [12]|2 [01]|3 0)", "artistic": "artistic [12] 0", "boost": "bsl 1 0", "ofl": "ofl 1 [01]", "odbl": "odbl 1 0",
    "odc-by": "odc by 1 0", "pddl": "pddl 1 0", "cc0": "cc0 1 0", "cc-by": "cc by [1234] [05]", "cc-by-sa": "cc by sa [1234] [05]",
    "cc-by-nc": "cc by nc [1234] [05]", "cc-by-nd": "cc by nd [1234] [05]", "cc-by-nc-sa": "cc by nc sa [1234] [05]",
    "cc-by-nc-nd": "cc by nc nd [1234] [05]",
}
PLAIN_IDS = {
    "mit": "mit(?: 0)?", "bsd": "0bsd", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "wtfpl": "wtfpl",
    "python": "(?:psf|python) 2 0", "php": "php 3 (?:0|01)", "ruby": "ruby", "postgresql": "postgresql", "openssl": "openssl",
}
# An id right after the announcement, or joined to the one there.
ANNOUNCED = "{id}(?<= spdx licen[cs]e identifier (?:[0-9a-z ]{{1,30}} (?:or|and) )?{id})"

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def rules() -> list[tuple[str, str, str, float, bool]]:
    """(keyword, pattern, label, confidence, base phrase) of every rule, by falling priority."""
    base = [(phrase, phrase, label, 0.9, True) for phrase, label in BASE_PHRASES.items()]
    more = [(name, form.format(name=name), label, sure, False)
            for form, sure in FORMS for label, names in NAMES.items() for name in names]
    label_of = {name: label for label, names in NAMES.items() for name in names}
    more += [(name, name + VERSION, label_of[name], 0.6, False) for name in VERSIONED]
    more += [(one.split()[0], one, label, 0.7, False) for label, one in IDS.items()]
    more += [("spdx", ANNOUNCED.format(id=one), label, 1.0, False) for ids in (IDS, PLAIN_IDS) for label, one in ids.items()]
    return base + sorted(more, key=lambda rule: -rule[3])


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _found(words: Column, rule: Column) -> Column:
    """(start, minus end, rank, ...) of each place where a rule matches, in words from 0."""
    between = F.split(words, rule["pattern"], -1)
    matched = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,rank:int,label:string,sure:double,base:boolean>>").alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + _spaces(pair["between"])
        end = start + _spaces(pair["matched"])
        one = F.struct(start.alias("start"), (-end).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"),
                       rule["sure"].alias("sure"), rule["base"].alias("base"))
        return F.struct(end.alias("at"), F.array_append(done["found"], one).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matched)), matched,
                       lambda b, m: F.struct(b.alias("between"), m.alias("matched")))
    return F.aggregate(pairs, none, add, lambda done: done["found"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, n_words and `detections`: (start, end, label, sure, base) in words, by start.

    Base phrases are always kept. A null or empty text has no words and no
    detections; equal detections of a repeated row repeat with it.
    """
    known = rules()
    table = F.array(*[
        F.struct(F.lit(f" {keyword}").alias("keyword"), F.lit(f" {pattern}(?= )").alias("pattern"), F.lit(label).alias("label"),
                 F.lit(sure).alias("sure"), F.lit(base).alias("base"), F.lit(rank).alias("rank"))
        for rank, (keyword, pattern, label, sure, base) in enumerate(known)])
    first_words = sorted({rule[0].split()[0] for rule in known})
    body = F.coalesce(F.col(text), F.lit(""))
    gate = body.rlike(rf"(?i)(?<![0-9a-z])(?:{'|'.join(first_words)})(?:v?[1-9])?(?![0-9a-z])")
    lower = F.translate(body, string.ascii_uppercase, string.ascii_lowercase)
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _GAP, " ")), F.lit(" "))
    gated = docs.select(column(docs, "doc_id", "long").alias("doc_id"),
                        F.regexp_count(body, F.lit(_WORD)).cast("long").alias("n_words"),
                        F.when(gate, plain).alias("words"))
    active = F.filter(table, lambda rule: F.contains(F.col("words"), rule["keyword"]))
    found = F.array_sort(F.flatten(F.transform(active, lambda rule: _found(F.col("words"), rule))))
    kept = "array<struct<start:int,end:int,label:string,sure:double,base:boolean>>"
    none = F.struct(F.lit(0).alias("reach"), F.array().cast(kept).alias("kept"))

    def outer(done: Column, one: Column) -> Column:
        end = -one["end"]
        row = F.struct(one["start"].alias("start"), end.alias("end"), one["label"].alias("label"),
                       one["sure"].alias("sure"), one["base"].alias("base"))
        return F.struct(F.greatest(done["reach"], end).alias("reach"),
                        F.when(one["base"] | (end > done["reach"]), F.array_append(done["kept"], row))
                        .otherwise(done["kept"]).alias("kept"))

    detections = F.when(F.col("words").isNotNull(), F.aggregate(found, none, outer, lambda done: done["kept"]))
    return gated.select("doc_id", "n_words", F.coalesce(detections, F.array().cast(kept)).alias("detections"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, and where its base phrases stand."""
    base = F.filter("detections", lambda d: d["base"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scan_licenses(documents(spark, tables)).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["start"])).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0)).alias("score"))
