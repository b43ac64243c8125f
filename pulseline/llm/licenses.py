"""Licence mentions in whole texts, by ordered signature rules.

A text becomes lower-case words with single spaces. A rule is a pattern over
such words with a priority: a licence's bare name, its name with a version, a
grant such as "licensed under ...", or a sentence of the licence itself, which
finds a full text that never names its licence. A rule runs only where its keyword stands in
the text. Where detections overlap, one that lies inside another of the same or a
higher priority gives way. All of it is one projection: nothing is shuffled."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseline.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# label, keyword, names as patterns over words
LICENSES = [
    ("agpl", "affero", "gnu affero general public licen[cs]e|affero gpl"),
    ("apache", "apache", "apache (?:software )?licen[cs]e|apache 2 0"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("bsd", "bsd", "(?:(?:new|modified|simplified|revised|[234] clause) )?bsd(?: [0234] clause)?(?: style)? licen[cs]e"),
    ("bsl", "business", "business source licen[cs]e"),
    ("cc-by", "cc", "cc by"),
    ("cc-by", "commons", "creative commons attribution(?: licen[cs]e)?"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl", "distribution", "common development and distribution licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v[123])?"),
    ("isc", "isc", "isc licen[cs]e"),
    ("lgpl", "lesser", "gnu (?:lesser|library) general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v[23])?"),
    ("mit", "mit", "mit(?: x11)? licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("odbl", "database", "open database licen[cs]e"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("proprietary", "reserved", "all rights reserved"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("python", "python", "python software foundation licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
]
# label, keyword, sentences of the licence's own text or of its usual file header
TEXTS = [
    ("apache", "perpetual", "grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) licen[cs]e"),
    ("boost", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("isc", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "redistribute", "this (?:library|program) is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("postgresql", "agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
]
# priority, pattern around a name
FORMS = [
    (1, "{}"),
    (2, "{} (?:version |v ?)?[0-9](?: [0-9])?"),
    (3, "licen[cs]ed (?:to you )?under (?:the )?(?:terms of the )?{}"),
    (3, "(?:released|published|distributed|available|shared) under (?:the )?(?:terms of the )?{}"),
    (3, "(?:subject to|governed by|covered by) (?:the )?(?:terms of the )?{}"),
    (3, "spdx licen[cs]e identifier {}"),
]
LEVELS = 3


def rules() -> Column:
    """Every licence's name in every form, and its text, as an array of structs."""
    named = [(label, word, level, form.format(f"(?:{names})")) for (label, word, names), (level, form) in product(LICENSES, FORMS)]
    return F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(f" {word}").alias("keyword"), F.lit(level).alias("level"), F.lit(f" (?:{pattern})(?= )").alias("pattern"))
        for label, word, level, pattern in [*named, *[(label, word, LEVELS, text) for label, word, text in TEXTS]]
    ])


def spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def detections(words: Column, rule: Column) -> Column:
    """Where one rule matches: structs of first word, end, level and label."""
    parts = F.split(words, F.concat(F.lit("(?="), rule["pattern"], F.lit(")")))
    start = F.struct(spaces(parts[0]).alias("at"), F.array().cast("array<struct<first:bigint,end:bigint,level:int,label:string>>").alias("found"))

    def step(seen, part):
        size = spaces(F.regexp_substr(part, F.concat(F.lit("^"), rule["pattern"])))
        one = F.struct(seen["at"].alias("first"), (seen["at"] + size).alias("end"), rule["level"].alias("level"), rule["label"].alias("label"))
        return F.struct((seen["at"] + spaces(part)).alias("at"), F.array_append(seen["found"], one).alias("found"))

    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), start, step, lambda seen: seen["found"])


def outermost(found: Column) -> Column:
    """Detections that lie in no other of their own or a higher level. In order of
    start, a detection's holders come before it, so the farthest end so far of
    each level decides."""
    ordered = F.array_sort(found, lambda a, b: F.when(a["first"] != b["first"], F.signum(a["first"] - b["first"])).when(a["end"] != b["end"], F.signum(b["end"] - a["end"])).when(a["level"] != b["level"], F.signum(b["level"] - a["level"])).otherwise(F.when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0)).cast("int"))
    start = F.struct(*[F.lit(-1).cast("long").alias(f"end{k}") for k in range(1, LEVELS + 1)], F.slice(ordered, 1, 0).alias("kept"))

    def step(seen, one):
        held = F.coalesce(*[F.when(one["level"] == k, seen[f"end{k}"] >= one["end"]) for k in range(1, LEVELS + 1)])
        ends = [F.when(one["level"] >= k, F.greatest(seen[f"end{k}"], one["end"])).otherwise(seen[f"end{k}"]).alias(f"end{k}") for k in range(1, LEVELS + 1)]
        return F.struct(*ends, F.when(held, seen["kept"]).otherwise(F.array_append(seen["kept"], one)).alias("kept"))

    return F.aggregate(ordered, start, step, lambda seen: seen["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``; ``n_words``; of the fixed
    phrases, the number of places (``n_base``), the smallest and largest first
    word (``first_word``, ``last_word``; null without a place) and their labels
    (``base_labels``); ``labels``, those and the rules' labels, sorted and joined
    by commas; ``score``, the strongest rule's level as a share of the highest;
    and ``detections``, the rules' places in words.

    A null text counts as empty. Other columns are not read."""
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), NOT_WORD, " "))
    texts = docs.select("doc_id", F.concat(F.lit("| "), plain, F.lit(" ")).alias("words"))
    w = F.col("words")
    parts = F.split(w, f"(?= (?:{'|'.join(PHRASES)}) )")
    base = F.array_compact(F.array(*[F.when(F.contains(w, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]))
    none = F.array().cast("array<struct<first:bigint,end:bigint,level:int,label:string>>")
    hinted = w.rlike(" (?:licen[cs]e|unlicense|spdx |cc0? |l?gpl|affero |wtfpl |public domain |rights reserved |commons |apache |hereby |redistribution |unencumbered |misrepresented )")
    used = F.filter(rules(), lambda r: F.contains(w, r["keyword"]))
    found = F.when(hinted, F.flatten(F.transform(used, lambda r: detections(w, r)))).otherwise(none)
    out = texts.select("doc_id", "words", parts.alias("parts"), base.alias("base"), found.alias("found"))
    out = out.select("*", F.when(F.size("found") > 0, outermost(F.col("found"))).otherwise(F.col("found")).alias("detections"))
    places = F.size("parts") - 1
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return out.select(
        "doc_id",
        F.when(w == "|  ", 0).otherwise(spaces(w) - 1).cast("long").alias("n_words"),
        places.cast("long").alias("n_base"),
        F.when(places > 0, spaces(F.col("parts")[0])).alias("first_word"),
        F.when(places > 0, spaces(w) - spaces(F.element_at("parts", -1))).alias("last_word"),
        join(F.col("base")).alias("base_labels"),
        join(F.concat("base", F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["level"])) / LEVELS, F.lit(0.0)).alias("score"),
        "detections",
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document mentions, to decide on its use."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("detections")
