import re

from pulseline.llm import licenses
from pulseline.sources import read_table


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def check(rows, docs):
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(docs[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_base_places_on_documents(spark, data_root):
    docs = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/sf0.01", "documents").collect()}
    rows = licenses.license_report(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(docs) and sum(r.n_base for r in rows) > 10
    check(rows, docs)


# Made-up texts; the labels that the rules must and must not add.
TEXTS = [
    ("MIT License", "mit"),
    ("mit license mit-license, MIT License!", "mit"),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
    ("Distributed under the GNU Affero General Public License version 3", "agpl"),
    ("the GNU General Public License, version 3", "gpl"),
    ("admit license and permit licenses", ""),
    ("Dedicated to the public domain. Éapache license", "public-domain"),
    ("", ""),
    (None, ""),
    ("   ...   ", ""),
    ("cc by " * 3000, "cc-by"),
]


def test_rules_and_odd_rows(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(TEXTS)] + [(None, "mit license", "x"), (0, "MIT License", "x")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(got) == len(rows)
    known = [r for r in got if r.doc_id is not None]
    check(known, {i: t for i, (t, _) in enumerate(TEXTS)})
    for r in known:
        assert r.labels == TEXTS[r.doc_id][1], (r.labels, TEXTS[r.doc_id])
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_finds_licence_texts_that_do_not_name_themselves(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "apache": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "zlib": "1. The origin of this software must not be misrepresented; you must not claim",
        "": "Permission was granted to any person with a copy of the key; redistribution of seats follows.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert got == {i: (label, 1.0 if label else 0.0) for i, label in enumerate(texts)}
