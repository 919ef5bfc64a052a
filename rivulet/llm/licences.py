"""Licence detection with ordered signature rules, as DataFrame expressions only.

A text is first brought to a plain form: lower-case words, each followed by one
space.  Every rule is a pattern over that form with a keyword that must be
there before the pattern is tried, and a priority.  A detection that lies
within another of the same or a higher priority is dropped, so that "GNU Lesser
General Public License" isn't taken for the GPL.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words: ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, pattern of the licence's name in plain form, keyword in it, SPDX identifier in plain form.
FAMILIES = [
    ("mit", r"mit licen[cs]e", "mit", "mit"),
    ("mit", r"expat licen[cs]e", "expat", "mit 0"),
    ("apache", r"apache (?:software )?licen[cs]e", "apache", "apache 2 0"),
    ("gpl", r"(?:gnu )?general public licen[cs]e", "general public", r"gpl [123] 0(?: only| or later)?"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "general public",
     r"lgpl [23] [01](?: only| or later)?"),
    ("agpl", r"(?:gnu )?affero general public licen[cs]e", "affero", r"agpl 3 0(?: only| or later)?"),
    ("gfdl", r"(?:gnu )?free documentation licen[cs]e", "free documentation", r"gfdl 1 [123](?: only| or later)?"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", r"(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", r"(?:original|old|4 clause|four clause) bsd licen[cs]e", "bsd", "bsd 4 clause"),
    ("bsd", r"bsd (?:style )?licen[cs]e", "bsd", "0bsd"),
    ("mpl", r"mozilla public licen[cs]e", "mozilla", r"mpl [12] [01]"),
    ("epl", r"eclipse public licen[cs]e", "eclipse", r"epl [12] 0"),
    ("edl", r"eclipse distribution licen[cs]e", "eclipse", "edl 1 0"),
    ("cddl", r"common development and distribution licen[cs]e", "common development", r"cddl 1 [01]"),
    ("cpl", r"common public licen[cs]e", "common public", "cpl 1 0"),
    ("ipl", r"ibm public licen[cs]e", "ibm public", "ipl 1 0"),
    ("isc", r"isc licen[cs]e", "isc", "isc"),
    ("isc", r"internet (?:systems|software) consortium licen[cs]e", "consortium", "isc veillard"),
    ("zlib", r"(?:zlib|zlib libpng) licen[cs]e", "zlib", "zlib"),
    ("libpng", r"(?:png reference library|libpng) licen[cs]e", "png", "libpng 2 0"),
    ("boost", r"boost (?:software )?licen[cs]e", "boost", "bsl 1 0"),
    ("busl", r"business source licen[cs]e", "business source", "busl 1 1"),
    ("sspl", r"server side public licen[cs]e", "server side", "sspl 1 0"),
    ("elastic", r"elastic licen[cs]e", "elastic", "elastic 2 0"),
    ("artistic", r"artistic licen[cs]e", "artistic", r"artistic [12] 0"),
    ("python", r"python (?:software foundation )?licen[cs]e", "python", r"(?:psf|python) 2 0"),
    ("php", r"php licen[cs]e", "php", r"php 3 0[01]?"),
    ("ruby", r"ruby licen[cs]e", "ruby", "ruby"),
    ("openssl", r"openssl licen[cs]e", "openssl", "openssl"),
    ("unlicense", r"(?:the )?unlicen[cs]e", "unlicen", "unlicense"),
    ("wtfpl", r"do what the fuck you want to public licen[cs]e", "do what the", "wtfpl"),
    ("cc0", r"creative commons zero(?: licen[cs]e)?", "commons zero", "cc0 1 0"),
    ("cc0", r"cc ?(?:0|zero)(?: licen[cs]e)?", "cc", "cc0"),
    ("cc-by", r"creative commons attribution(?: licen[cs]e)?", "creative commons", r"cc by [1-4] [05]"),
    ("cc-by-sa", r"creative commons attribution share ?alike(?: licen[cs]e)?", "creative commons",
     r"cc by sa [1-4] [05]"),
    ("cc-by-nc", r"creative commons attribution non ?commercial(?: licen[cs]e)?", "creative commons",
     r"cc by nc [1-4] [05]"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s(?: licen[cs]e)?", "creative commons",
     r"cc by nd [1-4] [05]"),
    ("odbl", r"open (?:data commons open )?database licen[cs]e", "database", "odbl 1 0"),
    ("odc-by", r"open data commons attribution licen[cs]e", "open data", "odc by 1 0"),
    ("ofl", r"(?:sil )?open font licen[cs]e", "open font", r"ofl 1 [01]"),
    ("eupl", r"european union public licen[cs]e", "european union", r"eupl 1 [012]"),
    ("osl", r"open software licen[cs]e", "open software", r"osl [123] [01]"),
    ("afl", r"academic free licen[cs]e", "academic free", r"afl [123] [012]"),
    ("ms-pl", r"microsoft public licen[cs]e", "microsoft", "ms pl"),
    ("ms-rl", r"microsoft reciprocal licen[cs]e", "microsoft", "ms rl"),
    ("apsl", r"apple public source licen[cs]e", "apple public", r"apsl [12] [012]"),
    ("lppl", r"latex project public licen[cs]e", "latex", r"lppl 1 [0-3][ac]?"),
    ("postgresql", r"postgresql licen[cs]e", "postgresql", "postgresql"),
    ("w3c", r"w3c (?:software )?(?:notice and )?licen[cs]e", "w3c", "w3c"),
    ("ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[cs]e", "ncsa", "ncsa"),
    ("vim", r"vim licen[cs]e", "vim", "vim"),
    ("public-domain", r"(?:in|into|to) the public domain", "public domain", "public domain"),
]

# Priority (0 is the strongest), pattern with the name or identifier in it, whether it takes the
# identifier, and the confidence of a detection.
FORMS = [
    (0, r"spdx licen[cs]e identifier {}", True, 1.0),
    (0, r"(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by) "
        r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: (?:version |v)?[0-9](?: [0-9])?)?", False, 0.95),
    (1, r"{} (?:version |v)[0-9](?: [0-9])?", False, 0.9),
    (1, r"(?:opensource org|spdx org) licen[cs]es {}", True, 0.9),
    (2, r"{}", False, 0.7),
]


# Label, keyword and pattern of short names that stand for a licence wherever they are.
SHORT = [
    ("gpl", "gpl", r"(?:gnu gpl|gpl ?v ?[123]|gpl [123])(?: ?v? ?[123])?(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v? ?[23])?(?: [01])?(?: only| or later)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: ?v? ?3)?(?: 0)?(?: only| or later)?"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: 1 [123])?"),
    ("apache", "apache", r"apache (?:v ?)?[12](?: [01])?"),
    ("apache", "asl", r"asl 2 0"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd"),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("mpl", "mpl", r"mpl ?v? ?[12](?: [01])?"),
    ("epl", "epl", r"epl ?v? ?[12](?: 0)?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("eupl", "eupl", r"eupl(?: ?v? ?1 [012])?"),
    ("sspl", "sspl", r"sspl(?: ?v? ?1)?"),
    ("busl", "busl", r"busl(?: 1 1)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl", "odbl", r"odbl"),
    ("ofl", "ofl", r"(?:sil )?ofl(?: 1 [01])?"),
    ("artistic", "artistic", r"artistic [12] 0"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
]

# Names too common to count alone; they do after words like "licensed under".
AFTER_UNDER = {
    "mit": "mit", "expat": "mit", "apache": "apache", "bsd": "bsd", "isc": "isc", "zlib": "zlib", "gpl": "gpl",
    "boost": "boost", "mozilla": "mpl", "eclipse": "epl", "artistic": "artistic", "postgresql": "postgresql",
    "ruby": "ruby", "python": "python", "php": "php", "openssl": "openssl", "unlicense": "unlicense",
    "creative commons": "creative-commons", "x11": "x11", "ncsa": "ncsa", "vim": "vim", "w3c": "w3c", "elastic": "elastic",
}

# Label, keyword and pattern of sentences that only the text or the notice of one licence has.
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of "
                              r"(?:this|the) software and associated documentation(?: files)?"),
    ("mit", "permission notice", r"(?:the )?above copyright notice and this permission notice(?: including the next paragraph)? "
                                 r"shall be included in all copies"),
    ("mit", "deal in the software", r"to deal in the software without restriction"),
    ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    ("boost", "hereby granted", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy"),
    ("ncsa", "deal with the software", r"to deal with the software without restriction"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose "
                                   r"with or without fee is hereby granted"),
    ("hpnd", "without fee", r"permission to use copy modify distribute and sell this software and its documentation "
                            r"for any purpose is hereby granted without fee"),
    ("postgresql", "written agreement", r"without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms(?: with or without modification)?"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of (?:[^ ]+ ){1,12}nor the names of (?:its|their|any) "
                                           r"contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("apache", "in compliance with the license", r"you may not use this file except in compliance with the license"),
    ("apache", "distributed under the license", r"software distributed under the license is distributed on an as is basis"),
    ("apache", "apache software foundation", r"licensed to the apache software foundation asf under one or more"),
    ("gpl", "program is free software", r"this program is free software you can redistribute it and or modify it"),
    ("gpl", "copy of the gnu general public", r"you should have received a copy of the gnu general public license"),
    ("gpl", "absolutely no warranty", r"comes with absolutely no warranty"),
    ("gpl", "gnu", r"under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "library is free software", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl", "gnu", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("agpl", "affero", r"you should have received a copy of the gnu affero general public license"),
    ("agpl", "remotely through a computer network", r"interacting with it remotely through a computer network"),
    ("gfdl", "modify this document", r"permission is granted to copy distribute and or modify this document"),
    ("gfdl", "invariant sections", r"with no invariant sections"),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("mpl", "contents of this file", r"the contents of this file are subject to the mozilla public license"),
    ("epl", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse"),
    ("cddl", "contents of this file", r"the contents of this file are subject to the terms of the common development"),
    ("apsl", "contains original code", r"this file contains original code and or modifications of original code"),
    ("zlib", "express or implied", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software(?: released into the public domain)?"),
    ("unlicense", "anyone is free", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", "dedicated the work", r"dedicated the work to the public domain"),
    ("cc0", "waived all copyright", r"has waived all copyright and related or neighbo(?:u)?ring rights"),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to"),
    ("ofl", "font software", r"this font software is licensed under the sil open font license"),
    ("ofl", "font software", r"neither the font software nor any of its individual components"),
    ("artistic", "a package may be copied", r"to state the conditions under which a package may be copied"),
    ("artistic", "standard version", r"you may distribute verbatim copies of the source form of the standard version"),
    ("python", "psf hereby grants", r"psf hereby grants licensee a nonexclusive royalty free"),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
    ("php", "php software", r"this product includes php software"),
    ("ms-pl", "accompanying software", r"this license governs use of the accompanying software"),
    ("sspl", "as a service", r"make the functionality of the program or a modified version available to third parties as a service"),
    ("busl", "non production use", r"redistribute and make non production use of the licensed work"),
    ("elastic", "managed service", r"provide the software to third parties as a hosted or managed service"),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    ("json", "not evil", r"the software shall be used for good not evil"),
    ("vim", "vim", r"you can freely copy and distribute unmodified copies of vim"),
    ("w3c", "w3c", r"permission to copy modify and distribute this(?: software| work)? .{0,80}w3c"),
    ("curl", "curl", r"permission to use copy modify and distribute this software .{0,80}curl"),
    ("gpl", "gnu org licen", r"gnu org licenses gpl(?: [123] 0)?"),
    ("lgpl", "gnu org licen", r"gnu org licenses lgpl(?: [23] [01])?"),
    ("agpl", "gnu org licen", r"gnu org licenses agpl(?: 3 0)?"),
    ("apache", "apache org licen", r"apache org licenses license 2 0"),
    ("mpl", "mozilla org", r"mozilla org mpl(?: 2 0)?"),
    ("cc-by", "creativecommons org", r"creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons org", r"creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nc", "creativecommons org", r"creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nd", "creativecommons org", r"creativecommons org licenses by nd [1-4] [05]"),
    ("cc0", "creativecommons org", r"creativecommons org publicdomain zero"),
]

# One of these is in every text that a rule can match; others are passed over.
GATES = ["licen", "software", "permission", "copyright", "redistribut", " under ", "public domain", "creative", "gpl", "bsd",
         "apache", "mpl", "epl", "cddl", "eupl", "sspl", "busl", "wtfpl", "odbl", "ofl", "gfdl", "asl 2 0", "artistic", "ms pl",
         "cc by", "cc0", "cc 0", "cczero", "cc zero", "consortium", "hereby granted", "endorse or promote", "no warranty",
         "computer network", "invariant", "contents of this file", "original code", "plainly marked", "what the fuck",
         "standard version", "functionality", "buy me a beer", "unmodified copies"]


def rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority and confidence of every rule, in order."""
    under = r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{}"
    found = [(label, keyword, body, 0, 0.95) for label, keyword, body in SENTENCES]
    found += [(label, name, under.format(name), 1, 0.9) for name, label in AFTER_UNDER.items()]
    for priority, form, by_id, confidence in FORMS:
        for label, name, keyword, spdx in FAMILIES:
            wanted = "spdx" if "spdx" in form and "org" not in form else "org licen" if by_id else keyword
            found.append((label, wanted, form.format(f"(?:{spdx if by_id else name})"), priority, confidence))
    found += [(label, keyword, body, 2, 0.8) for label, keyword, body in SHORT]
    return [(label, keyword, f"(?<![^ ]){body} ", priority, confidence)
            for label, keyword, body, priority, confidence in found]


def plain_form(text: Column) -> Column:
    """Lower-case words (A-Z only), each followed by one space; a null is empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), SEPARATORS, " ")
    return F.when(F.trim(words) == "", "").otherwise(F.concat(F.trim(words), F.lit(" ")))


def word_count(plain: Column) -> Column:
    """The words of a plain form, or of a part of it that ends after a word."""
    return (F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))).cast("long")


def _spans(plain: Column, rule: Column) -> Column:
    """All places of a rule's pattern, with their first word and the word after the last."""
    gaps, hits = F.split(plain, rule["pattern"], -1), F.regexp_extract_all(plain, rule["pattern"], F.lit(0))
    steps = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + word_count(step["gap"])
        stop = start + word_count(step["hit"])
        return F.when(step["hit"].isNull(), state).otherwise(F.struct(
            stop.alias("at"),
            F.array_append(state["spans"], F.struct(start.alias("start"), stop.alias("stop"))).alias("spans")))

    found = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), (-s["stop"]).alias("minus_stop"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence")))


def _outermost(found: Column) -> Column:
    """Detections, in order of place, without those that lie within another of the
    same or a higher priority."""
    kind = "struct<start:bigint,stop:bigint,label:string,priority:int,confidence:double>"
    ends = [f"end{k}" for k in range(3)]

    def add(state: Column, d: Column) -> Column:
        stop = -d["minus_stop"]
        reach = F.greatest(state["end0"], F.when(d["priority"] >= 1, state["end1"]),
                           F.when(d["priority"] >= 2, state["end2"]))
        item = F.struct(d["start"].alias("start"), stop.alias("stop"), d["label"].alias("label"),
                        d["priority"].alias("priority"), d["confidence"].alias("confidence"))
        return F.when(stop <= reach, state).otherwise(F.struct(
            *(F.when(d["priority"] == k, F.greatest(state[e], stop)).otherwise(state[e]).alias(e)
              for k, e in enumerate(ends)),
            F.array_append(state["kept"], item).alias("kept")))

    start = F.struct(*(F.lit(0).cast("long").alias(e) for e in ends), F.array().cast(f"array<{kind}>").alias("kept"))
    return F.aggregate(F.array_sort(found), start, add, lambda state: state["kept"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence mentions in every whole text (``doc_id``, ``text``).

    Returns ``n_words``; ``phrases``, all places of the ``PHRASES`` as strings, with
    ``first_word`` and ``last_word``, the smallest and largest start among them; and
    ``detections`` of the rules (first word, word after the last, label,
    priority, confidence) after suppression.  Null and empty texts have no words
    and empty arrays; repeated rows and null ids are kept; an empty table gives
    no rows; other columns are ignored.  Nothing is shuffled.
    """
    table = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(priority).alias("priority"),
                               F.lit(confidence).alias("confidence"))
                      for label, keyword, pattern, priority, confidence in rules()))
    plain = F.col("plain")
    phrase = F.lit("(?<![^ ])(?:" + "|".join(PHRASES) + ") ")
    gate = reduce(or_, (plain.contains(word) for word in GATES))
    tried = F.filter(table, lambda r: F.contains(plain, r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: _spans(plain, r)))
    hits = F.when(plain.contains("license "), F.regexp_extract_all(plain, phrase, F.lit(0)))
    some = F.size("hits") > 0
    gaps = F.split(plain, "(?<![^ ])(?:" + "|".join(PHRASES) + ") ", -1)
    return (docs.select("doc_id", plain_form(F.col("text")).alias("plain"))
            .select("doc_id", "plain", word_count(plain).alias("n_words"), hits.alias("hits"),
                    F.when(gate, _outermost(found)).alias("detections"))
            .select("doc_id", "n_words",
                    F.coalesce(F.transform("hits", lambda h: F.rtrim(h)), F.array().cast("array<string>")).alias("phrases"),
                    F.when(some, word_count(F.element_at(gaps, 1))).alias("first_word"),
                    F.when(some, F.col("n_words") - word_count(F.element_at(gaps, -1))
                           - word_count(F.element_at("hits", -1))).alias("last_word"),
                    F.coalesce("detections", F.array().cast(
                        "array<struct<start:bigint,stop:bigint,label:string,priority:int,confidence:double>>")
                    ).alias("detections")))
