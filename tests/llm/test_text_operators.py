"""Text operators against brute force, the public tokenizer libraries and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.llm.encoding import word_tokenizer
from rivulet.llm.jaccard import link_documents
from rivulet.llm.languages import PROSE_MARGIN, identify_languages, keep_identified, sample_languages
from rivulet.llm.licences import GATES, rules, scan_licences
from rivulet.llm.memory import tidy
from rivulet.llm.packing import choose_cuts, pack_documents
from rivulet.llm.piece_coding import encode_and_decode
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.token_files import TokenFile, read_token_files, write_token_files
from rivulet.llm.toxicity import CUT, drop_toxic, fit_toxicity, labelled_texts, score_toxicity
from rivulet.session import scratch_path

# Rows made up for these tests: nulls, empty and very long texts, ties, repeated rows and ids.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi".split()
SCHEMA = "doc_id long, text string, lang string, n long, rank int, `offset` string"


def made_up(seed: int = 1, n: int = 60) -> list[tuple]:
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choice(WORDS) + str(rnd.randint(0, 30)) for _ in range(rnd.randint(3, 90)))
             for _ in range(n)]
    for k in range(5, n, 6):  # near copies and shared passages
        words = texts[k - 1].split()
        words[rnd.randrange(len(words))] = "changed"
        texts[k] = " ".join(words)
        texts[k - 2] += "\n" + " ".join(texts[0].split()[:20])
    rows = [(i, t, "en", 1, 2, "x") for i, t in enumerate(texts)]
    rows += [(n, None, None, None, None, None), (None, texts[3], "en", 1, 1, ""), (n + 1, "", "en", 0, 0, ""),
             (n + 2, " \n ", "en", 0, 0, ""), (n + 3, "The MIT License. É Apache license", "en", 0, 0, ""),
             (n + 4, texts[0], "en", 0, 0, ""), (n + 4, texts[0], "en", 0, 0, ""), (n + 4, texts[1], "en", 0, 0, ""),
             (n + 5, " ".join(texts) * 12, "en", 0, 0, ""), (n + 6, "one two", "en", 0, 0, ""),
             (n + 7, "ONE two", "en", 0, 0, "")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_cuts_are_as_cheap_as_any():
    rnd = np.random.default_rng(2)
    for _ in range(30):
        gaps = rnd.integers(1, 8, 12)
        at, cost = np.concatenate([[0], np.cumsum(gaps)]), rnd.integers(0, 6, 13)
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 10 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 10)
        cuts = choose_cuts(at, cost, 10)
        assert sum(10 - (at[b] - at[a]) + cost[b] for a, b in zip(cuts, cuts[1:], strict=False)) == best[-1]


def test_packing_holds_every_id_once(docs, empty, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    rows = pack_documents(docs, path, length=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect())
    got, held = [], []
    for _, r in rows.sort_values(["sequence_id", "offset"]).iterrows():
        held += np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4
        if len(held) == r.doc_tokens:
            got.append(held)
            held = []
    assert sorted(got) == want and not held
    for _, s in rows.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.length.sum() <= 64 and (s.offset == s.length.cumsum() - s.length).all()
    assert rows.length.sum() / (64 * rows.sequence_id.nunique()) > 0.9
    assert pack_documents(empty, path).count() == 0


def test_token_files_give_back_every_document(spark, docs, empty, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    files = write_token_files(docs, folder := scratch_path(spark, "test"), path, length=32, rows=4)
    rows = read_token_files(spark, folder).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((-1 if r.doc_id is None else r.doc_id,
                   *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2) for r in docs.collect())
    rows.sort(key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    part = files.orderBy("part").first()
    file = TokenFile(f"{part.path}.arrow")
    last, mask = file.sequence((part.n_ids - 1) // 32)
    assert len(last) == 32 and mask.sum() == (part.n_ids - 1) % 32 + 1
    write_token_files(empty, folder := scratch_path(spark, "test"), path)
    assert read_token_files(spark, folder).count() == 0


def test_pieces_equal_the_library(spark, docs, empty, vocabulary):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(4)
    signs = ["a", "the ", " ", "  ", "\n", "é", "ß", "日", "▁", "😀", "12", ".", "</s>", "<0x41>", "ing", "\x00", "====", "̀"]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randint(0, 50))) for _ in range(2000)] + ["a" * 3000, " " * 90]
    more = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for table in (docs, more):
        texts = [r.text or "" for r in table.collect()]
        want = sorted((*ids, 2, library.decode(ids)) for ids in library.encode(texts))
        got = sorted((*r.ids, r.decoded) for r in encode_and_decode(table, path).collect())
        assert sorted(map(str, got)) == sorted(map(str, want))
    assert encode_and_decode(empty, path).count() == 0


def linked_by_all_pairs(rows, size: int, percent: int) -> list[tuple]:
    """Id, set size and smallest linked id of each row, from comparing every pair."""
    sets = []
    for r in rows:
        w = [x.lower() for x in spaced(r.text)]
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i].doc_id for i, x in enumerate(group) if x == g and rows[i].doc_id is not None),
                    default=None) for g in group}
    return [(r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)]


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = docs.collect()
    for size, percent in ((4, 85), (5, 80), (2, 50)):
        got = [tuple(r) for r in link_documents(docs, size, percent).collect()]
        assert sorted(map(str, got)) == sorted(map(str, linked_by_all_pairs(rows, size, percent)))
    assert link_documents(empty).count() == 0


def test_near_duplicates_among_long_texts(spark):
    """Long texts share a passage, so all meet; sizes call for bitmaps of several widths."""
    rng = random.Random(3)
    shared = [f"s{k}" for k in range(400)]
    texts = []
    for n in (300, 500, 520, 900, 1100, 2000, 2300, 4000):
        own = shared + [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
        for changed in (0, n // 60, n // 40, n // 25):
            copy = list(own)
            for k in rng.sample(range(len(copy)), changed):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in link_documents(docs).collect())
    assert got == sorted(linked_by_all_pairs(docs.collect(), 5, 80))
    assert 8 <= len({r[2] for r in got}) < len(got)


def test_repeats_equal_a_dictionary_of_windows(docs, empty):
    rows = docs.collect()
    last = 1 << 62
    first: dict[tuple, int] = {}
    ids = [last if r.doc_id is None else r.doc_id for r in rows]
    for i, r in zip(ids, rows, strict=True):
        w = spaced(r.text)
        for k in range(len(w) - 12):
            first[tuple(w[k:k + 13])] = min(first.get(tuple(w[k:k + 13]), last), i)
    want = []
    for i, r in zip(ids, rows, strict=True):
        w = spaced(r.text)
        gone = {k + d for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for d in range(13)}
        want.append((r.doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept").collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert any(r[2] for r in want)
    assert remove_repeats(empty).count() == 0


def test_licences_and_suppression(spark, docs, empty):
    texts = ["Released under the GNU Lesser General Public License, version 3. See LICENSE.",
             "SPDX-License-Identifier: Apache-2.0", "mit license MIT-License", "permitmit license", "Lizenz mit License"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licences(table).collect()}
    assert [d.label for d in found[0].detections] == ["lgpl"] and found[0].phrases == ["general public license"]
    assert (found[0].first_word, found[0].last_word, found[0].n_words) == (5, 5, 12)
    assert [d.label for d in found[1].detections] == ["apache"]
    assert (found[2].first_word, found[2].last_word, len(found[2].phrases)) == (0, 2, 2)
    assert not found[3].phrases and found[4].phrases == ["mit license"]
    assert len(rules()) > 200
    assert scan_licences(docs).count() == docs.count() and scan_licences(empty).count() == 0


# Notices made up for this test, with the licence that each one names or quotes.
NOTICES = {
    "Licensed under MIT.": "mit", "See GPLv3 for details": "gpl", "BSD-3-Clause": "bsd-3-clause", "Apache-2.0": "apache",
    "This is GNU GPL code": "gpl", "Expat License": "mit", "Internet Systems Consortium License": "isc", "CC Zero": "cc0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software and associated "
    "documentation files (the \"Software\"), to deal": "mit",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "released under the ISC": "isc",
}


def test_notices_without_a_full_licence_name(spark):
    clean = ["he had permission to go under the bridge", "apache helicopters", "a permitted gplus", "ccby", ""]
    table = spark.createDataFrame(list(enumerate([*NOTICES, *clean])), "doc_id long, text string")
    found = {r.doc_id: [d.label for d in r.detections] for r in scan_licences(table).collect()}
    assert [found[k] for k in range(len(NOTICES))] == [[label] for label in NOTICES.values()]
    assert not any(found[k] for k in range(len(NOTICES), len(found)))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.data())
def test_keywords_and_gate_let_every_match_through(data):
    for label, keyword, pattern, _, _ in rules():
        text = " " + data.draw(st.from_regex(pattern.removeprefix("(?<![^ ])"), fullmatch=True))
        assert keyword in text, (label, pattern)
        assert any(gate in text for gate in GATES), (label, pattern)


def test_licence_phrases_equal_a_search_word_by_word(spark, docs):
    table = docs.where("text is not null").select("doc_id", "text").unionAll(spark.createDataFrame(
        [(500, "MIT license/apache LICENSE general public license mit"), (501, "\x7fmit\tlicense é mit License")],
        "doc_id long, text string"))
    rows = scan_licences(table).collect()
    texts = {(r.doc_id, r.text) for r in table.collect()}
    want = set()
    for doc_id, text in texts:
        plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
        at = [k for k in range(len(words)) for p in ("mit license", "apache license", "general public license")
              if words[k:k + len(p.split())] == p.split()]
        want.add((doc_id, len(words), len(at), min(at, default=None), max(at, default=None)))
    assert {(r.doc_id, r.n_words, len(r.phrases), r.first_word, r.last_word) for r in rows} == want


def test_languages_of_held_out_documents(spark, sf01, docs, empty):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learned = sample_languages(table.where(~held))
    rows = identify_languages(table.where(held), learned).join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, learned).collect()}
    assert odd[60] == odd[61] == odd[62] == "und" and len(set(odd.values())) > 1
    clear = keep_identified(docs, learned)
    assert clear.columns == docs.columns
    assert {61, 62} & {r.doc_id for r in clear.collect()} == set() and clear.count() > 50
    assert identify_languages(empty, sample_languages(empty)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark):
    # Made-up texts: every Spanish row but 40 is a copy of one text.
    rows = [(f"la casa numero {k} es grande y tiene jardin", "es") for k in range(40)]
    rows += [("una copia del mismo texto", "es")] * 20_000
    learned = sample_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert len(learned["es"].decode().split("\n")) == 41


def test_texts_in_a_language_not_learned_are_rejected(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet").where("length(text) > 200")
    learned = sample_languages(table.where("lang != 'de'"))
    rejected = identify_languages(table, learned, least_margin=PROSE_MARGIN).where("rejected").select("doc_id").distinct()
    share = {r.known: r.share for r in table.join(rejected.withColumn("gone", F.lit(1)), "doc_id", "left")
             .groupBy((F.col("lang") != "de").alias("known")).agg(F.avg(F.coalesce("gone", F.lit(0))).alias("share"))
             .collect()}
    assert share[False] > 0.5 and share[True] < 0.03
    assert keep_identified(table, learned, PROSE_MARGIN).join(rejected, "doc_id").count() == 0


def test_toxicity_of_held_out_documents(spark, sf01, docs, empty):
    table, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(table, labels.where("doc_id % 4 != 2"))
    rows = score_toxicity(table, model).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    wrong = [r for r in rows if (r.score >= CUT) != (r.toxic == 1)]
    assert len(wrong) <= 0.04 * len(rows)
    scores = [r.score for r in score_toxicity(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    clean = drop_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(s < CUT for s in scores)
    unfit = fit_toxicity(empty, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, unfit).collect()} == {0.0}


def test_toxicity_is_learned_from_every_labelled_text(spark):
    """A word that few of many toxic texts hold counts wherever they are, with many partitions too."""
    ids = spark.range(7000).orderBy(F.xxhash64("id")).toPandas().id.tolist()
    rare, rnd = set([i for i in ids if i % 2][-80:]), random.Random(3)

    def text(i: int) -> str:  # made up for this test
        words = rnd.choices(WORDS, k=6)
        return " ".join([*words, "gronk" if i in rare else "vrill"] if i % 2 else words)

    table = spark.createDataFrame([(i, text(i), "en") for i in ids], "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    new = spark.createDataFrame([(1, "alpha beta gronk gamma"), (2, "alpha beta vrill gamma"), (3, "alpha beta gamma")],
                                "doc_id long, text string")
    model = fit_toxicity(table, labels, part=1000)
    assert {r.doc_id for r in score_toxicity(new, model).collect() if r.score >= CUT} == {1, 2}


def test_labelled_texts_are_moved_once(spark):
    """Tables too large to broadcast need no further shuffle of the texts."""
    table = spark.createDataFrame([(i, "some text", "en") for i in range(40)], "doc_id long, text string, lang string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = labelled_texts(table, table.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), part=10)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.split("REPARTITION_BY_NUM")[0].count("Exchange") == 1
        assert rows.count() == 40 and rows.rdd.getNumPartitions() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_other_tasks_let_go_of_tokenizers(vocabulary):
    word_tokenizer(vocabulary("word_bpe_49k.json"))
    list(tidy(lambda batches: batches, tokenizes=True)(iter([])))
    assert word_tokenizer.cache_info().currsize == 1
    list(tidy(lambda batches: batches)(iter([])))
    assert word_tokenizer.cache_info().currsize == 0


def test_equal_texts_have_equal_checksums(docs, vocabulary):
    """Two rows with one text encode alike whatever else their batch holds."""
    rows = encode_and_decode(docs, vocabulary("piece_bpe_32k.model")).where("doc_id in (0, 64)").collect()
    sums = [zlib.crc32(pa.array(r.ids).buffers()[1]) for r in rows]
    assert len(sums) == 4 and len(set(sums)) == 2
