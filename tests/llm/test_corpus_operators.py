"""Each corpus operator against a brute-force version or an exact round trip, odd rows included.

All texts are made up for these tests, personal data and licence lines too.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellflow.llm import (bpe, class_model, fingerprints, licenses, mixing, near_duplicates,
                          page_text, perplexity, personal_data, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, quality string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeinrst") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 150))) for _ in range(24)]
    near = texts[0].split()
    near[-1] = "changed"
    return [*texts, texts[0], texts[0], " ".join(near), "", None, "one two", "ONE  two\n", "x" * 30_000,
            "  two  spaces \n\n and é 😀 signs ", "Mail a.b@mail.example.com or +1 (555) 010-0199, 4111 1111 1111 1111.",
            "Some text.\nReleased under the MIT License."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], len(t or ""), "clash", None)
            for i, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, (None, "text without an id", "en", "a", 1, None, None)], SCHEMA).cache()


def texts_by_id(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("operator", [
    perplexity.quality_report, personal_data.personal_data_report, bpe.round_trip_digests,
    near_duplicates.near_duplicates, class_model.class_model_scores, fingerprints.edited_fingerprints,
    licenses.scan_licenses, token_files.write_and_index, mixing.mix_report])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_counts(docs):
    got = {r["doc_id"]: r for r in perplexity.quality_report(docs).collect()}
    for i, text in texts_by_id(docs).items():
        words = WORD.findall(text)
        assert got[i]["n_words"] == len(words) and got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["kept"] is False or len(words) >= 50
    # A language's quartiles are rough over eight documents, but most must pass.
    assert sum(r["kept"] for r in got.values()) >= 20


def test_quality_agrees_with_labels(spark, data_root):
    """Of labelled text that passes the plain rules, most of the poor goes and nearly all of the good stays."""
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    report = perplexity.quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
    kept = {r["label"]: r["kept"] for r in report.where("not base_failed").join(labels, "doc_id")
            .groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.25


def test_model_probabilities_sum_to_one():
    keys, _ = perplexity.ngrams(made_texts()[:20])
    model = perplexity.KneserNey(*np.unique(keys, return_counts=True))
    for context in (keys[5] >> 6, 12345):
        following = (np.uint32(context) << np.uint32(6)) + np.arange(64, dtype=np.uint32)
        assert np.exp2(model.log2(following & np.uint32(2**24 - 1))).sum() == pytest.approx(1)


def test_masked_personal_data(docs):
    masked = texts_by_id(personal_data.mask_personal_data(docs))
    assert "Mail [EMAIL] or [PHONE], [CARD]." in masked.values()
    assert masked[0] == made_texts()[0]


def found_in(spark, texts, kind):
    """What is found of one kind in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    return [[r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == kind] for r in rows]


def test_account_numbers_with_many_letters(spark):
    # Sample numbers that name no real account, and a made-up sentence of the same shape.
    valid = ["SC18SSCB11010000000000001497USD", "SC18 SSCB 1101 0000 0000 0000 1497 USD",
             "LC55HEMM000100010012001200023015", "RU0304452522540817810538091310419", "GB82WEST12345698765432"]
    wrong = ["AB12 THIS TEXT GOES HERE ALSO", "AB12 THIS TEXT GOES HERE ALSO WITH MORE", "SC19SSCB11010000000000001497USD"]
    got = found_in(spark, [f"to {x}." for x in valid + wrong], "iban")
    assert got == [[x] for x in valid] + [[]] * len(wrong)


def test_long_secrets_are_found_whole(spark):
    # Made-up keys.
    keys = ["a1B2" * 8, "a1B2" * 32, "a1B2" * 33, "x9_-" * 50_000]
    assert found_in(spark, [f"token: {k} end" for k in keys], "secret") == [[k] for k in keys]
    assert found_in(spark, [f"word {keys[2]} end"], "secret") == [[]]


def test_encoding_round_trip_and_joins(docs):
    coded = bpe.decode(bpe.encode(docs))
    assert coded.where("data <> cast(coalesce(text, '') as binary)").count() == 0
    with open(bpe.ranks_path(), "rb") as f:
        encoder = bpe.Encoder(f.read())
    rng = random.Random(2)
    for letters in ("a", "the tion", "éß", "0-_"):
        data = "".join(rng.choice(letters) for _ in range(200)).encode()
        assert encoder.encode(data) == encoder.leaf(data)


def test_near_duplicates_match_all_pairs(docs):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i]["component_id"] for i in (0, 24, 25, 26)] == [0, 0, 0, 0]
    assert got[29]["component_id"] == got[30]["component_id"] == 29
    assert all(got[i]["kept"] for i in (*range(24), 27, 28, 29, 31))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.count() == sum(r["kept"] for r in got.values()) and kept.columns == docs.columns


def test_edited_copies_without_their_original_match_all_pairs(spark, monkeypatch):
    """Many copies of one text, most pairs near the threshold, over several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 16)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(160):
        words = list(base)
        for at in rng.sample(range(120), rng.choice((1, 2, 3, 4))):
            words[at] = f"e{i}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group and 1 < len(set(group)) < 160


def test_the_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    # Of 100 shingles, 10 differ in the near copy (90 of 110 shared) and 15 in the far one (85 of 115).
    near, far = [*words[:94], *(f"n{i}" for i in range(10))], [*words[:89], *(f"f{i}" for i in range(15))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, near, far))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2}
    assert near_duplicates.drop_near_duplicates(docs, percent=85).count() == 3


def test_bands_find_nearly_all_similar_pairs():
    for percent in (50, 80, 85, 100):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(percent) < 1e-6


def test_class_model_base_counts(docs):
    rows = class_model.class_model_scores(docs).collect()
    for r in rows:
        if r["doc_id"] is not None:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1)
    assert all(r["score"] < 0 and r["base_score"] < 0 and r["n_known"] <= r["n_tokens"] for r in rows)


def test_class_model_uses_what_rare_words_say_about_the_next(spark):
    """Beyond the frequent words, too, a word's class tells which words follow."""
    common = [f"c{i}" for i in range(class_model.HEAD)]
    texts = [" ".join(common[i:i + 4096]) for i in range(0, len(common), 4096)] * 3
    texts += ["red apple", "blue river"] * 200
    texts += [f"{first} {kind}{i} {last}" for i in range(40) for first, kind, last in
              (("red", "r", "apple"), ("blue", "b", "river"))] * 2
    ids = [i for i in range(2 * len(texts)) if zlib.crc32(str(i).encode()) % 5 != 1]
    other = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1]
    asked = ["r7 apple", "b7 river", "r7 river", "b7 apple", "unmet apple"]
    docs = spark.createDataFrame([*zip(ids, texts), *zip(other, asked)], "doc_id long, text string")
    rows = class_model.class_model_scores(docs).where("held_out").collect()
    score = {asked[other.index(r["doc_id"])]: r["score"] for r in rows}
    assert score["r7 apple"] + score["b7 river"] > score["r7 river"] + score["b7 apple"] + 0.5
    assert {r["n_known"] for r in rows} == {2, 3}


def test_page_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>t</title></head><body><nav>Menu</nav><div class='cookie notice'>Accept</div>"
            "<p>Shared slogan</p><article><h1>Title {0}</h1><p>Body &amp; <b>more</b> {0}.<br><p>End</article>"
            "<section id='comments'><p>Me too</p></section><footer>&copy; site</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)] + [(90, None, None), (91, "x", "a < b")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 Body & more 3. End"
    assert got[90] == "" and got[91] == "a < b"


@pytest.mark.parametrize("n_pages", [5, 20])
def test_page_text_leaves_out_a_strip_inside_the_main_part(spark, n_pages):
    page = ("<body><div class='top'>Shared slogan</div><main><h1>Title {0}</h1><div class='x1'>Spring sale</div>"
            "<p>Body {0}.</p><p>Thanks for reading</p></main></body>")
    copy = "<main><h1>Same</h1><p>Copied text</p></main>"
    rows = ([(i, "http://a.example/x", page.format(i)) for i in range(n_pages)]
            + [(100 + i, "http://copies.example/", copy) for i in range(n_pages)])
    schema = "page_id long, url string, html string"
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()}
    assert got[3] == "Title 3 Body 3. Thanks for reading"
    assert got[101] == "Same Copied text"
    assert page_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_fingerprints_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    df = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]))], "a string, b string")
    df = df.select(fingerprints.sketch("a").alias("a"), fingerprints.sketch("b").alias("b"))
    near, part, count = df.select(fingerprints.resemblance("a", "b"), fingerprints.containment("a", "b"),
                                  fingerprints.shingle_count(fingerprints.merge_sketches("a", "b"))).first()
    assert near == pytest.approx(1 / 3, abs=0.15) and part == pytest.approx(0.5, abs=0.2)
    assert count == pytest.approx(3000, rel=0.3)


def test_license_notices_in_usual_wordings(spark):
    """Wrapped licence texts, other versions and verbs, and text that only speaks of licences."""
    prose = " ".join(["Rivers carry sand and stones to the sea, where the waves sort them by weight."] * 30)
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
           "associated documentation files (the \"Software\"), to deal\nin the Software without restriction.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
           "General Public License as published by\nthe Free Software Foundation, either version 3 of the License.")
    cases = [(mit, ["mit"]), (bsd, ["bsd"]), (gpl, ["gpl"]), ("Licensed under the MIT License.", ["mit"]),
             ("Licensed under CC BY-SA 3.0.", ["cc-by-sa"]), ("Text is available under CC BY-NC 2.0", ["cc-by-nc"]),
             ("This file is distributed under\nthe Apache License, Version 2.0.", ["apache-2.0"]),
             ("// SPDX-License-Identifier: MIT", ["mit"]),
             ("under the terms of the GNU Lesser\nGeneral Public License", ["lgpl"]),
             ("She renewed her driving license with permission of the court.", []), ("All rights reserved.", []),
             ("A creative cook has a licence to use salt.", []), ("license " * 500, [])]
    texts = [(f"{before}{notice}{after}", want) for notice, want in cases
             for before, after in (("", ""), (f"{prose}\n\n", f"\n\n{prose}"), (f"{prose}\n", f"\n{prose}"))]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [
        (1000 + i, f"{i} {prose}") for i in range(100)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert [(t[:60], got.pop(i)) for i, (t, _) in enumerate(texts)] == [(t[:60], want) for t, want in texts]
    assert not any(got.values())


def test_every_template_has_a_mention():
    for text in (t for texts in licenses.TEMPLATES.values() for t in texts):
        assert re.search(licenses.MENTION, text), text
        assert any(re.search(licenses.MENTION_WORD, w) for w in licenses._template_words(text)), text


def test_license_notices(docs):
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert got[34] == ["mit"] and sum(map(bool, got.values())) == 1


def test_token_files_are_ordered_and_complete(docs):
    rows = sorted(token_files.write_and_index(docs).collect(), key=lambda r: r["start"])
    assert len(rows) == docs.count()
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert [r["doc_id"] for r in rows[1:]] == sorted(r["doc_id"] for r in rows[1:])


def test_token_ids_are_those_of_the_whole_text(spark):
    """Every letter before a sign, also those that normalizing turns into a letter and a mark."""
    letters = [c for c in map(chr, range(0x30000)) if c.isalpha()]
    texts = ["\u0130, KAP\u0130!", "\u0958) \ufb2a. caf\u00e9; \u03a3\u03a3. x\u00b2, it's (so)...",
             *(" ".join(f"a{c}, {c}.)" for c in letters[k:k + 1000]) for k in range(0, len(letters), 1000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    rows = token_files.with_token_ids(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in rows:
        assert row["ids"] == [*whole.encode(row["text"], add_special_tokens=False).ids, token_files.END_ID]


def test_mix_meets_each_target(docs):
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        own = [r for r in rows if r["target"] == target]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)


def test_tokenizer_folder_is_set():
    assert os.environ["TOKENIZER_DIR"]


def test_token_ids_match_whole_texts(spark):
    """Odd white space, marks that join letters, reserved tokens in the text and very long words."""
    texts = ["Kİ, x\x1cy <|endoftext|>a b<|startoftext|> İ! \x85 \xa0é", "x" * 5000 + "é" * 700 + " ΣΑΣ. ABC, Abc,",
             "aaaa" * 3000, " ́a  \n\n b", "", None, *made_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(f"{folder}/{token_files.TOKENIZER_FILE}")
    got = {r["doc_id"]: r["ids"] for r in token_files.with_token_ids(docs).collect()}
    assert got == {i: [*words.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    with open(bpe.ranks_path(), "rb") as f:
        ranks = bpe.Encoder(f.read()).ranks
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r["ids"] for r in bpe.encode(docs).collect()}
    assert got == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_masking_takes_linear_time_and_keeps_the_rest(spark):
    text = " ".join(f"é user{i}@mail.example.com +1 (555) 010-0199" for i in range(3000))
    docs = spark.createDataFrame([(1, text, "own")], "doc_id long, text string, spans string")
    row = personal_data.mask_personal_data(docs).first()
    assert row["text"] == " ".join(["é [EMAIL] [PHONE]"] * 3000) and row["spans"] == "own"


def test_stages_return_clashing_columns_untouched(spark, docs):
    clashing = docs.selectExpr("*", "'a' as band_low", "'b' as band", "'c' as kept_id", "'d' as _quality")
    clashing = clashing.withColumn("quality", F.lit("mine"))
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.keep_one_of_each_group):
        kept = stage(spark, clashing, "")
        assert kept.columns == clashing.columns
        rows = kept.select("quality", "band_low", "band", "kept_id", "_quality").distinct().collect()
        assert [tuple(r) for r in rows] == [("mine", "a", "b", "c", "d")]


def test_pipeline_on_made_documents(spark, docs, tmp_path):
    docs.drop("ids", "quality").write.parquet(str(tmp_path / "documents.parquet"))
    coded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert coded and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in coded)
    # Of documents 0, 24, 25 (equal) and 26 (one word differs), one at most is left; short ones are gone.
    kept = {r["doc_id"] for r in coded}
    assert len(kept & {0, 24, 25, 26}) <= 1 and kept <= set(range(27)) | {31, 33}
    (spark.createDataFrame([], docs.drop("ids", "quality").schema)
     .write.parquet(str(tmp_path / "none" / "documents.parquet")))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
