"""Corpus operators against brute-force versions, on small rows made up here."""

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from marketlens.llm import (
    bpe, exact, language, licenses, lines, mixing, passages, quality, shards, simhash)
from marketlens.llm.common import text_function

SCHEMA = "doc_id long, text string, lang string, source string, size string, `key` int"
SPACES = " \t\n\x0b\f\r"


def _rows():
    """Invented texts: prose, copies, near copies, shared passages and odd rows."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeilnorst", k=pick.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(pick.choices(words, k=pick.randint(60, 150))) for _ in range(40)]
    shared = " ".join(pick.choices(words, k=60))
    texts = prose + [prose[0]] * 30 + [prose[1].replace(" ", "  ", 3), prose[2] + "\n"]
    texts += [p.replace(" ", f" {pick.choice(words)} ", 1) for p in prose[3:8]]
    texts += [f"{prose[8]}\n{shared}\n{prose[9]}", f"{shared} end", f"{shared} {shared}"]
    texts += [None, None, "", " \t\n", "one", "one two", "Ünïcode ΣΑΣ ß 漢字\x1cx <|endoftext|> It's 12",
              "long" * 3000, " ".join(pick.choices(words, k=9000))]
    rows = [(i, t, "en", f"s{i % 4}", "clash", i) for i, t in enumerate(texts)]
    return rows + [(None, prose[5], None, None, None, None), rows[3], rows[3]]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(f"[{SPACES}]", "", row[1] or "")].append(row)
    expected = Counter()
    for text, group in groups.items():
        group.sort(key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        key = hashlib.sha256(text.encode()).hexdigest()
        for place, row in enumerate(group):
            expected[row[0], group[0][0], len(group), place == 0, key] += 1
    assert Counter(map(tuple, exact.duplicate_report(docs).collect())) == expected
    left = exact.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_duplicates(docs, rows):
    def brute(text):
        words = _words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(row[0], brute(row[1])) for row in rows]
    label = {fp: fp for _, fp in prints}
    for _ in label:
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
        if all((a ^ b).bit_count() > 2 or label[a] == label[b] for a in label for b in label):
            break
    least = {}
    for doc, fp in prints:
        if doc is not None:
            least[label[fp]] = min(doc, least.get(label[fp], doc))
    expected = Counter((doc, f"{fp:016x}", least[label[fp]]) for doc, fp in prints)
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.one_of_each_group(docs).count() == len(set(label.values()))


def test_repeated_passages(docs, rows):
    seen = Counter()
    for row in rows:
        words = _words(row[1])
        seen.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    expected = Counter()
    for row in rows:
        words = _words(row[1])
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected[row[0], len(words), len(gone),
                 b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    found = passages.without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, found.collect())) == expected


def test_encoding_is_that_of_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for row in rows:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        expected[row[0], len(ids), b"".join(i.to_bytes(4, "little") for i in ids),
                 library.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.coded(docs).collect()
    assert Counter((r[0], r[1], bytes(r[2]), r[3]) for r in found) == expected


def test_source_mix(docs, rows):
    taken = mixing.repetitions(docs).select("row.*", "target", "copies", "source_size").collect()
    assert len(taken) == len(rows)
    again = mixing.repetitions(docs.repartition(3)).select("row.doc_id", "copies").collect()
    assert Counter((r["doc_id"], r["copies"]) for r in taken) == Counter(map(tuple, again))
    total = sum(len(_words(r[1])) for r in rows)
    targets = {r["source"]: r["target"] for r in taken}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [(len(_words(r["text"])), r["copies"]) for r in taken if r["source"] == source]
        assert max(copies for _, copies in own) <= 2
        assert target <= 2 * sum(size for size, _ in own) + 1e-6
        assert abs(sum(size * copies for size, copies in own) - target) <= max(s for s, _ in own) / 2 + 1e-6
    assert mixing.mixed(docs).columns == docs.columns


def test_quality_counts(spark):
    text = "a b c\na b c\n\nÜber #1 | x\n" + "w " * 60
    row = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["f"] for r in row.select(
        "doc_id", quality.text_features()("text").alias("f")).collect()}
    assert tuple(found[1])[:5] == (70, 74, 2, 1, 66)
    assert tuple(found[2]) == (0,) * len(quality.FEATURES)


def test_texts_without_words_are_rejected_by_the_quality_rules(spark):
    prose = " ".join(f"word{i}" for i in range(80)) + "\nits end"
    rows = [(1, prose), (2, None), (3, ""), (4, " \t\n"), (5, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.judged(docs.select("doc_id", quality.text_features()("text").alias("features")))
    assert {(r["doc_id"], r["base_failed"], r["kept"]) for r in found.collect()} == {
        (1, False, True), *((i, True, False) for i in range(2, 6))}
    assert [tuple(r) for r in quality.without_poor(docs).collect()] == rows[:1]


def test_quality_votes_are_counted_with_each_text_measured_once(spark):
    measured = spark.sparkContext.accumulator(0)

    def counts(text):
        measured.add(1)
        return dict.fromkeys(quality.FEATURES, 0) | {"n_words": len(text.split())}

    kind = pa.struct([(name, pa.int64()) for name in quality.FEATURES])
    count = text_function(lambda: counts, kind, f"struct<{', '.join(f'{n}: long' for n in quality.FEATURES)}>")
    docs = spark.createDataFrame([(i, "word " * 60) for i in range(5)] + [(5, "short")], "doc_id long, text string")
    quality.judged(docs.select("doc_id", count("text").alias("features")))
    assert measured.value == 6


def test_quality_estimate_rejects_what_rules_call_poor(spark):
    good = quality.estimate({"111111": 900, "121111": 50, "011111": 40, "001111": 30, "010111": 20})
    assert good["111111"] > 0.9 and good["121111"] > 0.9 and good["001111"] < 0.5


def test_shards_keep_copies_together_and_bytes_even(docs, rows):
    found = shards.balanced_shards(docs, shards=4).collect()
    assert len(found) == len(rows)
    homes, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for row in found:
        homes[row["text_crc32"]].add(row["shard"])
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(len(shard) == 1 for shard in homes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    groups = Counter()
    for row in found:
        groups[row["text_crc32"]] += row["size"]
    assert max(sizes.values()) <= max(max(groups.values()), 1.02 * sum(sizes.values()) / 4)


def test_differencing_places_every_group_once():
    pick = random.Random(1)
    sizes = [pick.randint(1, 1000) for _ in range(500)]
    bins = shards.difference([[(size, i)] for i, size in enumerate(sizes)], 7)
    assert sorted(i for members in bins for i in members) == list(range(500))
    sums = [sum(sizes[i] for i in members) for members in bins]
    assert max(sums) - min(sums) <= 5
    assert shards.difference([], 2) == [[], []]


def test_repeated_lines(spark):
    base = "the quick brown fox jumps over a dog"
    texts = [f"{base}\nalone here", base.replace("quick", "slow"), base + " today", f"x\n{base}",
             base.replace("quick", "slow").replace("dog", "cat"), "short one", "short two", None, "", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in lines.repeated_lines(docs).collect()}
    assert found == {(1, 0, 0, 0, 1), (2, 0, 0, 0, 1), (3, 1, 0, 0, 0), (4, 0, 0, 0, 1), (9, 0, 3, 0, 0)}


def expected_lines(texts, apart):
    """Each line that goes, with the line that stays for it, by comparing all pairs."""
    keeps, expected = {}, set()
    for i, text in enumerate(texts):
        keep = next((k for k in range(i) if texts[k].strip() and (texts[k] == text or apart(texts[k], text))), None)
        if text.strip() and keep is not None:
            keeps[i] = keeps.get(keep, keep)
            expected.add((i, 0, keeps[i], 0, int(text != texts[keeps[i]])))
    return expected


def one_part_apart(a, b):
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) <= 1 and any(b[:i] + b[i + 1:] in (a, a[:i] + a[i + 1:]) for i in range(len(b)))


def test_lines_one_word_apart(spark):
    pick = random.Random(5)
    start = "one two three four five six seven".split()
    texts = [" ".join(start)]
    for _ in range(150):  # each line is an earlier one with a word replaced, added or left out
        words = pick.choice(texts).split()
        place = pick.randrange(len(words))
        words[place:place + pick.randint(0, 1)] = pick.choices(["alpha", "beta", "gamma", "delta"], k=pick.randint(0, 1))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def apart(a, b):
        long = max(len(a.split()), len(b.split())) >= 6 and min(len(a.split()), len(b.split())) >= 6
        return one_part_apart(a, b) or long and one_part_apart(a.split(), b.split())
    assert {tuple(r) for r in lines.repeated_lines(docs).collect()} == expected_lines(texts, apart)


def test_lines_one_letter_apart(spark):
    pick = random.Random(4)
    texts = ["Contact us", "Contact us.", "Contact vs", "Home", "Hme", "Über uns", "Uber uns", "see all offers of today",
             "see alloffers of today", "aab", "ab", "b" * 40, "b" * 39, "漢字", "漢子"]
    texts += ["".join(pick.choices("ab ", k=pick.randint(1, 9))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    expected = expected_lines(texts, one_part_apart)
    assert {(1, 0, 0, 0, 1), (4, 0, 3, 0, 1), (8, 0, 7, 0, 1)} < expected
    assert {tuple(r) for r in lines.repeated_lines(docs).collect()} == expected


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    texts = [f"{filler} Licensed under the Apache License, Version 2.0. {filler}",
             "This work is LICENSED under the GNU General Public License, version 3.", filler, None, "",
             "Released under the MIT License.", "licensed under the something else entirely"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.standard_notices(spark))
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == {(0, "Apache-2.0"), (1, "GPL-3.0"), (5, "MIT")}


def test_license_headers_and_titles(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
              "GNU {}General Public License as published by the Free Software Foundation; either version {} of "
              "the License, or (at your option) any later version.")
    texts = {
        header.format("", 2): "GPL-2.0", header.format("", 3): "GPL-3.0", header.format("Lesser ", 2.1): "LGPL-2.1",
        header.format("Lesser ", 3): "LGPL-3.0", header.format("Affero ", 3): "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007": "LGPL-3.0",
        "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/": "Apache-2.0",
        "This work is under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "A Creative Commons Attribution-ShareAlike 4.0 International License applies.": "CC-BY-SA-4.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES": "ISC"}
    # Wherever a notice begins, windows cut it elsewhere.
    rows = [("x " * before + text, name) for text, name in texts.items() for before in range(14)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.standard_notices(spark)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (_, name) in enumerate(rows)]


def test_license_names_and_texts_without_a_title(spark):
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met: 1. Redistributions of source code must retain the "
               "above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice "
               "in the documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    texts = [("It is licensed under the MIT License.", {"MIT"}), ("Distributed under the MIT license", {"MIT"}),
             ("licensed under the Apache License 2.0", {"Apache-2.0"}), ("GNU General Public License v3.0", {"GPL-3.0"}),
             ("GNU Lesser General Public License v3.0", {"LGPL-3.0"}), ("Under the BSD 2-Clause License.", {"BSD-2-Clause"}),
             (opening + end, {"BSD", "BSD-2-Clause"}), (opening + third + end, {"BSD", "BSD-3-Clause"}),
             ("The GNU General Public License is a free, copyleft license for software and other kinds of works. By "
              "contrast, the GNU General Public License is intended to guarantee your freedom to share and change all "
              "versions of a program--to make sure it remains free software for all its users.", {"GPL-3.0"}),
             ("By contrast, the GNU General Public Licenses are intended to guarantee your freedom to share and change "
              "free software--to make sure the software is free for all its users.", set())]
    # Wherever a notice begins, windows cut it elsewhere.
    rows = [("x " * before + text, names) for text, names in texts for before in range(0, 14, 3)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = [(r["doc_id"], r["license"])
             for r in licenses.license_matches(docs, licenses.standard_notices(spark)).collect()]
    assert sorted(found) == sorted((i, name) for i, (_, names) in enumerate(rows) for name in names)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = docs.filter(language.held_out(docs["doc_id"]) & docs["lang"].isNotNull())
    trees = language.learn(docs.filter(~language.held_out(docs["doc_id"])))
    found = apart.select("lang", language.predicted_language(apart, trees).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.97 * len(found)
    assert trees.predict("123 !") == {"lang": "und", "score": 0.0}


def test_copies_teach_a_language_once(spark):
    rows = [("en", f"the words of text {i}") for i in range(20)] + [("fr", "les mots du texte")]
    once, often = (language.learn(spark.createDataFrame(some, "lang string, text string"), most_documents=20)
                   for some in (rows, rows + rows[:1] * 500))
    assert once.languages == often.languages == ["en", "fr"]
    for name in ("runs", "bits"):
        assert all(map(np.array_equal, getattr(once, name), getattr(often, name)))


def test_empty_tables(none):
    assert exact.duplicate_report(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert quality.without_poor(none).count() == 0
    assert shards.balanced_shards(none).count() == 0
    assert lines.repeated_lines(none).count() == 0
    assert licenses.license_matches(none, licenses.standard_notices(none.sparkSession)).count() == 0
    assert language.learn(none).predict("text")["lang"] == "und"


def test_long_pieces_merge_like_short_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        coder = bpe.WordPairs(json.dumps(json.load(file)))
    pick = random.Random(2)
    for _ in range(200):
        symbols = [coder.inner[ord(c)] for c in pick.choices("aaehinrst", k=pick.randint(1, 60))]
        assert coder.merge_short(list(symbols)) == coder.merge_long(list(symbols))


def test_plain_words_are_encoded_without_a_search_for_pieces():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder = bpe.WordPairs(file.read(), remembered=3)
    coder.pieces = None  # such a word is one piece, so the costly search is left out
    text = "Zorbling THE unseenly words again zorbling the " + "wOrds" * 50
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert coder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_near_copies_are_dropped_with_one_python_worker_per_task(spark, capsys):
    words = "the quick brown fox jumps over the lazy dog while seven wizards mix jugs of ink".split()
    docs = spark.createDataFrame(
        [(3, " ".join(words)), (1, " ".join(words).upper()), (2, "something else"), (4, None)],
        "doc_id long, text string")
    kept = simhash.one_of_each_group(docs)
    kept.explain()
    steps = re.findall(r"ArrowEvalPython \[(\w+)", capsys.readouterr().out)
    assert set(steps) == {"test"}  # the filter's; the texts are not fingerprinted again beside it
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 4]
