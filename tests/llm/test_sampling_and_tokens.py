"""Resampling, packing and token alignment against plain versions, and on odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import alignment, packing, resampling

# Made-up texts: empty ones, repeats, signs beyond ASCII, special tokens as text, odd white space.
TEXTS = [
    None, "", " ", "a", "The cat sat on the mat. " * 30, "The cat sat on the mat. " * 30,
    "naïve café — 漢字かな 😀 " * 12, "x" * 3000 + " tail of a long word", "ÀÉ" * 700 + " end",
    "<|endoftext|> is written here </s> <unk> and <0x41>", "two  blanks", " leading blank", "tab\tand\nline\r\n",
    "▁ is a sign of its own", "1234567890 " * 250, "Don't we'll THEY'RE " * 90, "\x00\x7f nul",
    " ".join(f"word{n % 91} of {n % 7}" for n in range(2600)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # ``row`` and ``cell`` clash with names that the operators use inside.
    return spark.createDataFrame([(n, text, "x", 1) for n, text in enumerate(TEXTS)],
                                 "doc_id long, text string, row string, cell int").repartition(3)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def runs_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 512, 70_000])
def test_folded_checksum_equals_crc32(length):
    span = np.random.default_rng(length).integers(0, 256, length, np.uint8)
    assert resampling.SpanChecksums().folded(span) == zlib.crc32(span.tobytes())


def test_runs_across_stretches_of_a_long_text(monkeypatch):
    monkeypatch.setattr(resampling, "_WORDS", 5)
    for words in range(13):
        text = " ".join(f"w{n}" for n in range(words))
        found = [int(run) for _, runs in resampling.word_runs(text.encode(), resampling.SpanChecksums())
                 for run in runs]
        assert Counter(found) == Counter(map(zlib.crc32, runs_of(text)[1]))


def test_drawn_equals_a_plain_version(spark, docs):
    target = ["the cat and the dog", None, "word1 of 2 word2 of 3 naïve café"]
    buckets = lambda text: [zlib.crc32(run) % 10_000 for run in runs_of(text)[1]]
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (TEXTS, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    want, scores = {}, []
    for doc_id, text in enumerate(TEXTS):
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
                     for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[doc_id] = (len(found), weight, score)
        if runs_of(text)[0] >= 20:
            scores.append((-score, doc_id))
    places = {doc_id: n + 1 for n, (_, doc_id) in enumerate(sorted(scores)[:len(scores) * 40 // 100])}
    assert places
    rows = resampling.drawn(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=40)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows.collect()} == {
        doc_id: (*values, places.get(doc_id)) for doc_id, values in want.items()}


def test_drawn_on_odd_tables(spark, docs):
    nothing = docs.limit(0)
    assert resampling.drawn(nothing, docs).count() == 0
    assert resampling.drawn(docs, nothing).count() == len(TEXTS)
    twice = docs.union(docs).union(docs.select(F.lit(None).cast("long"), "text", "row", "cell"))
    rows = resampling.drawn(twice, docs, percent=100).collect()
    assert len(rows) == 3 * len(TEXTS)
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1))
    assert all(r.score is None and r["rank"] is None for r in rows if r.doc_id is None)


def check_packing(rows, capacity):
    held = {}
    for row in rows:
        assert 0 < row.length <= capacity and len(row.tokens) == 4 * row.length
        held.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return held


def test_packed_tokens_equal_the_library_and_fill_sequences(docs, byte_tokenizer):
    rows = packing.packed(docs, cell=5).collect()
    check_packing(rows, 1024)
    for doc_id, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist()
        assert ids == byte_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]
        assert all(r.length == 1024 for r in own[1:])


def test_packed_wastes_little(spark):
    words = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr(
        "repeat('a ', cast(1 + pmod(xxhash64(id), 900) as int))").alias("text"))
    rows = packing.packed(words).collect()
    least = math.ceil(sum(r.length for r in rows) / 1024)
    assert len(check_packing(rows, 1024)) <= 1.01 * least
    assert packing.packed(words.limit(0)).count() == 0
    assert packing.packed(words.limit(10).union(words.limit(10))).count() == 20


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    sequences = packing.OpenSequences(10, most=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert sequences.open == 0
    assert [sequences.place(n) for n in (6, 7, 8, 3, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6), (5, 0)]


def plain_alignment(byte_tokenizer, texts):
    """Byte by byte: the tokens that end at each offset, cut where both sides end."""
    letters = {letter: value for value, letter in enumerate(resampling_letters())}
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    byte_tokenizer.encode_special_tokens = True
    out, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letters[x] for x in byte_tokenizer.id_to_token(i)))
             for i in byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            out.append((0, 0, [], ""))
            continue
        at, ends = [{}, {}], []
        for side, tokens in enumerate((a, b)):
            place = 0
            for i, x in tokens:
                place += len(x)
                at[side][place] = i
        groups, links, own = [], [], ([], [])
        for place in range(1, len(whole) + 1):
            for side in (0, 1):
                if place in at[side]:
                    own[side].append(str(at[side][place]))
            if place in at[0] and place in at[1]:
                groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
                links.append((at[0][place], at[1][place]))
                own = ([], [])
        counts.update(links)
        out.append((len(a), len(b), links, ";".join(groups)))
    byte_tokenizer.encode_special_tokens = False
    return out, counts


def resampling_letters():
    from marketlens.llm.bpe import byte_letters
    return byte_letters()


def test_alignment_equals_a_plain_version(docs, byte_tokenizer):
    want, counts = plain_alignment(byte_tokenizer, TEXTS)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = {r.doc_id: r for r in alignment.scored(alignment.aligned(docs)).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, (n_a, n_b, links, groups) in enumerate(want):
        assert rows[doc_id] == Row(
            doc_id=doc_id, n_a=n_a, n_b=n_b, n_groups=len(links), n_links=len(links), groups=groups,
            n_best=sum(counts[pair] == most[pair[1]] for pair in links),
            count_sum=sum(counts[pair] for pair in links)), doc_id
    assert sum(n_a == 0 for n_a, *_ in want) < 9


def test_alignment_over_many_blocks_and_without_rows(spark, docs, monkeypatch):
    assert alignment.scored(alignment.aligned(docs.limit(0))).count() == 0
    many = spark.range(0, 9000, 1, 1).select(F.col("id").alias("doc_id"), F.expr(
        "if(id % 3 = 0, 'the the the dog', 'the dog')").alias("text"))
    rows = alignment.scored(alignment.aligned(many)).groupBy("n_links", "count_sum", "n_best").count().collect()
    assert sorted(map(tuple, rows)) == [(2, 15_000 + 9000, 2, 6000), (4, 3 * 15_000 + 9000, 4, 3000)]


def test_pair_counts_give_links_and_documents(spark):
    batches = [b for block, pairs, places in [(0, [7, 7, 7, 7, 9], [0, 0, 0, 17, 17]), (1, [7], [4095])]
               for b in alignment.bitmaps(block, np.array(pairs), np.array(places))]
    rows = [row for batch in batches for row in batch.to_pylist()]
    postings = spark.createDataFrame(rows, "pair long, block long, digit int, places binary, bits binary")
    assert {r.pair: (r.links, r.documents, r.best) for r in alignment.pair_counts(postings).collect()} == {
        7: (5, 3, 1), 9: (1, 1, 1)}
