"""Corpus operators against brute force, exact round trips and held-out texts.

All texts are made up for these tests.
"""

import hashlib
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.llm import (byte_cnn, exact_dedup, jaccard_join, licences, nearest, packing, ppm_language, sharding,
                          token_store, trie_bpe)
from lendlake.llm.tables import map_batches
from lendlake.llm.words import vocabulary, word_encoder

DOCUMENTS = "doc_id long, text string, entry string, score double"
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "er", "ing", "o", "u")]


def odd_documents():
    """Copies, near copies, white space, nulls, repeated rows and a long text."""
    draw = random.Random(3)
    base = [" ".join(draw.choices(WORDS, k=k)) for k in (1, 4, 5, 12, 60, 60, 200)]
    near = base[4].split()
    near[-1] = "changed"
    texts = [*base, *base[:5], base[3].replace(" ", " \n\t "), " " + base[3], " ".join(near), base[4].upper(),
             None, "", " ", "　", "don't <|endoftext|>  stop\n\n", "é ü 日本 😀", " ".join(draw.choices(WORDS, k=30_000))]
    rows = [(n, t, "same", 1.0) for n, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[3], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def folder(docs):
    return new_run_folder(docs.sparkSession, "test")


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("bucket_bytes", [100, 64 << 20])
def test_exact_duplicates(docs, bucket_bytes):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_documents():
        groups[plain(text)].append(doc_id)
    found = exact_dedup.exact_duplicates(docs, folder(docs), bucket_bytes).collect()
    expected = Counter((i, min((x for x in ids if x is not None), default=None), len(ids),
                        hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.text_sha256 for r in found if r.kept) == {h: 1 for *_, h in expected}
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_first_copies_keep_all_columns(docs):
    kept = exact_dedup.first_copies(docs, folder(docs))
    assert kept.columns == docs.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted({plain(t) for _, t, *_ in odd_documents()})


def test_bucket_splits_until_it_fits():
    starts = exact_dedup.bucket_starts(np.array([9, 1, 1, 1, 1, 1, 1, 1]), 4)
    assert starts.tolist() == [0, 1, 2, 2, 4, 4, 4, 4]


def library_ids(name, text):
    return word_encoder(vocabulary(name)).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_store_round_trip(docs):
    path = folder(docs)
    chunks = token_store.write_tokens(docs, f"{path}/chunks", vocabulary("word_bpe_49k.json"), chunk_ids=50, block_ids=64)
    found = sorted(token_store.read_tokens(chunks).collect(), key=lambda r: r.start)
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    expected = [(i, [*library_ids("word_bpe_49k.json", t), 1]) for i, t, *_ in odd_documents()]
    assert Counter(map(str, ids)) == Counter(map(str, expected))
    assert [r.doc_id for r in found] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()


def random_texts(count):
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " \n", "a", "don't", "'s", "Ünï", "<|endoftext|>", "123", "日本", "!!", "　", "\x1c",
             "I'LL", "ß", "İ", "aaaa", ".", "Hello,", "\r\n", "<|", "́", "😀", "-----"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_the_library(name):
    encoder = word_encoder(vocabulary(name))
    for text in random_texts(3000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(name, text), repr(text)


def test_trie_encoder_equals_the_library(docs):
    path, texts = vocabulary("byte_bpe_50k.json"), random_texts(3000)
    encoder = trie_bpe.trie_encoder(path)
    for text, ids in zip(texts, encoder.encode_batch(texts)):
        ids = memoryview(ids).cast("I").tolist()
        assert ids == library_ids("byte_bpe_50k.json", text), repr(text)
        assert encoder.decode(ids) == text
    back = trie_bpe.decoded(trie_bpe.encoded(docs, path), path)
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t, *_ in odd_documents())


def test_near_duplicates_equal_brute_force(docs):
    rows = [(n, t) for n, (_, t, *_) in enumerate(odd_documents())]
    sets = {}
    for n, text in rows:
        words = (text or "").encode().lower().split()
        sets[n] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = {n: [m for m in sets if m != n and sets[n] & sets[m]
                  and 100 * len(sets[n] & sets[m]) >= 75 * len(sets[n] | sets[m])] for n in sets}

    def reached(n):
        seen, new = {n}, [n]
        while new:
            new = [m for x in new for m in linked[x] if m not in seen]
            seen.update(new)
        return min(seen)

    expected = {(n, len(sets[n]), reached(n), len(linked[n])) for n in sets}
    table = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    for block, range_bytes in ((50, 2000), (8_000_000, 64 << 20)):
        found = jaccard_join.near_duplicates(table, folder(docs), block_shingles=block, range_bytes=range_bytes)
        assert set(map(tuple, found.collect())) == expected
    assert jaccard_join.one_of_each(docs, folder(docs)).columns == docs.columns


def test_shingle_ranges_stay_small(spark):
    draw = random.Random(19)
    texts = [" ".join(draw.choices(WORDS, k=500)) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = folder(table)
    jaccard_join.near_duplicates(table, path, range_bytes=5000)
    ranges = (spark.read.parquet(f"{path}/scanned").filter("part >= 0").groupBy("part")
                   .agg((F.sum(F.octet_length("shingles")) / 4).alias("shingles")))
    assert ranges.agg(F.max("shingles")).first()[0] < 2000


def test_packing_places_every_token_once(docs):
    found = packing.packed(docs, folder(docs), vocabulary("byte_bpe_50k.json"), capacity=64, group_pieces=100).collect()
    ids = Counter((i, len(library_ids("byte_bpe_50k.json", t)) + 1) for i, t, *_ in odd_documents())
    assert Counter((r.doc_id, r.doc_tokens) for r in found if r.start == 0) == ids
    assert sum(r.length for r in found) == sum(n * times for (_, n), times in ids.items())
    first = next(r for r in found if r.doc_id == 6 and r.start == 0)
    text = next(t for i, t, *_ in odd_documents() if i == 6)
    part = np.array(library_ids("byte_bpe_50k.json", text)[:64], "<u4")
    assert first.ids_crc32 == zlib.crc32(part.tobytes())
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_first_fit_decreasing():
    sequence, offset = packing.pack_lengths(np.array([3, 7, 5, 2, 3]), 10)
    assert (sequence.tolist(), offset.tolist()) == ([0, 0, 1, 1, 1], [7, 0, 0, 8, 5])


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    texts = [f"text {n}" for n in range(150)] + ["hot"] * 100 + [f"pair {n // 2}" for n in range(120)] + [None] * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.balanced_shards(table, folder(docs), shards=7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert len(found) == len(texts) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pairs = defaultdict(set)
    for r in found:
        if 250 <= r.doc_id < 370:
            pairs[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) == 1 for s in pairs.values()) >= 50


def shards_by_text(spark, texts, shards):
    """The number of rows in each shard, by text."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = defaultdict(Counter)
    for r in sharding.balanced_shards(table, folder(table), shards=shards).collect():
        held[texts[r.doc_id]][r.shard] += 1
    return held


def test_groups_that_fit_a_shard_stay_whole(spark):
    texts = [f"g{n // 2}" for n in range(100)] + [f"s{n}" for n in range(100, 200)]
    held = shards_by_text(spark, texts, shards=40)
    assert all(len(held[f"g{n}"]) == 1 for n in range(50))


def test_groups_gather_where_every_row_has_a_copy(spark):
    texts = ["large"] * 130 + [f"g{n // 30}" for n in range(120)] + [f"p{n // 2}" for n in range(150)]
    held = shards_by_text(spark, texts, shards=8)
    assert sorted(held.pop("large").values()) == [30, 50, 50]
    assert all(len(shards) == 1 for shards in held.values())


def test_shard_plans_cover_the_line():
    draw = random.Random(13)
    for _ in range(300):
        groups = {draw.randint(1, 40): draw.randint(1, 30) for _ in range(draw.randint(1, 6))}
        shards, total = draw.randint(1, 50), sum(n * count for n, count in groups.items())
        seats = sorted(sharding.plan(groups, shards), key=lambda seat: seat[1])
        assert [start for _, start, *_ in seats] == [0, *(end for _, _, end, *_ in seats[:-1])] and seats[-1][2] == total
        slots = Counter((shard, slot + k) for _, start, end, shard, slot in seats for k in range(end - start))
        quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
        assert slots == Counter((shard, k) for shard, quota in enumerate(quotas) for k in range(quota))


def test_nearest_equals_brute_force(spark, docs):
    draw = np.random.default_rng(2)
    vectors = [(n, v.tolist()) for n, v in enumerate(draw.normal(size=(300, 8)))]
    vectors += [(300 + n, [0.5] * 8) for n in range(60)]
    odd = [(500, None), (501, []), (502, [1.0, None]), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {n: np.floor(64 * np.array(v)).astype(int) for n, v in vectors}
    expected = set()
    for q in range(0, 360, 20):
        best = sorted((-int(whole[q] @ whole[n]), n) for n in whole if n != q)[:5]
        expected |= {(q, rank, n, -score) for rank, (score, n) in enumerate(best, 1)}
    for query_rows in (4, 8192):
        found = nearest.nearest(table, F.col("vec_id") % 20 == 0, folder(docs), k=5, pivots=6, block_rows=25, query_rows=query_rows)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_the_best_scores_are_sorted(monkeypatch):
    lexsort, sizes = np.lexsort, []
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or lexsort(keys))
    numbers = np.random.default_rng(3)
    for highest, width in ((10**9, 900), (3, 900), (1, 40), (5, 4)):
        scores = numbers.integers(-highest, highest, (30, width))
        row, column = nearest.best_columns(scores, 6)
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :6]
        assert (column.reshape(expected.shape) == expected).all() and (row == np.repeat(np.arange(30), expected.shape[1])).all()
    assert sizes[0] <= 30 * 8


def test_language_of_unseen_texts(spark, docs):
    draw = random.Random(7)
    parts = {"aa": ["lo", "mi", "ra", "ne"], "bb": ["sch", "ung", "ber", "keit"]}

    def text(lang):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))

    rows = [(n, text(lang), lang) for n, lang in enumerate(["aa", "bb"] * 40)] + [(80, None, "aa"), (81, "12 !", "bb"), (82, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = ppm_language.fit(table, F.col("doc_id") < 40)
    found = {r.doc_id: r for r in ppm_language.predicted(table, model).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows[40:80])
    assert found[80].lang_pred == found[81].lang_pred == "und" and found[82].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = ppm_language.recognised_documents(table, model)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} >= set(range(80))
    assert {r.lang_pred for r in ppm_language.predicted(table, None).collect()} == {"und"}


def test_numbers_and_keys_do_not_make_a_text_foreign(spark):
    draw = random.Random(17)
    model = ppm_language.train({"aa": [" ".join(draw.choices(WORDS, k=2000))]})
    # The telephone number and the key are made up for this test.
    texts = ["ban king ler so mu dan 0171 5550 9381 2746 key_Xq7Zw9Kv3Jy8Qx5Wz2Vj6", "qxyz wvjq zzxh cqwj xvyh"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in ppm_language.recognised_documents(table, model).collect()] == [0]


def test_code_lengths_follow_escapes():
    model = ppm_language.train({"aa": ["ab" * 8]}, order=1)
    after_a = 8 / 9       # b followed a eight times; one kind of byte followed it
    data = np.frombuffer(b"ab", np.uint8)
    assert model.bits(data)[1, 0] == pytest.approx(-np.log2(after_a))
    unseen = model.bits(np.frombuffer(b"a?", np.uint8))[1, 0]
    assert unseen == pytest.approx(-np.log2(1 / 9) - np.log2(2 / 18) + 8)


def test_quality_of_unseen_texts(spark, docs):
    draw = random.Random(9)
    rows = []
    for n in range(240):
        words = draw.choices(WORDS, k=draw.randint(5, 60))
        rows.append((n, " ".join(words) if n % 2 else " ".join(w + "&&&" for w in words), n % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = byte_cnn.fit(table.select("doc_id", "text"), table.filter("doc_id < 160").select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in byte_cnn.scored(table, net).collect()}
    assert np.mean([(found[n] >= 0.5) == bool(q) for n, _, q in rows[160:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in byte_cnn.scored(docs, net).collect())
    assert byte_cnn.good_documents(docs, None).count() == docs.count()


def test_licence_rules(spark):
    mit = (f"Copyright 2020 A. Writer\n\n{licences.SENTENCES['mit-grant']}\n\n{licences.SENTENCES['mit-condition']}")
    texts = ["Prose. Released under the MIT License. More prose.", mit.replace(" software and", "\nsoftware and"),
             "licensed under the apache license,\nversion 2.0.", "The MIT License was discussed.", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.licence_notices(table).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "Apache-2.0")]
    first = next(r for r in found if r.doc_id == 0)
    assert texts[0][first.start:first.end] == "Released under the MIT License"


def test_common_licences():
    def found(*sentences):
        text = "\n".join(f" * {line}" for s in sentences for line in textwrap.wrap(licences.SENTENCES.get(s, s), 70))
        return [licence for licence, *_ in licences.matches(text)]

    bsd = ["bsd-grant", "1.", "bsd-source", "2.", "bsd-binary"]
    assert found(*bsd) == ["BSD-2-Clause"]
    assert found(*bsd, "3.", "bsd-endorsement") == ["BSD-3-Clause"]
    holder = licences.SENTENCES["bsd-endorsement"].replace("the copyright holder", "Example Works Inc. of Sampletown")
    assert found(*bsd, "3.", holder) == ["BSD-3-Clause"]
    gnu = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation;"
    later = "of the License, or (at your option) any later version."
    assert found(f"This program {gnu} General Public License {by} either version 2 {later}") == ["GPL-2.0-or-later"]
    assert found(f"This program {gnu} General Public License {by} version 2 of the License.") == ["GPL-2.0-only"]
    assert found(f"This library {gnu} Lesser General Public License {by} either version 2.1 {later}") == ["LGPL-2.1-or-later"]
    assert found(f"Example {gnu} Affero General Public License {by} either version 3 {later}") == ["AGPL-3.0-or-later"]
    assert found("This is free and unencumbered software released into the public domain.") == ["Unlicense"]
    assert found("isc-grant") == ["ISC"] and found("0bsd-grant") == ["0BSD"]
    assert found("Copyright (c) 2001-2003 Example Works, all rights reserved.") == ["all-rights-reserved"]
    assert found("This project is licensed under the MIT License.") == ["MIT"]
    assert found("Neither the name of the game nor its rules were known.") == []


@pytest.mark.parametrize(("text", "expected"), [
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) */", ["GPL-2.0-only WITH Linux-syscall-note", "MIT"]),
    ("# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os", ["Apache-2.0", "MIT"]),
    ("This project is licensed under the terms of the MIT license.", ["MIT"]),
    ("Prose. Distributed under the MIT License. Prose.", ["MIT"]), ("Licensed under MIT.", ["MIT"]),
    ("This work is licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("Dual licensed under the MIT License and the Apache License 2.0.", ["MIT", "Apache-2.0"]),
    ("We compared code licensed under the MIT License and found it short.", []),
    ("The MIT License and the Apache License 2.0 are common.", []), ("Read about the SPDX-License-Identifier tag.", [])])
def test_everyday_notices(text, expected):
    assert [licence for licence, *_ in licences.matches(text)] == expected


def test_holder_names_of_any_length():
    sentences = [licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")]
    name = " ".join(f"Example{n}" for n in range(40)) + " Inc. and\nothers"
    text = "\n".join(sentences).replace("the copyright holder", name)
    assert [licence for licence, *_ in licences.matches(text)] == ["BSD-3-Clause"]
    assert licences.matches("Neither the name of " + "word and. " * 30_000) == []


def test_identical_rows_are_near_copies(spark):
    text = " ".join(WORDS[:30])
    rows = [(1, text), (1, text), (None, text), (2, None), (2, None), (None, ""), (3, text + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jaccard_join.one_of_each(table, folder(table)).collect()
    assert len(kept) == 3 and sum(bool(r.text) for r in kept) == 1


def test_empty_tables(spark, empty):
    path = vocabulary("byte_bpe_50k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for found in (exact_dedup.exact_duplicates(empty, folder(empty)), jaccard_join.near_duplicates(empty, folder(empty)),
                  packing.packed(empty, folder(empty), path), sharding.balanced_shards(empty, folder(empty)),
                  token_store.read_tokens(token_store.write_tokens(empty, folder(empty) + "/chunks", path)),
                  trie_bpe.round_trip_digests(empty, path), licences.licence_notices(empty),
                  ppm_language.predicted(empty, None), byte_cnn.scored(empty, None),
                  nearest.nearest(vectors, F.lit(True), folder(empty))):
        assert found.count() == 0


def test_long_texts_are_judged_in_blocks(monkeypatch):
    draw = random.Random(11)
    texts = ["", "a b", *(" ".join(draw.choices(WORDS, k=k)) for k in (3, 400, 7, 900)), "é" * 50]
    model = ppm_language.train({"aa": texts[2:4], "bb": texts[4:]}, order=3)
    net = byte_cnn.train(texts[2:], np.array([0, 1, 0, 1, 0], np.float32), batches=5)
    whole = ppm_language.judge(model, texts), net.scores(texts)
    monkeypatch.setattr(ppm_language, "BLOCK_BYTES", 100)
    monkeypatch.setattr(byte_cnn, "BLOCK_CHUNKS", 13)
    blocks = ppm_language.judge(model, texts), net.scores(texts)
    assert whole[0][0] == blocks[0][0]
    for a, b in zip((*whole[0][1:], whole[1]), (*blocks[0][1:], blocks[1])):
        assert a == pytest.approx(b, rel=1e-4)


def test_one_of_each_does_not_sort_texts(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, "seven")], "doc_id long, text string")
    kept = jaccard_join.one_of_each(docs, new_run_folder(spark, "one-of-each"))
    assert "ShuffledHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) in ([1, 3], [2, 3])


class FirstTask:
    """Stands in for Spark's task context."""

    @classmethod
    def get(cls):
        return cls()

    def partitionId(self):
        return 0


def test_scan_holds_few_copies_of_its_shingles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TaskContext", FirstTask)
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=400)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in jaccard_join.scanner(16, 5)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1000 + 16
    assert peak < 5.5 * 8 * 396 * 1000


def resident_mb():
    with open("/proc/self/statm", encoding="ascii") as sizes:
        return int(sizes.read().split()[1]) * 4096 / 1e6


def test_workers_give_freed_memory_back(spark):
    def hold(batches):
        for batch in batches:
            # The last small block keeps the C library from shrinking its heap by itself.
            blocks = [bytes(1000) for _ in range(150_000)]
            hold.last = blocks[-1]
            yield pa.RecordBatch.from_arrays([pa.array([resident_mb()] * batch.num_rows)], names=["mb"])
            del blocks

    class Frame:
        """Takes the function that a data frame would send to its workers."""
        sparkSession = spark

        def mapInArrow(self, function, schema):
            return function

    run = map_batches(Frame(), hold, "mb double")
    full = [b.column("mb")[0].as_py() for b in run(iter([pa.RecordBatch.from_arrays([pa.array([1])], names=["n"])]))]
    assert resident_mb() < full[0] - 100
