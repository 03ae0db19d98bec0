"""Collocations, token alignment and fingerprints against plain brute-force versions.

All texts are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.config import new_run_folder
from lendlake.llm import alignment, phrases, simhash
from lendlake.llm.byte_ranks import rank_encoder
from lendlake.llm.words import vocabulary

SYLLABLES = ["ban", "der", "king", "lo", "mu", "ß", "é"]


def folder(spark):
    return new_run_folder(spark, "test")


def odd_texts(count=60, seed=5):
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(40)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(count)]
    return [*texts, texts[3], None, "", " ", "\t\n", "a", "日本 😀 <|endoftext|> <s> <0x41>", "ﬁne ½ ▁x", "two  spaces\n\nand lines",
            " ".join(draw.choices(words, k=20_000))]


def plain_collocations(rows, longest, least, reported):
    """Every phrase exploded and counted on its own."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            counts[lang].update(words[i:i + k] for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        ranked = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            cuts = [(10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [p for p in count if len(p) > len(phrase) and count[p] >= least and 100 * count[p] >= 50 * a
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))]
            if not longer:
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("longest", "range_bytes"), [(3, 500), (3, 8 << 20), (4, 2000)])
def test_collocations_equal_brute_force(spark, longest, range_bytes):
    draw = random.Random(3)
    names = ["New", "york", "CITY", "of", "the", "ß", "a-b", "x y", "-"]
    texts = [" ".join(n + draw.choice(["", "", "", ".", ",", "\t", "\n", ":;"]) for n in draw.choices(names, k=draw.randint(0, 40)))
             for _ in range(80)]
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", None), (None, ""), ("en", "New york city " * 30)]
    table = spark.createDataFrame([(n, *r, "same") for n, r in enumerate(rows)], "doc_id long, lang string, text string, window string")
    found = phrases.collocations(table, folder(spark), longest=longest, least=5, reported=25, range_bytes=range_bytes)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 5, 25)


def test_scores_are_exact_for_large_counts(spark, monkeypatch):
    big = 3_000_000_000_001
    windows = spark.createDataFrame([("en", "a", "b", "", big), ("en", "a", "", "", 7), ("en", "b", "", "", 1)],
                                    "lang string, w1 string, w2 string, w3 string, n long")
    monkeypatch.setattr(phrases, "frequent_windows", lambda *_: windows)
    [found] = phrases.collocations(spark.createDataFrame([], "lang string, text string"), folder(spark), least=1).collect()
    # The words of this table are given as counts, so that "b" on its own occurs once.
    assert (found.a, found.l, found.r, found.n) == (big, big + 7, 1, big + 8)
    assert found.score == 10**6 * big * big // (big + 7)


def test_ends_shared_by_two_sequences():
    draw = np.random.default_rng(4)
    for _ in range(500):
        a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(0, 50)), 60)) for _ in range(2))
        if draw.integers(2):
            b = np.union1d(a[draw.integers(len(a)):], b[:3])
        one, other = alignment.common_ends(a, b)
        assert a[one].tolist() == b[other].tolist() == np.intersect1d(a, b).tolist()


def plain_alignment(texts):
    """Groups by sets of byte ends, token by token."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    width = {n: len(t) for t, n in rank_encoder(vocabulary("byte_bpe_50k.json")).ranks.items()}
    rows, linked = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        pieces = second.encode(text or "", out_type=str)
        parts = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(parts) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        b = second.encode(text)
        ends_a, ends_b = np.cumsum([width[n] for n in a]).tolist(), np.cumsum(list(map(len, parts))).tolist()
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        groups = [([n for n, e in zip(a, ends_a) if low < e <= high], [n for n, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip(cuts, cuts[1:])] if len(text) < 5000 else []
        links = [(a[ends_a.index(c)], b[ends_b.index(c)]) for c in cuts[1:]] if len(text) < 5000 else []
        linked.update(links)
        rows.append((a, b, groups, links))
    return rows, linked


def test_token_alignment_equals_brute_force(spark):
    texts = [t for t in odd_texts() if len(t or "") < 5000]
    table = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    found = {r.doc_id: r for r in alignment.token_alignment(table, folder(spark), vocabulary("byte_bpe_50k.json"),
                                                            vocabulary("piece_bpe_32k.model")).collect()}
    rows, linked = plain_alignment(texts)
    highest = Counter()
    for (_, b), n in linked.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(texts) and sum(not a for a, *_ in rows) >= 3
    for n, (a, b, groups, links) in enumerate(rows):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected = (len(a), len(b), len(groups), len(links), sum(linked[k] == highest[k[1]] for k in links),
                    sum(linked[k] for k in links), hashlib.sha256(text.encode()).hexdigest() if a else "")
        r = found[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == expected, repr(texts[n])


@pytest.mark.parametrize("special", [True, False])
def test_rank_encoder_equals_the_library(special):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    draw = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "a", "don't", "'s", "'S", "Ünï", "<|endoftext|>", "123", "日本", "!!", "　", "\x1c", "ß", "\r\n", "<|", "́", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)] + [" " * 2_000_000 + "x"]
    for text in texts:
        assert rank_encoder(path, special).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def edited_texts(rows):
    """Rows in descending doc_id order with their texts' edited forms."""
    rows = sorted(rows, reverse=True)
    after = rows[1:] + rows[:1]
    return [(i, t, t[:len(t) - len(t) // 2] + n[:len(t) // 2]) for (i, t), (_, n) in zip(rows, after)]


def plain_near(prints, radius):
    whole = {i: int(p, 16) for i, p in prints.items()}
    return {i: sum((a ^ b).bit_count() <= radius for b in whole.values()) for i, a in whole.items()}


def test_fingerprints_of_edited_texts(spark):
    texts = [t or "" for t in odd_texts()] + ["ban king lo"] * 5
    near = texts[8].split() * 30
    texts += [" ".join([*near, f"w{n}"]) for n in range(6)]
    table = spark.createDataFrame([(n * 10, t, "same") for n, t in enumerate(texts)], "doc_id long, text string, bits string")
    found = {r.doc_id: r for r in simhash.edit_fingerprints(table, folder(spark), F.col("doc_id") % 20 == 0).collect()}
    expected = edited_texts([(n * 10, t) for n, t in enumerate(texts)])
    assert len(found) == len(texts)
    prints = {text: found[i].fingerprint for i, text, _ in expected}
    for (i, text, edited), (after, *_) in zip(expected, expected[1:] + expected[:1]):
        r = found[i]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == prints[text] and len(r.fingerprint) == 64
        assert r.edited_fingerprint == prints.get(edited, r.edited_fingerprint)
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1) == (r.fingerprint == found[after].fingerprint)
    assert np.mean([r.near_edited - r.near_next for r in found.values()]) > 0.2
    held = plain_near({i: r.fingerprint for i, r in found.items()}, simhash.RADIUS)
    assert {i: r.n_near for i, r in found.items()} == {i: n if i % 20 == 0 else None for i, n in held.items()}
    assert max(held.values()) >= 6


def test_votes_do_not_depend_on_the_parts_of_a_text(spark, monkeypatch):
    table = spark.createDataFrame([(n, t or "") for n, t in enumerate(odd_texts())], "doc_id long, text string")
    whole = dict(map(tuple, simhash.fingerprints(table).collect()))
    monkeypatch.setattr(simhash, "PART_TERMS", 7)
    assert dict(map(tuple, simhash.fingerprints(table).collect())) == whole


def test_words_are_split_once_and_their_explode_is_compiled(spark):
    table = spark.createDataFrame([(n, t) for n, t in enumerate([*odd_texts(), None, ""])], "doc_id long, text string")
    prints = simhash.fingerprints(table)
    assert prints.filter("bits IS NOT NULL").count() == sum(t is not None for t in [*odd_texts(), ""])
    prints.collect()
    plan = prints._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert re.search(r"\*\(\d+\) Generate posexplode", plan) and plan.count("split(text") == 1


def test_repeated_and_missing_rows_keep_their_fingerprints(spark):
    rows = [(3, "ban der king lo"), (3, "ban der king lo"), (3, "other"), (None, "mu mu lo"), (None, None), (7, None), (0, "mu mu lo")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.edit_fingerprints(table, folder(spark), F.lit(True)).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    assert len({r.fingerprint for r in found}) == 4


def test_tables_without_rows_or_with_one(spark):
    for rows in ([], [(1, "one two", "en")]):
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        assert simhash.edit_fingerprints(table, folder(spark), F.lit(True)).count() == len(rows)
        assert phrases.collocations(table, folder(spark)).count() == 0
        assert alignment.token_alignment(table, folder(spark), vocabulary("byte_bpe_50k.json"),
                                         vocabulary("piece_bpe_32k.model")).count() == len(rows)
