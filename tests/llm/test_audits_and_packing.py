"""Filter audit, source divergence and packing against brute force, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from byline.llm import packing
from byline.llm.filter_audit import filter_interactions
from byline.llm.source_divergence import source_divergence

PROSE = " ".join(f"word{i}" for i in range(120))
# (doc_id, text, lang, source): texts made up to fail each filter alone, several at once, or none.
DOCS = [
    (1, PROSE, "en", "a"), (2, PROSE, "en", "b"), (3, PROSE, None, "a"), (4, PROSE.upper(), "en", "a"), (5, "short", "en", "a"),
    (6, "short", "", "b"), (7, "same " * 150, "en", "b"), (8, PROSE + " 5%", "de", "c"), (9, "", "en", "c"), (10, None, "de", None),
    (11, " \t\n ", "en", "a"), (12, "É" * 3000 + " straße ÑANDÚ", "de", "c"), (13, "A|B " * 60, "de", "c"), (14, "\x0b x\x0c" * 90, "fr", ""),
    (15, PROSE + " " + PROSE + " don't", "de", "d"), (16, "no kept term", "it", "a"), (17, None, "it", "b"), (2**60 + 1, "short", "en", "z"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (6, None, 1), (8, 1, 0), (99, 1, 1)]


def documents(spark, rows):
    # "id", "part" and "term" clash with names that the operators use.
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, lang string, source string, id string, part string, term string")


def labels(spark, rows=LABELS):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def failures(rows):
    smallest = {}
    for doc, text, *_ in rows:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    for doc, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < doc,
        }
        yield doc, lang or "", {k for k, fails in tests.items() if fails}


def audited(rows, marks):
    good, toxic = {d for d, q, _ in marks if q == 1}, {d for d, _, t in marks if t == 1}
    facts = list(failures(rows))
    found, removals = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for _, p, _ in facts}:
            left = [(d, f) for d, p, f in facts if p == part]
            everyone = left
            for step, own in enumerate(order, 1):
                out = [d for d, f in left if own in f]
                gone = len([1 for _, f in everyone if own in f]) - len(out)
                left = [(d, f) for d, f in left if own not in f]
                alone = len([1 for _, f in everyone if f == {own}])
                found[part, "".join(order), step] = [len(left), len(out), gone, alone, len(good & set(out)), len(toxic & set(out))]
                removals[part, own] += len(out)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_filter_interactions_match_brute_force(spark):
    got = filter_interactions(documents(spark, DOCS), labels(spark)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == audited(DOCS, LABELS)
    assert len(got) == 5 * 600


def test_filter_interactions_of_repeated_rows_and_no_rows(spark):
    rows = [(1, PROSE, "en", "a")] * 3 + [(None, PROSE, "en", "a")]
    got = {r.step: r for r in filter_interactions(documents(spark, rows), labels(spark, [(1, 1, 0), (1, 0, 1)])).where("filter_order = 'ABCDE'").collect()}
    assert (got[5].kept, got[5].removed, got[5].unique_fails, got[5].good_lost, got[5].toxic_lost) == (1, 3, 3, 3, 3)
    assert filter_interactions(documents(spark, []), labels(spark, [])).collect() == []


def diverging(rows, min_docs=3, top=200):
    fold = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    of_group, of_lang, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))
        of_group[lang or "", source or ""].update(terms)
        of_lang[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = {}
    for (lang, source), counts in of_group.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return [1 + 10**9 * (c[t] + 1) // total for t in kept]

        own, all_of_it = shares(counts), shares(of_lang[lang])
        pairs = [(sum((p - q) ** 2 // q for p, q in zip(own, shares(c))), s) for (k, s), c in of_group.items() if k == lang and s != source]
        terms = [((p - q) ** 2 // q, t) for p, q, t in zip(own, all_of_it, kept) if counts[t] and p > q]
        for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
            for rank, (value, item) in enumerate(sorted(values, key=lambda x: (-x[0], x[1].encode()))[:limit], 1):
                found[lang, source, part, item] = value, rank
    return found


def as_found(df):
    return {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in df.collect()}


def test_source_divergence_matches_brute_force(spark, monkeypatch):
    # Many sources and terms, so that several chunks and blocks of sources meet.
    rows = DOCS + [(100 + i, " ".join(f"t{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(400) if (i * j) % 7 < 3) * (i % 3 + 1), "en", f"s{i}") for i in range(70)]
    assert as_found(source_divergence(documents(spark, rows))) == diverging(rows)
    monkeypatch.setattr("byline.llm.source_divergence.CHUNK_TERMS", 50)
    monkeypatch.setattr("byline.llm.source_divergence.BLOCK_SOURCES", 20)
    assert as_found(source_divergence(documents(spark, rows), top_terms=5)) == diverging(rows, top=5)


def test_source_divergence_of_repeated_rows_and_no_rows(spark):
    rows = [(1, "Aa b", "en", "x")] * 3 + [(1, "aa", "en", "y"), (None, None, "en", "w")]
    assert as_found(source_divergence(documents(spark, rows))) == diverging(rows)
    assert source_divergence(documents(spark, [])).collect() == []


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_packed(got, rows, width):
    """Every id stands in one piece, sequences have no gaps, and only lengths below the width that are powers of two are short."""
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(vocabulary()).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    ids = {r[0]: np.array([*e.ids, 2], dtype="<u4") for r, e in zip(rows, encoded)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))

    def total(parts):
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        return at

    assert {k: total(v) for k, v in pieces.items()} == {k: len(v) for k, v in ids.items()}
    short = sorted(n for n in map(total, sequences.values()) if n != width)
    assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)


@pytest.mark.parametrize("width, fan_in", [(4096, 1024), (64, 2)])
def test_packing_keeps_every_id_once(spark, monkeypatch, width, fan_in):
    monkeypatch.setattr("byline.llm.packing.FAN_IN", fan_in)
    rows = DOCS + [(1000 + i, f"Doc. {i}, " * (i % 40), "en", "s") for i in range(300)]
    got = packing.pack(documents(spark, rows).repartition(7), vocabulary(), 2, width, 4)
    assert_packed(got.collect(), rows, width)


def test_packing_of_repeated_rows_and_no_rows(spark):
    got = packing.pack(documents(spark, [(None, "a b", "", "")] * 2 + [(2**60 + 1, None, "", "")]), vocabulary(), 2).collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in got if r.start == 0) == [(str(2**60 + 1), 1), ("None", 3), ("None", 3)]
    assert sum(r.length for r in got) == 7
    assert packing.pack(documents(spark, []), vocabulary(), 2).collect() == []


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    with open(vocabulary(), "rb") as f:
        content = f.read()
    encode, library = packing.word_encoder(content), Tokenizer.from_str(content.decode())
    draw = random.Random(5)
    odd = ["it's", "I'LL", "Ñandú.", "ΟΔΟΣ ", "<|endoftext|>", "a\x1cb", "\u0301", "\u2028", "é,", "..", "x1", "İ", "\x85", "ſ.", "\u00a0", "\u212a", " ", "\n"]
    for _ in range(5000):
        text = "".join(draw.choice(odd) if draw.random() < 0.5 else chr(draw.choice((draw.randrange(128), draw.randrange(0xD7FF)))) for _ in range(draw.randrange(14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
