"""Operators that treat each text on its own, against plain versions of the same rules."""

import os
import random

import pytest
import tiktoken

from courierflow.llm import byte_bpe, licenses, quality_rules
from courierflow.llm.queries import tokenizer_ranks
from tests.llm.conftest import by_id
from tests.llm.notices import NOTICES
from tests.llm.texts import corpus

ODD = ["it's 'll ²³ ½ x\x1cy\x85z", "　  a", "ª𝔘 Ⅷ", "á b\n\n\n c", "<|endoftext|>", "😀😀" * 50, "\xa0\xa0x", "z" * 5000]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_ranks(os.environ["TOKENIZER_DIR"])


def test_tokens_are_those_of_the_tokenizer_library(documents, ranks):
    texts = corpus() + ODD
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    decoded = by_id(byte_bpe.decode_documents(byte_bpe.encode_documents(documents(texts), ranks), ranks))
    for k, text in enumerate(texts):
        assert decoded[k].token_ids == library.encode_ordinary(text or "")
        assert bytes(decoded[k].decoded) == (text or "").encode()


def test_merges_follow_rank_even_when_a_new_pair_ranks_lower():
    # Made-up ranks under which "abc" outranks the "ab" that has to come first.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"abcab": 258}
    assert byte_bpe.MergeReplay(ranks).encode([b"abcabx", b"ab", b"xabab"]) == [(258, 120), (257,), (120, 257, 257)]


def test_text_counts(documents):
    texts = corpus() + ["a b c a b c", "x\nx\n \nx\n", "a b a b a b a"]
    judged = by_id(quality_rules.judge(documents(texts), documents([]).selectExpr("doc_id", "0 quality"), ["doc_id", "size"])
                   .select("row.*", *quality_rules.COUNTS, "base_failed", "kept"))
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        grams = list(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)} if len(grams) < 1000 else None
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        r = judged[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum((text or "").count(s) for s in "#*$%&|<>")
        if repeated is not None:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r.kept == (not r.base_failed)  # nothing is labelled, so no cutoff is certified


def test_binomial_tail(spark):
    from math import comb

    cases = [(0, 90), (3, 200), (10, 400), (30, 500), (0, 5), (12, 19)]
    df = spark.createDataFrame(cases, "k long, n long").repartition(1)
    for r in df.withColumn("p", quality_rules.binomial_tail(df.k, df.n, 0.05)).collect():
        exact = sum(comb(r.n, j) * 0.05**j * 0.95 ** (r.n - j) for j in range(r.k + 1)) if r.k < r.n * 0.05 else 1
        assert r.p == pytest.approx(exact, rel=1e-8)


def test_cutoffs_keep_good_documents(documents, spark):
    clean = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(200)]
    junk = [" ".join(f"w{k}x{i}###" for i in range(60)) for k in range(40)]
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 240, 2)], "doc_id long, quality int")
    judged = by_id(quality_rules.judge(documents(clean + junk), labels, ["doc_id"]).select("row.doc_id", "kept"))
    assert [judged[k].kept for k in range(240)] == [True] * 200 + [False] * 40


def test_license_statements(documents):
    texts = [None, "", "Licensed under CC BY-NC 4.0. CC-BY!", "© Copyright 2020 Some Holder. All rights reserved.",
             "under the GNU General\nPublic License", "Licensed under the terms of the MIT license", "success by"]
    found = by_id(licenses.license_labels(documents(texts)))
    assert [(found[k].n_base, found[k].first_word, found[k].last_word, found[k].base_labels, found[k].labels) for k in range(7)] == [
        (0, None, None, "", ""), (0, None, None, "", ""), (2, 2, 7, "cc-by", "cc-by,cc-by-nc-4.0"), (1, 5, 5, "reserved", "copyright,reserved"),
        (1, 3, 3, "gpl", "gpl"), (0, None, None, "", "mit"), (0, None, None, "", "")]
    assert found[5].score == 1 and found[4].score == 0.5 and found[1].score == 0


@pytest.mark.parametrize("label, mandatory, notice", NOTICES)
def test_published_notices(label, mandatory, notice):
    assert label in licenses.scan(f"x {notice} y")[3]
    assert notice.count(mandatory) == 1
    assert label not in licenses.scan(notice.replace(mandatory, "changed"))[3]
