"""Duplicate search against brute force over the same texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courierflow.llm import repeats, simhash, substring_dedup, suffix_dedup
from courierflow.llm.components import connected_components
from courierflow.llm.grams import word_symbols
from tests.llm.conftest import by_id
from tests.llm.texts import corpus


def colliding(texts):
    """Hashes of which thousands of words share each."""
    symbols, lengths = word_symbols(texts)
    return symbols % np.uint64(3), lengths


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("hashes", [word_symbols, colliding])
def test_repeated_passages(documents, monkeypatch, hashes, partitions):
    monkeypatch.setattr(substring_dedup, "WORDS", repeats.Passages(lambda texts: hashes(texts), 20, gram=10))
    texts, seen = corpus(), set()
    found = by_id(substring_dedup.without_repeats(documents(texts).repartition(partitions)))
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), dtype=bool)
        for i in range(len(words) - 19):
            passage = tuple(words[i:i + 20])
            gone[i:i + 20] |= passage in seen
            seen.add(passage)
        assert (found[k].n_words, found[k].n_removed) == (len(words), gone.sum())
        assert found[k].kept.encode().split() == [w for w, g in zip(words, gone) if not g]


@pytest.mark.parametrize("crowded", [50_000, 3])
def test_repeated_strings(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = [(t or "").encode() for t in corpus(2)]
    strings = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    found = by_id(suffix_dedup.without_repeated_strings(documents(corpus(2))))
    for k, text in enumerate(texts):
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            gone[i:i + 200] |= strings[text[i:i + 200]] > 1
        assert bytes(found[k].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (found[k].n_removed, found[k].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


@pytest.mark.parametrize("crowded", [50_000, 3])
@pytest.mark.parametrize("job", [substring_dedup.without_repeats, suffix_dedup.without_repeated_strings])
def test_rows_delivered_twice_are_one_document(documents, monkeypatch, crowded, job):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    docs = documents(corpus())
    once, twice = (sorted((r.doc_id, r.n_removed, r.kept) for r in job(d).collect()) for d in (docs, docs.union(docs)))
    assert twice == [row for row in once for _ in range(2)]


def test_pipeline_keeps_a_document_that_was_delivered_twice(spark, documents):
    docs = documents([" ".join(f"w{k}x{i}" for i in range(60)) for k in range(5)])
    result = docs.union(docs.where("doc_id < 3"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        result = stage(spark, result, "")
    assert sorted(result.collect()) == sorted(docs.collect())


@pytest.mark.parametrize("job", [substring_dedup.deduplicated, suffix_dedup.without_repeated_strings, corpus_pipeline.drop_near_duplicates,
                                 corpus_pipeline.mix_sources])
def test_documents_without_id_stay_whole(spark, documents, job):
    docs = documents([" ".join(f"w{k}x{i}" for i in range(60)) for k in range(5)])
    nameless = docs.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long"))
    run = (lambda d: job(spark, d, "")) if job.__module__ == "corpus_pipeline" else job
    text = lambda r: r.text if "text" in r else bytes(r.kept).decode()
    found = run(docs.union(nameless).union(nameless)).collect()
    assert sorted(text(r) for r in found if r.doc_id is None) == sorted(2 * [r.text for r in nameless.collect()])
    assert sorted((r.doc_id, text(r)) for r in found if r.doc_id is not None) == sorted((r.doc_id, text(r)) for r in run(docs).collect())


@pytest.mark.parametrize("shallow", [0, 8, 64])
def test_suffix_order(shallow):
    strings = [(t or "").encode()[k:] for t in corpus(3) for k in (0, 5)] * 2
    assert [strings[k] for k in suffix_dedup.deep_shallow(strings, shallow)] == sorted(strings)


def test_deduplicated_keeps_columns(documents):
    docs = documents(corpus())
    result = substring_dedup.deduplicated(docs)
    assert result.dtypes == docs.dtypes and result.count() == docs.count()
    assert all(r.n_chars == len(r.text) for r in result.collect())


@pytest.mark.parametrize("slice_", [4096, 4])
def test_near_duplicates(documents, monkeypatch, slice_):
    monkeypatch.setattr(simhash, "SLICE", slice_)
    base = corpus(4)[6]
    texts = corpus(4) + [base[:3 * k] + base[3 * k + 2:] for k in range(100, 130)]
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = by_id(simhash.near_duplicates(documents(texts)))
    assert [found[k].component_id for k in range(len(texts))] == root
    assert [found[k].fingerprint % 2**64 for k in range(len(texts))] == prints


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 7)]
    roots = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {k: r.root for k, r in roots.items()} == {k: 0 for k in range(1, 31)} | {k: 100 for k in range(101, 130)}


def test_empty_table(documents):
    for job in (substring_dedup.without_repeats, suffix_dedup.without_repeated_strings, simhash.near_duplicates):
        assert job(documents([])).count() == 0
