"""Operators that read one text at a time, against plain readings of their definitions."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludoprice.llm import decontamination, quality_rules, token_store
from ludoprice.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def stored_texts(spark, data_dir):
    return [r.text for r in read_table(spark, str(data_dir / "sf0.001"), "documents").collect()]


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    seen, dups = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dups, len(repeated))


def test_measures_and_base_policy(documents, odd_texts, stored_texts):
    texts = odd_texts + stored_texts
    rows = quality_rules.with_ledger(documents(texts)).withColumn(
        "base", quality_rules.fails_policy("base")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        got = row.ledger
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == plain_measures(text)
        n_words, *_, n_repeat = plain_measures(text)
        assert row.base == (n_words < 50 or 100 * n_repeat > 50 * n_words)


def test_ablation_counts_what_only_one_rule_rejects(spark, documents):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, "few", "few ###", prose + " ###" * 5, None]
    ledgers = quality_rules.with_ledger(documents(texts))
    found = {r["rule"]: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledgers).collect()}
    assert found["few_words"] == (3, 2) and found["symbols"] == (2, 1) and found["insults"] == (0, 0)
    assert quality_rules.ablation(ledgers.limit(0)).count() == 0


def plain_hits(text, items, window):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = lower(text), set(), set()
    for name, body in items:
        own = lower(body)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("items_per_pass", [1, 100])
def test_benchmark_hits(spark, documents, odd_texts, items_per_pass):
    items = [(1, "alpha beta gamma delta epsilon"), (2, "Beta-gamma DELTA"), (3, "solo"), (10, "delta, epsilon zeta eta"),
             (4, None), (5, ""), (6, "é ü"), (1, "alpha beta gamma delta epsilon"), (None, "w5 w6 w7 w8")]
    texts = [t if t is None else t[:2000] for t in odd_texts] + [
        "xx alpha, beta gamma. Delta epsilon zeta", "solo solo beta gamma delta alpha beta gamma delta zeta",
        "alpha beta beta gamma delta epsilon zeta eta"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_benchmark_hits(documents(texts), benchmark, window=3, items_per_pass=items_per_pass)
    named = [("" if i is None else i, t) for i, t in items]
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == plain_hits(text, named, 3)
    empty = decontamination.with_benchmark_hits(documents(texts), benchmark.limit(0))
    assert empty.where("found.n_hit > 0").count() == 0


@pytest.mark.parametrize("as_text", [False, True])
def test_token_store_round_trip(spark, documents, odd_texts, stored_texts, tmp_path, as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = as_text
    texts = odd_texts + ["a\n \nb", "a  <|endoftext|> b's", "tab\t\tx 　 y"] + stored_texts
    ids = list(range(len(texts)))[::-1]
    token_store.write_tokens(documents(texts, ids), f"{tmp_path}/t", Path(path).read_text(encoding="utf-8"), 2,
                             special_as_text=as_text)
    rows = token_store.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    start = 0
    assert [r.doc_id for r in rows] == sorted(ids)
    for row, text in zip(rows, texts[::-1]):
        expected = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(expected) // 4, zlib.crc32(expected))
        start += row.n_tokens
    token_store.write_tokens(documents([]), f"{tmp_path}/empty", Path(path).read_text(encoding="utf-8"), 2)
    assert token_store.read_tokens(spark, f"{tmp_path}/empty").count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], list(range(3000)), [7, 7, 1000, 10**6, 10**6 + 1],
                                    sorted(int(hashlib.md5(str(i).encode()).hexdigest()[:7], 16) for i in range(2000))])
def test_elias_fano(values):
    code = token_store.EliasFano.encode(np.array(values, np.int64))
    assert code.values().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values
    spread = max(values, default=0) / max(len(values), 1)
    assert 8 * (len(code.low) + len(code.high)) <= len(values) * (3 + np.log2(spread + 2)) + 16


def test_abuse_is_learned_in_every_language(spark, data_dir):
    """Learned from four fifths of the labelled documents, judged on the rest."""
    docs = spark.read.parquet(str(data_dir / "sf0.1/documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    abuse = quality_rules.learn_abuse(docs, labels.where("doc_id % 5 != 0"))
    judged = quality_rules.with_ledger(docs.join(labels.where("doc_id % 5 = 0"), "doc_id"), abuse=abuse)
    counts = {(r[0], r[1]): r[2] for r in judged.where(~quality_rules.fails_policy("base")).withColumn(
        "kept", ~quality_rules.fails_policy("v1")).where("quality = 1").groupBy("toxic", "kept").count().collect()}
    assert counts[1, False] > 9 * counts.get((1, True), 0)
    assert counts[0, True] > 99 * counts.get((0, False), 0)


def test_length_alone_is_no_abuse(spark, data_dir):
    """Clean texts joined to 300,000 words pass in every language, and fail with an abusive chapter."""
    docs = spark.read.parquet(str(data_dir / "sf0.1/documents.parquet")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(str(data_dir / "sf0.1/labels.parquet"))
    abuse = quality_rules.learn_abuse(docs, labels)
    words = {}
    for row in docs.join(labels, "doc_id").where("toxic in (0, 1) and text is not null").orderBy("doc_id").collect():
        words.setdefault((row.lang, row.toxic), []).extend(row.text.encode().split())
    languages = {lang for lang, _ in words}
    assert len(languages) == 4
    for lang in languages:
        clean = (words[lang, 0] * 3)[:300_000]
        assert len(clean) == 300_000 and quality_rules.measure(b" ".join(clean), abuse)[-1] < 0.5, lang
        chapter = words[lang, 1][:4000]
        assert quality_rules.measure(b" ".join(clean[:50_000] + chapter + clean[50_000:]), abuse)[-1] > 0.5, lang
        # A page of abuse isn't hidden by three times as much clean text around it.
        page = words[lang, 1][:300]
        assert quality_rules.measure(b" ".join(clean[:500] + page + clean[500:1000]), abuse)[-1] > 0.5, lang


def test_nothing_is_learned_without_texts_of_both_kinds(spark, documents):
    docs = documents(["some words here", None, ""])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, None)], "doc_id long, toxic int")
    assert quality_rules.learn_abuse(docs, labels) == {}
    assert quality_rules.learn_abuse(docs, labels.limit(0)) == {}
    assert quality_rules.learn_abuse(docs.limit(0), labels.selectExpr("doc_id", "int(doc_id % 2) toxic")) == {}
