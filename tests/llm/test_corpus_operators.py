"""Operators that compare documents with each other, against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ludoprice.llm import line_dedup, simhash
from ludoprice.llm.components import components
from ludoprice.tables import read_table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest index that links reach, by repeated relabelling."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates(spark, documents, odd_texts, data_dir):
    texts = odd_texts + [r.text for r in read_table(spark, str(data_dir / "sf0.001"), "documents").collect()]
    rows = simhash.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == plain_groups(prints, 2)
    assert [r.survives for r in rows] == [r.doc_id == r.component_id for r in rows]
    assert simhash.near_duplicates(documents(texts).limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [2, 4096])
def test_links_connect_everything_within_the_radius(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(1)
    prints = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.append(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
    prints = sorted(set(prints))
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    edges = simhash.linked_fingerprints(table)
    label = {r.node: r.root for r in components(edges).collect()}
    groups = [label.get(simhash._signed(p), simhash._signed(p)) for p in prints]
    expected = plain_groups(prints, 2)
    assert len(set(zip(groups, expected))) == len(set(groups)) == len(set(expected))


def test_one_document_of_each_group_stays(documents):
    prose = " ".join(f"word{i}" for i in range(200))
    texts = [prose, prose, prose, None, "", None, "other text here", "other text here"]
    docs = documents(texts, [4, 3, 3, 9, 9, None, None, None]).withColumn("key", F.lit("own")).withColumn("nth", F.lit(5))
    kept = simhash.keep_one_each(docs)
    rows = kept.collect()
    assert sorted(r.doc_id or -1 for r in rows) == [-1, 3, 9]
    assert kept.columns == docs.columns and {(r["found"], r["_hash"], r["key"], r["nth"]) for r in rows} == {
        ("extra", 7, "own", 5)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (7, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_boilerplate_lines_go(documents):
    # Made-up pages: host a repeats a menu line on every page, host b has copies of one page.
    texts = [f"Menu | Home\nstory {i} of the day\n  Menu | Home \nshared {i % 7}" for i in range(30)]
    texts += ["copied page\nwith two lines"] * 20 + [f"page {i}\nMenu | Home" if i == 0 else f"page {i}" for i in range(20)]
    texts += [None, "", "Menu | Home"]
    sources = ["a"] * 30 + ["b"] * 40 + ["a", None, "a"]
    docs = documents(texts, sources=sources)
    rows = line_dedup.drop_boilerplate(docs, ratio=0.2).orderBy("doc_id").collect()
    assert [r.text for r in rows[:30]] == [f"story {i} of the day\nshared {i % 7}" for i in range(30)]
    assert [r.text for r in rows[30:72]] == texts[30:72]
    assert rows[72].text == "" and rows[72].n_dropped_lines == 1 and rows[0].n_dropped_lines == 2
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n_pages, n_with", [(2, 2), (7, 3), (12, 9), (50, 8)])
def test_small_sites_are_cleaned_by_the_same_ratio(documents, n_pages, n_with):
    # Made-up pages: some of site a end with a footer; site b has a single page with it.
    bodies = [f"story {i}\nits end {i}" for i in range(n_pages)]
    texts = [body + "\nAll rights reserved" * (i < n_with) for i, body in enumerate(bodies)] + ["x\nAll rights reserved"]
    docs = documents(texts, sources=["a"] * n_pages + ["b"])
    rows = line_dedup.drop_boilerplate(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*bodies, texts[-1]]


def test_lines_of_a_template_go_and_ordinary_lines_stay(documents):
    # Made-up pages: 8 % carry a licence line, 2 % a heading that any author might write.
    bodies = ["References\n" * (i % 50 == 0) + f"story {i}" for i in range(200)]
    texts = [body + "\nAll rights reserved" * (i % 25 < 2) for i, body in enumerate(bodies)]
    assert [r.text for r in line_dedup.drop_boilerplate(documents(texts)).orderBy("doc_id").collect()] == bodies


def test_versions_of_an_article_keep_it(documents):
    # Made-up pages: a site of 19 pages with a menu has two versions of one article, and a third page that quotes it whole.
    article = [f"line {i} of an article about rivers" for i in range(20)]
    versions = ["\n".join(["Menu | Home", *article, f"updated on {day}"]) for day in ("monday", "friday")]
    longer = "\n".join(["Menu | Home", *article, *(f"a thought of my own, number {i}" for i in range(20))])
    others = [f"Menu | Home\nstory {i}\nwith its own end {i}" for i in range(16)]
    docs = documents([*versions, longer, *others]).withColumn("host", F.lit("mine")).withColumn("of", F.lit(3))
    rows = line_dedup.drop_boilerplate(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [text.removeprefix("Menu | Home\n") for text in (*versions, longer, *others)]
    assert {(r.host, r.of, r["_hash"]) for r in rows} == {("mine", 3, 7)}
