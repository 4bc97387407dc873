"""Tokenizers, archives, language models and the pipeline, against libraries, brute force and held-out rows."""

import gzip
import hashlib
import math
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as schema

import corpus_pipeline
from ludoprice.llm import interpolated_lm, language_id, piece_transducer, token_counts, warc
from ludoprice.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def stored_texts(spark, folder):
    return [r.text for r in read_table(spark, folder, "documents").collect()]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def test_greedy_counts(documents, odd_texts, stored_texts):
    vocabulary = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    pieces = set(token_counts.byte_level_pieces(vocabulary)) | {bytes([b]) for b in range(256)}
    longest = max(map(len, pieces))

    def plain(text):
        n = at = 0
        while at < len(text):
            at += next(k for k in range(min(longest, len(text) - at), 0, -1) if text[at:at + k] in pieces)
            n += 1
        return n

    texts = odd_texts + stored_texts[:40]
    rows = token_counts.with_token_counts(documents(texts), vocabulary).orderBy("doc_id").collect()
    assert [r.counted.n_tokens for r in rows] == [plain((t or "").encode()) for t in texts]


def test_byte_pair_encoding_equals_the_library(documents, odd_texts, stored_texts):
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts + ["a   b", "</s> <0x0A>", "日本語 text"] + stored_texts
    pieces = piece_transducer.with_pieces(documents(texts), model)
    rows = piece_transducer.with_decoded(pieces, model).orderBy("doc_id").collect()
    assert [r.pieces.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts] and all(r.pieces.restored for r in rows)


def test_unigram_encoding_equals_the_library():
    model = schema.ModelProto()
    kinds = schema.ModelProto.SentencePiece
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    for piece, score in {"▁": -2.5, "▁ab": -4.1, "ab": -3.9, "abc": -6.2, "a": -3.3, "b": -3.1, "c": -2.7, "bc": -4.4,
                         "▁a": -3.6, "cab": -5.05}.items():
        model.pieces.add(piece=piece, score=score)
    own = piece_transducer.PieceTransducer(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ["", "abc", "abcab cab", "  a  b ", "cabbage abc", "éa b", "aaabbbccc abcabcabc"]:
        assert own.encode(text).tolist() == library.encode(text), text


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>é same page</p>" * 90, "<p>only once</p>" * 90
    pages = [(1, "http://a/x y", big), (7, "http://a/1", big), (3, None, big), (4, "http://b/", other), (5, "u", "short"),
             (6, "u", "short"), (8, "u", None), (9, "u", ""), (None, "u", big), (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, f"{tmp_path}/in", "2024-01-01T00:00:00Z")
    index = warc.normalise_archives(archives, f"{tmp_path}/out")
    rows = warc.read_records(index).collect()
    for page_id, _, html in pages:
        row, = (r for r in rows if r.page_id == page_id)
        payload = (html or "").encode()
        revisit = page_id in (1, 3)
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if revisit else payload)
    for entry in index.collect():
        with open(entry.archive, "rb") as file:
            file.seek(entry.offset)
            assert gzip.decompress(file.read(entry.length)).startswith(b"WARC/1.1\r\n")
        assert f"{entry.offset}\t{entry.length}\t" in Path(f"{entry.archive}.idx").read_text()
    empty = warc.write_archives(table.limit(0), f"{tmp_path}/in", "2024-01-01T00:00:00Z")
    assert warc.read_records(warc.normalise_archives(empty, f"{tmp_path}/out")).count() == 0


def test_each_payload_of_a_page_crawled_again_is_stored(spark, tmp_path):
    old, new = "<p>before</p>" * 90, "<p>after</p>" * 90
    pages = [(1, "u", old), (1, "u", new), (7, "u", old), (2, "u", old), (2, "u", new), (8, "u", "<p>alone</p>" * 90)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, f"{tmp_path}/in", "2024-01-01T00:00:00Z")
    rows = warc.read_records(warc.normalise_archives(archives, f"{tmp_path}/out")).collect()
    before, after = (hashlib.sha1(html.encode()).hexdigest() for html in (old, new))
    assert sorted((r.page_id, r.payload_digest, r.refers_to) for r in rows if r.page_id != 8 and r.refers_to) == sorted(
        [(1, before, 7), (2, before, 7), (1, after, 2)])
    assert len(rows) == len(pages)
    assert {r.payload.decode() for r in rows if r.payload} == {html for *_, html in pages}


def test_archives_from_elsewhere(spark, tmp_path):
    # Made-up archive: a warcinfo record, records named by UUIDs, a revisit without HTTP headers, and one cut off.
    def record(kind, fields, block):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, *fields, b"Content-Length: %d" % len(block)]
        return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"Content-Type: application/http;msgtype=response"
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hello</p>"
    stream = b"".join([
        record(b"warcinfo", [b"WARC-Record-ID: <urn:uuid:1>", b"Content-Type: application/warc-fields"], b"software: x"),
        record(b"response", [b"WARC-Record-ID: <urn:uuid:2>", b"WARC-Target-URI: http://a/", http], page),
        record(b"revisit", [b"WARC-Record-ID: <urn:uuid:3>", b"WARC-Refers-To: <urn:uuid:2>",
                            b"WARC-Payload-Digest: sha256:ab"], b""),
        record(b"response", [b"WARC-Record-ID: <urn:uuid:4>", http], page)[:-30]])
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(stream))
    archives = spark.createDataFrame([(f"{tmp_path}/in.warc.gz",)], "archive string")
    index = warc.normalise_archives(archives, f"{tmp_path}/out")
    assert [r.record_id for r in index.where("not whole").collect()] == ["<urn:uuid:4>"]
    rows = {r.record_id: r for r in warc.read_records(index).collect()}
    assert {r.page_id for r in rows.values()} == {None} and len(rows) == 3
    assert bytes(rows["<urn:uuid:1>"].payload) == b"software: x" and rows["<urn:uuid:1>"].url is None
    assert (bytes(rows["<urn:uuid:2>"].payload), rows["<urn:uuid:2>"].url) == (b"<p>hello</p>", "http://a/")
    assert (rows["<urn:uuid:3>"].payload_digest, rows["<urn:uuid:3>"].payload_bytes) == ("sha256:ab", None)


def test_languages_in_rare_scripts_and_texts_without_letters():
    # Made-up texts in letters that few corpora have.
    rng = random.Random(3)
    scripts = {"am": 0x1200, "ka": 0x10D0, "hy": 0x561}
    texts = [(" ".join("".join(chr(start + rng.randrange(26)) for _ in range(5)) for _ in range(30)), name)
             for name, start in scripts.items() for _ in range(30)]
    model = language_id.LanguageModel.fit(*zip(*texts[::2]))
    assert model.predict([t for t, _ in texts[1::2]])[0] == [name for _, name in texts[1::2]]
    assert model.predict(["\u00b2 \u00bd \u2460 \u2167 12", "", "_"])[0] == ["und"] * 3


def test_languages_of_held_out_documents(spark, data_dir, documents, odd_texts):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.with_language(docs.where(held_out), model)
    right, total = found.agg(F.avg((F.col("language.lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97
    for row in language_id.with_language(documents(odd_texts), model).collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.language.lang_pred != "und") == lettered and 0 <= row.language.score <= 1
    unfitted = language_id.fit_language_model(documents(odd_texts).limit(0))
    assert {r.language.lang_pred for r in language_id.with_language(documents(["text"]), unfitted).collect()} == {"und"}


def test_likelihoods(documents, odd_texts, stored_texts, monkeypatch):
    learned = []
    learn = interpolated_lm.learn_weights
    monkeypatch.setattr(interpolated_lm, "learn_weights", lambda *args: learned.append(learn(*args)) or learned[-1])
    monkeypatch.setattr(interpolated_lm, "BUCKET_TOKENS", 2000)
    texts = odd_texts + stored_texts
    docs = documents(texts)
    rows = interpolated_lm.score_documents(docs, F.col("doc_id") % 4 == 2).orderBy("doc_id").collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 4 != 2 for w in words)
    pairs = Counter(pair for i, words in enumerate(tokens) if i % 4 != 2 for pair in zip([None, *words], words))
    size = sum(counts.values()) + len(counts) + 1

    def chance(before, word):
        a, b, c = learned[0][counts[before].bit_length()]
        return (a * pairs[before, word] / max(counts[before], 1) + b * counts[word] / sum(counts.values())
                + c / (len(counts) + 1))

    for i, (row, words) in enumerate(zip(rows, tokens)):
        assert (row.doc_id, row.held_out, row.n_tokens) == (i, i % 4 == 2, len(words))
        assert (row.n_known, row.train_tokens) == (sum(w in counts for w in words), sum(counts.values()))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / size) for w in words), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(*pair)) for pair in zip([None, *words], words)), rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert interpolated_lm.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_pipeline(spark, folder, documents, odd_texts):
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    done = corpus_pipeline.run(spark, folder)
    assert 0 < done.count() < docs.count() and done.where("not restored").count() == 0
    odd = documents(odd_texts + odd_texts, [*range(len(odd_texts)), *[None] * len(odd_texts)])
    for table in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, folder).count() <= table.count()


def test_chunks_span_batches(monkeypatch):
    monkeypatch.setattr(interpolated_lm, "CHUNK_BYTES", 100)
    texts = [None, "a" * 30, "b" * 90, "", "c" * 350, *["d" * 20] * 12]
    table = pa.table({"id": range(len(texts)), "text": texts})
    for rows in (1, 3, 99):
        joined = list(interpolated_lm._joined_batches(iter(table.to_batches(rows))))
        assert [len(b) for b in joined] == [3, 2, 5, 5, 2]
        assert pa.Table.from_batches(joined) == table
