"""Byte-level BPE, chat formatting, web archives, and secret and license scans."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from threadrank.llm import bpe, chat, licenses, secrets, warc


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(bpe.default_ranks(), "rb") as f:
        return bpe.Codec(f.read())


def test_tree_reduction_gives_the_tokens_of_the_whole_text(codec, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF", 5)
    rng = random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choice("ab  \n\t'sé世12.,!🙂　\x1c\x85") for _ in range(rng.randrange(60)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.ranks.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_decode_to_their_text(spark, documents, odd_texts, codec):
    from pyspark.sql import functions as F

    coded = bpe.encode_documents(documents(odd_texts))
    rows = coded.select("text", "token_ids", bpe.decode(F.col("token_ids"), spark).alias("bytes")).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert bytes(r.bytes) == (r.text or "").encode()
        assert r.token_ids == codec.ranks.encode_ordinary(r.text or "")
    assert bpe.encode_documents(documents([])).count() == 0


def test_turns_are_read_back_whatever_they_say():
    rng = random.Random(4)
    pieces = ["<", "[", "\\", "/", "s>", "INST]", "</s>", "[INST] ", " [/INST]", "x", "\n", " "]
    for _ in range(5_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(9)))
        role = rng.choice(["user", "assistant", "system", "", text])
        formatted, start, end = chat.format_turn(role, text)
        assert chat.read_turn(formatted) == (role, text)
        assert chat.unescape(formatted[start:end]) == (text if role == "assistant" else "")


def test_log_is_folded_into_final_messages(spark):
    # Made-up chat events.
    log = [
        (1, 0, 1, 0, "delta", "user", "Hel"), (1, 0, 1, 1, "delta", "user", "lo"), (1, 1, 2, 0, "delta", "assistant", "Bad"),
        (1, 1, 2, 1, "regenerate", "assistant", None), (1, 1, 2, 2, "delta", "assistant", "Hi </s>"), (1, 1, 2, 3, "delta", "assistant", "!"),
        (2, 5, 9, 0, "delta", None, "draft"), (2, 5, 9, 3, "edit", None, "final"), (2, 5, 9, 2, "delta", None, "more"),
        (None, 0, 4, 0, "typing", "assistant", "x"),
    ]
    schema = "conv_id long, turn int, message_id long, seq int, kind string, role string, text string"
    events = spark.createDataFrame(log, schema)
    turns = {(r.conv_id, r.position): chat.read_turn(r.formatted) for r in chat.format_conversations(events).collect()}
    assert turns == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "Hi </s>!"), (2, 0): ("", "final"), (None, 0): ("assistant", "")}
    digests = {r.conv_id: r for r in chat.chat_digests(events).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nHello\nassistant\nHi </s>!\n").hexdigest()
    assert digests[1].loss_chars == 8 and digests[1].n_turns == 2
    assert chat.chat_digests(spark.createDataFrame([], schema)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    pages = [(3, "http://a/é x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u\r\nv", None), (4, "u", ""), (5, "u", "long " * 50_000), (5, "u", "other"), (None, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, f"{tmp_path}/archives")
    got = Counter((r.record_id, r.payload_bytes, r.record_type, r.refers_to, bytes(r.payload)) for r in warc.read_archives(index, f"{tmp_path}/archives").collect())
    bodies = {i: (h or "").encode() for i, _, h in pages[:4]}
    assert got == Counter([
        ("3", len(bodies[3]), "revisit", "1", b""), ("1", len(bodies[1]), "response", None, bodies[1]), ("2", 0, "response", None, b""),
        ("4", 0, "revisit", "2", b""), ("5", 250_000, "response", None, b"long " * 50_000), ("5", 5, "response", None, b"other"),
        ("", len(bodies[1]), "response", None, bodies[1]),
    ])
    one = index.where("record_id = '3'")
    assert [r.payload_digest for r in warc.read_archives(one, f"{tmp_path}/archives").collect()] == [warc.payload_digest(bodies[1])]
    assert warc.write_archives(table.where("false"), f"{tmp_path}/none").count() == 0


def test_revisits_name_text_ids_as_they_are(spark, tmp_path):
    table = spark.createDataFrame([("a b/\u00fc%20", "u", "same"), ("b", "u", "same")], "page_id string, url string, html string")
    index = warc.write_archives(table, f"{tmp_path}/archives")
    assert {(r.record_id, r.refers_to) for r in warc.read_archives(index, f"{tmp_path}/archives").collect()} == {("a b/\u00fc%20", None), ("b", "a b/\u00fc%20")}


def test_archive_folders_keep_their_address_but_for_amazon_s3():
    assert warc.store_address("s3a://bucket/pages") == "s3://bucket/pages"
    assert [warc.store_address(f) for f in ("/pages", "hdfs://host/pages")] == ["/pages", "hdfs://host/pages"]


def test_bundles_are_ordinary_zstandard_files(tmp_path):
    import zstandard

    path = tmp_path / "one.warc.zst"
    records = [warc.record(str(i), "u", b"x" * 400_000, None, "2020-01-01T00:00:00Z") for i in range(5)]
    with path.open("wb") as out:
        bundle = warc.BundleWriter(out)
        places = [bundle.add(r) for r in records]
        bundle.finish()
    assert len({frame for frame, _ in places}) > 1
    with path.open("rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read() == b"".join(records)


def brute_spans(text):
    kinds = [
        (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    ]
    return sorted((m.start(), k, m.end()) for k, (regex, group, least) in enumerate(kinds) for m in re.finditer(regex, text) if len(m[group]) >= least)


def test_secrets_equal_a_plain_search(documents, odd_texts):
    # Made-up credentials.
    texts = [
        "token=abcdef secret=token:abcdefghi password: 'x' TOKEN = \"é\" api_key=🙂 Api_Key=zzzzzzzz " * 200 + "AKIA" + "A" * 16,
        "🙂token=abcdef1 " + "0" * 30, "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 40, "AKIAAKIA" + "B" * 11, "secret",
    ]
    rows = [*odd_texts, *[(100 + i, t, "a") for i, t in enumerate(texts)], (None, texts[1], "a"), (100, texts[1], "b")]
    found = secrets.find_secrets(documents(rows))
    assert found.columns == [*documents([]).columns, "secrets"]
    got = Counter((r.doc_id, r.text, tuple(tuple(s) for s in r.secrets if s.order < 3)) for r in found.collect())
    assert got == Counter((i, t, tuple(brute_spans(t or ""))) for i, t, _ in rows)
    more = {secrets.RULES[s.order].kind for r in found.collect() for s in r.secrets}
    assert {"private_key", "repository_token"} <= more
    assert secrets.find_secrets(documents([])).count() == 0


def test_trigram_queries_follow_from_the_expression():
    assert secrets.trigram_query("abcd|xyz") == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}
    assert secrets.trigram_query("ab?cde") == {frozenset({"cde"})}
    assert secrets.trigram_query("abc|[0-9]+") == secrets.trigram_query("a.b") == secrets.ANYTHING
    assert secrets.trigram_query("A[BC]D") == {frozenset({"abd"}), frozenset({"acd"})}


def test_licenses_are_found_at_any_place(documents, odd_texts):
    words = licenses.TEMPLATES["BSD"].split()
    rows = []
    for i in range(40):
        cut = i % len(words)
        quoted = words[:cut] + (["changed"] + words[cut + 1 :] if i % 2 else words[cut:])
        rows.append((1_000 + i, " ".join([f"x{j}" for j in range(i)] + quoted + ["y"] * 9), "a"))

    def runs(text):
        plain = [re.sub(r"""[.,;:!?)"']+$""", "", w).lower() for w in text.split()]
        return {tuple(plain[i : i + 5]) for i in range(len(plain) - 4)}

    found = licenses.find_licenses(documents([*odd_texts, *rows, (2_000, "x\nReleased under the MIT License.\ny", "a")])).collect()
    got = {r.doc_id: {m.license for m in r.licenses} for r in found}
    bsd = runs(licenses.TEMPLATES["BSD"])
    for i, text, _ in rows:
        assert got[i] == ({"BSD"} if len(bsd & runs(text)) >= 0.8 * len(bsd) else set())
    assert got[2_000] == {"MIT"} and not any(got[i] for i, *_ in odd_texts)
    assert licenses.find_licenses(documents([])).count() == 0


def test_usual_notices_are_found(documents):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        gnu.format("General Public License", "3"): "GPL-3.0",
        gnu.format("General Public License", "2"): "GPL-2.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "You may use it under the Apache License, Version 2.0 (the License).": "Apache-2.0",
    }
    rows = [(i, f"some words before\n{t}\nand after", "a") for i, t in enumerate(notices)]
    found = {r.doc_id: [m.license for m in r.licenses] for r in licenses.find_licenses(documents(rows)).collect()}
    assert found == {i: [name] for i, name in enumerate(notices.values())}


@pytest.mark.parametrize("marker", ["# ", " * ", "// ", "//"])
def test_comment_markers_do_not_hide_a_notice(documents, marker):
    rows = []
    for i, name in enumerate(["BSD", "MIT-text"]):
        told = licenses.TEMPLATES[name].split()
        lines = [" ".join(told[k : k + 8]) for k in range(0, len(told), 8)]
        rows.append((i, "- " * 50 + "a b c d e f\n" + "".join(f"{marker}{line}\n" for line in lines), "a"))
    found = {r.doc_id: [(m.license, m.share, m.word) for m in r.licenses] for r in licenses.find_licenses(documents(rows)).collect()}
    assert [found[i][0][:2] for i in (0, 1)] == [("BSD", 1.0), ("MIT-text", 1.0)]
    assert all(50 <= found[i][0][2] <= 60 for i in (0, 1))  # words of signs only count as places
