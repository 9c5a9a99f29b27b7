"""Token files against plain encoding; all texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import tokenizers

from threadrank.llm import token_files


@pytest.fixture(scope="module")
def plain():
    tokenizer = tokenizers.Tokenizer.from_file(token_files.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def stored(docs, folder, **options):
    token_files.write_tokens(docs, folder, **options)
    return {r.doc_id: r for r in token_files.read_tokens(docs.sparkSession, folder).collect()}


def test_files_hold_the_ids_of_whole_texts_in_order(documents, odd_texts, plain, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "BUNDLE_BYTES", 2_000)
    dice = random.Random(3)
    rows = {i: (i, t, s) for i, t, s in odd_texts if i is not None}  # ids are unique here
    rows |= {i: (i, " ".join(dice.choices(["stream", "of", "Wörter", "don't", "12", "!?\n"], k=i % 60)), "a") for i in range(100, 400)}
    folder = str(tmp_path / "tokens")
    found, start = stored(documents(list(rows.values())), folder), 0
    for i in sorted(rows):
        want = plain(rows[i][1])
        assert (found[i].start, found[i].n_tokens) == (start, len(want))
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == want
        start += len(want)
    assert len(found) == len(rows)
    spark = documents([]).sparkSession
    assert spark.read.parquet(f"{folder}/bundles").count() > 1
    some = token_files.read_tokens(spark, folder, [7, 111, 5_000])
    assert {r.doc_id: bytes(r.tokens) for r in some.collect()} == {i: bytes(found[i].tokens) for i in (7, 111)}


def test_repeated_and_null_ids_keep_their_rows(documents, plain, tmp_path):
    texts = ["b", "a", "a", None, "long " * 9]
    token_files.write_tokens(documents([(None if i % 2 else 1, t, "a") for i, t in enumerate(texts)]), str(tmp_path / "t"))
    found = token_files.read_tokens(documents([]).sparkSession, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 1, 1]
    assert sorted(np.frombuffer(r.tokens, "<u4").tolist() for r in found) == sorted(map(plain, texts))
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(5)]
    assert stored(documents([]), str(tmp_path / "none")) == {}


def test_pieces_give_the_ids_of_the_whole_text():
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    assert encoder.by_piece
    dice = random.Random(5)
    letters = " " * 4 + "\t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u3000ab'sé²5α!,×🙂<|"
    texts = ["".join(dice.choices(letters, k=dice.randrange(40))) for _ in range(3_000)]
    assert encoder.encode(texts) == encoder.ids(texts)


def test_query_reports_what_the_files_hold(spark, tmp_path, plain):
    rows = [(5, "five"), (3, None), (9, "nine " * 500)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want, start = set(), 0
    for i, t in sorted(rows):
        ids = np.array(plain(t), "<u4")
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files.stored_tokens(spark, str(tmp_path)).collect()} == want
