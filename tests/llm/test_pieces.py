"""Encoding and decoding by the table of last pieces against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.pieces import PieceTable, document_piece_round_trips, piece_round_trip

ODD_TEXTS = ["", " ", "  ", "a", " a", "a ", "\n", " \n ", "a\n\nb", "a▁b", "▁", "tab\tand\rreturn", "<s> </s> <unk> <0x41>",
             "\x00", "é漢字🙂 x", "a" * 500, " " * 37 + "x" + " " * 16, "aaaaaaa bbbbb", "https://example.org/a?b=1&c=2", "é"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both(model_file):
    with open(model_file, "rb") as file:
        return PieceTable(file.read()), sentencepiece.SentencePieceProcessor(model_file=model_file)


def check(both, text):
    table, library = both
    ids = library.encode(text, add_bos=True, add_eos=True)
    own = table.encode(text)
    assert np.frombuffer(own, "<u4").tolist() == ids
    assert table.decode(own) == library.decode(ids)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_as_the_library(both, text):
    check(both, text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aeinrst  \n▁."), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_as_the_library(both, text):
    check(both, text)


def test_texts_made_of_pieces_as_the_library(both):
    table, pick = both[0], random.Random(5)
    pieces = list(table.ids)
    for _ in range(3000):
        check(both, "".join(pick.choices(pieces, k=pick.randint(1, 6))))


def test_any_ids_decode_as_the_library(both):
    table, library = both
    pick = random.Random(6)
    for _ in range(2000):
        ids = [pick.choice([pick.randrange(3, 259), pick.randrange(3, library.get_piece_size())]) for _ in range(6)]
        assert table.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_nulls_repeated_rows_and_clashing_columns(spark, both, model_file):
    rows = [(1, None, "x", "old"), (1, "", "y", "old"), (2, "same", "z", None), (2, "same", "z", None)]
    df = spark.createDataFrame(rows, "id long, text string, _source string, ids string")
    made = piece_round_trip(df, model_file)
    assert made.columns == ["id", "text", "_source", "ids", "decoded"]
    found = sorted((r["id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in made.collect())
    same = both[1].encode("same", add_bos=True, add_eos=True)
    assert found == [(1, [1, 2], ""), (1, [1, 2], ""), (2, same, "same"), (2, same, "same")]
    assert piece_round_trip(df.limit(0), model_file).count() == 0


def test_documents(spark, small_dir, both):
    rows = {r.doc_id: r for r in document_piece_round_trips(spark, small_dir).collect()}
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").limit(50).collect():
        assert rows[doc.doc_id].n_tokens == len(both[1].encode(doc.text or "", add_bos=True, add_eos=True))
