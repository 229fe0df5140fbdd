"""The tokenization automaton against the tokenizers library."""

import array
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from footfall.llm.bpe import Automaton, decode, document_round_trips, encode


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path, texts):
    return [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_librarys(path):
    with open(path, encoding="utf-8") as file:
        automaton = Automaton(file.read())
    rng = random.Random(4)
    pieces = [p.decode("utf-8", "ignore") for p in automaton.ids]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    texts += ["".join(rng.choice("aehinorst  ") for _ in range(200)) for _ in range(500)]
    texts += ["", " ", "a" * 5000, " " * 300 + "x", "x \n \n", "<|endoftext|>a <|endoftext|>", "İß　 ǅ", "\0\x1c\x85"]
    got = [array.array("I", automaton.encode(t)).tolist() for t in texts]
    assert got == library_ids(path, texts)
    assert [automaton.decode(automaton.encode(t)) for t in texts] == texts


def test_random_merges_equal_the_librarys():
    """Small vocabularies, where the same letters meet again and again and some merges can never happen."""
    rng = random.Random(9)
    for _ in range(150):
        vocabulary, merges = {"a": 0, "b": 1}, []
        for _ in range(8):
            pair = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
            if "".join(pair) not in vocabulary:
                merges.append(pair)
                vocabulary["".join(pair)] = len(vocabulary)
        automaton = Automaton(json.dumps({"model": {"vocab": vocabulary, "merges": merges}}))
        library = Tokenizer(BPE(vocabulary, merges))
        for _ in range(60):
            word = "".join(rng.choice("aab") for _ in range(rng.randrange(1, 12)))
            assert automaton.word(word.encode()) == library.encode(word).ids, (merges, word)


def test_columns_round_trip(spark, path, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", F.lit(1).alias("ids"))
    rows = decode(encode(docs, path), path).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == docs.count()
    assert [array.array("I", r.ids).tolist() for r in rows] == library_ids(path, [r.text or "" for r in rows])
    assert encode(docs.limit(0), path).collect() == []


def test_every_document_comes_back(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    got = {r.doc_id: r for r in document_round_trips(spark, small_dir).collect()}
    assert {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()} == {
        i: r.decoded_sha256 for i, r in got.items()}
