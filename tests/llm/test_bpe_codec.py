"""The byte-pair codec against the tokenizer library. All texts here are made up for the test."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pollengrid.llm.bpe_codec import VOCABULARY_FILE, Splitter, character_classes, decode_documents, encode_documents

SIGNS = "aé's t1٣ \n\t 　.,!?'’rvelmd日😀́\x1c\x85"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_words_are_the_librarys(tokenizer):
    rng, splitter = random.Random(1), Splitter([], character_classes())
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 9))) for _ in range(20_000)]
    texts += [f"a{chr(c)}1{chr(c)} {chr(c)}!" for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    for text in texts:
        starts = splitter.starts(splitter.characters(pa.array([text]))).tolist()
        assert [text[a:b] for a, b in zip(starts, starts[1:])] == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


@pytest.mark.parametrize("frequent_words", [0, 5, 10_000])
def test_ids_are_the_librarys_and_decode_to_the_text(spark, tokenizer, frequent_words):
    rng = random.Random(2)
    texts = [None, "", " ", "x", "The end.<|endoftext|>  <|endoftext|>Next's one'll", "same again", "same again", "Ünï cödé 日本語 😀\n\n  ok "]
    texts += [" ".join(rng.choice("internationally the of quick brown 12345 don't — été ".split(" ")) for _ in range(n)) for n in (3, 40, 5000)]
    texts.append("".join(rng.choice("etaoinshr") for _ in range(20_000)))
    texts += ["aaa aaaaaaaa !!!!!", "e" * 70_000]
    rows = [(None if k == 3 else k // 2, text, "x") for k, text in enumerate(texts)]  # ids repeat, and one is missing
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), frequent_words=frequent_words)
    got = sorted((tuple(r) for r in decode_documents(encoded).collect()), key=repr)
    want = [(k, None if t is None else tokenizer.encode(t, add_special_tokens=False).ids, t) for k, t, _ in rows]
    assert got == sorted(want, key=repr)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
