"""Encoding and decoding against the tokenizers library, on small texts that include odd ones."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillpulse.llm.byte_pairs import BytePairs, decode_ids, encode_texts, split_words
from tillpulse.llm.word_lexicon import Lexicon, compile_lexicon

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def settings():
    with open(MODEL, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


def odd_texts():
    rng = random.Random(4)
    letters = "aabbcdeeeelmnoprsttt    \n\t'’.,;!?019éßñ日本語한국어ي🙂  \u0085\x1c\x00՘֋Ᲊ\U0001e6c0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(500)]
    texts += ["the cat sat on the mat, wasn't it?  yes \n\n we'll see" * k for k in (1, 3, 400)]
    texts += ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>  y<|endoftext", "<|endoftext|>"]
    return [*texts, None, "", " ", "   ", "x" * 30_000, "ab" * 20_000, " " * 9000, "9" * 5000, "€" * 3000]


@pytest.mark.parametrize("least_share", [5e-6, 0.01, 2.0])
def test_ids_and_texts_match_the_library(spark, settings, library, least_share):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "a", 0, "x")],
                                 "doc_id long, text string, ids int, word string").repartition(4)
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, settings, least_share), settings).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, text
        assert got[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_table_and_cut_characters(spark, settings, library):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, settings), settings).count() == 0
    ids = library.encode("日🙂", add_special_tokens=False).ids[:-1]
    rows = [(1, np.array(ids, "<u4").tobytes()), (2, None), (3, np.array([4_000_000_000], "<u4").tobytes())]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids binary"), settings).orderBy("doc_id").collect()
    assert [r.text for r in got] == [library.decode(ids, skip_special_tokens=False), "", ""]


def test_all_characters_split_like_the_library(library):
    for low in range(0, 0x110000, 0x100):
        text = "".join(f"a{chr(c)}1 {chr(c)}b!{chr(c)}  " for c in range(low, low + 0x100) if not 0xD800 <= c < 0xE000)
        want = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert split_words(text) == want, hex(low)


def test_lexicon_numbers_words_in_order_and_shares_endings():
    rng = random.Random(5)
    words = sorted({bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 7))) for _ in range(900)})
    lexicon = Lexicon(compile_lexicon({w: list(w) for w in words}))
    others = [b"", b"d", b"abcabcabcabc", b"ad"] + [w + b"x" for w in words]
    assert lexicon.numbers(words).tolist() == list(range(len(words)))
    assert set(lexicon.numbers(others).tolist()) == {-1}
    assert [bytes(lexicon.ids[lexicon.offsets[i]:lexicon.offsets[i + 1]].tolist()) for i in range(len(words))] == words
    endings = [a + b for a in (b"read", b"walk", b"jump") for b in (b"er", b"ers", b"ing", b"ings")]
    table = compile_lexicon({w: [1] for w in sorted(endings)})
    assert table[1] == 1 + 3 * 3 + 6  # states: start, three inside each stem, one set for all endings
    assert Lexicon(compile_lexicon({})).numbers([b"a"]).tolist() == [-1]


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            BytePairs(file.read())
