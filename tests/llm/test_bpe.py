"""Encoding and decoding against the tokenizers library, which reads the same vocabulary file."""

import os
import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from harvestcast.llm.bpe import WordBpe, encoded, encoded_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: odd spacing, marks, contractions, digits, broken and special strings.
TEXTS = [
    "", " ", "\n\t\x0b\x0c\r", "Hello, World!", "it's we'll I'M they'd've ''s", "aaaa" * 50, "12345 6 7.8",
    "ΟΔΥΣΣΕΥΣ Σ ΑΣ.", "İstanbul I ı ß ẞ ſ", "e\u0301 e\u0301\u0327 \u1e69 \ufb01", "a\u00a0b\u2003c\u3000d\u0085e\u200bf",
    "a\x1cb\x1fc\x00d", "<|endoftext|>", "x<|startoftext|>Y <|endoftext|><|endoftext|>z", "<|endoftext", "日本語 テスト 한국어",
    "😀👩‍👩‍👧 🇩🇪!", "e<|endoftext|>\u0301", "under_score--dash...", "ǅ ΐ ᾳ Ⅷ ① ² ½",
]


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as f:
        own = WordBpe(f.read())
    theirs = Tokenizer.from_file(PATH)
    theirs.no_truncation()
    theirs.no_padding()
    return own, theirs


def agree(own, theirs, text):
    ids = theirs.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == ids, repr(text)
    assert own.decode(ids) == theirs.decode(ids, skip_special_tokens=False), repr(text)


def test_odd_texts_match(pair):
    for text in TEXTS:
        agree(*pair, text)


def test_random_mixtures_match(pair):
    rng = random.Random(7)
    alphabet = "abcdeéßΣσ İ'stdmlvre019.,!-_\n\t\u0301\u00a0日😀<|>ÀÖ"
    for _ in range(3000):
        agree(*pair, "".join(rng.choices(alphabet, k=rng.randrange(40))))


def test_every_assigned_character_matches(pair):
    own, theirs = pair
    points = [chr(c) for c in range(1, 0x20000) if unicodedata.category(chr(c)) not in ("Cn", "Cs")]
    for i in range(0, len(points), 16):
        agree(own, theirs, "a".join(points[i:i + 16]))


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Two words", "x"), (3, "Two words", "x")],
                                 "doc_id long, text string, ids string")
    rows = {(r.doc_id, len(r.ids), r.decoded) for r in encoded(docs, PATH).collect()}
    assert rows == {(1, 0, ""), (2, 0, ""), (3, 2, "two</w> words</w>")}
    assert encoded_digests(docs, PATH).count() == 4
    assert encoded_digests(docs.limit(0), PATH).count() == 0


def test_long_text_without_spaces_is_not_remembered(pair):
    rng = random.Random(3)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(200_000))
    agree(*pair, text)
    assert text not in pair[0].chunks and text not in pair[0].words
