"""Encoding of parts of texts: the ids are the tokenizer's own, in few calls."""

import os

import numpy as np
import pytest

from courtline.llm import tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]
KINDS = [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
# Made up: blanks, control characters and marks where texts are cut.
ODD = [None, "", " ", "\n", " a", "a ", "a  b", "a\tb", "a\x00b c", "^", "a ^ b^ ^c ^^", "\x1c a b", "a\x1fb", "x\xa0y\x85z", "a,\nb.\n\nc!!! \nd", "'s 't", "<|endoftext|> a"]


class Counted:
    """A tokenizer that notes how many texts it was given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def encoder(name, spaced):
    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as f:
        made = tokens.PartEncoder(f.read(), spaced)
    whole = made.tokenizer
    made.tokenizer = Counted(whole)
    return made, lambda text: np.array(whole.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name,spaced", KINDS)
def test_new_words_are_encoded_together(name, spaced):
    made, expected = encoder(name, spaced)
    texts = [" ".join(f"w{chr(97 + i % 26)}rd{'abcdefghij'[i // 26 % 10]}x{i}," for i in range(n, n + 500)) for n in range(0, 3000, 500)]
    assert made.encode(texts) == [expected(t) for t in texts]
    assert made.tokenizer.texts < 20
    assert made.encode(ODD) == [expected(t) for t in ODD]
    assert [made.encode([t])[0] for t in ODD] == [expected(t) for t in ODD]


@pytest.mark.parametrize("name,spaced", KINDS)
def test_a_mark_that_joins_a_word_changes_no_ids(name, spaced):
    made, expected = encoder(name, spaced)
    made.between = "x"
    assert made.encode(["some, words. here"]) == [expected("some, words. here")]


def test_words_in_use_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokens.PartEncoder, "max_parts", 3)
    made, expected = encoder(*KINDS[0])
    for i in range(10):
        before = made.tokenizer.texts
        text = f" common words {'abcdefghij'[i]}"
        assert made.encode([text, " common words"]) == [expected(text), expected(" common words")]
        assert " common" in made.known
        assert made.tokenizer.texts - before <= 1
        assert len(made.known) + len(made.earlier) < 12
