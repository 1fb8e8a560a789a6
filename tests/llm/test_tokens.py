"""Token ids of odd texts, compared with the library's own."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from tastemap.llm.tokens import Encoder, shared_encoder, tokenizer_file


def test_encoder_equals_library():
    rng = random.Random(1)
    signs = "ab Z09'stremvl.,!?-_<|>\n\t\r é×ſ²中Ġ  \x7f\x01"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(5000)]
    texts += ["it's we'll 'tis '' ''s x'd'd", "a<|endoftext|>b", "  two  spaces  ", "é" * 3000]
    library = Tokenizer.from_file(tokenizer_file())
    library.encode_special_tokens = True
    encoder = Encoder(tokenizer_file())
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)
    assert encoder.encode(None) == encoder.encode("") == b""


def test_added_tokens_get_their_own_id():
    library, encoder = Tokenizer.from_file(tokenizer_file()), shared_encoder(tokenizer_file())
    for text in ["a<|endoftext|>b", "<|endoftext|>", "x <|endoftext|> <|endoftext|>\n y", "a <| b"]:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, repr(text)
