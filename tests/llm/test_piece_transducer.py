"""Encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from vintage.llm.piece_transducer import PieceTransducer
from vintage.llm.queries import piece_model


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ and "SENTENCEPIECE_MODEL" not in os.environ, reason="no model named")
def test_ids_and_texts_match_the_library():
    rng = random.Random(8)
    model, library = PieceTransducer(piece_model()), sentencepiece.SentencePieceProcessor(model_file=piece_model())
    parts = ["the ", "quick", "  ", "\n", "Ünï", "日本", "🙂", "ﬁ", "1234", "zzqx", "\t", "don't ", "<s>", "é"]
    texts = ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500))]
    for text in texts:
        ids = library.encode(text)
        assert np.frombuffer(model.encode(text), "<i4").tolist() == ids, text
        assert model.decode(ids) == library.decode(ids), text
        assert model.encode_checked(text) == (model.encode(text), library.decode(ids) == text), text
