import time

from cellspark.llm import token_ids


def test_encoder_is_kept_while_used_and_released_when_idle(monkeypatch):
    monkeypatch.setattr(token_ids, "IDLE_SECONDS", 0.4)
    path = token_ids.default_tokenizer_path()
    first = token_ids.encoder(path)
    for _ in range(8):
        time.sleep(0.1)
        assert len(first.encode("some words")) >= 2
    assert token_ids.encoder(path) is first
    time.sleep(1.2)
    assert path not in token_ids._encoders
    assert (token_ids.encoder(path).encode("some words") == first.encode("some words")).all()


def test_words_of_all_kinds_get_the_tokenizers_own_ids():
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer_path())
    # made-up words: accents, composed and split, capitals, digits, symbols, other scripts, controls
    words = ["éaux,", "ÉAUX", "éaux,", "Straße's", "naïve--café?", "Ωmega", "ΟΔΟΣ,", "x y", "٣٤é", "ﬁn!", "don't", "été123été", "語,", "a\x1cb"]
    for text in (*words, " ".join(words[:6]), "\n".join(words)):
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_with_accents_and_punctuation_reuse_kept_pieces():
    encoder = token_ids.WordEncoder(token_ids.default_tokenizer_path())
    encoder.encode("éaux ,")
    encoder._encode = None   # a word made of known pieces needs no encoding
    assert len(encoder.encode("éaux,")) >= 2
