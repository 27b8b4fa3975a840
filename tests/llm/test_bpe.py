import json
import random
import string
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from signalmill.llm import vocabulary
from signalmill.llm.bpe import (
    EncodedText,
    concatenate,
    decode_documents,
    encode_documents,
    split_in_half,
)
from tests.comparing import assert_rows
from tests.llm.corpora import documents, generate_text, create_dirty_documents

# Synthetic tokenizer edge cases: contractions, whitespace variants, combining marks, jamo and special tokens.
FRAGMENTS = [
    *(
        "a",
        "the",
        "Ing",
        "'s",
        "'",
        "ll",
        ".",
        ",",
        "!",
        "7",
        "İ",
        "Σ",
        "ß",
        "日本",
        "😀",
        "\0",
        "<|endoftext|>",
        "<|",
    ),
    *(" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"),
    *("\u0301", "\u0316", "\u1112", "\u1161"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return vocabulary.tokenizer_file(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def generate_edge_case_texts(count, seed=0):
    rng = random.Random(seed)
    repeat_counts = [1] * 12 + [2, 3, 70, 150]
    return [
        "".join(
            rng.choice(FRAGMENTS) * rng.choice(repeat_counts)
            for _ in range(rng.randint(0, 40))
        )
        for _ in range(count)
    ]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches(tokenizer, texts):
    ids, offsets = vocabulary.Vocabulary(tokenizer.to_str()).encode_all(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(tokenizer, t) for t in texts
    ]


def test_per_word_encoding_matches_reference_when_cache_is_full(library, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 100)
    assert_encoding_matches(library, generate_edge_case_texts(1500))


@pytest.mark.parametrize("slots", [7, 2**12])
def test_cache_collisions_and_evictions_preserve_token_ids(library, monkeypatch, slots):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(vocabulary, "WORD_SLOTS", slots)
    vocab = vocabulary.Vocabulary(library.to_str())
    for text in [
        *generate_edge_case_texts(300, seed=3),
        *(generate_text(seed, 50) for seed in range(50)),
    ]:
        assert vocab.encode_all(pa.array([text]))[0].tolist() == ids_of(library, text)


def test_cached_words_are_not_reencoded():
    cache = vocabulary.WordTokenCache()
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()])

    for words in ([b"one", b"two"], [b"two", b"three", b"one"], [b"three"]):
        assert cache.ids_of(pa.array(words), fake_encode).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses == [b"one", b"two", b"three"]


def test_plain_words_are_merged_without_calling_underlying_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary.tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(1)
    alphabets = [
        "a",
        "ab",
        "etaoinshr",
        string.ascii_letters,
        string.digits,
        "éèñßüe",
        "привет",
        "日本の",
    ]
    words = [
        rng.choice(" \n")
        + "".join(
            rng.choices(alphabet, k=rng.randint(1, 31 // len(alphabet[0].encode())))
        )
        for alphabet in alphabets * 1000
    ]
    vocab = vocabulary.Vocabulary(tokenizer.to_str())
    vocab._tokenizer = Mock(wraps=tokenizer)
    assert vocab.encode_all(pa.array(words))[0].tolist() == ids_of(
        tokenizer, "".join(words)
    )
    assert vocab._tokenizer.encode.call_count == 0


def test_encoding_matches_reference_for_every_character_and_token(library):
    characters = [chr(code_point) for code_point in range(0xD800)]
    assert_encoding_matches(
        library, [f"{char}s a{char}{char}e\n{char}" for char in characters]
    )
    assert_encoding_matches(
        library,
        [
            library.decode([token_id], False)
            for token_id in range(library.get_vocab_size())
        ],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config.update(normalizer={"type": "Lowercase"}),
        lambda config: config["added_tokens"][0].update(content="herei"),
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config["model"].update(
            ignore_merges=True, merges=config["model"]["merges"][:9]
        ),
        lambda config: config["model"].update(merges=[]),
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config["model"]["merges"].extend(config["model"]["merges"][:50]),
    ],
    ids=[
        "normalizer",
        "added word",
        "prefix space",
        "whole words",
        "no merges",
        "reversed merges",
        "repeated merges",
    ],
)
def test_byte_level_tokenizer_variants_match_reference(change):
    config = json.loads(
        Path(vocabulary.tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    change(config)
    texts = [
        "Therein lies the other thing\nInside 2024",
        generate_text(1, 500),
        *generate_edge_case_texts(20),
    ]
    assert_encoding_matches(Tokenizer.from_str(json.dumps(config)), texts)


def test_custom_pre_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    assert_encoding_matches(tokenizer, generate_edge_case_texts(50))


def test_concatenated_halves_match_whole_text_encoding(path, library):
    encode = vocabulary.Vocabulary(Path(path).read_text()).encode
    for text in [
        *generate_edge_case_texts(800, seed=1),
        "a" * 2001,
        "ab" * 777,
        " " * 999 + "x",
        "a" + "\u0316" * 400 + "\u0301",
    ]:
        left, right = (EncodedText(half, encode(half)) for half in split_in_half(text))
        assert concatenate(left, right, encode).ids.tolist() == ids_of(library, text)


def test_document_encoding_and_decoding_match_reference(spark, path, library):
    unspaced_text = generate_text("long", 3000).replace(" ", "")
    texts = dict(
        enumerate(
            [
                "x" * 2049,
                None,
                "",
                " ",
                unspaced_text,
                generate_text("spaced", 3000),
                *generate_edge_case_texts(60, seed=2),
            ]
        )
    )
    expected = [
        (i, ids := ids_of(library, text), library.decode(ids, False))
        for i, text in texts.items()
    ]
    assert_rows(
        encode_documents(
            create_dirty_documents(spark, texts),
            path,
            leaf_chars=300,
            with_decoded=True,
        ),
        expected,
    )
    assert_rows(
        decode_documents(encode_documents(documents(spark, texts.items()), path), path),
        expected,
    )


def test_very_long_text_round_trips(spark):
    path = vocabulary.tokenizer_file("byte_bpe_50k.json")
    text = generate_text("long", 200_000)
    assert (
        encode_documents(documents(spark, [(1, text)]), path, with_decoded=True)
        .first()
        .decoded
        == text
    )


def test_decoding_skips_invalid_token_ids(spark, path, library):
    rows = [(None, 1), ([], 1), ([64, None, -1, 10**6, 65], 1)]
    tokens_df = spark.createDataFrame(rows, "token_ids ARRAY<INT>, decoded INT")
    assert_rows(
        decode_documents(tokens_df, path).select("decoded"),
        [("",), ("",), (library.decode([64, 65]),)],
    )


def test_empty_input(spark, path):
    assert_rows(encode_documents(documents(spark, []), path), [])
