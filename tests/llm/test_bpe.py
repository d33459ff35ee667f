"""Tests for byte-pair encoding against a brute-force reference and the tokenizers library."""

import hashlib
import json
import os
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollhouse.llm.arrays import RaggedArray, sizes_to_offsets
from pollhouse.llm.bpe import BpeEncoder, Vocabulary, decode, encode, token_digests
from pollhouse.llm.merge_tree import MergeRules
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, random_words, to_arrow_texts

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
# Synthetic text fragments that normalizers and pre-tokenizers handle specially.
TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
        "\u0085",
        "\x1c",
        "\x00",
    ),
    *(
        "It's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "ﬁ",
        "²",
        "2024",
        "...",
        "漢字",
        "🙂",
    ),
    *("à", "a", " straße", " niño", ",", ".", "'s"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def both(request):
    vocabulary = Vocabulary(get_tokenizer_path(request.param))
    return (
        vocabulary,
        BpeEncoder(vocabulary),
        Tokenizer.from_file(get_tokenizer_path(request.param)),
    )


def test_merges_leftmost_lowest_rank_pair_first(draw):
    pairs = draw.sample(list(product(range(8), repeat=2)), 30)
    rules = [(*pair, draw.randrange(8)) for pair in pairs]

    def merge_brute_force(word):
        while matches := [
            (pairs.index(p), pos) for pos, p in enumerate(pairwise(word)) if p in pairs
        ]:
            rank, pos = min(matches)
            word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
        return word

    words = [draw.choices(range(3), k=size) for size in [*range(70), 255, 256] * 3]
    ragged_words = RaggedArray(
        np.concatenate(words), sizes_to_offsets([len(word) for word in words])
    )
    values, offsets = MergeRules(rules).apply(ragged_words)
    assert [part.tolist() for part in np.split(values, offsets[1:-1])] == list(
        map(merge_brute_force, words)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    vocabulary, encoder, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(to_arrow_texts(texts))
    assert [
        part.tolist() for part in np.split(ids.values, ids.bounds[1:-1])
    ] == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.fixture
def awkward(draw):
    long_text = " ".join(random_words(draw, 3000) * 80)
    long_word = "".join(random_words(draw, 800))
    return [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, long_word),
        (4, long_text),
    ]


def test_edge_case_rows_round_trip(awkward):
    vocabulary = Vocabulary(get_tokenizer_path(BYTES))
    decoded_df = decode(encode(documents(awkward), vocabulary), vocabulary)
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in awkward])


def test_token_digests_match_reference_for_edge_case_rows(spark, tmp_path, awkward):
    reference = Tokenizer.from_file(get_tokenizer_path(WORDS))

    def compute_digests(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    documents(awkward).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        token_digests(spark, str(tmp_path)), [compute_digests(*row) for row in awkward]
    )


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, -4, 99999, 64)) AS t(doc_id, token_ids)"
    )
    assert_rows_equal(
        decode(df, Vocabulary(get_tokenizer_path(BYTES))), [(1, ""), (2, "a")]
    )


def test_rejects_unsupported_tokenizer_options(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(str(tmp_path / "changed.json"))


def test_empty_input_returns_empty_result():
    vocabulary = Vocabulary()
    assert decode(encode(documents([]), vocabulary), vocabulary).isEmpty()
