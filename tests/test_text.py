import time

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import text as exact
from tests.brute_force.model import count_char_bigrams
from trendmood.functions import text
from trendmood.functions.word_cuts import build_trie, segment_han_words


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def assert_maps_to_expected(spark, function, cases: dict):
    assert dict(zip(cases, apply_to_texts(spark, function, cases))) == cases


def test_clean_text(spark):
    cases = {
        "a{%x%}b{%y%}c": "a b c",
        "a @u b": "a  b",
        "hi@小明，很好": "hi ",
        "x@y.example z": "x z",
        "a @u\nb": "a @u\nb",
        "a @u\n": "a  \n",
        "a @u\rb c": "a  c",
        "@a{%x%}b": " b",
        "【快讯】下雨": " 下雨",
        "【】": "【】",
        "a\N{ZERO WIDTH SPACE}b": "a b",
        "#天气#": "#天气#",
        None: None,
    }
    assert_maps_to_expected(spark, text.clean_text, cases)


def test_unclosed_markup_is_skipped_in_linear_time(spark):
    unclosed_texts = [opening * 200_000 + "\nnext" for opening in text.MARKUP_CLOSINGS]
    start = time.perf_counter()
    assert apply_to_texts(
        spark, text.clean_text, [value + "【a】" for value in unclosed_texts]
    ) == [value + " " for value in unclosed_texts]
    assert time.perf_counter() - start < 30


def test_merge_negation_after_alpha_token_filter(spark):
    cases = {
        "不 好": "不好",
        "不 不 好": "不不 好",
        "不 不 不 好": "不不 不好",
        "好 不": "好 不",
        "不 ， 22 好": "不好",
        "决不 好": "决不 好",
        "a1 a_b 22 été": "été",
        "": "",
    }
    assert_maps_to_expected(
        spark, lambda column: text.merge_negation(text.keep_alpha_tokens(column)), cases
    )


def test_merge_negation_with_custom_negators(spark):
    cases = {"not good knot tied no never": "notgood knot tied nonever"}
    assert_maps_to_expected(
        spark, lambda column: text.merge_negation(column, ["no", "not"]), cases
    )


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        character for character in map(chr, range(0x10000)) if character.isspace()
    }


@pytest.mark.parametrize(
    "function, brute_force",
    [
        (text.clean_text, exact.clean),
        (text.split_sentences, exact.sentences),
        (text.split_tokens, exact.build_tokenizer({})),
        (
            text.keep_alpha_tokens,
            lambda value: " ".join(
                filter(str.isalpha, exact.build_tokenizer({})(value))
            ),
        ),
        (
            lambda column: F.sort_array(text.character_pairs(text.clean_text(column))),
            lambda value: sorted(count_char_bigrams(value).elements()),
        ),
    ],
    ids=["cleaning", "sentences", "tokens", "letters", "pairs"],
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rng=st.randoms(use_true_random=True))
def test_expressions_match_brute_force_on_random_markup(
    spark, function, brute_force, rng
):
    fragments = [
        "{%",
        "%}",
        *"@【】 \n\r\x1f\x85。！aBİΣ1_𠀀😀",
        "\N{ZERO WIDTH SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(500)]
    assert apply_to_texts(spark, function, texts) == [
        brute_force(value) for value in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    freqs=st.dictionaries(
        st.text("甲乙丙a", min_size=1, max_size=4), st.sampled_from([1, 2, 4, 8, 1000])
    ),
    texts=st.lists(st.none() | st.text("甲乙丙丁a 𠀀\n", max_size=20), max_size=5),
)
def test_segmentation_maximizes_probability(freqs, texts):
    segmented_texts = segment_han_words(
        texts, build_trie(list(freqs), list(freqs.values()), sum(freqs.values()))
    )
    tokenize = exact.build_tokenizer(freqs)
    assert [value and value.split() for value in segmented_texts] == [
        value and tokenize(value) for value in texts
    ]


def test_segmentation_breaks_ties_by_longest_first_token():
    trie = build_trie(["甲乙", "乙丙"], [5, 5], 10)
    assert segment_han_words(["甲乙丙"], trie)[0].split() == ["甲乙", "丙"]


def test_segmentation_handles_texts_exceeding_chunk_size():
    texts = ["甲乙丙" * 100_000, None, "", "丙甲乙" * 50_000]
    segmented_texts = segment_han_words(texts, build_trie(["甲乙"], [5], 5))
    assert [value and value.split() for value in segmented_texts] == [
        value and regex.findall("甲乙|丙", value) for value in texts
    ]
