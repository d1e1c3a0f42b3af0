import sys

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.word_split import SPLIT_PATTERN, split_words

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"''  \n\t\xa0\x1c\0stremldvSé世7½.😀", "'re", "'ll", "'ve"]),
    max_size=14,
).map("".join)


def split_and_decode(texts, pattern=SPLIT_PATTERN):
    return [
        [word.decode() for word in words]
        for words in split_words(pa.array(texts, pa.binary()), pattern).to_pylist()
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=5))
def test_split_words_matches_regex_findall_per_text(texts):
    assert split_and_decode(texts) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_unicode_character_classes_match_tiktoken():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, sample_char in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")):
        encoding = tiktoken.Encoding(
            "test", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        split_pairs = split_words(
            pa.array([sample_char + character for character in characters], pa.binary())
        )
        same_class_chars = [
            character
            for character, word_count in zip(
                characters, split_pairs.value_lengths().to_pylist()
            )
            if word_count == 1
        ]
        assert set(same_class_chars) == set(
            bytes(encoding.encode_ordinary("".join(characters))).decode()
        )


def test_handles_invalid_utf8_and_custom_patterns():
    # The input is intentionally invalid UTF-8.
    assert split_and_decode([b"ab\xff\xc3 c"]) == [["ab", "��", " c"]]
    assert split_and_decode(["12345 ab", ""], r"(\d){1,3}|\D*") == [
        ["123", "45", " ab"],
        [],
    ]
