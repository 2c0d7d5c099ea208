"""Text expressions. All run in the JVM and support both batch and streaming DataFrames."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters treated as whitespace in text: the above plus the four ASCII separators.
WHITE_SPACE = UNICODE_SPACE + "\x1c\x1d\x1e\x1f"

# Markup that is not the author's own text, in removal order: location tags, mentions and quoted headlines.
# Maps each opening delimiter to a regex for its closing delimiter, which must be on the same line.
MARKUP_CLOSINGS = {"{%": r"%\}", "@": "(?: |$)", "【": "】"}
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"

# Words that negate the following word.
NEGATORS = ("不",)

# Full-width sentence-ending punctuation.
SENTENCE_END = "[。！？]"

# Han characters, which are written without spaces and need lexicon-based word segmentation.
HAN = "[\u4e00-\u9fff]"

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_WORD_RUN = r"[\p{L}\p{N}_]++"


def strip(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(characters))


def _build_markup_pattern(opening: str, closing: str) -> str:
    """Build a regex that matches from the previous match's end through the next markup, capturing the text between.

    If an opening delimiter is unclosed, so is every later one on that line, so the rest of the line is consumed in
    one step instead of being rescanned from each. The (?d) flag makes line feed the only line terminator.
    """
    start, body = re.escape(opening), f".+?{closing}"
    return rf"(?d)\G((?:[^{opening[0]}]++|(?!{start}).|{start}(?!{body}).*+)*+){start}{body}"


def clean_text(text: Column) -> Column:
    """Replace each location tag, mention, bracketed headline and zero-width space with one space."""
    cleaned = text
    for opening, closing in MARKUP_CLOSINGS.items():
        replaced = F.regexp_replace(
            cleaned, _build_markup_pattern(opening, closing), "$1 "
        )
        # Most texts lack most kinds of markup, and a substring check is much cheaper than running the regex.
        cleaned = F.when(text.contains(opening), replaced).otherwise(cleaned)
    return F.replace(cleaned, F.lit(ZERO_WIDTH_SPACE), F.lit(" "))


def split_tokens(spaced: Column | str) -> Column:
    """Tokenize segmented text into runs of letters, numbers and underscores, and other single visible characters."""
    return F.regexp_extract_all(
        spaced, F.lit(rf"{_WORD_RUN}|[^\p{{IsWhite_Space}}\x1c-\x1f]"), 0
    )


def keep_alpha_tokens(spaced: Column | str) -> Column:
    """Return the purely alphabetic tokens of segmented text, joined by single spaces."""
    # The group greedily captures adjacent words. The second alternative consumes mixed tokens without capturing them.
    word = r"\p{L}++(?![\p{N}_])"
    matches = F.regexp_extract_all(
        spaced, F.lit(f"({word}(?: {word})*+)|{_WORD_RUN}"), 1
    )
    return F.array_join(F.array_remove(matches, ""), " ")


def merge_negation(words: Column, negators: Sequence[str] = NEGATORS) -> Column:
    """Merge each negator with the next word, left to right, so that "not good" becomes a single term."""
    if not negators:
        return words
    negator_pattern = "|".join(
        f"{negator}(?<![^ ]{negator})" for negator in map(re.escape, negators)
    )
    return F.regexp_replace(words, f"({negator_pattern}) ([^ ]+)", "$1$2")


def normalize_terms(words: Column | str) -> Column:
    """Lowercase the words and tokenize them into the terms used as model features."""
    return F.regexp_extract_all(F.lower(words), F.lit(_WORD_RUN), 0)


def character_pairs(text: Column | str) -> Column:
    """Tokenize each run of letters into character bigrams, keeping single letters as unigrams. Needs no lexicon."""
    letter_runs = F.regexp_replace(F.lower(text), r"(\p{L}*+)\P{L}*+", "$1 ")
    return F.regexp_extract_all(
        letter_runs, F.lit(r"(?=(\p{L}{2}|(?<![^ ])\p{L}))\p{L}"), 1
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into stripped, non-empty sentences."""
    return F.array_remove(
        F.transform(F.split(text, SENTENCE_END), lambda sentence: strip(sentence)), ""
    )


def extract_hashtags(text: Column | str) -> Column:
    """Extract the distinct ``#hashtags#`` from text, without delimiters and sorted by code point."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"#([^#\n]+)#"), 1))
    )
