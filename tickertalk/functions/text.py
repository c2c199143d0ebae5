"""Column expressions for hashtags, words, mentions and links. Whitespace always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column

# A hashtag starts the text or follows whitespace. The lookbehind comes after the first '#' so that the
# regex engine can skip ordinary text with a fast literal character search.
HASHTAG = r"#(?<!\S#)#*+[A-Za-z0-9_-]+"
MENTION = r"@([A-Za-z0-9_]+)"
LINK_SCHEME = r"(?i:https?)://"
HOST = r"[A-Za-z0-9.-]+"
# Characters removed by word normalisation.
PUNCTUATION = ',.!?;"'


def _lowercase_matches(text: ColumnOrName, pattern: str, group: int) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), group), lambda match: F.lower(match)
    )


def extract_hashtags(text: ColumnOrName) -> Column:
    """Extract all hashtags in lowercase, keeping leading '#' characters and duplicates."""
    return _lowercase_matches(text, HASHTAG, 0)


def bare_tag(hashtag: ColumnOrName) -> Column:
    """Normalise a hashtag for lexicon lookup: lowercase it and strip leading '#' characters."""
    return F.lower(F.ltrim(hashtag, F.lit("#")))


def extract_tags(text: ColumnOrName) -> Column:
    """Extract all hashtags in lowercase, without leading '#' characters."""
    return F.transform(F.regexp_extract_all(text, F.lit(HASHTAG), 0), bare_tag)


def remove_hashtags(text: ColumnOrName) -> Column:
    """Remove the hashtags matched by `extract_hashtags` from the text."""
    return F.regexp_replace(text, HASHTAG, "")


def extract_mentions(text: ColumnOrName) -> Column:
    """Extract all mentioned usernames in lowercase, without the '@'."""
    return _lowercase_matches(text, MENTION, 1)


def split_words(text: ColumnOrName) -> Column:
    """Split on whitespace into non-empty tokens, without normalising them."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def normalize_word(text: ColumnOrName) -> Column:
    """Lowercase the text and remove `PUNCTUATION`, preserving accents, '#' and '@'."""
    return F.regexp_replace(F.lower(text), f"[{PUNCTUATION}]", "")


def normalized_words(text: ColumnOrName) -> Column:
    """Return the normalised words in order, dropping punctuation-only tokens."""
    return split_words(normalize_word(text))


def is_plain_word(word: ColumnOrName) -> Column:
    """Return whether a token is a word in any Unicode script, excluding numbers, links, mentions and single letters."""
    return F.rlike(word, F.lit(r"\A\p{L}[\p{L}\p{M}\p{N}'-]++\z"))


def split_verbatim(text: ColumnOrName, separator: str) -> Column:
    """Split on each `separator` character, following Java's `String.split` semantics.

    Leading and interior empty tokens are kept and trailing ones dropped. Empty input gives one empty token.
    """
    text = as_column(text)
    trimmed = F.rtrim(text, F.lit(separator))
    tokens = F.split(trimmed, separator if separator.isalnum() else f"\\{separator}")
    return F.when((text != "") & (trimmed == ""), F.array()).otherwise(tokens)


def link_domain(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without the port. Return null for any other input."""
    return F.lower(
        F.get(F.regexp_extract_all(url, F.lit(rf"\A{LINK_SCHEME}({HOST})"), 1), 0)
    )


def linked_domains(text: ColumnOrName) -> Column:
    """Extract the distinct linked hosts. Scrapers break links, so one space is allowed before the host."""
    return F.array_distinct(
        _lowercase_matches(text, rf"{LINK_SCHEME} ?(?=({HOST}))", 1)
    )
