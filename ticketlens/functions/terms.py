"""Tokenisation and n-gram extraction for cleaned text."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Portuguese words that carry no sentiment.
PORTUGUESE_STOP_WORDS = """
    de que do da em um para com uma os no se na por mais as dos como mas foi ao ele das tem seu
    sua ou ser quando muito nos eu pelo pela isso ela entre era depois sem mesmo aos ter seus suas
    numa pelos pelas num nem meu minha
""".split()
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def get_stop_words(language: str) -> Sequence[str]:
    """Return the stop words for Portuguese (``pt``) or English (``en``)."""
    if language == "pt":
        return PORTUGUESE_STOP_WORDS
    if language == "en":
        return [
            word
            for word in StopWordsRemover.loadDefaultStopWords("english")
            if word.isalpha()
        ]
    raise ValueError(f"Unknown language {language!r}; choose 'pt' or 'en'.")


def words(column: str, language: str = "pt") -> Column:
    """Extract lowercase tokens of two or more characters, in order, excluding stop words."""
    stop_words_sql = ", ".join(f"'{word}'" for word in get_stop_words(language))
    return F.expr(f"""filter(
        regexp_extract_all(lower(coalesce({column}, '')), r'{_WORD_PATTERN}', 0),
        word -> word NOT IN ({stop_words_sql})
    )""")


def normalize_for_tokenization(column: str) -> Column:
    """Lowercase text and make all delimiters ASCII, preserving its tokens.

    This lets tasks tokenise byte by byte. Only non-ASCII text needs the word regex.
    """
    lowercase_sql = f"lower(coalesce({column}, ''))"
    joined_tokens_sql = (
        f"array_join(regexp_extract_all({lowercase_sql}, r'{_WORD_PATTERN}', 0), ' ')"
    )
    return F.expr(
        f"IF(length({lowercase_sql}) = octet_length({lowercase_sql}), {lowercase_sql}, {joined_tokens_sql})"
    )


def unigrams_and_bigrams(column: str) -> Column:
    """Append bigrams (adjacent tokens joined with a space) to an array of tokens."""
    num_bigrams = f"greatest(size({column}) - 1, 0)"
    return F.expr(f"""concat({column}, zip_with(
        slice({column}, 1, {num_bigrams}), slice({column}, 2, {num_bigrams}), (a, b) -> a || ' ' || b
    ))""")
