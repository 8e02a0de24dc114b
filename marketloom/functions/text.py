"""Column expressions for concatenating, measuring and tokenising review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    when,
)

TITLE_COL = "review_comment_title"
MESSAGE_COL = "review_comment_message"

# Placeholder for reviews that have neither a title nor a message.
NO_TEXT_PLACEHOLDER = "no review"


def review_text() -> Column:
    """Concatenate title and message with no separator; :data:`NO_TEXT_PLACEHOLDER` if both null."""
    return coalesce(
        concat(TITLE_COL, MESSAGE_COL), TITLE_COL, MESSAGE_COL, lit(NO_TEXT_PLACEHOLDER)
    )


def message_length() -> Column:
    """Return the raw message length in code points, excluding the title, or 0 if it is null."""
    return coalesce(length(MESSAGE_COL), lit(0))


def tokenize_words(text: Column) -> Column:
    """Split a text into an ordered array of NFC-normalised, lowercase runs of letters.

    Spark has no Unicode normalisation function, but it bundles ICU for collations. Calling ICU by
    reflection avoids sending the text to Python workers. ASCII-only text is already normalised and
    skips the call.
    """
    text = coalesce(text, lit(""))
    icu_normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    normalized = when(octet_length(text) == length(text), text).otherwise(
        icu_normalized
    )
    return regexp_extract_all(lower(normalized), lit(r"\p{L}+"), 0)


def tokenize_review() -> Column:
    """Apply :func:`tokenize_words` to the title and message. No token spans both fields."""
    return tokenize_words(concat_ws(" ", TITLE_COL, MESSAGE_COL))
