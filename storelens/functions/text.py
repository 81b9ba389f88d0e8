"""Text helpers shared by the reports and the catalog jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() and str.split() treat as white space:
# ASCII controls 9-13 and 28-31, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WS_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
            "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def strip(col: Column) -> Column:
    """Remove surrounding white space (Unicode-aware, like Python's ``str.strip``)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of white space into one space and strip."""
    return strip(F.regexp_replace(col, f"{WS_CLASS}+", " "))


def remove_ws(col: Column) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col, f"{WS_CLASS}+", "")


# A word character for word boundaries: Unicode letters, digits and '_'.
_W = "[\\p{L}\\p{N}_]"
# A word boundary between a word character and anything else.
WORD_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"

# Brackets whose text is kept only when it names a category: round first,
# then square, each ending at the first closer.
ROUND_BRACKET = "\\(([^)]*)\\)"
SQUARE_BRACKET = "\\[([^\\]]*)\\]"
# Product codes: 1-4 ASCII letters, 3 or more digits, optional letters.
PRODUCT_CODE = f"{WORD_BOUNDARY}[a-z]{{1,4}}\\p{{Nd}}{{3,}}[a-z]*{WORD_BOUNDARY}"
# Title separators replaced by a space.
TITLE_SEPARATORS = "[/&\\\\\\-_+#!]"

# Description cleaning patterns, applied in this order after lower-casing and
# decoding character references. Each match becomes one space.
ZERO_WIDTH = "[\\x{200B}\\x{200C}\\x{200D}\\x{2060}\\x{FEFF}\\x{00A0}]"
HTML_COMMENT = "(?s)<!--.*?-->"
IMG_SRC = f"(?iu)<?img{WS_CLASS}+src{WS_CLASS}*={WS_CLASS}*['\"][^'\"]*['\"][^>]*>?"
SCRIPT_STYLE = "(?ius)<(script|style)[^>]*>.*?</\\1>"
META_LINK = "(?iu)<(meta|link)[^>]*>"
ANY_TAG = "<[^>]+>"
DECORATIONS = "[♥♡❤🖤🤍●■◆▲▼★☆!]"
URL_OR_DOMAIN = (f"{WORD_BOUNDARY}(?:https?://)?(?:[\\p{{L}}\\p{{N}}_-]+\\.)+[a-z]{{2,}}"
                 f"(?:/(?:(?!{WS_CLASS}).)*)?{WORD_BOUNDARY}")
REPEATED_CHARS = f"((?!\\p{{Nd}})(?!{WS_CLASS}).)\\1+"
DESCRIPTION_PUNCTUATION = "[\\[\\]():#/\\-]"


def normalize_term(col: Column) -> Column:
    """Lower-case and remove all white space, for matching category words."""
    return remove_ws(F.lower(strip(col)))


def bracket_texts(col: Column, pattern: str) -> Column:
    """The texts inside all brackets that ``pattern`` finds, as an array."""
    return F.regexp_extract_all(col, F.lit(pattern), 1)


def replace_brackets(col: Column, pattern: str, kept: Column) -> Column:
    """Put the text of a bracket between spaces if its place in the array ``kept`` is true, else one space.

    The text is split around every bracket and rebuilt with each one replaced.
    """
    replaced = F.zip_with(bracket_texts(col, pattern), kept, lambda text, keep: F.when(
        keep, F.concat(F.lit(" "), text, F.lit(" "))).otherwise(F.lit(" ")))
    return F.array_join(F.zip_with(F.split(col, pattern, -1), replaced, lambda p, r: F.concat(
        F.coalesce(p, F.lit("")), F.coalesce(r, F.lit("")))), "")


def name_terms(texts: Column, terms: Column) -> Column:
    """For each text, whether it contains one of the normalised ``terms``."""
    # Each text is normalised once, not once for every term.
    return F.transform(F.transform(texts, normalize_term), lambda text: F.exists(terms, lambda t: F.contains(text, t)))


def clean_title(name: Column) -> Column:
    """Product name without brackets cleaned for classification (see module constants for the rules)."""
    t = F.lower(name)
    t = F.regexp_replace(t, PRODUCT_CODE, " ")
    t = F.regexp_replace(t, TITLE_SEPARATORS, " ")
    return collapse_ws(t)


def clean_description_after_decode(text: Column) -> Column:
    """Steps after lower-casing and entity decoding: tags, decorations, URLs, repeats."""
    t = text
    for pattern in [ZERO_WIDTH, HTML_COMMENT, IMG_SRC, SCRIPT_STYLE, META_LINK, ANY_TAG,
                    DECORATIONS, URL_OR_DOMAIN, REPEATED_CHARS, DESCRIPTION_PUNCTUATION]:
        t = F.regexp_replace(t, pattern, " ")
    return collapse_ws(t)
