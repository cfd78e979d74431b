"""Regular-expression building blocks shared by the cleaners and the matchers.

Spark evaluates regexes with ``java.util.regex``, whose ``\\s`` and ``\\w`` cover
only ASCII.  Posts are Unicode, so the classes below spell out what the
cleaners mean by whitespace and by a word character.
"""

# The 29 characters Python's str.isspace() accepts: U+0009-U+000D,
# U+001C-U+001F, U+0085 and every Unicode separator (space, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).  Body of a [...] class.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Word characters: Unicode letters, Unicode numbers and the underscore.  Body of a [...] class.
WORD = r"\p{L}\p{N}_"

# A handle as the scoring cleaner matches it: an ASCII letter, then one or
# more ASCII letters, digits, '_' or '-'.
ASCII_HANDLE = r"[A-Za-z][A-Za-z0-9_-]+"

# The scoring cleaner's punctuation set.  '#' and the backslash are not in it;
# the bullet and 'â' are.
PUNCTUATION = "!\"$%&'()*+,-./:;<=>?[]^_`{|}~•@â"


def char_class(chars: str) -> str:
    """A Java character class matching exactly ``chars``."""
    return "[" + "".join(c if c.isalnum() else "\\" + c for c in chars) + "]"


PUNCTUATION_RUN = char_class(PUNCTUATION) + "+"
NOT_WHITESPACE_RUN = f"[^{WHITESPACE}]+"
WHITESPACE_RUN = f"[{WHITESPACE}]+"
WORD_RUN = f"[{WORD}]+"
LETTER_RUN = r"\p{L}+"
