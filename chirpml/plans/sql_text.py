"""DuckDB expressions for the cleaning steps, used to state queries in SQL.

They mirror :mod:`chirpml.functions.text` with RE2 patterns; whitespace is
spelled out because RE2's ``\\s`` lacks the vertical tab that Java's has.
"""

from chirpml.functions.stopwords import ENGLISH_STOP_WORDS

WS = r"[\t\n\x0B\f\r ]"


def split_rejoin(x: str) -> str:
    return rf"regexp_replace(regexp_replace({x}, '{WS}+$', ''), '{WS}+', ' ', 'g')"


def strip_mentions(x: str) -> str:
    return rf"regexp_replace({split_rejoin(x)}, '@[A-Za-z0-9_+]*', '', 'g')"


def strip_special(x: str) -> str:
    return rf"regexp_replace({split_rejoin(x)}, '[^a-zA-Z# ]', '', 'g')"


def fill_null(x: str) -> str:
    return f"coalesce({x}, 'null')"


def normalise(x: str) -> str:
    return rf"trim(regexp_replace({x}, '{WS}+', ' ', 'g'), ' ')"


def clean(x: str) -> str:
    inner = rf"regexp_replace(lower(regexp_replace({fill_null(x)}, '@[A-Za-z0-9_+]*', '', 'g')), '[^a-zA-Z#\t\n\x0B\f\r ]', '', 'g')"
    return normalise(inner)


def squeeze(w: str) -> str:
    return (
        f"array_to_string(list_filter(string_split({w}, ''), "
        f"lambda ch, i: i = 1 OR ch <> string_split({w}, '')[i - 1]), '')"
    )


def stop_word_list() -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"


def remove_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({stop_word_list()}, lower(t)))"


def bigrams(words: str) -> str:
    return f"list_transform(range(1, len({words})), lambda i: {words}[i] || ' ' || {words}[i + 1])"
