"""Text column functions: access-log parsing, URL origins and token cleaning."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_words(text: Column, count: int) -> Column:
    """Whether a text is so many words with one blank between each."""
    words = F.split(text, " ")
    return (F.size(words) == count) & ~F.array_contains(words, "")


def access_log_fields(line: Column | str) -> dict[str, Column]:
    """Host, time, path, referrer, status and size of a log line; all empty strings if any section is malformed.

    The quotation marks of a line part it into sections: who asked and when, the request, its outcome, the referrer
    and the agent.  Each is checked for what it must hold, and the fields are taken from the sections.
    """
    sections = F.split(F.col(line) if isinstance(line, str) else line, '"', 6)
    asked, request, outcome, referrer, between, agent = (F.get(sections, F.lit(i)) for i in range(6))
    when = F.substring_index(asked, " [", -1)
    who = F.left(asked, F.length(asked) - F.length(when) - 2)
    status, size = (F.get(F.split(outcome, " "), F.lit(i)) for i in (1, 2))
    well_formed = [
        _is_words(who, 3), when.rlike(r"^[\w/:]+ [-+]\d{4}] \z"),
        _is_words(request, 3), F.concat(F.lit(" "), status, F.lit(" "), size, F.lit(" ")) == outcome, status.rlike(r"^\d{3}\z"),
        size != "", referrer != "", ~F.contains(referrer, F.lit(" ")), between == " ", agent.isNotNull(),
        ~F.concat(who, request, outcome, referrer).rlike(r"[\t-\r]"),
    ]
    fields = {
        "ip": F.substring_index(who, " ", 1), "date": F.rtrim(when, F.lit("] ")), "request": F.get(F.split(request, " "), F.lit(1)),
        "referrer": referrer, "status": status, "size": size,
    }
    return {name: F.when(reduce(and_, well_formed), value).otherwise("") for name, value in fields.items()}


def url_origin(url: Column | str) -> Column:
    """Scheme and host of a URL: the text before its third '/'."""
    col = F.col(url) if isinstance(url, str) else url
    return F.substring_index(col, "/", 3)


# Characters a cleaned token keeps by default: ASCII letters and digits.
NOT_ASCII_ALNUM = r"[^a-zA-Z0-9]"
# The same for a text whose words are still to be split at blanks.
NOT_ASCII_WORDS = r"[^a-zA-Z0-9 ]+"


def clean_token(token: Column | str, drop_pattern: str = NOT_ASCII_ALNUM) -> Column:
    """Delete every character matching ``drop_pattern`` (by default all but ASCII letters and digits)."""
    col = F.col(token) if isinstance(token, str) else token
    return F.regexp_replace(col, drop_pattern, "")
