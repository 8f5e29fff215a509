"""Regex-based helpers for analyzing SQL statement text.

Statements come in several dialects and may be truncated, so they are matched by word rather than parsed. All
repetition is possessive, so matching runs in linear time and cannot overflow the stack on long input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettune.functions import ColumnOrName
from fleettune.functions.text import ascii_upper

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
# Java lookbehind counts UTF-16 code units, and a letter may be a surrogate pair.
_WORD_START = rf"(?<!{_WORD_CHARACTER}{{1,2}})"
_WORD_END = rf"(?!{_WORD_CHARACTER})"

# An unterminated literal or comment extends to the end of the text.
_LITERAL_BODY = r"[^']*+(?:''[^']*+)*+'?"
_COMMENT = r"/\*(?:[^*]++|\*(?!/))*+(?:\*/)?|--[^\n]*+"
_BIND_VARIABLE = rf":{_WORD_CHARACTER}++"
_NUMBER = rf"(?=[0-9]){_WORD_START}[0-9]++{_WORD_END}(?:\.[0-9]++{_WORD_END})?"
# Keywords that terminate the preceding clause.
_CLAUSE_TERMINATORS = (
    "ON|ORDER|SELECT|FROM|JOIN|WHERE|GROUP|HAVING|UNION|LIMIT|OFFSET|FETCH|FOR"
)
_PLACEHOLDER_LIST = r"\?(?:\s*+,\s*+\?)++"


def keyword_regex(*keywords: str) -> str:
    """Build a regex matching any of the keywords as a whole word, ignoring ASCII case."""
    keyword_pattern = f"(?i:{'|'.join(keywords)})"
    return f"(?={keyword_pattern}){_WORD_START}{keyword_pattern}{_WORD_END}"


def phrase_regex(*patterns: str) -> str:
    """Build a regex matching the patterns in sequence, separated by optional whitespace."""
    return r"\s*+".join(patterns)


def strip_literals_and_comments(text: ColumnOrName) -> Column:
    """Replace each string literal and comment in the statement with a space."""
    return F.regexp_replace(text, f"'{_LITERAL_BODY}|{_COMMENT}", " ")


def after_first_where(text: ColumnOrName) -> Column:
    """Return the text after the first WHERE keyword; null if there is none."""
    return F.get(F.split(text, keyword_regex("WHERE"), 2), 1)


def words(text: ColumnOrName) -> Column:
    """Return the distinct words in the text, with ASCII letters uppercased."""
    return F.array_distinct(_extract_words(text))


def extract_clause_words(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """For each clause keyword, such as ``ORDER BY``, return the distinct uppercased words in its clauses."""

    def extract_words_after(keyword: str, clauses: Column) -> Column:
        matching_clauses = F.filter(
            clauses, lambda clause: clause.startswith(f"{keyword} ")
        )
        word_arrays = F.transform(
            matching_clauses,
            lambda clause: F.split(F.substr(clause, F.lit(len(keyword) + 2)), " "),
        )
        return F.array_distinct(F.flatten(word_arrays))

    all_clauses = F.split(
        F.array_join(_extract_words(text), " "),
        f" (?=(?:{_CLAUSE_TERMINATORS})(?: |$))",
    )
    return F.transform(
        F.array(all_clauses),
        lambda clauses: F.array(
            *[extract_words_after(keyword, clauses) for keyword in keywords]
        ),
    )[0]


def extract_compared_words(text: ColumnOrName) -> Column:
    """Extract the left operands of comparisons after the first WHERE, uppercased and including duplicates.

    ``with_text`` holds words compared with a string literal, and ``with_number`` those compared with unquoted digits.
    The contents of literals and comments are ignored.
    """

    def extract_operands(predicates: Column, value_pattern: str) -> Column:
        return F.regexp_extract_all(
            predicates,
            F.lit(
                phrase_regex(
                    f"{_WORD_START}({_WORD_CHARACTER}++)",
                    "[<>=!]++",
                    f"(?={value_pattern})",
                )
            ),
            1,
        )

    def build_operands_struct(predicates: Column) -> Column:
        return F.struct(
            extract_operands(predicates, "'").alias("with_text"),
            extract_operands(predicates, f"[0-9]++{_WORD_END}").alias("with_number"),
        )

    return F.transform(
        F.array(after_first_where(_mask_literals(text))), build_operands_struct
    )[0]


def normalize_statement(text: ColumnOrName) -> Column:
    """Normalize a statement so that variants differing only in values, case or whitespace compare equal.

    Comments are removed. Literals, numbers and bind variables become ``?``, and a list of them collapses to one ``?``.
    """
    unquoted = F.replace(_mask_literals(text), F.lit("' "), F.lit("?"))
    parameterized = F.regexp_replace(unquoted, f"{_BIND_VARIABLE}|{_NUMBER}", "?")
    collapsed = F.regexp_replace(parameterized, _PLACEHOLDER_LIST, "?")
    return F.trim(F.regexp_replace(collapsed, r"\s++", " "))


def _extract_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(ascii_upper(text), F.lit(f"{_WORD_CHARACTER}++"), 0)


def _mask_literals(text: ColumnOrName) -> Column:
    """Uppercase the text, replacing each string literal with a quote and a space, and each comment with a space.

    Both must be matched in one pass, since either can contain the other's opening delimiter. No other quotes remain.
    """
    return F.regexp_replace(ascii_upper(text), f"('){_LITERAL_BODY}|{_COMMENT}", "$1 ")
