"""Test the SQL text regular expressions against a character-by-character reference implementation."""

import random
import string
from collections import defaultdict
from itertools import groupby

import pytest

from fleettune.functions.sql_text import normalize_statement
from fleettune.statements.texts import sql_antipattern_scan, statement_patterns
from tests.support import collect_sorted_rows, collect_rows, read_table_rows, table

# Synthetic statement fragments, randomly concatenated below into mostly invalid SQL.
SQL_FRAGMENTS = [
    *[
        "SELECT",
        "select",
        "Not",
        "IN",
        "where",
        "WHERE",
        "or",
        "HAVING",
        "upper",
        "Year",
        "ſelect",
        "x",
        "é",
        "𝒳",
        "_",
    ],
    *[
        "'",
        "''",
        "/*",
        "*/",
        "/",
        "--",
        "-",
        "*",
        "(",
        ")",
        ",",
        ".",
        ":",
        "?",
        "1",
        "23",
        "٣",
        "\\",
        "$1",
    ],
    *[
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\u00a0",
        "not in (select",
        " where ",
        "upper(",
        "select *",
    ],
]
TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def mask_literals_and_comments(text: str, placeholder: str) -> str:
    out, pos = [], 0
    while pos < len(text):
        if text.startswith("/*", pos):
            end = text.find("*/", pos + 2)
            out = [*out, " "]
            pos = len(text) if end < 0 else end + 2
        elif text.startswith("--", pos):
            end = text.find("\n", pos)
            out = [*out, " "]
            pos = len(text) if end < 0 else end
        elif text[pos] == "'":
            pos += 1
            while pos < len(text) and (text[pos] != "'" or text.startswith("''", pos)):
                pos += 2 if text[pos] == "'" else 1
            out, pos = [*out, placeholder], pos + 1
        else:
            out.append(text[pos])
            pos += 1
    return "".join(out)


def is_word(token: str) -> bool:
    return token[:1].isalpha() or token[:1].isdecimal() or token[:1] == "_"


def is_number(token: str) -> bool:
    return token.isascii() and token.isdigit()


def tokenize(text: str) -> list[str]:
    runs = groupby(text.translate(TO_UPPER), is_word)
    return [
        token for in_word, run in runs for token in (["".join(run)] if in_word else run)
    ]


def expected_pattern(text: str) -> str:
    remaining, out = [*tokenize(mask_literals_and_comments(text, "?")), "", ""], []
    while remaining[0]:
        if remaining[0] == ":" and is_word(remaining[1]):
            token, length = "?", 2
        elif is_number(remaining[0]):
            token = "?"
            length = 3 if remaining[1] == "." and is_number(remaining[2]) else 1
        else:
            token = " " if remaining[0] in string.whitespace else remaining[0]
            length = 1
        del remaining[:length]
        prefix = "".join(out).rstrip(" ")
        if (
            token == "?"
            and prefix.endswith(",")
            and prefix[:-1].rstrip(" ").endswith("?")
        ):
            out = [prefix[:-1].rstrip(" ")]
        else:
            out.append(token)
    return " ".join(part for part in "".join(out).split(" ") if part)


def expected_flags(text: str) -> tuple:
    tokens = [
        token
        for token in tokenize(mask_literals_and_comments(text, " "))
        if token not in string.whitespace
    ]
    filter_tokens = tokens[tokens.index("WHERE") + 1 :] if "WHERE" in tokens else []

    def contains_sequence(haystack: list[str], *sequence: str) -> bool:
        return any(
            tuple(haystack[pos : pos + len(sequence)]) == sequence
            for pos in range(len(haystack))
        )

    return (
        contains_sequence(tokens, "SELECT", "*"),
        contains_sequence(tokens, "NOT", "IN", "(", "SELECT"),
        any(
            contains_sequence(filter_tokens, name, "(")
            for name in ("UPPER", "LOWER", "YEAR")
        ),
        "OR" in filter_tokens,
        "HAVING" in tokens and "WHERE" not in tokens,
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(SQL_FRAGMENTS, k=rng.randrange(14))) for _ in range(8000)
    ]


def create_cursors_df(spark, texts):
    return table(
        spark,
        "sql_cursors",
        [{"sql_id": f"{n:06d}", "sql_text": text} for n, text in enumerate(texts)],
    )


def test_normalize_statement_matches_reference_on_random_text(spark, texts):
    actual = collect_rows(
        create_cursors_df(spark, texts).select(
            "sql_text", normalize_statement("sql_text")
        )
    )
    assert [
        (text, pattern) for text, pattern in actual if pattern != expected_pattern(text)
    ] == []


def test_antipattern_flags_match_reference_on_random_text(spark, texts):
    actual = [
        row[4:]
        for row in collect_sorted_rows(
            sql_antipattern_scan(create_cursors_df(spark, texts))
        )
    ]
    assert [
        text
        for text, flags in zip(texts, actual, strict=True)
        if flags != expected_flags(text)
    ] == []
    assert all(map(any, zip(*actual, strict=True)))


def test_statements_that_differ_only_in_values_share_a_pattern(spark):
    variants = [
        "select a from t where b in (1, 2.5,'x''y') -- note",
        "SELECT a\nFROM t /* hint */ WHERE b IN (:list)",
        None,
    ]
    assert collect_rows(statement_patterns(create_cursors_df(spark, variants))) == [
        (1, "SELECT A FROM T WHERE B IN (?)", 2, 2, 2)
    ]


def test_very_long_statements_are_fully_scanned(spark):
    filler = (
        "'"
        + "a''" * 200_000
        + "' /*"
        + "* " * 200_000
        + "*/ ("
        + "1, " * 200_000
        + "1)"
    )
    cursors_df = create_cursors_df(spark, [f"select {filler} from t where x or y"])
    assert collect_rows(statement_patterns(cursors_df), "pattern") == [
        ("SELECT ? (?) FROM T WHERE X OR Y",)
    ]
    assert collect_rows(sql_antipattern_scan(cursors_df), "or_in_filter") == [(True,)]


def test_cursor_cache_pattern_totals_match_reference(spark, rough_dir):
    cursors = read_table_rows(rough_dir, "sql_cursors")
    groups = defaultdict(list)
    for cursor in cursors:
        if cursor["sql_text"] is not None:
            groups[cursor["instance_id"], expected_pattern(cursor["sql_text"])].append(
                cursor
            )
    expected = [
        (
            *key,
            len({c["sql_id"] for c in group}),
            *[sum(c[n] for c in group) for n in ("executions", "elapsed_time")],
        )
        for key, group in groups.items()
    ]
    assert collect_sorted_rows(
        statement_patterns(table(spark, "sql_cursors", cursors))
    ) == sorted(expected)
