"""DuckDB expression snippets shared by the reference SQL of the analyses.

The reference SQL states what each query returns in a second engine; the
tests run it over the same Parquet tables and compare. These snippets give
DuckDB the same white-space and title-case rules as ``keelson.functions``.
"""

from __future__ import annotations

# Unicode white space in RE2: ASCII space class, vertical tab, NEL and separators.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def title_sql(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def clean_sql(c: str) -> str:
    return title_sql(strip_sql(c))


def exact_sum_sql(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE)"


def exact_mean_sql(c: str) -> str:
    return f"({exact_sum_sql(c)} / CAST(count({c}) AS DOUBLE))"


def round2_sql(c: str) -> str:
    return f"(round_even(({c}) * 100.0, 0) / 100.0)"
