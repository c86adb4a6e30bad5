"""SQL expressions that extract candidate PII spans from a `text` column and compute their classifier features.

Patterns use possessive quantifiers and match only from the start of a run, so long alphanumeric runs are scanned once.
"""

from __future__ import annotations

from typing import NamedTuple

from touchline.llm.spans import let_sql, matches

PII_KINDS = ("email", "ip", "card", "phone", "national_id")

_DIGITS = "regexp_replace(span.value, '[^0-9]', '')"
_DIGIT = "(ascii(substr(digits, -place, 1)) - 48)"
_LUHN = f"""aggregate(sequence(1, length(digits)), 0, (total, place) ->
    total + if(place % 2 = 1, {_DIGIT}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{_DIGIT}])) % 10 = 0"""
_HAS_VALID_OCTETS = r"span.value RLIKE r'^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\[?\.\]?|$)){4}$'"
_HAS_DIGIT = "text RLIKE '[0-9]'"


class SpanMatcher(NamedTuple):
    """A regex `pattern` whose matches must satisfy `condition`. Only runs on text passing a cheap `guard` prefilter."""

    kind: str
    guard: str
    pattern: str
    condition: str = "true"


# Formats that are treated as PII regardless of context.
_STRICT_MATCHERS = (
    SpanMatcher(
        "email",
        "contains(text, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanMatcher(
        "ip",
        _HAS_DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _HAS_VALID_OCTETS,
    ),
    SpanMatcher(
        "card",
        _HAS_DIGIT,
        r"[0-9](?:[ -]?[0-9])++",
        let_sql(
            "digits", _DIGITS, f"if(length(digits) BETWEEN 14 AND 19, {_LUHN}, false)"
        ),
    ),
    SpanMatcher(
        "phone",
        _HAS_DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 10 AND 15",
    ),
)

# Possible PII: obfuscated and internationalised addresses, IPv6, and numbers in any grouping. Matches may overlap.
_CANDIDATE_MATCHERS = (
    SpanMatcher(
        "email",
        " OR ".join(
            f"contains(text, '{marker}')" for marker in ("@", "at]", "at)", " at ")
        ),
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )"
        r"[\p{L}\p{N}-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\p{L}\p{N}-]++)++",
    ),
    SpanMatcher(
        "ip",
        "contains(text, ':')",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}(?<!:)(?!\w)",
    ),
    SpanMatcher(
        "ip",
        _HAS_DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]{0,2}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])",
    ),
    SpanMatcher(
        "card", _HAS_DIGIT, r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]){9,15}(?![0-9])"
    ),
    SpanMatcher(
        "card", _HAS_DIGIT, r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    SpanMatcher(
        "phone",
        _HAS_DIGIT,
        r"[+(]{0,2}+[0-9](?<![\p{L}0-9][0-9])(?:[ ()./-]{0,2}+[0-9]){6,14}(?![\p{L}0-9])",
    ),
    SpanMatcher(
        "phone",
        _HAS_DIGIT,
        r"(?:\+1 ?)?\(?[0-9]{3}(?<![0-9]{4})\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    SpanMatcher(
        "national_id",
        _HAS_DIGIT,
        r"[0-9]{3}(?<!\w[0-9]{3})[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)",
    ),
)

# Context keywords that precede each PII kind, and keywords or units that precede or follow non-PII numbers.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit"),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "tracking",
    "ticket",
    "part",
    "total",
    "date",
)
UNITS = ("km", "kg", "bytes", "usd", "eur", "dollars", "people", "units", "points")


def _preceded_by_sql(keywords: tuple[str, ...]) -> str:
    return rf"span.before RLIKE r'(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^0-9\n]{{0,16}}$'"


def _match_length_sql(pattern: str) -> str:
    return f"length(regexp_extract(span.value, r'{pattern}', 0))"


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(span.value, r'{pattern}')"


_FORMAT_FEATURES = {
    "kind": "span.kind",
    "digits": "length(digits)",
    "first_digit": "ascii(digits)",
    "digit_groups": _match_count_sql("[0-9]+"),
    "first_group": _match_length_sql("[0-9]+"),
    "last_group": _match_length_sql("(?<![0-9])[0-9]++$"),
    "passes_luhn": f"if(length(digits) BETWEEN 13 AND 19, {_LUHN}, false)",
    "has_plus": "contains(span.value, '+')",
    "has_at_sign": "contains(span.value, '@')",
    "has_double_colon": "contains(span.value, '::')",
    "brackets": _match_count_sql(r"[()\[\]]"),
    "colons": _match_count_sql(":"),
    "dots": _match_count_sql(r"\."),
    "hyphens": _match_count_sql("-"),
    "spaces": _match_count_sql(" "),
    "has_octets": _HAS_VALID_OCTETS,
    "has_domain_ending": r"span.value RLIKE r'[. )\]](?:com|org|net|edu|gov|info|\p{L}{2})$'",
    "has_year": r"span.value RLIKE r'^(?:19|20)[0-9]{2}[./-]|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}'",
}
_KEYWORD_CASES_SQL = " ".join(
    f"WHEN {PII_KINDS.index(kind)} THEN {_preceded_by_sql(keywords)}"
    for kind, keywords in PII_KEYWORDS.items()
)
_CONTEXT_FEATURES = {
    "own_cue": f"CASE span.kind {_KEYWORD_CASES_SQL} END",
    "other_cue": _preceded_by_sql(NON_PII_KEYWORDS),
    "continues_before": r"span.before RLIKE r'(?:[\p{L}#$€=/_-]|[0-9][ .,]?)$'",
    "continues_after": r"span.after RLIKE r'^(?:[\p{L}/_]|[ .,:-]?[0-9])'",
    "has_unit": rf"span.after RLIKE r'(?i)^ ?(?:{'|'.join(UNITS)})\b'",
}
FEATURES = _FORMAT_FEATURES | _CONTEXT_FEATURES


def strict_spans_sql() -> str:
    return _extract_spans_sql(_STRICT_MATCHERS)


def candidate_spans_sql() -> str:
    return _extract_spans_sql(_CANDIDATE_MATCHERS)


def span_features_sql() -> str:
    """Return SQL that computes the `FEATURES` of a candidate named `span` as an integer array."""
    return let_sql(
        "digits",
        _DIGITS,
        f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})",
    )


def _extract_spans_sql(matchers: tuple[SpanMatcher, ...]) -> str:
    exprs_by_guard: dict[str, list[str]] = {}
    for kind, guard, pattern, condition in matchers:
        exprs_by_guard.setdefault(guard, []).append(
            f"filter({matches(pattern, PII_KINDS.index(kind))}, span -> {condition})"
        )
    guarded_exprs = (
        f"if({guard}, concat({', '.join(exprs)}), array())"
        for guard, exprs in exprs_by_guard.items()
    )
    return f"concat({', '.join(guarded_exprs)})"
