"""Synthetic sentences with labelled PII spans, for training a detector when no labelled data is available."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.llm.pii_candidates import (
    PII_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    UNITS,
)
from touchline.sources.tables import create_small_dataframe

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, `end`: int>>"
)

# Template placeholders: # = digit, H = hex digit, W = word, E = top-level domain, C = Luhn check digit.
# Templates that are PII even without a preceding keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W.W@W.E",
        "Wé@W.E",
        "W @ W.E",
        "W [at] W [dot] E",
        "W(at)W(dot)E",
        "W##[at]W.E",
        "W at W dot E",
    ),
    "ip": (
        "2HHH:HHH:HHHH:H:HHHH:HHH:HH:HHHH",
        "2HHH:HHH::HHH:HHHH",
        "fe80::HHHH",
        "1##[.]##[.]#[.]1##",
        "##.1##.#[.]##",
    ),
    "card": (
        "4### #### #### ###C",
        "5###-####-####-###C",
        "4###.####.####.###C",
        "5##############C",
        "4###########C",
        "37## ###### ####C",
        "6##############C",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+## ### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "(0##) #######",
        "0###/#######",
    ),
    "national_id": ("###-##-####",),
}
# Templates that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.E",),
    "ip": ("HHHH:HH:H:HHH:HH",),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("##########", "###-####", "### ### ###", "########"),
    "national_id": ("#########", "### ## ####"),
}
# Hard negatives that resemble PII: dates, times, amounts, ISBNs, versions and code.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "1#:3#:0#",
    "20##-0#-2# 1#:4#",
    "#.######",
    "###.#####",
    "# ### ###",
    "##.###.###",
    "978-#-###-#####-#",
    "978##########",
    "#.#.3##.9##",
    "## ## ## ##",
    "W@2x.png",
    "W@#.#.##",
    "W::W",
    "HHH::HH(W)",
    "W at W dot W",
    "HHHHHHHH-####-####-####-HHHHHHHHHHHH",
)
_CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " me on ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of `text` and its ground-truth `spans`. All names and numbers are random."""
    rng = random.Random(seed)
    return create_small_dataframe(
        spark,
        [_generate_example(rng) for _ in range(count)],
        StructType.fromDDL(LABELLED_TEXT_SCHEMA),
    )


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    kind = rng.choice(PII_KINDS)
    pii_context, non_pii_context = (
        rng.choice(keywords) + rng.choice(_CONNECTORS)
        for keywords in (PII_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    unit = f" {rng.choice(UNITS)}"
    templates, left_context, right_context, is_pii = rng.choice(
        [
            (_UNAMBIGUOUS_TEMPLATES[kind], pii_context, "", True),
            (_UNAMBIGUOUS_TEMPLATES[kind], "", "", True),
            (
                _UNAMBIGUOUS_TEMPLATES[kind],
                "",
                rng.choice(["", "", f" {rng.randrange(10**11, 10**12)}"]),
                True,
            ),
            (_AMBIGUOUS_TEMPLATES[kind], pii_context, "", True),
            (_AMBIGUOUS_TEMPLATES[kind], "", rng.choice(["", "", unit]), False),
            (
                _AMBIGUOUS_TEMPLATES[kind] + _UNAMBIGUOUS_TEMPLATES["phone"][1:3],
                non_pii_context,
                "",
                False,
            ),
            (_NON_PII_TEMPLATES, rng.choice(["", "", non_pii_context]), "", False),
            (_NON_PII_TEMPLATES, "", rng.choice(["", unit]), False),
        ]
    )
    prefix = _fill_template(rng.choice(["", "W ", "W W, ", "W.\n"]), rng) + left_context
    value = _fill_template(rng.choice(templates), rng)
    text = (
        prefix
        + value
        + right_context
        + _fill_template(rng.choice(["", ".", " W W.", ", W", "\nW"]), rng)
    )
    return text, [(kind, len(prefix), len(prefix) + len(value))] if is_pii else []


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
        "E": lambda: rng.choice(["com", "org", "net", "de", "fr"]),
    }
    text = re.sub("[#HWE]", lambda match: generators[match[0]](), template)
    if not text.endswith("C"):
        return text
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{text[:-1]}{-luhn_sum % 10}"
