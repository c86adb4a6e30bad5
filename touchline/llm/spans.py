"""SQL expression builders for spans of the `text` column: structs with a `start` and exclusive `end` in code points.

All expressions are evaluated per row and run in time linear in the text length, even when there are many spans.
"""

from __future__ import annotations

_SCAN_BLOCK_SIZE = 256
_CONTEXT_CHARACTERS = 32


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`. Spark would otherwise re-evaluate it inside every lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches(pattern: str, kind: int) -> str:
    """Build SQL that finds the leftmost non-overlapping matches of `pattern`.

    Each match is a span with its `kind`, the matched `value` and the context `before` and `after` it.
    """
    ends_sql = _prefix_scan_sql(
        "transform(found, (one, i) -> length(gaps[i]) + length(one))", "{} + {}"
    )
    spans_sql = f"""transform({ends_sql}, (stop, i) -> named_struct(
        'start', stop - length(found[i]), 'kind', {kind}, 'end', stop, 'value', found[i],
        'before', right(gaps[i], {_CONTEXT_CHARACTERS}), 'after', left(gaps[i + 1], {_CONTEXT_CHARACTERS})))"""
    bound_spans_sql = let_sql("gaps", f"split(text, r'{pattern}')", spans_sql)
    return let_sql(
        "found",
        f"regexp_extract_all(text, r'{pattern}', 0)",
        f"if(size(found) = 0, array(), {bound_spans_sql})",
    )


def with_previous_max_end_sql(spans: str) -> str:
    """Build SQL that pairs each `span` with `reach`, the maximum end of the preceding spans.

    `spans` is the name of a sorted array of spans.
    """
    max_ends_sql = _prefix_scan_sql(f"{spans}.`end`", "greatest({}, {})")
    previous_max_ends_sql = f"slice(array_prepend({max_ends_sql}, 0), 1, size({spans}))"
    return f"zip_with({spans}, {previous_max_ends_sql}, (span, reach) -> named_struct('span', span, 'reach', reach))"


def replace_spans_sql(spans: str, replacement: str) -> str:
    """Build SQL that replaces each run of overlapping spans with `replacement`, evaluated for the run's first `span`.

    `spans` is the name of a sorted array of spans.
    """
    gap_sql = "array_join(slice(letters, reach + 1, span.start - reach), '')"
    segment_sql = let_sql(
        "span",
        "placed.span",
        let_sql(
            "reach",
            "placed.reach",
            f"if(span.start < reach, '', {gap_sql} || {replacement})",
        ),
    )
    segments_sql = (
        f"transform({with_previous_max_end_sql(spans)}, placed -> {segment_sql})"
    )
    joined_sql = let_sql(
        "letters", "split(text, '')", f"array_join({segments_sql}, '')"
    )
    return f"if(size({spans}) = 0, text, {joined_sql} || substr(text, array_max({spans}.`end`) + 1))"


def _prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for a prefix scan of an integer array. The scan runs in blocks because each append copies the array."""
    combine_sql = combine_template.format("element_at(so_far, -1)", "next")
    block_sql = f"""aggregate(
        slice(steps, done + 1, {_SCAN_BLOCK_SIZE}), array(nvl(try_element_at(totals, -1), 0)),
        (so_far, next) -> array_append(so_far, {combine_sql}))"""
    scan_sql = f"""aggregate(
        sequence(0, size(steps), {_SCAN_BLOCK_SIZE}), cast(array() AS array<int>),
        (totals, done) -> concat(totals, slice({block_sql}, 2, {_SCAN_BLOCK_SIZE})))"""
    return let_sql("steps", values, scan_sql)
