"""Regex span extraction and redaction using built-in Spark functions, in time linear in the text length.

Positions are zero-based code point offsets, and end positions are exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.corpus import evaluate_once

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def select_by_index(
    index: Column | str, options: Sequence[Column | str | float | bool]
) -> Column:
    """Return the option at the zero-based `index` without evaluating the others."""
    index = F.col(index) if isinstance(index, str) else index
    case_expr = F.when(index == 0, options[0])
    for position, option in enumerate(options[1:], 1):
        case_expr = case_expr.when(index == position, option)
    return case_expr


def find_matches(
    df: DataFrame, patterns: Sequence[tuple[str, Column]], context_chars: int = 0
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern in `text`, for rows identified by `key`.

    Each pattern pairs a regex, which must not match the empty string, with a condition for applying it. Returns
    `key`, the `pattern` index, `start`, `end`, the matched `value`, and up to `context_chars` characters `before`
    and `after` the match, truncated at neighbouring matches of the same pattern.

    Spark returns only the matches and the gaps between them, so positions are running sums of their lengths.
    """
    match_arrays = [
        F.when(condition, F.regexp_extract_all("text", F.lit(regex), 0))
        for regex, condition in patterns
    ]
    by_pattern = df.select(
        "key", "text", F.posexplode(F.array(*match_arrays)).alias("pattern", "values")
    )
    gaps = select_by_index("pattern", [F.split("text", regex) for regex, _ in patterns])
    with_gaps = by_pattern.filter(F.size("values") > 0).select(
        "key", "pattern", "values", gaps.alias("gaps")
    )
    match_structs = F.arrays_zip(
        "values", "gaps", F.slice("gaps", 2, F.size("values")).alias("next_gaps")
    )
    matches = (
        with_gaps.select(
            "key", "pattern", F.posexplode(match_structs).alias("number", "match")
        )
        .filter(F.col("match.values").isNotNull())
        .select(
            "key",
            "pattern",
            "number",
            F.col("match.values").alias("value"),
            (F.length("match.gaps") + F.length("match.values")).alias("advance"),
            F.right("match.gaps", F.lit(context_chars)).alias("before"),
            F.left("match.next_gaps", F.lit(context_chars)).alias("after"),
        )
        .distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "pattern").orderBy("number"))
        .cast("int")
    )
    return matches.select(
        "key",
        "pattern",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as `[EMAIL]`.

    Spans have `kind`, `start` and `end` fields and must be in ascending order of both `start` and `end`.
    Overlapping spans produce adjacent placeholders.
    """

    def replace_spans(utf32_text: Column) -> Column:
        # Fixed-width UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned from the start for each slice.
        def slice_text(start: Column, end: Column) -> Column:
            chars = F.substr(
                utf32_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chars), "UTF-32")

        def redact_segment(start: Column, span: Column) -> Column:
            redacted = F.concat(
                slice_text(start, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span.isNull(), slice_text(start, F.length(text))).otherwise(
                redacted
            )

        return F.array_join(
            F.zip_with(
                F.concat(F.array(F.lit(0)), spans["end"]), spans, redact_segment
            ),
            "",
        )

    return F.when(
        F.size(spans) > 0, evaluate_once(F.encode(text, "UTF-32"), replace_spans)
    ).otherwise(text)
