"""The digit text format: each line holds tab-separated pixel values followed by the label, with no quoting.

Lines are validated in the JVM. A valid line's pixel values stay unparsed in ``pixel_text`` until they are needed
as numbers: a network reads them through ``PIXEL_TEXT``, and ``scaled_pixels`` converts them to an array column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    lit,
    raise_error,
    rtrim,
    split,
    substring_index,
    when,
)

from layerloom.batches import MAX_GREY, VectorColumn
from layerloom.functions.vectors import all_finite, holds, one_hot, scale_vector
from layerloom.operators.examples import DIGIT_CLASSES, DIGIT_PIXELS, STATUS_GOOD
from layerloom.sources.text import DECIMAL

PIXEL_TEXT = VectorColumn("pixel_text", MAX_GREY)


@dataclass(frozen=True)
class LineFormat:
    """Validates and parses the ``line`` column of a batch or streaming DataFrame.

    If ``labelled`` is false, lines contain only pixel values, and the label and target are null.
    """

    pixels: int = DIGIT_PIXELS
    classes: int = DIGIT_CLASSES
    labelled: bool = True

    def verdict(self) -> Column:
        """Return a line's first validation error (empty, width, pixel or label), or ``STATUS_GOOD``.

        A pixel must be a finite decimal of any magnitude, optionally padded with spaces. A label must be an
        integer class index without spaces. Trailing tabs are ignored. Lines with digit-only fields, by far
        the most common case, take a fast path that avoids a split.
        """
        line = col("line")
        field_end, label_regex = (
            (r"\t", f"[0-{min(self.classes - 1, 9)}]")
            if self.labelled
            else (r"(?![^\t])\t?+", "")
        )
        matches_fast_path = line.rlike(
            rf"\A(?:\d{{1,9}}+{field_end}){{{self.pixels}}}+{label_regex}\t*+\z"
        )
        trimmed = rtrim(line, lit("\t"))
        has_decimal_pixels = line.rlike(
            rf"\A(?: *+{DECIMAL} *+{field_end}){{{self.pixels}}}+"
        )
        label = substring_index(trimmed, "\t", -1)
        is_valid_label = label.rlike(r"\A[+-]?[0-9]+\z") & label.try_cast(
            "int"
        ).between(0, self.classes - 1)
        return (
            when(matches_fast_path, STATUS_GOOD)
            .when(~holds(trimmed != ""), "empty")
            .when(
                array_size(split(trimmed, "\t")) != self.pixels + self.labelled, "width"
            )
            .when(
                ~(
                    has_decimal_pixels
                    & all_finite(_parse_numbers(_leading_fields(self.pixels)))
                ),
                "pixel",
            )
            .when(~holds(is_valid_label) & self.labelled, "label")
            .otherwise(STATUS_GOOD)
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse valid lines into ``label``, ``target`` and ``pixel_text``; invalid ones get ``line`` and ``reason``."""
        is_valid = col("verdict") == STATUS_GOOD
        columns = {
            name: when(is_valid, column) for name, column in self._parts().items()
        }
        columns |= {
            "line": when(~is_valid, col("line")),
            "reason": when(~is_valid, col("verdict")),
        }
        return self._with_target(
            lines.withColumn("verdict", self.verdict())
            .withColumns(columns)
            .drop("verdict")
        )

    def good_lines(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid lines as ``label``, ``target`` and ``pixel_text``.

        With ``strict``, an invalid line fails the query.
        """
        status = self.verdict()
        is_valid = status == STATUS_GOOD
        if strict:
            is_valid = when(is_valid, True).otherwise(
                raise_error(format_string("bad line: %s", status))
            )
        return self._with_target(
            lines.filter(is_valid).withColumns(self._parts()).drop("line")
        )

    def _parts(self) -> dict[str, Column]:
        label = substring_index(_leading_fields(self.pixels + 1), "\t", -1).try_cast(
            "int"
        )
        return {
            "label": when(lit(self.labelled), label),
            PIXEL_TEXT.name: _leading_fields(self.pixels),
        }

    def _with_target(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("target", one_hot("label", self.classes))


DIGITS = LineFormat()


def scaled_pixels() -> Column:
    """Return a valid line's pixel values divided by 255, without clipping."""
    return scale_vector(_parse_numbers(col(PIXEL_TEXT.name)), PIXEL_TEXT.divisor)


def _leading_fields(count: int) -> Column:
    return substring_index("line", "\t", count)


def _parse_numbers(fields: Column) -> Column:
    return split(fields, "\t").try_cast("array<double>")
