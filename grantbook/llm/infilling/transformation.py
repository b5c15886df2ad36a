"""Move the middle span of each text to the end, following Bavarian et al., "Efficient Training of Language Models to
Fill in the Middle" (2022).

Random values are derived from the document id, so the output is deterministic across runs and task retries. Python
only computes the split points; Spark slices and reorders the text. This takes a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.llm.arrays import get_bytes_and_offsets, slice_by_size
from grantbook.llm.frames import sanitize_text, unwrap_columns, wrap_columns
from grantbook.llm.infilling.chunks import UNIT_BOUNDARIES, ChunkedTexts, SummaryCache

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class FimSentinels:
    """Sentinel tokens that precede the three parts. Raises ``ValueError`` if they could make parsing ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        nested = any(inner in outer for inner, outer in permutations(markers, 2))
        overlapping = any(
            a.endswith(b[:n])
            for a, b in product(markers, repeat=2)
            for n in range(1, len(b))
        )
        if nested or overlapping:
            raise ValueError(
                f"no marker may hold another or end as one begins: {markers}"
            )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "code_point",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 0,
    markers: FimSentinels = FimSentinels(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split ``percent`` of the texts at two random ``unit`` boundaries (``code_point``, ``word`` or ``line``).

    The four random values are the first four 32-bit words of the SHA-256 of ``seed:id``. Adds these columns:

    - ``n_units``: the unit count of the full text, regardless of length; leading whitespace counts as a word;
    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    - ``prefix_chars`` and ``middle_chars``: the part lengths in code points, or null if the form is plain;
    - ``example``: the reordered parts, each preceded by its sentinel, or the text itself if the form is plain.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal split points give
    an empty middle. Rows with the same id get the same random values, and a null id is treated as the empty
    string. Empty input gives empty output. Output columns replace input columns of the same name.
    """
    if unit not in UNIT_BOUNDARIES:
        raise ValueError(
            f"unit must be one of {', '.join(UNIT_BOUNDARIES)}, got {unit!r}"
        )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), sanitize_text(id_col)), 256)
    rand_values = [
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    text = F.col("text")
    text_bytes = F.col("text").cast("binary")
    has_marker = (
        text.contains(markers.prefix)
        | text.contains(markers.suffix)
        | text.contains(markers.middle)
    )
    form = (
        F.when((rand_values[2] % 100 >= percent) | (text == "") | has_marker, PLAIN)
        .when(rand_values[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    wrapped_df = wrap_columns(docs, text=sanitize_text(text_col), digest=digest)
    split_df = wrapped_df.withColumns(
        {
            "form": form,
            "cuts": _compute_splits(text_bytes, rand_values[0], rand_values[1], unit),
        }
    )

    def build_part(marker: str, start: Column, n_bytes: Column) -> Column:
        return F.concat(
            F.lit(marker), F.substring(text_bytes, start + 1, n_bytes).cast("string")
        )

    splits = F.col("cuts")
    is_split = F.col("form") != PLAIN
    prefix = build_part(markers.prefix, F.lit(0), splits.prefix_bytes)
    middle = build_part(markers.middle, splits.prefix_bytes, splits.middle_bytes)
    suffix = build_part(
        markers.suffix, splits.prefix_bytes + splits.middle_bytes, F.length(text_bytes)
    )
    return unwrap_columns(
        split_df,
        docs,
        n_units=splits.n_units.cast("long"),
        form=F.col("form"),
        prefix_chars=F.when(is_split, splits.prefix_chars.cast("long")),
        middle_chars=F.when(is_split, splits.middle_chars.cast("long")),
        example=_select_by_format(
            F.col("form"),
            F.concat(prefix, suffix, middle),
            F.concat(suffix, prefix, middle),
            text,
        ),
    )


def restore_text(
    example: Column, form: Column, markers: FimSentinels = FimSentinels()
) -> Column:
    """Invert :func:`fill_in_middle`, reconstructing the original text from an ``example`` and its ``form``."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(example, end_marker, 1), start_marker, -1
        )

    middle = F.substring_index(example, markers.middle, -1)
    return _select_by_format(
        form,
        F.concat(
            extract_between(markers.prefix, markers.suffix),
            middle,
            extract_between(markers.suffix, markers.middle),
        ),
        F.concat(
            extract_between(markers.prefix, markers.middle),
            middle,
            extract_between(markers.suffix, markers.prefix),
        ),
        example,
    )


def _select_by_format(
    form: Column, prefix_first: Column, suffix_first: Column, plain: Column
) -> Column:
    return (
        F.when(form == PREFIX_FIRST, prefix_first)
        .when(form == SUFFIX_FIRST, suffix_first)
        .otherwise(plain)
    )


def _compute_splits(
    text_bytes: Column, first_rand: Column, second_rand: Column, unit: str
) -> Column:
    @F.arrow_udf(", ".join(f"{name} int" for name in _SPLIT_FIELDS))
    def split_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = SummaryCache(unit)
        for texts, *rand_values in batches:
            slices = slice_by_size(get_bytes_and_offsets(texts)[1], _BATCH_BYTES)
            rand_values = np.stack([values.to_numpy() for values in rand_values])
            yield pa.concat_arrays(
                [
                    _compute_batch_splits(
                        ChunkedTexts(texts[s], cache), rand_values[:, s]
                    )
                    for s in slices
                ]
            )

    return split_udf(text_bytes, first_rand, second_rand)


def _compute_batch_splits(
    texts: ChunkedTexts, rand_values: np.ndarray
) -> pa.StructArray:
    (start_byte, start_char), (end_byte, end_char) = map(
        texts.locate, np.sort(rand_values % (texts.n_units + 1), axis=0)
    )
    field_values = [
        texts.n_units,
        start_byte,
        end_byte - start_byte,
        start_char,
        end_char - start_char,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int32()) for values in field_values], _SPLIT_FIELDS
    )
