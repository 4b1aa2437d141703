"""Build fill-in-the-middle examples (Bavarian et al. 2022): split a text in three and move the middle to the end.

Split points fall on the unit boundaries found by ``unit_chunks``, so no word is broken. All randomness comes from a
hash of the seed and the document id, so task retries produce the same examples. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from warmtrace.llm.batches import slice_batches
from warmtrace.llm.corpus import ensure_parallelism, unique_column_name
from warmtrace.llm.marks import validate_delimiters
from warmtrace.llm.unit_chunks import ChunkedTexts, SummaryCache
from warmtrace.operators.columns import evaluate_once
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_FIELDS = ("n_units", "prefix_bytes", "prefix_chars", "end_bytes", "end_chars")


@dataclass(frozen=True)
class InfillingConfig:
    """Infilling settings: ``percent`` of texts are rearranged, and ``suffix_first_percent`` of those use SPM order."""

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        validate_delimiters(self.marks)

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


DEFAULT_INFILLING = InfillingConfig()


def _find_split_points(requests: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the end offsets of the prefix and middle of each ``text`` from its random draws ``one`` and ``other``."""
    cache = SummaryCache()
    for batch in slice_batches(map(pa.RecordBatch.from_struct_array, requests)):
        texts = ChunkedTexts(batch["text"], cache)
        prefix_end, middle_end = np.sort(
            [
                batch[draw_col].to_numpy() % (texts.n_units + 1)
                for draw_col in ("one", "other")
            ],
            axis=0,
        )
        yield pa.StructArray.from_arrays(
            [texts.n_units, *texts.locate(prefix_end), *texts.locate(middle_end)],
            _SPLIT_FIELDS,
        )


def _random_draws(text: Column, seed: int) -> list[Column]:
    """Return four deterministic pseudorandom integers below 2**32."""
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), text)), 256
    )
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = DEFAULT_INFILLING
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the training ``example`` to every row.

    The ``psm`` form is prefix, suffix, middle, each preceded by its sentinel; ``spm`` swaps the first two. A ``plain``
    example is the unchanged text and has null lengths. Texts that are empty, null or contain a sentinel are always
    plain. Existing columns with these five names are overwritten, and all others are preserved.

    Rows with a null id are seeded from their text. Duplicate rows get identical examples, and an empty input gives an
    empty result. A single task holds all of a very long text in memory, at about ten times its size.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    split_draw_a, split_draw_b, infill_draw, order_draw = _random_draws(
        text, config.seed
    )
    contains_sentinel = greatest(
        *(text.contains(sentinel) for sentinel in config.marks)
    )
    sampled_form = (
        when(
            (infill_draw % 100 >= config.percent) | (text == "") | contains_sentinel,
            PLAIN,
        )
        .when(order_draw % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    split_points_udf = arrow_udf(
        _find_split_points, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    )
    splits_col = unique_column_name(documents, "cuts")
    request = struct(
        text.alias("text"), split_draw_a.alias("one"), split_draw_b.alias("other")
    )
    df = (
        ensure_parallelism(documents, documents)
        .withColumn(splits_col, split_points_udf(request))
        .withColumn("form", evaluate_once(sampled_form))
    )

    splits = col(splits_col)
    form = col("form")
    text_bytes = text.cast("binary")

    def build_segment(sentinel: str, start: Column, end: Column) -> Column:
        segment_bytes = substring(
            text_bytes, (start + 1).cast("int"), (end - start).cast("int")
        )
        return concat(lit(sentinel), segment_bytes.cast("string"))

    prefix = build_segment(config.prefix_mark, lit(0), splits.prefix_bytes)
    middle = build_segment(config.middle_mark, splits.prefix_bytes, splits.end_bytes)
    suffix = build_segment(config.suffix_mark, splits.end_bytes, octet_length(text))
    example = (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )
    output_cols = {
        "n_units": splits.n_units,
        "prefix_chars": when(form != PLAIN, splits.prefix_chars),
        "middle_chars": when(form != PLAIN, splits.end_chars - splits.prefix_chars),
        "example": example,
    }
    return df.withColumns(output_cols).drop(splits_col)


def restore_text(
    example: Column, form: Column, config: InfillingConfig = DEFAULT_INFILLING
) -> Column:
    """Reconstruct the original text of an example by splitting on its sentinels."""

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(example, end_sentinel, 1), start_sentinel, -1
        )

    prefix, suffix, middle = config.marks
    middle_text = substring_index(example, middle, -1)
    return (
        when(
            form == PREFIX_FIRST,
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(example)
    )
