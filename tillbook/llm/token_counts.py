"""Exact token counts for every document prefix, and column expressions for querying them.

``prefix_token_counts`` is the only step that tokenizes. Its result can be persisted, and any token budget can then
be applied with the column expressions below, without re-tokenizing.
"""

from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import select_texts
from tillbook.llm.prefix_bpe import PrefixCounter, parse_tokenizer_settings
from tillbook.llm.tasks import map_chunks


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` for each input row.

    ``prefix_tokens[i]`` is the token count of the first i characters. Counts match the ``tokenizers`` library with
    no special tokens added; a special token that appears in the text counts as one. Counts are not monotonic, since
    extending a word can merge tokens. Null text is treated as empty and yields [0].
    ``tokenizer_file`` must define a byte-level BPE with end-of-word markers. It is read on the driver and
    serialized with the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    parse_tokenizer_settings(definition)

    def count_prefix_tokens(rows: list[tuple]) -> list[tuple]:
        prefix_counts = _get_prefix_counter(definition).tables(
            [text for _, text in rows]
        )
        return [(*row, counts) for row, counts in zip(rows, prefix_counts, strict=True)]

    return map_chunks(
        select_texts(docs),
        count_prefix_tokens,
        "doc_id long, text string, prefix_tokens array<int>",
    )


def total_tokens() -> Column:
    return F.element_at("prefix_tokens", -1).cast("long")


def token_count_at_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters."""
    index = F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size("prefix_tokens") - 1)
    return F.get("prefix_tokens", index.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. ``budget`` must be non-negative."""
    within_budget_reversed = F.transform(
        F.reverse("prefix_tokens"), lambda token_count: token_count <= budget
    )
    position_from_end = F.when(
        total_tokens() > budget, F.array_position(within_budget_reversed, True)
    ).otherwise(1)
    return F.size("prefix_tokens") - position_from_end


def truncate_to_tokens(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))


@lru_cache(1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)
